"""Near copies among embeddings: an exact range join in a metric space.

On unit vectors a cosine bound is a distance bound r. Pivots divide the vectors into cells, each
vector being at home with its nearest pivot. By the triangle inequality a vector can have
neighbours in another cell only if it lies within r of the plane halfway between the two pivots;
it is copied there, and then every cell is joined on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm.components import connected_components
from regsnap.llm.storage import stored, table
from regsnap.llm.tiles import fold_tiles, vector_bytes, vectors

CELL_ROWS, MOST_PIVOTS = 8192, 1024


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.linalg.norm(x, axis=1)[:, None]


def _cells(pivots: dict[int, tuple[int, np.ndarray]], radius: float):
    """`pivots` has, for each length in bytes, the number of the first cell and the pivots."""
    apart = {n: np.sqrt(np.maximum(2 - 2 * p @ p.T, 0)) for n, (_, p) in pivots.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = pc.binary_length(whole.column("vector")).to_numpy()
            for n in np.unique(sizes).tolist():
                batch, (first, own) = whole.take(pa.array(np.flatnonzero(sizes == n))), pivots[n]
                square = 2 - 2 * _unit(vectors(batch.column("vector"))) @ own.T
                home = square.argmin(axis=1)
                beyond = square - square[np.arange(len(home)), home][:, None]
                row, cell = np.nonzero(beyond <= 2 * radius * apart[n][home] + 1e-9)
                yield pa.record_batch([pa.array(first + cell), pa.array(cell == home[row]), *(batch.column(c).take(pa.array(row)) for c in ("vec_id", "copies", "vector"))],
                                      names=["cell", "home", "vec_id", "copies", "vector"])
    return run


def _links(least: float):
    def begin(held: pa.Table):
        ids, x = held.column("vec_id").to_numpy(), _unit(vectors(held.column("vector")))
        count, group, edges = held.column("copies").to_numpy() - 1, np.arange(len(ids)), []

        def add(block: pa.Table) -> None:
            others = block.column("vec_id").to_numpy()
            near = (_unit(vectors(block.column("vector"))) @ x.T >= least) & (others[:, None] != ids)
            count[:] = count + block.column("copies").to_numpy() @ near
            for i in np.flatnonzero(near.any(axis=1)):
                at = np.flatnonzero(near[i])
                groups, first = np.unique(group[at], return_index=True)
                # One link to each group of held vectors connects them all.
                edges.extend((int(others[i]), int(ids[h])) for h in at[first])
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]

        def end():
            rows = [*zip(ids.tolist(), [None] * len(ids), count.tolist()), *((a, b, None) for a, b in edges)]
            for i in range(0, len(rows), 1 << 16):
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows[i:i + (1 << 16)])], names=["a", "b", "n_links"])
        return add, end
    return begin


def near_duplicates(rows: DataFrame, cosine: float = 0.9) -> DataFrame:
    """rows(vec_id, embedding) -> vec_id, n_links (other vectors with at least this cosine),
    component_id (smallest vec_id reachable over such links).

    Vectors that are not usable (see `vector_bytes`) link with nothing, others only with those of their
    own length. Ids are taken to be unique;
    rows without one are left out. Other columns are ignored. Up to 1,024 pivots per length are a
    sample; they decide how the work is divided, never what is found.
    """
    all_rows = stored(vector_bytes(rows).filter("vec_id IS NOT NULL"), "vectors")
    # Equal vectors are compared once and counted as often as they occur.
    own = stored(all_rows.filter("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    pivots, cells = {}, 0
    for size, count in own.groupBy(F.length("vector")).count().collect():  # one row per length that occurs
        n = min(MOST_PIVOTS, math.ceil(count / CELL_ROWS))
        sample = own.filter(F.length("vector") == size).orderBy(F.xxhash64("vec_id")).limit(n).select("vector").collect()
        pivots[size] = cells, _unit(vectors(pa.array([bytes(r.vector) for r in sample], pa.binary())))
        cells += n
    placed = stored(own.mapInArrow(_cells(pivots, math.sqrt(2 - 2 * cosine)),
                                   "cell long, home boolean, vec_id long, copies long, vector binary"), "cells")
    # A crowded cell's own vectors are dealt over several tiles, each of which sees all candidates.
    parts = placed.filter("home").groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts"))
    placed = placed.join(F.broadcast(parts), "cell")  # one row per pivot
    held = placed.filter("home").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    passing = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def tile(side: DataFrame, is_held: bool) -> DataFrame:
        return side.select((F.col("cell") * (1 << 32) + F.col("part")).alias("tile"), F.lit(is_held).alias("held"), "vec_id", "copies", "vector")

    found = stored(fold_tiles(tile(held, True).union(tile(passing, False)), _links(cosine), "a long, b long, n_links long"), "vector-links")
    groups = connected_components(found.filter("b IS NOT NULL").select("a", "b"))
    of_vector = (own.join(found.filter("b IS NULL").select(F.col("a").alias("vec_id"), "n_links"), "vec_id")
                 .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                 .select("vector", "n_links", F.coalesce("component", "vec_id").alias("component_id")))
    return all_rows.join(of_vector, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-copy embeddings, and the one vector to keep of each group."""
    return near_duplicates(table(spark, data_dir, "embeddings")).withColumn("kept", F.expr("vec_id = component_id"))
