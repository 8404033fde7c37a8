"""Exact nearest neighbours by a block matrix join on 8-bit copies of the vectors.

Each vector is rounded to 8-bit integers times a scale of its own. Products of the rounded
vectors are exact integers, and the rounding errors' lengths bound how far such a product can be
from the true one. Only candidates whose upper bound reaches the k-th best lower bound are
computed again in double precision, so no true neighbour is lost.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap.llm.storage import stored, table
from regsnap.llm.tiles import fold_tiles, vector_bytes, vectors

HELD_QUERIES, TILE_ROWS = 2048, 65_536


def quantized(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale, the length of the rounded vectors, and that of the errors."""
    x = x.astype(np.float64)
    scale = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / scale[:, None]).astype(np.int8)
    near = whole * scale[:, None]
    return whole, scale, np.linalg.norm(near, axis=1), np.linalg.norm(x - near, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Floating point holds these integers exactly: in 24 bits up to 1,040 components, else in 53.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    return a.astype(kind) @ b.astype(kind).T


def _search(k: int):
    def begin(held: pa.Table):
        ids, x = held.column("vec_id").to_numpy(), vectors(held.column("vector"))
        whole, scale, near, error = quantized(x)
        exact = x.astype(np.float64)
        best: list[list[tuple[float, int]]] = [[] for _ in ids]

        def add(block: pa.Table) -> None:
            others, y = block.column("vec_id").to_numpy(), vectors(block.column("vector"))
            whole2, scale2, _, error2 = quantized(y)
            middle = _products(whole, whole2) * scale[:, None] * scale2
            length2 = np.linalg.norm(y.astype(np.float64), axis=1)
            slack = error[:, None] * length2 + near[:, None] * error2 + 1e-9 * (1 + near[:, None] * length2)
            middle[ids[:, None] == others] = -np.inf
            low = middle - slack
            floor = np.partition(low, -k, axis=1)[:, -k] if len(others) > k else np.full(len(ids), -np.inf)
            floor = np.maximum(floor, [b[0][0] if len(b) == k else -np.inf for b in best])
            q, c = np.nonzero((middle + slack >= floor[:, None]) & (middle > -np.inf))
            for at in range(0, len(q), 1 << 16):
                some, of = q[at:at + (1 << 16)], c[at:at + (1 << 16)]
                scores = np.einsum("ij,ij->i", exact[some], y[of].astype(np.float64))
                for i, score, other in zip(some.tolist(), scores.tolist(), others[of].tolist()):
                    if len(best[i]) < k:
                        heapq.heappush(best[i], (score, -other))
                    elif (score, -other) > best[i][0]:
                        heapq.heapreplace(best[i], (score, -other))

        def end():
            rows = [(int(i), -other, score) for i, b in zip(ids, best) for score, other in b]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["query_id", "vec_id", "score"])
        return add, end
    return begin


def nearest(rows: DataFrame, queries: str, k: int) -> DataFrame:
    """The k rows with the largest inner product for each row that meets the SQL condition
    `queries`: query_id, rank (from 1), vec_id, score.

    Takes rows(vec_id, embedding). A row is no candidate for itself; equal scores go to the
    smaller vec_id. Rows without an id or a usable vector (see `vector_bytes`) take no part, and
    repeated rows are one. Vectors meet only those of their own length. Other columns are ignored.
    """
    usable = stored(vector_bytes(rows).filter("vec_id IS NOT NULL AND vector IS NOT NULL").distinct(), "vectors")
    asked = usable.filter(queries)
    # Tiles of some thousand queries against some ten thousand rows each.
    across, down = -(-asked.count() // HELD_QUERIES) or 1, -(-usable.count() // TILE_ROWS) or 1

    def spread(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    mine, other = F.pmod(F.xxhash64("vec_id"), F.lit(across)), F.pmod(F.xxhash64("vec_id"), F.lit(down))
    length = F.shiftleft(F.length("vector").cast("long"), 36)
    left = asked.withColumn("_d", spread(down)).select((length + mine * down + F.col("_d")).alias("tile"), F.lit(True).alias("held"), "vec_id", "vector")
    right = usable.withColumn("_a", spread(across)).select((length + F.col("_a") * down + other).alias("tile"), F.lit(False).alias("held"), "vec_id", "vector")
    found = fold_tiles(left.union(right), _search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one: a standing sample of search quality."""
    return nearest(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", 20)
