"""Comparing two sets of vectors tile by tile.

Rows carry the number of their tile. A tile's `held` rows stay in memory (the caller bounds their
number) while its other rows stream past in blocks, so no tile has to fit into a task whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4096


def vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of float32 bytes, all of one length, as a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), "<f4").reshape(len(values), -1)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = []
        for v in batch.column("embedding").to_pylist():
            x = np.array([np.nan if c is None else c for c in v or []], "<f4")
            raw.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
        yield pa.record_batch([batch.column("vec_id"), pa.array(raw, pa.binary())], names=["vec_id", "vector"])


def vector_bytes(table: DataFrame) -> DataFrame:
    """table(vec_id, embedding) -> vec_id, vector (float32 bytes). The vector is null if the
    embedding is null, empty, zero, or holds a null or non-finite component."""
    return table.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_usable, "vec_id long, vector binary")


def fold_tiles(rows: DataFrame, begin: Callable, schema: str) -> DataFrame:
    """Run `begin(held)` for every tile of rows(tile, held, ...); it returns a function that takes
    each block of the tile's other rows, and one that gives the tile's result at its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, block, add, end = None, [], [], None, None

        def start():
            nonlocal add, end, held
            if add is None and held:
                add, end = begin(pa.Table.from_batches(held))
                held = []

        def take():
            nonlocal block
            if block and add:
                add(pa.Table.from_batches(block))
            block = []

        for batch in batches:
            tiles, kept = batch.column("tile").to_numpy(), batch.column("held").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(tiles) != 0) | (np.diff(kept.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(tiles)]):
                if a == b:
                    continue
                if tiles[a] != tile:
                    start()
                    take()
                    if end:
                        yield from end()
                    tile, held, add, end = tiles[a], [], None, None
                if kept[a]:
                    held.append(batch.slice(a, b - a))
                else:
                    start()
                    block.append(batch.slice(a, b - a))
                    if sum(map(len, block)) >= BLOCK:
                        take()
        start()
        take()
        if end:
            yield from end()

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(n, "tile").sortWithinPartitions("tile", F.desc("held")).mapInArrow(run, schema))
