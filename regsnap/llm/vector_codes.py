"""Vector codes by product quantisation: each part of a vector becomes the number of its nearest
codebook entry.

Codebooks move in rounds, as in k-means. A vector part keeps two bounds from earlier rounds: how far
its entry was, and how near any other. With each goes the round it was measured in, and all earlier
codebooks are kept, so a bound is corrected by how far the entries have truly moved since then, not by
the sum of their steps. Only parts whose bounds no longer tell the nearest entry are compared with all
entries again. Components are whole numbers, and distances and sums are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.functions.joins import join_spread
from regsnap.llm.storage import stored, table

EXACT = 2.0 ** 53


def _scaled(scale: int):
    """Rows with a usable vector, its components as whole numbers (float64 bytes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = []
            for v in batch.column("embedding").to_pylist():
                x = np.array([np.nan] if v is None else [np.nan if c is None else c for c in v], np.float64)
                whole.append(np.floor(x * scale).tobytes() if np.isfinite(x).all() else None)
            rows = pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(whole, pa.binary())], names=["vec_id", "label", "whole"])
            yield rows.filter(rows.column("whole").is_valid())
    return run


def _numbers(column: pa.Array | list[bytes], parts: int, width: int) -> np.ndarray:
    """Vectors cut into parts, short ones filled up with zeros. Python's own whole numbers take
    over where products don't fit into a float's 53 bits."""
    raw = column if isinstance(column, list) else column.to_pylist()
    x = np.frombuffer(b"".join(v.ljust(8 * parts * width, b"\0") for v in raw)).reshape(len(raw), parts, width)
    return x if 4 * width * np.abs(x).max(initial=0) ** 2 < EXACT else _python(x)


def _python(x: np.ndarray) -> np.ndarray:
    return np.array([int(v) for v in x.flat], object).reshape(x.shape)


def _together(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both of one kind, in which their distances are exact."""
    if x.dtype == entries.dtype:
        return x, entries
    return (x if x.dtype == object else _python(x)), (entries if entries.dtype == object else _python(entries))


def nearest_two(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each row (ties: the first), its squared distance, and that of the next."""
    x, entries = _together(x, entries)
    square = (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)
    row, code = np.arange(len(x)), square.argmin(1)
    best = square[row, code]
    square[row, code] = np.inf
    return code, best, square.min(1)


class Assignment:
    """Nearest entries in the newest of all codebooks so far; history[t] has those of round t,
    by part, entry and component."""

    def __init__(self, history: list[np.ndarray]):
        self.books, now = history[-1], history[-1].astype(float)
        # By round, part and entry: how far it has moved since, and how far any other has at most.
        self.moved = np.stack([np.sqrt(((now - then.astype(float)) ** 2).sum(-1)) for then in history])
        top = np.sort(self.moved, axis=-1)
        second = top[..., -2:-1] if top.shape[-1] > 1 else np.zeros_like(top)
        self.others = np.where(self.moved == top[..., -1:], second, top[..., -1:])
        self.round = len(history) - 1

    def first(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        n, parts, _ = x.shape
        code, bounds, rounds = np.zeros((n, parts), np.uint8), np.zeros((2, n, parts)), np.full((2, n, parts), self.round, np.uint16)
        for p in range(parts):
            code[:, p], near, next_ = nearest_two(x[:, p], self.books[p])
            bounds[0, :, p], bounds[1, :, p] = np.sqrt(near.astype(float)), np.sqrt(next_.astype(float))
        return code, bounds, rounds

    def again(self, x: np.ndarray, code: np.ndarray, bounds: np.ndarray, rounds: np.ndarray) -> int:
        """Update all in place; returns how many parts were compared with every entry."""
        scanned = 0
        for p in range(x.shape[1]):
            mine = code[:, p]
            upper = bounds[0, :, p] + self.moved[rounds[0, :, p], p, mine]
            lower = bounds[1, :, p] - self.others[rounds[1, :, p], p, mine]
            # A little slack, as roots are rounded.
            open_ = np.flatnonzero(~(upper * (1 + 1e-9) + 1e-9 < lower))
            if len(open_):
                upper = np.sqrt(squares(x[open_, p], self.books[p][mine[open_]]).astype(float))
                bounds[0, open_, p], rounds[0, open_, p] = upper, self.round
                open_ = open_[~(upper * (1 + 1e-9) + 1e-9 < lower[open_])]
            if len(open_):
                code[open_, p], near, next_ = nearest_two(x[open_, p], self.books[p])
                bounds[0, open_, p], bounds[1, open_, p] = np.sqrt(near.astype(float)), np.sqrt(next_.astype(float))
                rounds[:, open_, p] = self.round
            scanned += len(open_)
        return scanned


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between rows."""
    x, y = _together(x, y)
    return ((x - y) ** 2).sum(-1)


def _assign(history, parts: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = Assignment(history.value)
        for batch in batches:
            x, n = _numbers(batch.column("whole"), parts, width), len(batch)
            if step.round == 0:
                code, bounds, rounds = step.first(x)
            else:
                code, bounds, rounds = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), kind).reshape(n, *shape, parts).copy()
                    for c, kind, shape in (("code", np.uint8, ()), ("bounds", np.float64, (2,)), ("rounds", np.uint16, (2,))))
                bounds, rounds = bounds.swapaxes(0, 1).copy(), rounds.swapaxes(0, 1).copy()
                step.again(x, code, bounds, rounds)
            packed = [pa.array([r.tobytes() for r in a], pa.binary()) for a in (code, bounds.swapaxes(0, 1), rounds.swapaxes(0, 1))]
            yield pa.record_batch([*(batch.column(c) for c in ("vec_id", "label", "whole")), *packed],
                                  names=["vec_id", "label", "whole", "code", "bounds", "rounds"])
    return run


def _sums(parts: int, width: int, entries: int):
    """Sums and numbers of the vector parts at each entry, one set per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts, entries, width), object), np.zeros((parts, entries), np.int64)
        for batch in batches:
            x = _numbers(batch.column("whole"), parts, width)
            at = np.arange(parts), np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
            some = np.zeros(total.shape, x.dtype)
            np.add.at(some, at, x)
            np.add.at(count, at, 1)
            total += some if some.dtype == object else _python(some)
        part, entry = np.nonzero(count)
        sums = [[Decimal(int(v)) for v in total[p, e]] for p, e in zip(part, entry)]
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(sums, pa.list_(pa.decimal128(38, 0)))],
                              names=["part", "entry", "n", "sums"])
    return run


def _codes(books, parts: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _numbers(batch.column("whole"), parts, width)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
            error = squares(x, books.value[np.arange(parts), code]).sum(-1)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in code], pa.string()),
                                   pa.array([Decimal(int(e)) for e in error], pa.decimal128(38, 0))], names=["vec_id", "label", "code", "error"])
    return run


def encode_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, list[list[list[int]]]]:
    """rows(vec_id, embedding, label) -> (vec_id, label, code, error) and the codebooks, by part and entry.

    Components become floor(scale * x). `code` has two hex digits per part, `error` the squared
    distances to the entries, summed over the parts. Codebooks start as the parts of the vectors with
    the smallest ids and move to the mean of their vectors (rounded down) in each round; entries that
    nothing is nearest to stay. Of fewer vectors than `entries`, all become entries.

    Null vectors and those with a null or non-finite component are left out. Shorter vectors than
    the longest, and lengths that `parts` doesn't divide, are filled up with zeros. Repeated rows are
    kept; rows without an id come last in order. Up to 256 entries are possible. Other columns are ignored.
    """
    spark = rows.sparkSession
    ids = f"vec_id long, label {rows.schema['label'].dataType.simpleString()}"
    state = stored(rows.select(F.col("vec_id").cast("long"), "label", "embedding").mapInArrow(_scaled(scale), f"{ids}, whole binary"), "whole-vectors")
    longest = state.agg(F.max(F.length("whole"))).first()[0]
    width = max(-(-(longest or 0) // (8 * parts)), 1)
    start = [bytes(r.whole) for r in state.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).collect()]
    history = [_numbers(start, parts, width).swapaxes(0, 1)]
    for step in range(rounds + 1 if start else 0):
        books = spark.sparkContext.broadcast(history)  # at most `entries` vectors per round
        state = stored(state.mapInArrow(_assign(books, parts, width), f"{ids}, whole binary, code binary, bounds binary, rounds binary"), f"vector-codes-{step}")
        if step == rounds:
            break
        book = np.array(history[-1])
        sums = state.mapInArrow(_sums(parts, width, len(start)), "part long, entry long, n long, sums array<decimal(38,0)>")
        means = (sums.select("part", "entry", "n", F.posexplode("sums")).groupBy("part", "entry", "pos")
                 .agg(F.sum("col").alias("total"), F.sum("n").alias("n")).collect())  # one row per component of the codebooks
        whole = [(r, int(r.total) // r.n) for r in means]
        if any(abs(v) >= EXACT for _, v in whole) and book.dtype != object:
            book = _python(book)
        for r, v in whole:
            book[r.part, r.entry, r.pos] = v
        history.append(book)
    final = spark.sparkContext.broadcast(history[-1])
    books = [[[int(v) for v in entry] for entry in part] for part in history[-1]]
    if not start:
        return state.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("decimal(38,0)").alias("error")), books
    return state.mapInArrow(_codes(final, parts, width), f"{ids}, code string, error decimal(38,0)"), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding and its error, the error of all with the same label, and a digest of the codebooks."""
    found, books = encode_vectors(table(spark, data_dir, "embeddings"))
    codes = stored(found.withColumn("of", F.struct("label")), "codes")  # a struct, as labels may be null
    digest = hashlib.sha256(",".join(str(v) for part in books for entry in part for v in entry).encode()).hexdigest()
    per_label = codes.groupBy("of").agg(F.sum("error").alias("label_error"))
    return join_spread(codes, per_label, ["of"], ["vec_id"]).select(
        "vec_id", "code", *[F.col(c).try_cast("long").alias(c) for c in ("error", "label_error")], F.lit(digest).alias("codebooks_sha256"))
