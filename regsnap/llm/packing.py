"""Packing documents into fixed-length training sequences along a space-filling curve.

Each document's tokens are hashed into a vector that is projected to a few dimensions; the cell it
falls in has a place on a Hilbert curve. Documents are laid end to end in the order of the curve
and the line is cut every `length` tokens, so a sequence holds documents that resemble each other
and only the end of the last one could need padding.

The tokens themselves are stored once and moved once: the order and the positions are worked out
on a few numbers per document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.functions.windows import running_sum
from regsnap.llm.fragments import encoder
from regsnap.llm.storage import stored, table

DIMENSIONS, BITS, BUCKETS = 4, 10, 4096


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell coordinates (n, dimensions), each below
    2**bits: neighbours on the curve are neighbours in space."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    # Turn and mirror the smaller cubes into the frame of the ones that hold them.
    q = top
    while q > 1:
        for axis in x:
            high = (axis & q) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros(x.shape[1], np.int64), top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def curve_positions(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hilbert key of each document; document i has ids[at[i]:at[i + 1]], at least one."""
    plane = np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS), dtype=np.float32)
    bucket = (ids * np.uint32(2654435761)) >> np.uint32(20)
    sums = np.add.reduceat(plane[bucket], at[:-1], axis=0, dtype=np.float32)
    spread = np.arctan(4 * sums / np.diff(at)[:, None]) / np.pi + 0.5
    return hilbert_key(np.minimum(spread * (1 << BITS), (1 << BITS) - 1), BITS)


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(path)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, at = code.encode_batch(batch.column("text"))
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
            kept = ids.astype(code.id_type)
            raw = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [
                None, pa.py_buffer((at * kept.itemsize).astype(np.int64)), pa.py_buffer(kept)])
            yield pa.record_batch([batch.column("_row"), batch.column("doc_id"), pa.array(curve_positions(ids, at)),
                                   pa.array(np.diff(at)), raw.cast(pa.binary())],
                                  names=["_row", "doc_id", "curve", "n_tokens", "ids"])
    return run


def sequence_starts(total: int, length: int) -> np.ndarray:
    """Where the sequences begin after the last full one: the rest is cut at powers of two, which
    need no padding."""
    rest = total % length
    sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return total - rest + np.cumsum([0, *sizes])


def _cut(total: int, length: int, id_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = sequence_starts(total, length)
        for batch in batches:
            rows = []
            for doc, end, raw in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "_end", "ids"))):
                ids = np.frombuffer(raw, id_type).astype("<u4")
                first = end - len(ids)
                cuts = [c for c in (*range((first // length + 1) * length, min(end, int(tail[0]) + 1), length),
                                    *tail.tolist()) if first < c < end]
                for a, b in zip([first, *dict.fromkeys(cuts)], [*dict.fromkeys(cuts), end]):
                    k = int(np.searchsorted(tail, a, "right")) - 1
                    sequence, begin = (a // length, a // length * length) if k < 0 else (int(tail[0]) // length + k, int(tail[k]))
                    rows.append((doc, a - first, b - a, len(ids), sequence, a - begin, ids[a - first:b - first].tobytes()))
            if rows:
                kinds = [batch.schema.field("doc_id").type, *[pa.int64()] * 5, pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pack docs(doc_id, text) into sequences of at most `length` tokens.

    One row per piece of a document: doc_id, start (in the document), length, doc_tokens,
    sequence_id, offset (in the sequence) and ids (little-endian unsigned 32-bit). Every document
    ends with `end_id`; a null or empty text is that id alone. Repeated rows are packed as often
    as they occur, rows with a null doc_id keep it, and other columns are ignored.
    """
    id_type = encoder(tokenizer).id_type
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text")
    coded = stored(rows.mapInArrow(_encode(tokenizer, end_id),
                                   f"_row long, doc_id {kind}, curve long, n_tokens long, ids binary"), "tokens")
    placed = running_sum(coded.select("_row", "n_tokens", F.struct("curve", "doc_id", "_row").alias("_place")),
                         [], "_place", "n_tokens", "_end")
    total = coded.agg(F.sum("n_tokens")).first()[0] or 0
    return (coded.select("_row", "doc_id", "ids").join(placed.select("_row", "_end"), "_row")
            .mapInArrow(_cut(total, length, id_type),
                        f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                        "offset long, ids binary"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens, with the piece's
    CRC-32, so the packed training data can be checked against its source."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(table(spark, data_dir, "documents"), path, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
