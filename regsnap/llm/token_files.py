"""Token ids in binary shard files with keyed access.

A shard file holds the raw ids of consecutive documents behind an index: a minimal perfect hash
function gives every key its own slot, the slot holds a fingerprint of the key (so absent keys are
recognised) and where the key's documents begin. A lookup reads a few places of the file, however
many documents it holds.

Layout, all numbers little-endian: eight 64-bit numbers (magic, documents, keys, ids, bytes per
id, levels, 64-bit words in all levels, unused); words per level (u64); the levels' bits (u64) and the set bits
before each word (u64); per slot the fingerprint (u64), its first document (u64) and its number of
documents (u64); per document its key (i64) and, with one more at the end, where its ids begin
(u64); the ids. One line feed ends the file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap.llm.fragments import encoder
from regsnap.llm.storage import new_folder, table

MAGIC = 0x3144524148534B54
SHARD_IDS = 2_000_000
# Key of documents without an id.
NO_KEY = -(1 << 63)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def build_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bit sets of a minimal perfect hash function over distinct keys: on each level the keys that
    fall on a bit alone set it, and the others go on to the next level."""
    levels = []
    while len(keys):
        words = -(-2 * len(keys) // 64)
        place = _mix(keys, len(levels)) % np.uint64(64 * words)
        alone = np.bincount(place.astype(np.int64), minlength=64 * words)[place.astype(np.int64)] == 1
        bits = np.zeros(words, np.uint64)
        np.bitwise_or.at(bits, (place[alone] >> np.uint64(6)).astype(np.int64),
                         np.uint64(1) << (place[alone] & np.uint64(63)))
        levels.append(bits)
        keys = keys[~alone]
    return levels


def slots(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Slot of each key, -1 where no level holds it."""
    found, first = np.full(len(keys), -1, np.int64), 0
    for level, size in enumerate(sizes.tolist()):
        open_ = np.flatnonzero(found < 0)
        place = _mix(keys[open_], level) % np.uint64(64 * size)
        word, bit = first + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        hit = (bits[word] >> bit & np.uint64(1)).astype(bool)
        lower = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
        found[open_[hit]] = (before[word] + np.bitwise_count(lower))[hit].astype(np.int64)
        first += size
    return found


def write_shard(keys: np.ndarray, sizes: np.ndarray, ids: bytes, width: int) -> bytes:
    """The file for documents with these keys (ascending) and numbers of ids."""
    own, first, count = np.unique(keys, return_index=True, return_counts=True)
    levels = build_levels(own)
    bits = np.concatenate([*levels, np.zeros(0, np.uint64)])
    before = np.cumsum(np.bitwise_count(bits).astype(np.uint64)) - np.bitwise_count(bits)
    per_level = np.array([len(x) for x in levels], np.uint64)
    index = np.zeros((3, len(own)), np.uint64)
    index[:, slots(own, per_level, bits, before)] = [_mix(own, -2), first, count]
    at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.uint64)
    head = np.array([MAGIC, len(keys), len(own), at[-1], width, len(levels), len(bits), 0], np.uint64)
    return b"".join(x.tobytes() for x in (head, per_level, bits, before.astype(np.uint64), index,
                                          keys.astype(np.int64), at)) + ids


class Shard:
    """Keyed access to the bytes of one shard file."""

    def __init__(self, raw: bytes):
        magic, docs, own, _, width, levels, words, _ = np.frombuffer(raw, np.uint64, 8).tolist()
        if magic != MAGIC:
            raise ValueError("not a token shard")
        self._raw, self._at = raw, 64
        self._levels, self._bits, self._before = self._take(levels), self._take(words), self._take(words)
        self._prints, self._first, self._count = self._take(3 * own).reshape(3, own)
        self.keys, self.starts = self._take(docs, np.int64), self._take(docs + 1)
        self._ids, self._type = self._at, f"<u{width}"

    def _take(self, n: int, kind=np.uint64) -> np.ndarray:
        part = np.frombuffer(self._raw, kind, n, self._at)
        self._at += 8 * n
        return part

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; the number is 0 for absent keys."""
        slot = slots(keys, self._levels, self._bits, self._before)
        if not len(self._prints):
            return slot, np.zeros(len(keys), np.int64)
        there = (slot >= 0) & (self._prints[slot] == _mix(keys, -2))
        return self._first[slot].astype(np.int64), np.where(there, self._count[slot], 0).astype(np.int64)

    def ids(self, doc: int) -> np.ndarray:
        a, b = int(self.starts[doc]), int(self.starts[doc + 1])
        return np.frombuffer(self._raw, self._type, b - a, self._ids + a * int(self._type[2])).astype("<u4")


def _shards(path: str, end_id: int, shard_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, n = encoder(path), TaskContext.get().partitionId(), 0
        width = int(code.id_type[2])
        keys, sizes, parts, held, before = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            file = write_shard(np.concatenate(keys), np.concatenate(sizes), b"".join(parts), width)
            return pa.record_batch([[f"s{part:08d}"], [f"{n:08d}-{before}-{held}"], pa.array([file])],
                                   names=["part", "shard", "file"])
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, at = code.encode_batch(batch.column("text"))
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
            keys.append(batch.column("doc_id").fill_null(NO_KEY).to_numpy())
            sizes.append(np.diff(at))
            parts.append(ids.astype(code.id_type).tobytes())
            held += len(ids)
            if held >= shard_ids:
                yield flush()
                keys, sizes, parts, held, before, n = [], [], [], 0, before + held, n + 1
        if held:
            yield flush()
    return run


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str, shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of docs(doc_id, text), each document followed by `end_id`, to `folder` in
    ascending doc_id order, about `shard_ids` ids to a file.

    A null text is `end_id` alone. Documents that share an id lie side by side under one key, and
    so do those without an id, which come first; their key is the smallest 64-bit number, which is
    thus no id of its own. Other columns are ignored. The
    files are written by Spark's own writer, so any storage Spark writes to will do, and a lost
    task leaves nothing half-written.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_shards(tokenizer, end_id, shard_ids), "part string, shard string, file binary")
     .select("part", "shard", F.col("file").cast("string").alias("value"))
     .write.partitionBy("part", "shard").text(folder))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for raw, base in zip(batch.column("content"), batch.column("base").to_pylist()):
            shard = Shard(raw.as_buffer().to_pybytes())
            first, count = shard.locate(np.unique(shard.keys))
            docs = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            for some in np.array_split(docs, len(docs) // 4096 + 1):
                yield pa.record_batch([
                    pa.array(shard.keys[some], mask=shard.keys[some] == NO_KEY), pa.array(base + shard.starts[some].astype(np.int64)),
                    pa.array((shard.starts[some + 1] - shard.starts[some]).astype(np.int64)),
                    pa.array([shard.ids(d).tobytes() for d in some.tolist()], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the shard files, found through their indexes: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    place = r"/part=(s\d+)/shard=\d+-(\d+)-(\d+)/"
    part, before, n_ids = (F.regexp_extract("path", place, i) for i in (1, 2, 3))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        "content", part.alias("part"), before.cast("long").alias("before"), n_ids.cast("long").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base")))
    # One small row per task that wrote files, however many files there are.
    return files.join(F.broadcast(parts), "part").select("content", (F.col("base") + F.col("before")).alias("base")).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards and report what the files hold per document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs, folder = table(spark, data_dir, "documents"), new_folder(spark, "token-files")
    write_tokens(docs, path, 0, folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
