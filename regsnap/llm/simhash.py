"""Near copies by SimHash fingerprints, found through covering bit masks.

For a radius r every bit position gets a non-zero vector of r + 1 bits, and each non-zero vector v
gives a mask of the positions whose vector has an odd overlap with v. Two fingerprints that differ
in at most r positions agree under at least one mask, whatever the positions: r equations in r + 1
unknowns always leave a v. So looking only at fingerprints that agree under some mask loses no
pair.

Fingerprints that agree under a mask are linked through the values halfway between them instead of
pair by pair: those within r / 2 bits of a common value are within r bits of each other, and the
values around one fingerprint are few, however many near copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from regsnap.llm.components import connected_components
from regsnap.llm.storage import stored, table

BITS, SEED = 64, 42


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in more than half of the shingles' hashes; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks under at least one of which any two numbers within `radius` bits agree."""
    size = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if (i % size + 1 & v).bit_count() & 1) for v in range(1, size + 1)]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [_signed(fingerprint(t, shingle)) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(marks, pa.int64())], names=["doc_id", "fingerprint"])
    return run


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Distinct prints(fingerprint, a) -> links(a, b) that connect all within `radius` bits."""
    spark, masks = prints.sparkSession, covering_masks(radius)
    if radius % 2:
        raise ValueError("the radius must be even")
    tables = prints.select("a", "fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask")
                           ).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shared = tables.groupBy("mask", "key").count().filter("count > 1").select("mask", "key")
    steps = [(_signed(m), _signed(sum(1 << i for i in some))) for m in masks for n in range(radius // 2 + 1)
             for some in combinations([i for i in range(BITS) if not m >> i & 1], n)]
    # As many rows as masks have free bits, whatever the data.
    around = F.broadcast(spark.createDataFrame(steps, "mask long, step long"))
    halfway = tables.join(shared, ["mask", "key"]).join(around, "mask").select(
        "a", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("halfway"))
    # At most as many fingerprints as lie within half the radius of one value.
    groups = halfway.groupBy("halfway").agg(F.collect_set("a").alias("near")).filter("size(near) > 1")
    return groups.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).filter("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """docs(doc_id, text) -> doc_id, fingerprint (long), component_id.

    Documents are linked if their fingerprints differ in at most `radius` bits; component_id is
    the smallest doc_id reachable over links. Null and blank texts have fingerprint 0 and are
    linked like any other. Repeated rows are kept. Rows without a doc_id take the component of
    their fingerprint, which is null if no row with it has an id. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = stored(docs.select("doc_id", "text").mapInArrow(
        _fingerprints(shingle), f"doc_id {kind}, fingerprint long"), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("a")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints.filter("a IS NOT NULL"), radius))
    of_print = prints.join(groups.withColumnRenamed("id", "a"), "a", "left").select(
        "fingerprint", F.coalesce("component", "a").alias("component_id"))
    return marked.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
