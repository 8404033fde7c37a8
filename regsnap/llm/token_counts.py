"""Token counts kept in a cache keyed by digests of the text and of the tokenizer file.

A text that was counted before, in this run or an earlier one, is not encoded again; a new
tokenizer version has a digest of its own and so starts with no counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regsnap.functions.joins import join_spread
from regsnap.llm.storage import stored, table
from regsnap.session import checkpoint_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
_COUNTERS: dict = {}


def _counter(path: str):
    """A function from a list of texts to their token counts, loaded once per process."""
    if path not in _COUNTERS:
        if path.endswith(".model"):
            pieces = SentencePieceProcessor(model_file=path)
            _COUNTERS[path] = lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
        else:
            words = Tokenizer.from_file(path)
            words.no_truncation()
            words.no_padding()
            _COUNTERS[path] = lambda texts: [len(e) for e in words.encode_batch(texts, add_special_tokens=False)]
    return _COUNTERS[path]


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counter(path)(batch.column("text").to_pylist()) if batch.num_rows else []
            yield pa.record_batch([batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """docs(doc_id, text) -> doc_id, n_bytes (UTF-8), n_tokens, without begin or end tokens.

    `cache` is a Parquet folder that all machines share; it is created if missing and only ever
    appended to, so a stopped run leaves it valid. A null text counts as empty and has no tokens.
    Repeated rows and null ids are kept one for one; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        # Two runs at once may both have appended a text.
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
                .select("digest", "n_tokens").dropDuplicates(["digest"]))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))
    missing = texts.select("digest", "text").join(known(), "digest", "left_anti").dropDuplicates(["digest"])
    (missing.mapInArrow(_count(tokenizer), "digest binary, n_tokens long")
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache))
    sizes = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")
    return join_spread(sizes, known(), ["digest"], ["doc_id"]).select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and whether it is longer than a context of 4096 tokens. Each input
    folder has its own cache under spark.checkpoint.dir."""
    docs = table(spark, data_dir, "documents")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    cache = f"{checkpoint_dir(spark)}/llm/token-counts-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    return count_tokens(docs, path, cache).withColumn("over_limit", F.col("n_tokens") > 4096)
