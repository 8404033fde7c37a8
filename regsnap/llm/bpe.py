"""Encoding whole texts with a BPE vocabulary and decoding the ids again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm.fragments import encoder
from regsnap.llm.storage import table


def _encode_decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(path)
        for batch in batches:
            ids, at = code.encode_batch(batch.column("text"))
            parts = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(at)),
                                   pa.array([p.tobytes() for p in parts], pa.binary()),
                                   pa.array([code.decode(p) for p in parts], pa.string())],
                                  names=["doc_id", "n_tokens", "ids", "decoded"])
    return run


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """docs(doc_id, text) -> doc_id, n_tokens, ids (little-endian unsigned 32-bit), decoded.

    Texts are cut where the vocabulary makes a token boundary certain and encoded fragment by
    fragment (see `fragments`). A null text counts as empty and gives no ids and an empty decoded
    text. Rows are kept one for one, repeated ones and null ids too; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _encode_decode(tokenizer), f"doc_id {kind}, n_tokens long, ids binary, decoded string")


def round_trips(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, to compare tokenizer
    releases without storing either."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(table(spark, data_dir, "documents"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
