"""Cleaning a document table and packing it for training, one stored step after another.

Toxic documents go, then line runs that earlier documents hold, then near copies but one of each
group, then long strings that earlier text holds; what remains is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm import lines, packing, simhash, substrings, toxicity
from regsnap.llm.storage import stored, table


def _with_text(rows: DataFrame, columns: list[str], text: Column, of: str = "") -> DataFrame:
    """`columns` of the rows (found in struct `of`, if named) with the new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col(f"{of}`{c}`")).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose expected severity is below half a grade, by a model of the labelled ones."""
    model = toxicity.fit(docs, table(spark, data_dir, "labels"))
    return toxicity.add_severity(docs, model).filter("severity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the runs of three or more lines, or of many words, that occurred before;
    those of which nothing is left go."""
    cut = lines.remove_repeated_lines(docs).filter("lines_removed = 0 OR trim(text) <> ''")
    return _with_text(cut, docs.columns, F.col("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Different documents may share
    an id or have none: rows are told apart by numbers of their own, and those without an id come last."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle=3, radius=2)
    first = (groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
             .groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without strings of 100 or more bytes that occurred before, and without characters
    cut in half by that; those of which nothing is left go."""
    cut = substrings.remove_repeated_strings(docs).filter("size(removed) = 0 OR length(kept) > 0")
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    return _with_text(cut, docs.columns, F.when(F.size("removed") == 0, F.col("doc.text")).otherwise(left), "doc.")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents in sequences of 4096 tokens, with the tokens of every piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_copies),
    ("suffix-array dedup", drop_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the documents of `data_dir`; each reads what the one before has stored."""
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stored(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
