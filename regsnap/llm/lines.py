"""Removing runs of lines that an earlier document, or an earlier part of the same one, holds.

From every `run` consecutive lines the smallest line hash is kept as a fingerprint, so any repeated
run of that length has a fingerprint in common with its first occurrence. Where a fingerprint
occurs at several positions, the runs around it are compared by the hashes of all their lines, and
every run that has occurred before is deleted. Longer repeats are covered by the runs inside them. A shorter run
counts too if it holds many words, such as a passage in one long line; every such run has a
fingerprint of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm.storage import stored, table


def remove_repeated_lines(docs: DataFrame, run: int = 3, words: int = 50) -> DataFrame:
    """docs(doc_id, text, ...) with every repeated run of at least `run` lines or more than `words`
    words deleted from text, and two more columns: lines_before and lines_removed.

    "Earlier" goes by doc_id (null first) and then by position. Lines are compared without the
    blanks around them; blank lines do not count as lines of a run, but go with the run around
    them. Words are what blanks separate, and single ideographs. Shorter documents and null texts
    stay as they are. Repeated rows are documents of their own, of which the first stays. Columns
    other than text are passed on unchanged.
    """
    # The text itself is not stored again beside its lines.
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    lines = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), rest.alias("doc"), F.split("text", "\n").alias("lines"))
        .withColumn("marks", F.expr(rf"""filter(transform(lines, (x, i) -> struct(i AS line, xxhash64(trim(x)) AS mark,
            IF(length(x) > {words}, xxhash64('', trim(x)), NULL) AS second, trim(x) = '' AS blank,
            regexp_count(x, r'\p{{IsIdeographic}}|[^\s\p{{IsIdeographic}}]+') AS words)), m -> NOT m.blank)""")), "lines")
    runs = (lines.filter(F.size("marks") > 0)
            .select("row", "doc.doc_id", F.explode(F.expr(f"""filter(
                flatten(transform(sequence(1, size(marks)), s -> transform(
                    sequence(1, least({run}, size(marks) - s + 1)), n -> slice(marks, s, n)))),
                part -> size(part) = {run} OR aggregate(part.words, 0, (n, w) -> n + w) > {words})""")).alias("part"))
            # One line alone is told by two hashes, as a single one of 64 bits could be another line's.
            .select("row", "doc_id", F.expr("IF(size(part) = 1, array(part[0].mark, part[0].second), part.mark)").alias("marks"),
                    F.col("part.line")[0].alias("first"), F.element_at("part.line", -1).alias("last"),
                    F.array_min("part.mark").alias("fingerprint"),
                    F.expr("array_max(transform(filter(part, p -> p.mark = array_min(part.mark)), p -> p.line))").alias("at")))
    place = F.struct("row", "at")
    shared = runs.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a <> b")
    matches = runs.join(shared.select("fingerprint"), "fingerprint", "left_semi")
    here = F.struct("doc_id", "row", "first")
    original = matches.groupBy("marks").agg(F.min(here).alias("original"))
    # A document's own lines: no more than it has.
    gone = (matches.join(original, "marks").filter(here > F.col("original"))
            .groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("gone")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
        F.transform(kept, lambda i: F.col("lines")[i])), "\n")
    return lines.join(gone, "row", "left").select(
        *[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns],
        F.greatest(F.size("lines"), F.lit(0)).alias("lines_before"), F.greatest(F.size("gone"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the line runs that an earlier document already holds."""
    return remove_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "text", "lines_before", "lines_removed")
