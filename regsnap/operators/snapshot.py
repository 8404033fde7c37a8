"""Release snapshot load: candidate members, whole-file validation, register rows.

Parsing and validation are one narrow stage over the landed members (one file per row);
the only shuffle is the key-only choice of one copy per member name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.windows import running_sum
from regsnap.sources import members as M
from regsnap.sources import register_xml as X

SNAPSHOT_COLUMNS = ["release_date", "inn_ip", "inn_ul", "included_raw", "category", "source_file", "file_id"]


def validated_members(register_files: DataFrame, release_date=None, keep: str = "latest") -> DataFrame:
    """Candidate members of the release(s), parsed and checked: one row per member with
    file_key, release_date, member, landed_at, n_bytes, readable, parsed, n_records, reason."""
    cands = M.candidate_members(register_files.select("file_key", "release_date", "member", "landed_at", "content"),
                                release_date, keep)
    return X.validate_members(X.parse_members(cands))


def register_records(validated: DataFrame, with_accepted: bool = False) -> DataFrame:
    """Every record directly under the root of every readable candidate, before validation
    (with the person's name and `accepted` = its file passed validation, when asked)."""
    recs = X.records(validated)
    extra = ["ip_name", F.col("reason").isNull().alias("accepted")] if with_accepted else []
    return recs.select("release_date", F.col("member").alias("source_file"), "file_id", "position",
                       "included_raw", "category_raw", "n_ip", "n_org", "inn_ip", "inn_ul", "org_name",
                       "region_code", *extra)


def snapshot(validated: DataFrame) -> DataFrame:
    """Register rows of accepted files only; a rejected file contributes nothing."""
    return X.snapshot_rows(X.records(validated, accepted_only=True)).select(*SNAPSHOT_COLUMNS)


def accepted_rows(records: DataFrame) -> DataFrame:
    """The same rows from `register_records` with `accepted`."""
    return X.snapshot_rows(records.filter("accepted").withColumnRenamed("source_file", "member")).select(*SNAPSHOT_COLUMNS)


def load_release_snapshot(register_files: DataFrame, release_date=None) -> DataFrame:
    return snapshot(validated_members(register_files, release_date))


def rejected_files(validated: DataFrame, with_bytes: bool = False) -> DataFrame:
    """Members the load rejects, with the first reason each fails and its record count (and
    byte length, when asked)."""
    extra = ["n_bytes"] if with_bytes else []
    return (validated.filter(F.col("reason").isNotNull())
            .select("release_date", F.col("member").alias("source_file"), "reason", "n_records", *extra))


def file_row_counts(validated: DataFrame) -> DataFrame:
    """Per candidate: rows it contributes (0 when rejected) and whether it was accepted.
    Counted from the parsed array, so no explode or shuffle is needed."""
    accepted = F.col("reason").isNull()
    return validated.select("release_date", F.col("member").alias("source_file"),
                            F.when(accepted, F.col("n_records")).otherwise(0).cast("bigint").alias("n_rows"),
                            accepted.alias("accepted"))


def load_summary(validated: DataFrame) -> DataFrame:
    """Per-file rows plus one total row per release (rows and files attempted)."""
    per_file = file_row_counts(validated)
    files = per_file.select("release_date", F.lit("file").alias("level"), "source_file", "n_rows", "accepted",
                            F.lit(None).cast("bigint").alias("files_attempted"))
    total = (per_file.groupBy("release_date")
             .agg(F.sum("n_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("files_attempted"))
             .select("release_date", F.lit("total").alias("level"), F.lit(None).cast("string").alias("source_file"),
                     "n_rows", F.lit(None).cast("boolean").alias("accepted"), "files_attempted"))
    return files.unionByName(total)


def files_before_failure(validated: DataFrame) -> DataFrame:
    """The stop-at-first-failure load: per release, files in binary name order up to
    (not including) the first rejected one, with running row totals.

    The first rejected name per release is an aggregate (map-side combined); the running
    total is a sliced prefix sum, so no release is ever sorted in a single task.
    """
    per_file = file_row_counts(validated).withColumn("_name_bytes", F.encode(F.col("source_file"), "UTF-8"))
    first_fail = (per_file.filter(~F.col("accepted")).groupBy("release_date")
                  .agg(F.min("_name_bytes").alias("_first_fail")))
    # One row per release: bounded by the number of releases.
    kept = (per_file.join(F.broadcast(first_fail), "release_date", "left")
            .filter(F.col("_first_fail").isNull() | (F.col("_name_bytes") < F.col("_first_fail"))))
    summed = running_sum(kept, ["release_date"], "_name_bytes", "n_rows", "running_rows")
    return summed.select("release_date", "source_file", "n_rows", F.col("running_rows").cast("bigint"))
