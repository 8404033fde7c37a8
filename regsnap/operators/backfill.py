"""Register rows of earlier releases, rebuilt from the ZIP archives they were published in."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.functions.windows import checkpoint_df
from regsnap.operators.census import count_rows
from regsnap.operators.release_tables import new_load
from regsnap.operators.sinks import append_rows, create_table, publish
from regsnap.sources import register_xml as X
from regsnap.sources.archive import expand_archive_files, expand_archives, list_archives
from regsnap.sources.members import is_xml_member

REGISTER_COLUMNS = (f"release_date DATE, archive STRING, inn_ip VARCHAR({X.MAX_INN_CHARS}), inn_ul VARCHAR({X.MAX_INN_CHARS}), "
                    f"included_raw VARCHAR({X.MAX_DATE_CHARS}), category INT, source_file STRING, file_id STRING")


class Backfill(NamedTuple):
    register: DataFrame
    unreadable: DataFrame
    rejected: DataFrame


FETCH = ["fetch", "archive_id", "release_date", "archive", "fetched_at"]


def archive_files(archives: DataFrame) -> DataFrame:
    """Every file in every fetched archive: the fetch, its base name as `member`, whether it is register
    input (`is_file`), whether it unpacked (`intact`), and the content of register input.

    `archives` holds either the archives themselves (`content`) or where they lie (`path`, `length`).
    """
    if "content" in archives.columns:
        members = expand_archives(archives.withColumn("fetch", F.monotonically_increasing_id()).select(*FETCH, "content"))
    else:
        members = expand_archive_files(archives.withColumn("fetch", F.col("path")).select(*FETCH, "path", "length"))
    is_file = F.coalesce(is_xml_member("member"), F.lit(False))
    return members.select(
        *FETCH, F.substring_index("member", "/", -1).alias("member"), is_file.alias("is_file"),
        F.col("content").isNotNull().alias("intact"), F.when(is_file, F.col("content")).alias("content"))


def archives_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Archives kept as files in folders release_date=<day>, of any size, ready for `backfill`.

    Further partition folders `fetched_at` and `archive_id` tell repeated fetches of one archive
    apart; without them the file's own time and a hash of its path do.
    """
    files = list_archives(spark, folder)
    own = {"archive_id": F.xxhash64("path"), "fetched_at": F.col("modificationTime")}
    given = {c: F.col(c) if c in files.columns else value for c, value in own.items()}
    return files.select("path", "length", "archive", F.col("release_date").cast("date").alias("release_date"),
                        given["archive_id"].cast("bigint").alias("archive_id"),
                        given["fetched_at"].cast("timestamp").alias("fetched_at"))


def fetch_results(files: DataFrame) -> DataFrame:
    """Per fetch, why its archive can't be used (NULL if it can)."""
    opened = F.bool_and(F.col("intact") | F.col("member").isNotNull())
    return files.groupBy(*FETCH).agg(
        F.when(~opened, "not_a_complete_zip").when(~F.bool_and("intact"), "damaged_member").alias("reason"))


def counted_files(files: DataFrame) -> DataFrame:
    """The register files of the archives that count: the latest usable fetch of each."""
    latest = (fetch_results(files).filter("reason IS NULL").groupBy("release_date", "archive")
              .agg(F.max(F.struct("fetched_at", "archive_id", "fetch")).alias("last")).select("last.fetch"))
    return files.filter("is_file").join(latest, "fetch", "left_semi")


def backfill(archives: DataFrame, root: str, name: str) -> Backfill:
    """archives(archive_id, release_date, archive, fetched_at, content), or with path and length in place
    of content -> register rows, unreadable archives and rejected files, each with its reason.

    An archive counts only if all its members unpack. Of several fetches of one archive the latest
    readable one counts. The rows go to a new table under `root`, which view `name` shows once it
    is complete.
    """
    spark = archives.sparkSession
    # Every member is unpacked and parsed once, before it is known which archives count.
    parsed = checkpoint_df(X.validate_members(X.parse_members(archive_files(archives))))
    fetches, chosen = fetch_results(parsed), counted_files(parsed)

    load = new_load()
    table, folder = f"{name}_{load}", f"{root}/{load}"
    create_table(spark, table, REGISTER_COLUMNS, f"{folder}/register")
    append_rows(X.snapshot_rows(X.records(chosen, accepted_only=True), extra=("archive",)), table)
    expected = chosen.filter("reason IS NULL").agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0]
    written = count_rows(spark.table(table)).first()["n_rows"]
    if written != expected:
        raise RuntimeError(f"{table} holds {written} rows, but the accepted files have {expected} records")

    unreadable = fetches.filter("reason IS NOT NULL").drop("fetch")
    rejected = chosen.filter("reason IS NOT NULL").select(
        "release_date", "archive", F.col("member").alias("source_file"), "reason", "n_records")
    unreadable.write.parquet(f"{folder}/unreadable")
    rejected.write.parquet(f"{folder}/rejected")
    publish(spark, name, table)
    return Backfill(spark.table(table), spark.read.schema(unreadable.schema).parquet(f"{folder}/unreadable"),
                    spark.read.schema(rejected.schema).parquet(f"{folder}/rejected"))
