"""Jobs that read the register files anew: by a schema, for what rejected files still hold, and for
changes of the format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap import session, tables
from regsnap.functions.joins import join_checked
from regsnap.functions.windows import checkpoint_df
from regsnap.operators import clients as C
from regsnap.operators import salvage as V
from regsnap.operators.backfill import archive_files, counted_files
from regsnap.operators.format_census import format_census, with_paths
from regsnap.operators.release_tables import new_load
from regsnap.operators.sinks import append_rows, create_table
from regsnap.plans.checklist import checklist_rows_all
from regsnap.plans.clients import replayed_store
from regsnap.plans.common import job, kept, snapshot_store, snapshots, table
from regsnap.plans.register import backfill_release_archives
from regsnap.sources import members as M
from regsnap.sources.annotated_schema import REGISTER_SCHEMA, read_mapping, shred


def _candidates(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """The register files of all releases that the load rejects (`how` = left_semi) or accepts (left_anti)."""
    rejected = snapshot_store(spark, data_dir).quarantine().select("release_date", F.col("source_file").alias("member"))
    files = M.candidate_members(table(spark, data_dir, tables.REGISTER_FILES).select("file_key", "release_date", "member", "landed_at", "content"))
    return join_checked(files, rejected, ["release_date", "member"], how)


@job
def load_register_by_schema(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """The accepted register files as the table that an annotated XML schema (its text) describes,
    created from that schema and filled anew on every run."""
    if schema is None:
        with open(REGISTER_SCHEMA, encoding="utf-8") as f:
            schema = f.read()
    mapping, load = read_mapping(schema), new_load()
    name = f"register_by_schema_{load}"
    create_table(spark, name, f"release_date date, {mapping.ddl()}", f"{session.state_root(spark, data_dir, 'by-schema')}/{load}")
    append_rows(shred(_candidates(spark, data_dir, "left_anti").select("release_date", "content"), mapping), name)
    return spark.table(name)


@job
def salvage_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sound records of the rejected files of all releases; the others are kept as a table with what
    is wrong with them."""
    records = checkpoint_df(V.rejected_records(_candidates(spark, data_dir, "left_semi")))
    kept(records.filter("problem IS NOT NULL"), data_dir, "unsound-records")
    return records.filter("problem IS NULL").select(
        "release_date", "source_file", "position", "reason", "inn_ip", "inn_ul", "included_raw", "category")


@job
def false_client_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that left the history only because the file naming them was rejected."""
    return V.false_removals(replayed_store(spark, data_dir).changes(), salvage_rejected_files(spark, data_dir))


@job
def audit_history_against_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the clients' history contradicts the archived releases of its time."""
    register = backfill_release_archives(spark, data_dir)
    institutions = table(spark, data_dir, tables.INSTITUTIONS)
    return C.audit_history(checkpoint_df(C.match_clients(register, institutions)), institutions, table(spark, data_dir, tables.CATEGORY_HISTORY))


@job
def find_mistyped_inns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered numbers one typing slip away from numbers in the client list and the checklists
    that the register doesn't know."""
    numbers = [(source, rows.select(F.lit(source).alias("source"), C.trimmed_inn(F.col("inn")).alias("inn"))) for source, rows in (
        ("clients", table(spark, data_dir, tables.INSTITUTIONS)), ("checklists", checklist_rows_all(spark, data_dir)))]
    used = checkpoint_df(numbers[0][1].union(numbers[1][1]).filter("inn IS NOT NULL").distinct())
    return C.mistyped_inns(used, checkpoint_df(C.register_inns(snapshots(spark, data_dir))))


@job
def xml_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements and attributes in each release's files, landed or archived, and what changed in them."""
    landed = M.candidate_members(table(spark, data_dir, tables.REGISTER_FILES).select("file_key", "release_date", "member", "landed_at", "content"))
    # Unpacked once, before it is known which archives count.
    archived = checkpoint_df(with_paths(archive_files(table(spark, data_dir, tables.RELEASE_ARCHIVES))))
    files = with_paths(landed.select("release_date", "content")).union(counted_files(archived).select("release_date", "paths"))
    return format_census(checkpoint_df(files.filter("paths IS NOT NULL")))
