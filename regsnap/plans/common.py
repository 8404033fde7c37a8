"""Shared inputs of the jobs: the tables, stored snapshots and the default parameters."""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap import session, tables
from regsnap.operators import entities as E
from regsnap.operators import snapshot as S
from regsnap.functions.windows import checkpoint_df
from regsnap.operators.history_store import as_date
from regsnap.sources import members as M
from regsnap.operators.release_tables import ReleaseTables, new_load


def job(fn):
    """Mark a job: the session gets the settings the jobs rely on before it runs."""
    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        session.prepare(spark)
        return fn(spark, data_dir, *args, **kwargs)
    return run


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


def validated(spark: SparkSession, data_dir: str, release_date=None) -> DataFrame:
    return S.validated_members(table(spark, data_dir, tables.REGISTER_FILES), release_date)


def snapshots(spark: SparkSession, data_dir: str, release_date=None) -> DataFrame:
    """load_release_snapshot for one release, or for every release when None, read from the
    stored snapshot table (every member is parsed once, by the first job that needs it)."""
    return snapshot_store(spark, data_dir, release_date).snapshot(release_date)


def first_release(spark: SparkSession, data_dir: str) -> _dt.date | None:
    """Default release of single-release jobs: the earliest landed release (the first one
    after the state the client history starts from); None if nothing has landed."""
    return table(spark, data_dir, tables.REGISTER_FILES).agg(F.min("release_date")).first()[0]


def latest_upload_id(spark: SparkSession, data_dir: str) -> int | None:
    up = table(spark, data_dir, tables.CHECKLIST_UPLOADS)
    return up.agg(F.max(F.struct("uploaded_at", "upload_id")).alias("b")).select("b.upload_id").first()[0]


def release_list(df: DataFrame) -> list[_dt.date]:
    """Distinct release dates of a frame, collected: one per monthly release, so short."""
    return sorted(r[0] for r in df.select("release_date").distinct().collect())


# Part of what a stored release is compared with: raise it when the parse gives other rows.
PARSE_VERSION = 3

SNAPSHOT_SCHEMA = ("inn_ip string, inn_ul string, included_raw string, category int, source_file string, "
                   "file_id string, release_date date")
QUARANTINE_SCHEMA = "source_file string, reason string, n_records int, n_bytes bigint, release_date date"
RECORDS_SCHEMA = ("source_file string, file_id string, position int, included_raw string, category_raw string, "
                  "n_ip int, n_org int, inn_ip string, inn_ul string, org_name string, region_code string, "
                  "ip_name string, accepted boolean, release_date date")


class SnapshotStore:
    """Parsed register rows, records and rejected files, stored per release under `root`. With
    `keep_records` the register rows are those records whose file was accepted, and not stored again."""

    def __init__(self, spark: SparkSession, root: str, keep_records: bool = False):
        self.spark, self.keep_records = spark, keep_records
        self.tables = ReleaseTables(spark, root, {"snapshot": SNAPSHOT_SCHEMA, "quarantine": QUARANTINE_SCHEMA,
                                                  "records": RECORDS_SCHEMA})

    def publish(self, validated_members: DataFrame, releases: list, materialized: bool = False,
                sources: dict | None = None) -> None:
        """Replace the rows of `releases` by those of `validated_members`, all at one moment."""
        # Parsed once: the per-file results are checkpointed and the tables are cut from them.
        v = validated_members if materialized else checkpoint_df(validated_members)
        load = new_load()
        self.tables.write("quarantine", S.rejected_files(v, with_bytes=True), load)
        if self.keep_records:
            self.tables.write("records", S.register_records(v, with_accepted=True), load)
        else:
            self.tables.write("snapshot", S.snapshot(v), load)
        self.tables.mark(releases, load, sources)

    def loads(self) -> dict:
        """Release -> name of the load its rows come from, which changes when they do."""
        return {r: load for r, (load, _) in self.tables.marks().items()}

    def ensure(self, register_files: DataFrame, release_date=None) -> None:
        """Parse the releases (or the one given) that are new or whose landed files changed since
        they were stored, in one job over all their members."""
        files = M.for_releases(register_files, release_date)
        keys = F.xxhash64("file_key", "member", F.col("landed_at").cast("string")).cast("decimal(38,0)")
        landed = {r["release_date"]: f"{PARSE_VERSION}:{r['n']}:{r['keys']}" for r in files.groupBy("release_date").agg(
            F.count(F.lit(1)).alias("n"), F.sum(keys).alias("keys")).collect()}
        stored = {r: source for r, (_, source) in self.tables.marks().items()}
        if release_date is None:
            self.tables.mark(sorted(stored.keys() - landed.keys()), "", valid=False)
        pending = sorted(r for r in landed if landed[r] != stored.get(r))
        if pending:
            self.publish(S.validated_members(files.filter(F.col("release_date").isin(pending))), pending, sources=landed)

    def snapshot(self, release_date=None) -> DataFrame:
        if self.keep_records:
            return S.accepted_rows(self._of("records", release_date))
        return self._of("snapshot", release_date).select(*S.SNAPSHOT_COLUMNS)

    def records(self) -> DataFrame:
        """Every record of every readable candidate, with `accepted` (kept only when the store
        was built with keep_records=True)."""
        return self.tables.read("records")

    def quarantine(self, release_date=None, with_bytes: bool = False) -> DataFrame:
        return self._of("quarantine", release_date).select(
            "release_date", "source_file", "reason", "n_records", *(["n_bytes"] if with_bytes else []))

    def _of(self, name: str, release_date) -> DataFrame:
        return self.tables.read(name, None if release_date is None else [as_date(release_date)])


def snapshot_store(spark: SparkSession, data_dir: str, release_date=None) -> SnapshotStore:
    """The stored parse of all releases, or of at least the one given, brought up to date."""
    store = SnapshotStore(spark, session.state_root(spark, data_dir, "snapshots"), keep_records=True)
    store.ensure(table(spark, data_dir, tables.REGISTER_FILES), release_date)
    return store


def kept(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """`df` written as a table of its own, in a new folder for each run, and read back."""
    path = f"{session.state_root(df.sparkSession, data_dir, name)}/{new_load()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def entity_states(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Entity states of every release and the numbered releases. Both are computed once and
    checkpointed: the jobs over them read the states several times (current and previous release)."""
    snapshot = snapshots(spark, data_dir)
    return checkpoint_df(E.entity_states(snapshot)), checkpoint_df(E.release_index(snapshot))
