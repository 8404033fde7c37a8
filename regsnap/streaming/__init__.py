"""Release refresh and the Structured Streaming jobs over landings, pages and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap import session, tables
from regsnap.functions.windows import checkpoint_df
from regsnap.operators.clients import HISTORY_COLUMNS
from regsnap.operators.release_tables import new_load
from regsnap.plans.common import first_release, job, release_list
from regsnap.plans.register import pending_releases
from regsnap.streaming.refresh import RESULT_SCHEMA, ReleaseLoader


def release_loader(spark: SparkSession, data_dir: str, name: str = "refresh") -> ReleaseLoader:
    t = lambda n: tables.read_table(spark, data_dir, n)
    return ReleaseLoader(spark, session.state_root(spark, data_dir, name), t(tables.REGISTER_FILES),
                         t(tables.LOAD_LEDGER), t(tables.INSTITUTIONS),
                         t(tables.CATEGORY_HISTORY).select(*HISTORY_COLUMNS))


@job
def refresh_release_job(spark: SparkSession, data_dir: str, release_date=None) -> DataFrame:
    """Load one release once (default: the earliest landed release)."""
    r = release_date or first_release(spark, data_dir)
    return release_loader(spark, data_dir).refresh(r) if r else spark.createDataFrame([], RESULT_SCHEMA)


@job
def withdraw_release(spark: SparkSession, data_dir: str, release_date=None) -> DataFrame:
    """The clients' history after all releases were loaded and one (default: the second latest) was
    taken back. Each run loads them into a target of its own."""
    t = lambda n: tables.read_table(spark, data_dir, n)
    target = ReleaseLoader(spark, f"{session.state_root(spark, data_dir, 'withdrawal')}/{new_load()}", t(tables.REGISTER_FILES),
                           spark.createDataFrame([], "release_text string"), t(tables.INSTITUTIONS), t(tables.CATEGORY_HISTORY).select(*HISTORY_COLUMNS))
    target.history.seed(target.seed_history)
    # Releases without register rows are not loaded.
    target.refresh_many(target.register_files, release_list(target.register_files))
    loaded = release_list(target.outcomes())
    if loaded:
        target.withdraw(release_date or loaded[-2:][0])
    return target.history.current()


@job
def refresh_release_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every pending release in date order, each on the state its predecessor left, and report
    each outcome with the changes it made and the client history after it. A rerun resumes after
    the last loaded release and reports earlier loads as they were."""
    loader = release_loader(spark, data_dir, "refresh-sequence")
    pending = release_list(pending_releases(spark, data_dir))
    if not pending:
        return spark.createDataFrame([], RESULT_SCHEMA + ", n_changes bigint, history_rows bigint, open_rows bigint")
    before = checkpoint_df(loader.outcomes())
    done = {r[0] for r in before.select("release_date").collect()}
    outcomes = before.unionByName(loader.refresh_many(loader.register_files, [r for r in pending if r not in done]))
    loader.history.seed(loader.seed_history)
    changes = loader.history.changes().groupBy("release_date").agg(F.count(F.lit(1)).alias("n_changes"))
    history = loader.history.after_each(pending).groupBy("release_date").agg(
        F.count(F.lit(1)).alias("history_rows"), F.count_if(F.col("date_end").isNull()).alias("open_rows"))
    return (outcomes.join(changes, "release_date", "left").join(history, "release_date", "left")
            .na.fill(0, ["n_changes", "history_rows", "open_rows"]))
