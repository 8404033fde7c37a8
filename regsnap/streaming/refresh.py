"""Loading one release once, with the ledger as the only record of what was loaded.

Order of work: check the ledger (nothing is written for a loaded or an older release), parse
and validate the release, publish its snapshot and rejected files at one moment, advance the client
history by one step, and only then append the release to the ledger, together with its outcome. A
run that stops anywhere before the ledger write is redone from the start by the next run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.functions.windows import checkpoint_df
from regsnap.operators import clients as C
from regsnap.operators import snapshot as S
from regsnap.operators.history_store import HistoryStore, as_date
from regsnap.operators.pages import ledger_dates
from regsnap.operators.release_tables import path_exists, write_partitions
from regsnap.operators.replay import replay_changes
from regsnap.plans.common import SnapshotStore


RESULT_COLUMNS = ["release_date", "status", "rows_loaded", "files_accepted", "files_rejected"]
RESULT_SCHEMA = ("release_date date, status string, rows_loaded bigint, files_accepted bigint, "
                 "files_rejected bigint")
WITHDRAWN = "withdrawn"


class ReleaseLoader:
    """State of a refresh target under `root`: snapshots/, history/ and ledger/.

    The ledger is the given one plus a row for each release that this target loaded, with the
    outcome of its load. Whatever the other folders hold of a release that is not in the ledger is
    left over from a stopped run and is replaced.
    """

    def __init__(self, spark: SparkSession, root: str, register_files: DataFrame, ledger: DataFrame,
                 institutions: DataFrame, history: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.register_files, self.seed_ledger = register_files, ledger
        self.institutions, self.seed_history = institutions, history
        self.snapshots = SnapshotStore(spark, f"{self.root}/snapshots")
        self.history = HistoryStore(spark, f"{self.root}/history")

    def outcomes(self) -> DataFrame:
        """The outcome of every release this target loaded."""
        path = f"{self.root}/ledger"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        return self.spark.read.schema(RESULT_SCHEMA).parquet(path).filter(F.col("status") != WITHDRAWN).select(*RESULT_COLUMNS)

    def ledger(self) -> DataFrame:
        """Readable ledger dates: the given ledger plus the releases this target loaded."""
        return ledger_dates(self.seed_ledger).unionByName(self.outcomes().select("release_date")).distinct()

    def current_snapshot(self) -> DataFrame:
        """Register rows of the release loaded last."""
        return self.snapshots.snapshot(self.outcomes().agg(F.max("release_date")).first()[0] or _dt.date.min)

    def refresh(self, release_date, on_loaded=None) -> DataFrame:
        """Load `release_date` once and return its outcome."""
        return self.refresh_many(self.register_files, [release_date], on_loaded)

    def refresh_many(self, register_files: DataFrame, releases: list, on_loaded=None) -> DataFrame:
        """Load several complete releases in date order, as if one after another, with one parse
        of all their members and one history pass over the loaded ones. `register_files` holds the
        rows to use for each release. `on_loaded(snapshot, release_date)` runs for each loaded
        release after the history and before the ledger; if it fails, nothing counts as loaded."""
        ledger = {r[0] for r in self.ledger().collect()}
        out, wanted, newest = {}, [], max(ledger, default=_dt.date.min)
        for r in sorted(as_date(r) for r in releases):
            if r in ledger:
                out[r] = (r, "already_loaded", 0, 0, 0)
            elif r < newest:
                out[r] = (r, "refused", 0, 0, 0)
            else:
                wanted.append(r)
        if wanted:
            out |= self._load(register_files.filter(F.col("release_date").isin(wanted)), wanted, on_loaded)
        return self.spark.createDataFrame([out[r] for r in sorted(out)], RESULT_SCHEMA)

    def withdraw(self, release_date) -> None:
        """Take a release back as if it had never been loaded; a release that isn't loaded stays so.

        It leaves the ledger first, then its rows stop counting, and last the history is renewed from the
        releases that are left. A run that stops in between is completed by the next one, be it another
        withdrawal or a load."""
        r = as_date(release_date)
        if r in {row[0] for row in self.outcomes().select("release_date").collect()}:
            write_partitions(self.spark.createDataFrame([(r, WITHDRAWN, 0, 0, 0)], RESULT_SCHEMA), f"{self.root}/ledger", "release_date")
        self._follow_ledger()

    def _follow_ledger(self) -> None:
        """Bring snapshots and history in line with the releases that this target's ledger has."""
        loaded = {row[0] for row in self.outcomes().select("release_date").collect()}
        self.snapshots.tables.mark(sorted(self.snapshots.tables.marks().keys() - loaded), "", valid=False)
        steps = set(self.history.completed_steps())
        if steps - loaded:
            self.history.forget(min(steps - loaded))
        behind = sorted(loaded - set(self.history.completed_steps()))
        if behind:
            self._advance(behind)

    def _advance(self, releases: list) -> None:
        matched = C.match_clients(self.snapshots.tables.read("snapshot", releases), self.institutions)
        self.history.apply_run(replay_changes(matched, self.history.current(), releases), releases)

    def _load(self, register_files: DataFrame, releases: list, on_loaded) -> dict:
        self._follow_ledger()
        v = checkpoint_df(S.validated_members(register_files))
        accepted = F.col("reason").isNull()
        counts = {row["release_date"]: (row["n"], row["a"], row["j"]) for row in v.groupBy("release_date").agg(
            F.sum(F.when(accepted, F.col("n_records")).otherwise(0)).alias("n"), F.count_if(accepted).alias("a"),
            F.count_if(~accepted).alias("j")).collect()}
        out = {r: (r, "loaded" if counts.get(r, (0,))[0] else "empty", *counts.get(r, (0, 0, 0))) for r in releases}
        loaded = [r for r in releases if out[r][1] == "loaded"]
        if loaded:
            self.snapshots.publish(v.filter(F.col("release_date").isin(loaded)), loaded, materialized=True)
            self.history.seed(self.seed_history)
            self._advance(loaded)
            for r in loaded if on_loaded else []:
                on_loaded(self.snapshots.snapshot(r), r)
            write_partitions(self.spark.createDataFrame([out[r] for r in loaded], RESULT_SCHEMA), f"{self.root}/ledger",
                             "release_date")
        return out
