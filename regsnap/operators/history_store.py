"""A dated category history kept as append-only Parquet tables, upserted one release at a time.

Tables under `root`, each stored per release (see `release_tables`):

  intervals   rows a step opened (the starting history under SEED_STEP)
  closures    clients whose open rows a step closed
  changes     the change rows of the step (ret_val 0)

A step writes only its own rows and its mark last, so the history is upserted, never rebuilt, and
a step that stops before its mark is simply redone. The current history is `intervals` with every
open row ended by the first later closure of its client; each client has at most one closure per
step, so that lookup is a short sorted array per client.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.operators import clients as C
from regsnap.operators.release_tables import ReleaseTables, new_load

SEED_STEP = _dt.date(1900, 1, 1)

SCHEMAS = {
    "intervals": "institution_id long, inn string, category int, date_start date, date_end date, opened_in date",
    "closures": "institution_id long, closed_in date",
    "changes": "institution_id long, change_type string, inn string, category int, date_start date, date_end date, "
               "source_file string, ret_val int, release_date date",
}


class ReleaseRefused(Exception):
    """A release older than the newest one already applied."""


def as_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.tables = ReleaseTables(spark, root, SCHEMAS, {"intervals": "opened_in", "closures": "closed_in"})

    def is_seeded(self) -> bool:
        return SEED_STEP in self.tables.marks()

    def completed_steps(self) -> list[_dt.date]:
        """Release dates whose step finished (the list is short: one per release)."""
        return sorted(self.tables.marks().keys() - {SEED_STEP})

    def newest_step(self):
        return max(self.completed_steps(), default=None)

    def seed(self, history: DataFrame, source: str | None = None) -> None:
        """Write the starting history (distinct rows) once."""
        if self.is_seeded():
            return
        load = new_load()
        self.tables.write("intervals", history.select(*C.HISTORY_COLUMNS).distinct().withColumn(
            "opened_in", F.lit(SEED_STEP)), load)
        self.tables.mark([SEED_STEP], load, {SEED_STEP: source})

    def forget(self, first) -> None:
        """Drop the steps from `first` on. The newest goes first, so that a stop in between leaves
        a shorter history and none with a gap."""
        for r in sorted((r for r in self.tables.marks() if r >= first), reverse=True):
            self.tables.mark([r], "", valid=False)

    def rewind(self, sources: dict) -> None:
        """Drop the steps that no longer follow from `sources`, which names for each release, and
        under SEED_STEP for the starting history, what its step has to be made from."""
        made = {r: source for r, (_, source) in self.tables.marks().items()}
        changed = [r for r in made.keys() | sources.keys() if made.get(r) != sources.get(r)]
        if changed:
            self.forget(min(changed))

    def history(self, upto=None, before=None) -> DataFrame:
        """History after all steps <= `upto` (or < `before`), one row per interval, with the
        step that opened each row in `opened_in`."""
        intervals, closures = self.tables.read("intervals"), self.tables.read("closures")
        if upto is not None:
            u = F.lit(as_date(upto))
            intervals, closures = intervals.filter(F.col("opened_in") <= u), closures.filter(F.col("closed_in") <= u)
        if before is not None:
            b = F.lit(as_date(before))
            intervals, closures = intervals.filter(F.col("opened_in") < b), closures.filter(F.col("closed_in") < b)
        per_client = closures.groupBy("institution_id").agg(F.array_sort(F.collect_set("closed_in")).alias("_cl"))
        j = intervals.join(per_client, "institution_id", "left")
        first_after = F.try_element_at(F.filter(F.col("_cl"), lambda c: c > F.col("opened_in")), F.lit(1))
        return j.select("institution_id", "inn", F.col("category").cast("int"), "date_start",
                        F.coalesce(F.col("date_end"), first_after).alias("date_end"), "opened_in")

    def after_each(self, releases: list) -> DataFrame:
        """The whole history as it stood after each of `releases`: release_date and its rows."""
        closures = self.tables.read("closures").groupBy("institution_id").agg(F.array_sort(F.collect_set("closed_in")).alias("_cl"))
        after = F.explode(F.filter(F.array(*[F.lit(as_date(r)) for r in releases]), lambda r: r >= F.col("opened_in")))
        rows = self.tables.read("intervals").join(closures, "institution_id", "left").withColumn("release_date", after)
        closed = F.try_element_at(F.filter("_cl", lambda c: c > F.col("opened_in")), F.lit(1))
        return rows.select("release_date", "institution_id", "inn", "category", "date_start", F.coalesce(
            "date_end", F.when(closed <= F.col("release_date"), closed)).alias("date_end"))

    def current(self, upto=None, before=None) -> DataFrame:
        return self.history(upto, before).select(*C.HISTORY_COLUMNS)

    def changes(self, upto=None) -> DataFrame:
        ch = self.tables.read("changes")
        return ch if upto is None else ch.filter(F.col("release_date") <= F.lit(as_date(upto)))

    def apply_run(self, changes: DataFrame, releases: list, sources: dict | None = None) -> None:
        """Store the change rows of several consecutive releases at once (computed by
        `replay.replay_changes` from the history after the newest step), then mark the steps."""
        rs = sorted(as_date(r) for r in releases)
        if not rs:
            return
        newest = self.newest_step()
        if newest is not None and rs[0] <= newest:
            raise ReleaseRefused(f"release {rs[0]} is not newer than the newest applied release {newest}")
        self._store(changes, rs, sources)

    def _store(self, changes: DataFrame, releases: list, sources: dict | None = None) -> None:
        load = new_load()
        self.tables.write("changes", changes.withColumn("ret_val", F.lit(0)), load)
        stored = self.tables.read("changes", releases, load)
        self.tables.write("intervals", stored.filter(F.col("change_type").isin("added", "changed")).select(
            "institution_id", "inn", "category", "date_start", F.lit(None).cast("date").alias("date_end"),
            F.col("release_date").alias("opened_in")), load)
        self.tables.write("closures", stored.filter(F.col("change_type").isin("removed", "changed")).select(
            "institution_id", F.col("release_date").alias("closed_in")).distinct(), load)
        self.tables.mark(releases, load, sources)

    def apply(self, matched: DataFrame, release_date, source: str | None = None) -> DataFrame:
        """One step: detect the release's changes against the history before it, store them,
        upsert the history and mark the step done. Returns the stored change rows."""
        r = as_date(release_date)
        steps = self.completed_steps()
        # A step already applied is the result; nothing is rewritten.
        if r not in steps:
            if steps and r < steps[-1]:
                raise ReleaseRefused(f"release {r} is older than the newest applied release {steps[-1]}")
            changes = C.detect_changes(matched, self.current(before=r), r).withColumn("release_date", F.lit(r))
            self._store(changes, [r], {r: source})
        return self.tables.read("changes", [r])
