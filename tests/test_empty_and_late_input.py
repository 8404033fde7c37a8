"""Empty tables, streams that begin with an empty file, a starting history that changes later, and
releases that are taken back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regsnap import streaming
from regsnap.operators import snapshot
from regsnap.operators.history_repair import repaired_history
from regsnap.operators.history_store import ReleaseRefused
from regsnap.plans import clients

TABLES = ["register_files", "institutions", "category_history", "checklist_uploads", "sheet_rows", "release_pages", "load_ledger"]


def copied(spark, source, folder, keep=None):
    """The tables of `source` in `folder`; `keep` is a condition on the rows."""
    for t in TABLES:
        rows = spark.read.parquet(f"{source}/{t}.parquet")
        if keep and ("release_date" not in keep or t == "register_files"):
            rows = rows.filter(keep)
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{t}.parquet")
    return str(folder)


def test_applied_changes_follow_the_starting_history(spark, odd, tmp_path):
    folder = copied(spark, odd, tmp_path / "tables")
    before = clients.apply_release_changes(spark, folder)
    assert before.filter("institution_id = -5").count() == 0
    first = dt.date(2022, 1, 10)
    assert clients.apply_release_changes(spark, folder, first).count() == before.count()
    kind = spark.read.parquet(f"{folder}/category_history.parquet").schema
    spark.createDataFrame([(-5, "1", 2, dt.date(2020, 1, 1), None)], "institution_id long, inn string, category int, date_start date, date_end date"
                          ).select(*[F.col(f.name).cast(f.dataType) for f in kind]).write.mode("append").parquet(f"{folder}/category_history.parquet")
    after = clients.apply_release_changes(spark, folder).filter("institution_id = -5").collect()
    assert [(r.date_start, r.date_end) for r in after] == [(dt.date(2020, 1, 1), first)]
    clients.apply_release_changes(spark, folder, dt.date(2022, 3, 10))
    with pytest.raises(ReleaseRefused):
        clients.apply_release_changes(spark, folder, dt.date(2022, 2, 10))


def test_history_of_a_client_with_very_many_overlaps(spark):
    day = F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int"))
    rows = spark.range(100_000).select(F.lit(1).cast("long").alias("institution_id"), F.lit("7").alias("inn"), (F.col("id") % 2 + 1).cast("int").alias("category"),
                                       day.alias("date_start"), F.when(F.col("id") > 8, F.lit("2500-01-01").cast("date")).alias("date_end"))
    got = repaired_history(rows)
    assert got.count() == 100_001
    assert [tuple(r)[2:] for r in got.orderBy(F.desc("date_start")).limit(1).collect()] == [(1, dt.date(2500, 1, 1), None)]


def test_withdrawn_release_leaves_no_trace(spark, odd, tmp_path, monkeypatch):
    releases = sorted(r[0] for r in spark.read.parquet(f"{odd}/register_files.parquet").select("release_date").distinct().collect())
    without = lambda *gone: clients.replay_release_history(spark, copied(
        spark, odd, tmp_path / f"{len(gone)}-{gone[0]}", f"release_date NOT IN ({', '.join(f'DATE {d.isoformat()!r}' for d in gone)})"))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(streaming.withdraw_release(spark, odd)) == rows(without(releases[-2]))

    target = streaming.release_loader(spark, odd, f"withdrawal-{tmp_path.name}")
    target.refresh_many(target.register_files, releases)
    whole = rows(target.history.current())
    target.withdraw(dt.date(1999, 1, 10))
    assert rows(target.history.current()) == whole
    # Stopped before the history is renewed, then completed by the next withdrawal.
    with monkeypatch.context() as m:
        m.setattr(type(target), "_advance", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            target.withdraw(releases[3])
    target.withdraw(releases[2])
    assert rows(target.history.current()) == rows(without(releases[2], releases[3]))
    assert target.snapshots.snapshot(releases[3]).count() == target.snapshots.quarantine(releases[3]).count() == 0
    assert releases[3] not in {r[0] for r in target.ledger().collect()}


def test_withdrawal_parses_the_register_once(spark, odd, tmp_path, monkeypatch):
    parses, parse = [], snapshot.validated_members
    monkeypatch.setattr(snapshot, "validated_members", lambda *a, **k: parses.append(1) or parse(*a, **k))
    assert streaming.withdraw_release(spark, copied(spark, odd, tmp_path / "once", "true")).count() > 0
    assert len(parses) == 1
