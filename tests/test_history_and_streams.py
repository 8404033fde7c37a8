"""Laws of the history steps, replay, the load-once refresh and the streaming jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from datadirs import data_root
from regsnap.operators import clients as C
from regsnap.plans import clients
from regsnap.plans.common import first_release, snapshots
from regsnap.streaming import release_loader


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "odd")


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_apply_laws(spark, d):
    r = first_release(spark, d)
    h = clients._history(spark, d)
    m = C.match_clients(snapshots(spark, d, r), clients._institutions(spark, d))
    ch = C.detect_changes(m, h, r).cache()
    h1 = C.apply_changes(h, ch, r).cache()
    counts = {x["change_type"]: x["count"] for x in ch.groupBy("change_type").count().collect()}
    assert h1.count() == h.count() + counts.get("added", 0) + counts.get("changed", 0)
    assert C.detect_changes(m, h1, r).count() == 0
    h2 = C.apply_changes(h1, C.detect_changes(m, h1, r), r)
    assert_same(h2, rows(h1))


def test_stored_apply_matches_plain_apply(spark, d):
    got = rows(clients.apply_release_changes(spark, d))
    r = first_release(spark, d)
    h = clients._history(spark, d)
    m = C.match_clients(snapshots(spark, d, r), clients._institutions(spark, d))
    assert_same(C.apply_changes(h, C.detect_changes(m, h, r), r), got)
    assert_same(clients.apply_release_changes(spark, d), got)


def test_replay_one_pass_equals_stepwise(spark, d):
    a = clients.replayed_store(spark, d)
    b = clients.replayed_store(spark, d, stepwise=True)
    assert_same(a.current(), rows(b.current()))
    assert_same(a.changes(), rows(b.changes()))
    last = max(r[0] for r in a.changes().select("release_date").distinct().collect())
    m = C.match_clients(snapshots(spark, d, last), clients._institutions(spark, d))
    assert C.detect_changes(m, a.current(), last).count() == 0


def test_refresh_once_and_after_a_stop(spark, d, monkeypatch):
    r = first_release(spark, d)
    clean = release_loader(spark, d, "refresh-clean")
    first = clean.refresh(r).first()
    assert first["status"] == "loaded"
    assert clean.refresh(r).first()["status"] == "already_loaded"
    stopped = release_loader(spark, d, "refresh-stopped")
    def stop(*_):
        raise RuntimeError("made up for the test: the run stops here")
    monkeypatch.setattr(stopped.history, "apply_run", stop)
    with pytest.raises(RuntimeError):
        stopped.refresh(r)
    monkeypatch.undo()
    with pytest.raises(RuntimeError):
        stopped.refresh(r, on_loaded=stop)
    again = stopped.refresh(r).first()
    assert again.asDict() == first.asDict()
    assert_same(stopped.history.current(), rows(clean.history.current()))
    assert_same(stopped.history.changes(), rows(clean.history.changes()))
    assert_same(stopped.snapshots.snapshot(), rows(clean.snapshots.snapshot()))


def test_release_change_counts_sum_to_feed(spark, d):
    feed = clients.change_feed_all_releases(spark, d).count()
    counts = clients.release_change_counts(spark, d).agg(F.sum("n_clients")).first()[0]
    assert counts == feed


def test_rejection_reasons_match_quarantine(spark, d):
    from regsnap.plans import register
    r = first_release(spark, d)
    per = {x["reason"]: x["n_files"] for x in register.rejection_reasons_by_release(spark, d)
           .filter(F.col("release_date") == F.lit(r)).collect()}
    q = {}
    for x in register.quarantine_rejected_files(spark, d, r).collect():
        q[x["reason"]] = q.get(x["reason"], 0) + 1
    assert per == q


def test_refresh_many_equals_refresh_in_order(spark, d):
    from regsnap import tables
    files = tables.read_table(spark, d, "register_files")
    rels = sorted(r[0] for r in files.select("release_date").distinct().collect())
    one = release_loader(spark, d, "refresh-one-by-one")
    singles = [one.refresh(r).first().asDict() for r in rels]
    many = release_loader(spark, d, "refresh-many")
    assert_same(many.refresh_many(files, rels), singles)
    assert_same(many.history.current(), rows(one.history.current()))
    assert_same(many.history.changes(), rows(one.history.changes()))


@pytest.fixture(scope="module")
def landing_in_parts(spark, d):
    """The same tables, with register_files as four part files written in landing order."""
    from regsnap import tables
    from pyspark.sql import Window
    src = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for name in ("load_ledger", "institutions", "category_history"):
        tables.read_table(spark, d, name).write.parquet(f"{src}/{name}.parquet")
    files = tables.read_table(spark, d, "register_files")
    ranked = files.withColumn("_q", F.ntile(4).over(Window.orderBy("landed_at", "file_key")))
    for q in range(1, 5):
        ranked.filter(F.col("_q") == q).drop("_q").coalesce(1).write.mode("append").parquet(
            f"{src}/register_files.parquet")
    return src
