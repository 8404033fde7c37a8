"""State that outlasts new input, corrected histories and encodings."""

import datetime as dt
import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from datadirs import data_root
from regsnap import tables
from regsnap.operators import snapshot as S
from regsnap.operators.clients import suggest_inns
from regsnap.operators.history_repair import repaired_history
from regsnap.plans import clients, register
from regsnap.plans.common import snapshot_store
from regsnap.streaming import refresh_release_sequence, release_loader


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "odd")


def rows(df):
    return [r.asDict() for r in df.collect()]


def folder_with(d, register_files):
    """The tables of `d`, with other register files."""
    new = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for f in glob.glob(f"{d}/*.parquet"):
        if not f.endswith("/register_files.parquet"):
            os.symlink(f, f"{new}/{os.path.basename(f)}")
    register_files.write.parquet(f"{new}/register_files.parquet")
    return new


def test_state_goes_on_when_files_are_added(spark, d):
    files = tables.read_table(spark, d, "register_files")
    first, second, third = sorted(r[0] for r in files.select("release_date").distinct().collect())[:3]
    grows = folder_with(d, files.filter(F.col("release_date").isin(first, third)))
    assert release_loader(spark, grows).refresh(first).first()["status"] == "loaded"
    clients.replay_release_history(spark, grows)
    loads = snapshot_store(spark, grows).loads()
    # A release in between: the replay goes back to it, the loader goes on from its ledger.
    files.filter(F.col("release_date") == F.lit(second)).write.mode("append").parquet(f"{grows}/register_files.parquet")
    loader = release_loader(spark, grows)
    assert loader.refresh(first).first()["status"] == "already_loaded"
    assert loader.refresh(third).first()["status"] == "loaded"
    assert loader.refresh(second).first()["status"] == "refused"
    assert loader.current_snapshot().select("release_date").distinct().collect()[0][0] == third
    assert {r: x for r, x in snapshot_store(spark, grows).loads().items() if r != second} == loads
    fresh = folder_with(d, files.filter(F.col("release_date") <= F.lit(third)))
    assert_same(clients.replay_release_history(spark, grows), rows(clients.replay_release_history(spark, fresh)))


def test_corrected_file_leaves_quarantine(spark, d):
    files = tables.read_table(spark, d, "register_files")
    r, bad = register.quarantine_rejected_files(spark, d).select("release_date", "source_file").first()
    of_release = files.filter(F.col("release_date") == F.lit(r))
    folder = folder_with(d, of_release)
    n = register.quarantine_rejected_files(spark, folder).count()
    good = (S.validated_members(of_release).filter("reason IS NULL").select("file_key").limit(1)
            .join(of_release, "file_key").withColumn("member", F.lit(bad)).withColumn("file_key", F.lit(1).cast("long"))
            .withColumn("landed_at", F.lit("2030-01-01").cast(of_release.schema["landed_at"].dataType)))
    good.select(files.columns).write.mode("append").parquet(f"{folder}/register_files.parquet")
    assert register.quarantine_rejected_files(spark, folder).count() == n - 1


def test_history_after_each_release_and_sequence(spark, d):
    states = clients.history_after_release(spark, d).cache()
    last = states.agg(F.max("release_date")).first()[0]
    assert_same(states.filter(F.col("release_date") == F.lit(last)).drop("release_date"),
                rows(clients.replay_release_history(spark, d)))
    out = rows(refresh_release_sequence(spark, d))
    assert_same(refresh_release_sequence(spark, d), out)
    n = {r["release_date"]: r["count"] for r in states.groupBy("release_date").count().collect()}
    assert {r["release_date"]: r["history_rows"] for r in out} == n


def test_late_files_are_corrected(spark, d):
    files = tables.read_table(spark, d, "register_files")
    late = register.late_landed_members(spark, d).select("file_key")
    assert late.count() > 0
    before = clients.replay_release_history(spark, folder_with(d, files.join(late, "file_key", "left_anti"))).distinct()
    after = clients.replay_release_history(spark, d).distinct()
    exp = rows(before.subtract(after).withColumn("action", F.lit("withdraw"))) + rows(
        after.subtract(before).withColumn("action", F.lit("add")))
    assert_same(clients.correct_history_for_late_files(spark, d), exp)


def test_repaired_history_day_by_day(spark):
    rng, day = random.Random(7), lambda n: dt.date(2022, 1, 1) + dt.timedelta(n)
    made_up = []
    for client in range(60):
        for _ in range(rng.randint(1, 6)):
            start = rng.randint(0, 12)
            end = rng.choice([None, rng.randint(0, 14)])
            made_up.append((client, rng.choice([None, "", " 1", "1", "2 "]), rng.randint(1, 2), day(start),
                            None if end is None else day(end)))
    schema = "institution_id long, inn string, category int, date_start date, date_end date"
    exp = []
    for client in range(60):
        run = None
        for n in range(17):
            valid = [r for r in made_up if r[0] == client and r[3] <= day(n) and (r[4] is None or r[4] > day(n))]
            best = max(((r[3], r[2], (r[1] or "").strip("  ")) for r in valid), default=None)
            value = best and (best[2] or None, best[1])
            if run and value != run[0]:
                exp.append((client, *run[0], run[1], day(n)))
                run = None
            if value and not run:
                run = (value, day(n))
        if run:
            exp.append((client, *run[0], run[1], None))
    got = repaired_history(spark.createDataFrame(made_up, schema)).cache()
    names = [c.split()[0] for c in schema.split(", ")]
    assert_same(got, [dict(zip(names, e)) for e in exp])
    assert_same(repaired_history(got), rows(got))


def test_suggestions_ignore_case_and_punctuation(spark):
    d1, d2 = dt.date(2022, 1, 10), dt.date(2022, 2, 10)
    # Businesses and clients made up for the test.
    recs = spark.createDataFrame([
        (d1, None, "10", "ООО «Ёлка-1»", ""), (d2, None, "10", "ооо елка 1", ""), (d1, None, "11", "ООО ЕЛКА 1", ""),
        (d1, "20", None, None, "Иванов Пётр"), (d1, "", None, None, "Без Номера")],
        "release_date date, inn_ip string, inn_ul string, org_name string, ip_name string")
    inst = spark.createDataFrame([(1, None, 'ООО "ЁЛКА 1"'), (2, " ", "ИВАНОВ  ПЕТР"), (3, "10", "ООО Елка 1"),
                                  (4, "99", None), (5, "98", "--"), (6, "97", "без номера")],
                                 "institution_id long, inn string, name string")
    assert {tuple(r) for r in suggest_inns(inst, recs).collect()} == {(1, "10", d2, 2), (1, "11", d1, 2), (2, "20", d1, 1)}


def test_declared_encodings_give_the_same_rows(spark):
    body = '<Файл ИдФайл="ж"><Документ ДатаВклМСП="10.09.2022" КатСубМСП="1"><ОргВклМСП ИННЮЛ="1" НаимОрг="Ёж"/></Документ></Файл>'
    texts = [(f"<?xml version='1.0' encoding='{name}'?>" + body).encode(codec) for name, codec in [
        ("UTF-8", "utf-8"), ("windows-1251", "cp1251"), ("KOI8-R", "koi8-r"), ("ISO-8859-5", "iso8859-5"), ("CP866", "cp866"),
        ("UTF-16", "utf-16"), ("UTF-16", "utf-16-be"), ("UTF-16LE", "utf-16-le")]]
    texts.append(body.encode("utf-16"))
    broken = texts[5][:60] + b"\x00\xd8" + texts[5][60:]  # half of a surrogate pair
    df = spark.createDataFrame([(i, dt.date(2022, 9, 10), f"{i}.xml", dt.datetime(2022, 9, 10), bytearray(t))
                                for i, t in enumerate(texts + [broken])],
                               "file_key long, release_date date, member string, landed_at timestamp, content binary")
    v = S.validated_members(df)
    assert [r.reason for r in v.orderBy("file_key").select("reason").collect()] == [None] * len(texts) + ["malformed"]
    assert S.register_records(v).select("file_id", "org_name", "inn_ul").distinct().collect() == [("ж", "Ёж", "1")]
