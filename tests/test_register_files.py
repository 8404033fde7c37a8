"""Register files read by a schema, salvaged and compared between releases: small files made up here,
and the laws that hold between these jobs and the load on whole tables."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from regsnap.operators.format_census import format_census, with_paths
from regsnap.operators.salvage import false_removals, rejected_records
from regsnap.operators.snapshot import load_release_snapshot
from regsnap.plans import clients, files, register
from regsnap.plans.common import SnapshotStore
from regsnap.sources import register_xml
from regsnap.sources.annotated_schema import REGISTER_SCHEMA, read_mapping, shred

GOOD = '<Документ ДатаВклМСП="10.08.2016" КатСубМСП=" 2 "><ОргВклМСП ИННЮЛ="77"/><ОргВклМСП ИННЮЛ="78"/></Документ>'
BARE = "<Документ/>"
DAY = dt.date(2022, 3, 10)


def schema():
    with open(REGISTER_SCHEMA, encoding="utf-8") as f:
        return f.read()


def landed(spark, texts):
    rows = [(DAY, f"{i}.xml", None if t is None else bytearray(t.encode())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "release_date date, member string, content binary")


def test_columns_come_from_the_schema(spark):
    rows = landed(spark, [f'<Файл ИдФайл="f">{GOOD}{BARE}<b>{GOOD}</b></Файл>', f"<Other>{GOOD}</Other>", f"<Файл>{GOOD}", None, ""])
    mapping = read_mapping(schema().replace('"INN_UL"', '"Org No"'))
    assert mapping.ddl() == "`INN_IP` string, `Org No` string, `DateMSP` string, `KatMSP` int, `FileID` string"
    got = [tuple(r)[2:] for r in shred(rows, mapping).collect()]
    assert got == [(None, "77", "10.08.2016", 2, "f"), (None, None, None, None, "f")]
    with pytest.raises(ValueError):
        read_mapping('<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"/>')


def test_schema_load_equals_snapshot(spark, sf001):
    by_schema = files.load_register_by_schema(spark, sf001)
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c.lower())
    got = by_schema.select("release_date", empty("INN_IP"), empty("INN_UL"), "DateMSP", "KatMSP", "FileID")
    want = [tuple(r) for d in sorted(r[0] for r in by_schema.select("release_date").distinct().collect())
            for r in register.load_release_snapshot(spark, sf001, d).drop("source_file").collect()]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want)) and want


def test_sound_records_of_rejected_files(spark):
    texts = [f"<Файл>{GOOD}{BARE}{GOOD}</Файл>", f"<Файл>{GOOD}{GOOD}<Документ", f"<Файл>{GOOD}</Файл>{GOOD}", "<Файл/>", "", f"<Файл>{GOOD}</Файл>"]
    got = [(r.source_file, r.position, r.reason, r.problem, r.inn_ul, r.category) for r in rejected_records(landed(spark, texts)).collect()]
    assert sorted(got, key=str) == [
        ("0.xml", 1, "missing_date", None, "77", 2), ("0.xml", 2, "missing_date", "missing_date", "", None), ("0.xml", 3, "missing_date", None, "77", 2),
        ("1.xml", 1, "malformed", None, "77", 2), ("1.xml", 2, "malformed", None, "77", 2), ("2.xml", 1, "malformed", None, "77", 2)]


def test_no_file_is_both_loaded_and_salvaged(spark, sf001):
    salvaged = files.salvage_rejected_files(spark, sf001)
    rejected = salvaged.select("release_date", "source_file", "reason").distinct().collect()
    for d in {r.release_date for r in rejected}:
        listed = {(r.source_file, r.reason) for r in register.quarantine_rejected_files(spark, sf001, d).collect()}
        assert {(r.source_file, r.reason) for r in rejected if r.release_date == d} <= listed
    assert {r.reason for r in rejected} >= {"malformed", "missing_inn"}


def test_false_removals(spark):
    changes = [(DAY, 1, "removed", "5"), (dt.date(2022, 5, 10), 1, "added", "5"), (dt.date(2022, 4, 10), 1, "added", "5"),
               (DAY, 2, "removed", "6"), (DAY, 3, "removed", None), (DAY, 4, "removed", "7")]
    salvaged = [(DAY, "a", "malformed", "5", "", "1.1.2020", 1), (DAY, "b", "too_long", "", "5", "02.01.2020", 3),
                (DAY, "c", "malformed", "5", "", "?", 2), (dt.date(2022, 4, 10), "a", "malformed", "6", "", "1.1.2020", 1), (DAY, "d", "malformed", "7", "", "", 2)]
    got = false_removals(spark.createDataFrame(changes, "release_date date, institution_id long, change_type string, inn string"),
                         spark.createDataFrame(salvaged, "release_date date, source_file string, reason string, inn_ip string, inn_ul string, included_raw string, category int"))
    assert sorted(map(tuple, got.collect())) == [(DAY, 1, "5", "b", "too_long", 3, dt.date(2022, 4, 10)), (DAY, 4, "7", "d", "malformed", 2, None)]


def test_false_removals_of_whole_tables(spark, sf001):
    removed = {(r.release_date, r.institution_id) for r in clients.change_feed_all_releases(spark, sf001).filter("change_type = 'removed'").collect()}
    found = [(r.release_date, r.institution_id) for r in files.false_client_removals(spark, sf001).collect()]
    assert found and set(found) <= removed and len(set(found)) == len(found)


def test_format_changes(spark):
    months = [dt.date(2022, m, 10) for m in (1, 3, 4)]
    texts = [(months[0], "<a x='1'/>"), (months[0], "<a x='333'><b/><b/></a>"), (months[1], "<a y=''/>"), (dt.date(2022, 2, 10), "<a"), (months[2], "<a y=''/>")]
    rows = spark.createDataFrame([(d, bytearray(t.encode())) for d, t in texts], "release_date date, content binary")
    first, second, third = months
    assert_same(format_census(with_paths(rows)), [dict(zip(("release_date", "path", "n_files", "n_values", "max_length", "change"), r)) for r in [
        (first, "/a", 2, 2, None, None), (first, "/a/@x", 2, 2, 3, None), (first, "/a/b", 1, 2, None, None),
        (second, "/a", 1, 1, None, "kept"), (second, "/a/@x", 0, 0, None, "gone"), (second, "/a/b", 0, 0, None, "gone"), (second, "/a/@y", 1, 1, 0, "new"),
        (third, "/a", 1, 1, None, "kept"), (third, "/a/@y", 1, 1, 0, "kept")]])


def test_format_census_of_whole_tables(spark, odd):
    rows = files.xml_format_census(spark, odd).collect()
    assert {r.path for r in rows} >= {"/Файл", "/Файл/Документ/@КатСубМСП"} and len({(r.release_date, r.path) for r in rows}) == len(rows)
    assert len({r.release_date.year for r in rows}) == 2


def test_large_files_are_sent_on_one_by_one(spark):
    """Files of 3 MB each, made up for the test: no more than two are held at a time."""
    content = f"<Файл>{GOOD * 25_000}</Файл>".encode()
    files = pa.record_batch({"member": [f"{i}.xml" for i in range(5)], "content": [content[:3 << 20], None, content, content, content]})
    sent = list(register_xml._parse(damaged=True)(iter([files])))
    assert [b.column("member").to_pylist() for b in sent] == [["0.xml", "1.xml", "2.xml"], ["3.xml"], ["4.xml"]]
    n = [len(f["Документ"]) for b in sent for f in b.column("parsed").to_pylist()]
    assert n == [(len(content[:3 << 20]) - len("<Файл>".encode())) // len(GOOD.encode()), 0, 25_000, 25_000, 25_000]


def test_register_rows_are_stored_once(spark, odd, tmp_path):
    landed = spark.read.parquet(f"{odd}/register_files.parquet")
    store = SnapshotStore(spark, str(tmp_path), keep_records=True)
    store.ensure(landed)
    assert not (tmp_path / "snapshot").exists()
    assert_same(store.snapshot(), [r.asDict() for r in load_release_snapshot(landed).collect()])
