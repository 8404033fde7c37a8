"""Archives unpacked and their register rows rebuilt, against a plain reading of the same table."""

import datetime as dt
import io
import re
import zipfile
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from regsnap import session
from regsnap.operators.backfill import archives_in_folder, backfill
from regsnap.operators.sinks import append_rows, create_table
from regsnap.sources.archive import expand_archive_files, expand_archives, list_archives, unpack
from regsnap.sources.deflate64 import inflate64
from xml_oracle import parse

SCHEMA = "archive_id long, release_date date, archive string, fetched_at timestamp, content binary"
DAY, HOUR = dt.date(2021, 5, 10), dt.datetime(2021, 5, 10, 12)


def packed(files, method=zipfile.ZIP_DEFLATED) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as z:
        for name, data in files:
            z.writestr(name, data)
    return out.getvalue()


def register_file(inn: str, encoding: str = "utf-8") -> bytes:
    """A made-up register file with one record."""
    return (f'<?xml version="1.0" encoding="{encoding}"?><Файл ИдФайл="f"><Документ ДатаВклМСП="10.01.2021" '
            f'КатСубМСП="1"><ОргВклМСП ИННЮЛ="{inn}" НаимОрг="Ёлка"/></Документ></Файл>').encode(encoding)


def test_deflate64_blocks():
    data = bytes(range(256)) * 40
    stored = b"\x01" + len(data).to_bytes(2, "little") + (len(data) ^ 0xFFFF).to_bytes(2, "little") + data
    assert inflate64(stored, len(data)) == data
    # Plain Deflate data is valid here too, as long as no copy has the greatest length.
    for level, text in ((1, b"abcabcabd" * 9), (9, b"".join(b"%d;" % (i * i) for i in range(5000)))):
        for strategy in (zlib.Z_DEFAULT_STRATEGY, zlib.Z_FIXED, zlib.Z_HUFFMAN_ONLY):
            c = zlib.compressobj(level, zlib.DEFLATED, -15, 9, strategy)
            assert inflate64(c.compress(text) + c.flush(), len(text)) == text
    for broken in (b"", b"\x07", stored[:4], b"\x01\x02\x00\x00\x00ab", b"\xff" * 50):
        assert unpack(9, broken, 10, 0) is None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_backfill_equals_plain_reading(spark, which, sf001, odd):
    folder = {"sf0.01": sf001, "odd": odd}[which]
    best = {}
    for r in pq.read_table(f"{folder}/release_archives.parquet").to_pylist():
        try:
            z = zipfile.ZipFile(io.BytesIO(r["content"] or b""))
        except zipfile.BadZipFile:
            continue
        files = []
        for i in z.infolist():
            start = i.header_offset + 30 + sum(r["content"][i.header_offset + k] for k in (26, 28)) + 256 * sum(
                r["content"][i.header_offset + k] for k in (27, 29))
            files.append((i.filename, unpack(i.compress_type, r["content"][start:start + i.compress_size], i.file_size, i.CRC)))
        order = (r["fetched_at"] or dt.datetime.min, r["archive_id"] or -1)
        key = r["release_date"], r["archive"]
        if all(data is not None for _, data in files) and order >= best.get(key, (order,))[0]:
            best[key] = order, files
    expected = []
    for (release, archive), (_, files) in best.items():
        for name, data in files:
            if not name.endswith(".xml"):
                continue
            declared = re.search(r'encoding\s*=\s*["\']([^"\']+)', data.decode("latin-1").replace("\0", "")[:200])
            codec = declared.group(1) if declared else "utf-8"
            text = data.decode(codec, "replace").lstrip("﻿")
            reason, _, file_id, records = parse(re.sub(r"^<\?xml[^>]*\?>", "", text).encode())
            expected += [] if reason else [{
                "release_date": release, "archive": archive, "inn_ip": r["inn_ip"] or "", "inn_ul": r["inn_ul"] or "",
                "included_raw": r["included_raw"], "category": int(r["category_raw"]), "source_file": name.split("/")[-1],
                "file_id": file_id} for r in records]
    root = f"{spark.conf.get('spark.checkpoint.dir')}/backfill-test-{which}"
    archives = spark.read.parquet(f"{folder}/release_archives.parquet")
    first = backfill(archives, root, "rebuilt_register")
    assert expected
    assert_same(first.register, expected)
    again = backfill(archives, root, "rebuilt_register")
    assert_same(again.register, expected)
    assert_same(spark.table("rebuilt_register"), expected)


def test_which_archives_and_files_count(spark):
    good, cut = packed([("Данные/a.xml", register_file("7700000001", "koi8-r")), ("readme.txt", b"x")]), packed([("a.xml", b"x")])[:-9]
    damaged = bytearray(packed([("a.xml", register_file("7700000002"))], zipfile.ZIP_STORED))
    damaged[120] ^= 1
    rows = [
        (1, DAY, "one.zip", HOUR, good),
        (2, DAY, "one.zip", HOUR + dt.timedelta(hours=1), cut),
        (3, DAY, "two.zip", HOUR, bytes(damaged)),
        (4, DAY, "three.zip", HOUR, packed([("b.xml", b"<a>"), ("c.XML", register_file("7700000003")),
                                            ("x/d.xml", register_file("7700000004")), ("y/d.xml", register_file("7700000004"))])),
        (5, None, None, None, None), (5, None, None, None, None),
        (6, DAY, "empty.zip", HOUR, packed([])),
    ]
    root = f"{spark.conf.get('spark.checkpoint.dir')}/backfill-test-small"
    done = backfill(spark.createDataFrame(rows, SCHEMA), root, "small_register")
    assert Counter((r.archive, r.source_file, r.inn_ul) for r in done.register.collect()) == {
        ("one.zip", "a.xml", "7700000001"): 1, ("three.zip", "d.xml", "7700000004"): 2}
    assert Counter((r.archive_id, r.reason) for r in done.unreadable.collect()) == {
        (2, "not_a_complete_zip"): 1, (3, "damaged_member"): 1, (5, "not_a_complete_zip"): 2}
    assert [(r.source_file, r.reason) for r in done.rejected.collect()] == [("b.xml", "malformed")]
    nothing = backfill(spark.createDataFrame([], SCHEMA), root, "small_register")
    assert [d.count() for d in nothing] == [0, 0, 0] and spark.table("small_register").count() == 0


def test_archive_files_give_the_same_members(spark, tmp_path, monkeypatch):
    damaged = bytearray(packed([("a", b"abc")], zipfile.ZIP_STORED))
    damaged[32] ^= 1
    files = {"один 100%25.zip": packed([("x", b"1"), ("папка/", b""), ("папка/y", b""), ("x", b"2" * 90000)]),
             "damaged.zip": bytes(damaged), "cut.zip": packed([("a", b"x")])[:-9], "no files.zip": packed([])}
    with monkeypatch.context() as m:  # sizes and places in the fields for large archives
        m.setattr(zipfile, "ZIP64_LIMIT", 0)
        files["large fields.zip"] = packed([("a", b"abc" * 50), ("b", b"d")])
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    columns = "archive", "member", "index", "n_bytes", "crc", "content"
    got = expand_archive_files(list_archives(spark, str(tmp_path))).select(*columns)
    held = spark.createDataFrame(list(files.items()), "archive string, content binary")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expand_archives(held).select(*columns).collect()))


def test_archive_over_4_gb_is_read_by_many_tasks(spark, tmp_path):
    # The file has holes: it takes hardly any disk.
    path, gap = tmp_path / "large.zip", 150 << 20
    members = {f"{i}.xml": b"%d" % i * 1000 for i in range(30)}
    with open(path, "wb") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
            z.start_dir += gap
    assert path.stat().st_size > 4 << 30
    got = (expand_archive_files(list_archives(spark, str(tmp_path))).filter("member IS NOT NULL")
           .withColumn("task", F.spark_partition_id()).collect())
    assert {r.member: bytes(r.content) for r in got} == members
    assert len({r.task for r in got}) > 10


def test_backfill_from_files_equals_backfill_from_the_table(spark, tmp_path):
    rows = [(1, DAY, "one.zip", HOUR, packed([("a.xml", register_file("7700000001"))])),
            (2, DAY, "one.zip", HOUR + dt.timedelta(hours=1), packed([("a.xml", register_file("7700000002")), ("b.xml", b"<a>")])),
            (3, DAY, "one.zip", HOUR + dt.timedelta(hours=2), b"PK")]
    for archive_id, day, name, fetched_at, content in rows:
        folder = tmp_path / f"release_date={day}" / f"fetched_at={fetched_at}".replace(":", "%3A") / f"archive_id={archive_id}"
        folder.mkdir(parents=True)
        (folder / name).write_bytes(content)
    root = f"{spark.conf.get('spark.checkpoint.dir')}/backfill-test-files"
    from_files = backfill(archives_in_folder(spark, str(tmp_path)), root, "register_from_files")
    from_table = backfill(spark.createDataFrame(rows, SCHEMA), root, "register_from_table")
    assert [r.inn_ul for r in from_files.register.collect()] == ["7700000002"]
    for a, b in zip(from_files, from_table):
        assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_tables_check_their_column_widths(spark, tmp_path):
    create_table(spark, "narrow_codes", "code VARCHAR(3), n INT", str(tmp_path / "t"))
    append_rows(spark.sql("SELECT 1 AS n, 'abc' AS code"), "narrow_codes")
    with pytest.raises(Exception, match="(?i)length"):
        append_rows(spark.sql("SELECT 1 AS n, 'abcd' AS code"), "narrow_codes")
    assert [tuple(r) for r in spark.table("narrow_codes").collect()] == [("abc", 1)]


def test_large_values_reach_python_in_small_batches(spark):
    """A task holds few of them at a time, however many there are."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n_bytes": [batch.nbytes]})

    session.prepare(spark)
    files = spark.range(0, 40, 1, 1).select(F.expr("CAST(repeat('x', 1000000) AS BINARY)").alias("content"))
    batches = [r.n_bytes for r in files.mapInArrow(sizes, "n_bytes long").collect()]
    assert sum(batches) >= 40_000_000 and max(batches) < 10_000_000
