"""Edge cases of the loader, the page reader, the checklist and the date helpers, on small
inputs built here. All register contents, INNs and names below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regsnap.functions.dates import expected_release_date, serial_to_date
from regsnap.functions.text import node_text
from regsnap.operators import checklist as K
from regsnap.operators import pages as PG
from regsnap.operators import snapshot as S

R = dt.date(2022, 9, 10)
HEAD = '<?xml version="1.0" encoding="utf-8"?>\n'


def doc(date="10.08.2016", cat="1", body=""):
    attrs = (f' ДатаВклМСП="{date}"' if date is not None else "") + (f' КатСубМСП="{cat}"' if cat is not None else "")
    return f"<Документ{attrs}>{body}</Документ>"


IP = '<ИПВклМСП ИННФЛ="{0}"/>'
ORG = '<ОргВклМСП ИННЮЛ="{0}" НаимОрг="ООО &quot;Тест&quot;"/>'


def xml(*docs, root_attrs=' ИдФайл="F1"'):
    return (HEAD + f"<Файл{root_attrs}>" + "".join(docs) + "</Файл>").encode("utf-8")


def landed(spark, files):
    rows = [(i + 1, R, "a.zip", name, dt.datetime(2022, 9, 10, 1, i), content) for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_key bigint, release_date date, archive string, member string, "
                                       "landed_at timestamp, content binary")


def load(spark, files):
    v = S.validated_members(landed(spark, files))
    return S.snapshot(v), v


def test_children_neither_both_and_repeated(spark):
    snap, _ = load(spark, [("a.xml", xml(doc(body=""), doc(body=IP.format("111") + ORG.format("222")),
                                          doc(body=IP.format("333") + IP.format("444"))))])
    got = sorted((r.inn_ip, r.inn_ul) for r in snap.collect())
    assert got == sorted([("", ""), ("111", "222"), ("333", "")])


def test_repeated_records_and_impossible_date_kept(spark):
    d = doc(date="31.02.2022", body=IP.format("111"))
    snap, _ = load(spark, [("a.xml", xml(d, d))])
    rows = snap.collect()
    assert len(rows) == 2 and all(r.included_raw == "31.02.2022" for r in rows)


def test_wrapper_records_ignored_and_cp1251_equals_utf8(spark):
    wrapped = "<Обёртка>" + doc(body=IP.format("999")) + "</Обёртка>"
    body = (f"<Файл ИдФайл=\"F1\">{wrapped}{doc(body=ORG.format('222'))}</Файл>")
    utf = (HEAD + body).encode("utf-8")
    cp = ('<?xml version="1.0" encoding="windows-1251"?>\n' + body).encode("cp1251")
    bom = b"\xef\xbb\xbf" + utf
    snap, v = load(spark, [("u.xml", utf), ("c.xml", cp), ("b.xml", bom)])
    got = {(r.source_file, r.inn_ip, r.inn_ul) for r in snap.collect()}
    assert got == {(f, "", "222") for f in ("u.xml", "c.xml", "b.xml")}


@pytest.mark.parametrize("content,reason", [
    (xml(doc(body="<ИПВклМСП/>")), "missing_inn"),
    (xml(doc(date=None, body=IP.format("1"))), "missing_date"),
    (xml(doc(cat=None, body=IP.format("1"))), "missing_category"),
    (xml(doc(cat="x", body=IP.format("1"))), "bad_category"),
    (xml(doc(body=IP.format("1" * 21))), "too_long"),
    (xml(doc(date="10.08.2016 ", body=IP.format("1"))), "too_long"),
    (xml(doc(body=IP.format("1")))[:-12], "malformed"),
    (xml(doc(body=IP.format("1"))) + b"junk", "malformed"),
    (b"", "empty"),
    (xml(), "no_records"),
    (HEAD.encode() + "<Опись><Файл Имя=\"x.xml\"/></Опись>".encode("utf-8"), "no_records"),
    ('<?xml version="1.0" encoding="utf-8"?><Файл/>'.encode("utf-8")[:-2] + b"\xff>", "malformed"),
])
def test_rejected_files(spark, content, reason):
    good = xml(doc(body=IP.format("123")))
    snap, v = load(spark, [("bad.xml", content), ("good.xml", good)])
    rej = {r.source_file: r.reason for r in S.rejected_files(v).collect()}
    assert rej == {"bad.xml": reason}
    assert {r.source_file for r in snap.collect()} == {"good.xml"}


def test_only_lower_case_xml_suffix(spark):
    c = xml(doc(body=IP.format("1")))
    snap, v = load(spark, [("a.xml", c), ("B.XML", c), ("notes.txt", b"text")])
    assert [r.member for r in v.collect()] == ["a.xml"]


def test_later_copy_wins(spark):
    rows = [(1, R, "a.zip", "a.xml", dt.datetime(2022, 9, 10), xml(doc(body=IP.format("1")))),
            (2, R, "a.zip", "a.xml", dt.datetime(2022, 9, 11), xml(doc(body=IP.format("2"))))]
    df = spark.createDataFrame(rows, "file_key bigint, release_date date, archive string, member string, "
                                     "landed_at timestamp, content binary")
    assert [r.inn_ip for r in S.load_release_snapshot(df).collect()] == ["2"]


def test_files_before_failure(spark):
    d = doc(body=IP.format("1"))
    _, v = load(spark, [("a.xml", xml(d, d, d)), ("b.xml", xml(d, d)), ("c.xml", xml()), ("d.xml", xml(d, d, d, d))])
    got = [(r.source_file, r.n_rows, r.running_rows) for r in S.files_before_failure(v).orderBy("source_file").collect()]
    assert got == [("a.xml", 3, 3), ("b.xml", 2, 5)]


def test_node_text(spark):
    df = spark.createDataFrame([("a <b> b</b>",), (None,), ("&nbsp;10.09.2001 &amp; x",), ("&#1040;&#x411;",)], "h string")
    assert [r[0] for r in df.select(node_text(F.col("h"))).collect()] == ["ab", "", "10.09.2001 & x", "АБ"]


def page(rows_html, cls="border_table"):
    return f'<html><table class="other"><tr><td>1</td></tr></table><table class="x {cls}">{rows_html}</table></html>'


def test_release_metadata(spark):
    ok = page("<tr><th>№</th></tr><tr><td>8</td><td>n</td><td><a href='/u'>https://e.org/a.zip</a></td></tr>"
              "<tr><td>12</td><td>n</td><td>01.01.2000</td></tr><tr><td> 12 </td><td>n</td><td><b>10.09.2022</b></td></tr>")
    two = page("<tr><td>9</td><td>x</td></tr><tr><td>8</td><td>n</td><td>l</td></tr><tr><td>12</td><td>n</td><td>d</td></tr>")
    missing = page("<tr><td>8</td><td>n</td><td>l</td></tr>")
    none = page("<tr><td>8</td><td>n</td><td>l</td></tr>", cls="data_table")
    pages = spark.createDataFrame([(1, ok), (2, two), (3, missing), (4, none)], "page_id bigint, html string") \
        .withColumn("fetched_at", F.current_timestamp())
    got = {r.page_id: (r.link, r.date_last_change, r.error) for r in PG.release_metadata(pages).collect()}
    assert got == {1: ("https://e.org/a.zip", "10.09.2022", None), 2: (None, None, "cell_count"),
                   3: (None, None, "missing_key"), 4: (None, None, "no_table")}


def test_expected_release_date_and_due_check(spark):
    df = spark.createDataFrame([(dt.date(2022, 9, 3),)], "d date")
    assert df.select(expected_release_date(F.col("d"))).first()[0] == dt.date(2022, 9, 10)
    meta = spark.createDataFrame([(1, dt.datetime(2022, 9, 12), "l", "11.09.2022", None)],
                                 "page_id bigint, fetched_at timestamp, link string, date_last_change string, error string")
    ledger = spark.createDataFrame([("10.08.2022",)], "release_text string")
    assert PG.due_check(meta, ledger, dt.date(2022, 9, 20)).first()["action"] == "not_published"


def sheet(spark, rows):
    return (spark.createDataFrame([(1, "Лист1", r, c) for r, c in rows],
                                  "upload_id bigint, sheet string, row_no int, cells array<string>"),
            spark.createDataFrame([(1, "w.xlsx", dt.datetime(2022, 10, 1), "u", "30.09.2022 9:51:23")],
                                  "upload_id bigint, workbook string, uploaded_at timestamp, uploaded_by string, "
                                  "period_end_text string"))


def row(n, inn="0123456789", cat="1", inc="44806.41"):
    cells = [str(n), "n", "k", cat, "77", inn] + [None] * 6 + [inc]
    return cells


@pytest.mark.parametrize("rows,expected", [
    ([(4, row(1)), (5, row(2)), (6, [None]), (7, row(4))], [4, 5]),
    ([(4, row(1)), (5, row(2)), (7, row(4))], [4, 5]),
    ([(4, [""]), (5, row(2))], []),
    ([(4, None), (5, row(2))], []),
])
def test_take_until_blank(spark, rows, expected):
    s, u = sheet(spark, [(1, ["title"]), (2, None), (3, ["h"])] + rows)
    cl = K.upload_checklist(s, u)
    assert [r.row_no for r in cl.orderBy("row_no").collect()] == expected


def test_checklist_values_and_default_date(spark):
    s, u = sheet(spark, [(4, row(1, cat="x", inc="01.12.2022"))])
    r = K.upload_checklist(s, u).first()
    assert (r.category, r.included_on, r.period_end) == (None, dt.date(2022, 12, 1), dt.date(2022, 9, 30))
    assert K.default_report_date(K.upload_checklist(s, u), u, dt.date(2022, 10, 5)).first()[0] == "30.09.2022"
    empty, u2 = sheet(spark, [(4, None)])
    assert K.default_report_date(K.upload_checklist(empty, u2), u2, dt.date(2022, 10, 5)).first()[0] == "05.10.2022"


def test_serial_date(spark):
    df = spark.createDataFrame([(44806.41,)], "x double")
    assert df.select(serial_to_date(F.col("x"))).first()[0] == dt.date(2022, 9, 2)


def test_table_without_data_rows_is_missing_key(spark):
    pages = spark.createDataFrame([(1, page("<tr><th>№</th><th>a</th></tr>"))], "page_id bigint, html string") \
        .withColumn("fetched_at", F.current_timestamp())
    assert PG.release_metadata(pages).first()["error"] == "missing_key"


def test_components_of_a_long_chain(spark):
    from regsnap.operators.graph import connected_components
    # Made-up ids 100..159 linked in a chain: id i and id i+1 share INN "c<i>"; 200 and 201 apart.
    edges = [(100 + i, f"c{i}") for i in range(59)] + [(101 + i, f"c{i}") for i in range(59)] + [(200, "x"), (201, "x")]
    e = spark.createDataFrame(edges, "institution_id bigint, inn string")
    nodes = spark.createDataFrame([(i,) for i in list(range(100, 160)) + [200, 201, 300]], "institution_id bigint")
    got = {r.institution_id: r.group_id for r in connected_components(nodes, e).collect()}
    assert all(got[i] == 100 for i in range(100, 160))
    assert got[200] == got[201] == 200 and got[300] == 300


def test_line_ends_are_no_part_of_numbers_and_dates(spark):
    from regsnap.functions.dates import date_text_form, sheet_date
    from regsnap.functions.inn import inn_state, is_well_formed
    df = spark.createDataFrame([("7707083893", "10.02.2022", "44806"), ("770708389\n", "10.02.2022\n", "44806\n\n"), ("7707083893\n", "1.2.2022\n", "x")], "inn string, day string, cell string")
    got = [tuple(r) for r in df.select(inn_state(F.col("inn")), is_well_formed(F.col("inn")), date_text_form("day"), sheet_date("cell").isNotNull()).collect()]
    assert got == [("ok", True, "dd.MM.yyyy", True), ("non_digit", False, "other", True), ("bad_length", False, "other", False)]


def test_a_release_without_single_number_rows_counts(spark):
    from regsnap.operators import entities as E
    rows = [("2022-01-10", "1", ""), ("2022-02-10", "1", "2"), ("2022-03-10", "1", "")]
    snapshot = spark.createDataFrame([(dt.date.fromisoformat(d), a, b, "1.1.2020", 1, "f") for d, a, b in rows],
                                     "release_date date, inn_ip string, inn_ul string, included_raw string, category int, source_file string")
    diff = E.release_diff(E.entity_states(snapshot), E.release_index(snapshot)).orderBy("release_date").collect()
    assert [(r.release_date.month, r.change) for r in diff] == [(2, "left"), (3, "entered")]
