"""Audit of the history, numbers with a typing slip, and workbooks that can't be read, on rows made up here."""

import datetime as dt
import io
import random
import zipfile

from regsnap.operators.checklist import load_workbooks
from regsnap.operators.clients import audit_history, mistyped_inns

DAY = dt.date(2021, 5, 10)


def test_history_audit(spark):
    matched = spark.createDataFrame([(DAY, i, "7", 2, None, "f") for i in range(1, 6)],
                                    "release_date date, institution_id long, inn string, category int, included_on date, source_file string")
    clients = spark.createDataFrame([(1, DAY), (2, DAY), (3, DAY), (4, dt.date(2021, 5, 11)), (5, dt.date(2000, 1, 1))], "institution_id long, opened_on date")
    old = dt.date(2020, 1, 1)
    history = spark.createDataFrame([(1, "7", 2, old, None), (2, "7", 1, old, None), (2, "7", 1, old, None), (3, "7", 2, old, DAY), (5, "7", 1, old, None), (5, "7", 2, DAY, None)],
                                    "institution_id long, inn string, category int, date_start date, date_end date")
    assert sorted(map(tuple, audit_history(matched, clients, history).collect())) == [
        (DAY, 2, "7", "category_differs", 2, 1, "f"), (DAY, 3, "7", "not_in_history", 2, None, "f")]


def slip(a, b):
    if len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b))):
        return "missing"
    if len(b) + 1 == len(a) and any(a[:i] + a[i + 1:] == b for i in range(len(a))):
        return "extra"
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    if len(differ) == 1:
        return "wrong"
    return "swapped" if len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]] else None


def test_typing_slips(spark):
    r = random.Random(6)
    number = lambda: "".join(r.choice("0123") for _ in range(r.randint(1, 6)))
    known, used = {number() for _ in range(150)}, [(r.choice("ab"), number()) for _ in range(200)]
    want = {(s, a, b, slip(a, b)) for s, a in used if a not in known for b in known if slip(a, b)}
    got = mistyped_inns(spark.createDataFrame(used, "source string, inn string"), spark.createDataFrame([(k,) for k in known], "inn string")).collect()
    assert sorted((x.source, x.inn, x.candidate, x.slip) for x in got) == sorted(want) and len({w[3] for w in want}) == 4
    assert all(x.n_candidates == sum(w[:2] == (x.source, x.inn) for w in want) for x in got)


def workbook(rows, sheet="Лист1"):
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="{sheet}" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Target="s.xml"/></Relationships>')
        cells = "".join(f'<row r="{n}">' + "".join(f'<c r="{c}{n}"><v>{v}</v></c>' for c, v in row.items()) + "</row>" for n, row in rows.items())
        z.writestr("xl/s.xml", f"<worksheet {main}><sheetData>{cells}</sheetData></worksheet>")
    return out.getvalue()


def test_damaged_workbooks_are_listed(spark):
    good = workbook({3: {"A": 1}, 4: {"A": 1, "D": 2, "F": "7.0", "M": 44806.4}, 5: {"A": 2}, 7: {"A": 3}})
    damaged = bytearray(good)
    damaged[good.index(b"44806")] ^= 1
    files = [(1, "good", good), (2, "good", good), (1, "cut", good[:300]), (1, "damaged", bytes(damaged)), (1, "other", workbook({}, "x")), (1, "empty", workbook({})), (1, "none", None)]
    uploads = spark.createDataFrame([(1, "31.12.2022 0:00:00"), (2, "01.01.2023")], "upload_id long, period_end_text string")
    got = load_workbooks(spark.createDataFrame(files, "upload_id long, file string, content binary"), uploads)
    assert got.columns == ["upload_id", "file", "error", "row_no", "inn", "category", "included_on", "excluded_on", "period_end"]
    rows = [tuple(r) for r in got.collect()]
    day, first, second = dt.date(2022, 9, 2), dt.date(2022, 12, 31), dt.date(2023, 1, 1)
    assert sorted(rows, key=str) == sorted([
        (1, "good", None, 4, "7", 2, day, None, first), (1, "good", None, 5, None, None, None, None, first),
        (2, "good", None, 4, "7", 2, day, None, second), (2, "good", None, 5, None, None, None, None, second),
        *((1, name, error, *[None] * 6) for name, error in (("cut", "damaged"), ("damaged", "damaged"), ("other", "no_sheet"), ("none", "damaged")))], key=str)
