"""More jobs checked against plain-Python versions over the same inputs."""

import datetime as dt
import os
import re
from collections import defaultdict

import duckdb
import pandas as pd
import pytest

from compare import assert_same
from datadirs import data_root
from test_bruteforce import _Table
from xml_oracle import declared, parse
from regsnap import tables
from regsnap.plans import checklist, clients, register
from regsnap.plans.common import snapshots

STRIP = " \u00a0"


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "odd")


def meta_rows(spark, d):
    pdf = tables.read_table(spark, d, "release_pages").select("page_id", "fetched_at", "status", "html").toPandas()
    out = []
    for pid, ts, status, html in zip(pdf["page_id"], pdf["fetched_at"], pdf["status"], pdf["html"]):
        p = _Table()
        p.feed(html or "")
        rows = [["".join(c) for c in r] for r in p.rows if r]
        if not p.done and not p.rows:
            err = "no_table"
        elif any(len(r) != 3 for r in rows):
            err = "cell_count"
        else:
            kv = {}
            for r in rows:
                kv[r[0]] = r[2]
            err = None if ("8" in kv and "12" in kv) else "missing_key"
        ok = err is None
        out.append({"page_id": pid, "fetched_at": ts, "status": status,
                    "link": kv.get("8") if ok else None, "date_last_change": kv.get("12") if ok else None, "error": err})
    return out


def test_client_inn_quality_and_format(spark, d):
    inst = tables.read_table(spark, d, "institutions").select("institution_id", "inn").toPandas()
    snap = snapshots(spark, d).toPandas()
    reg = set(snap["inn_ip"]) | set(snap["inn_ul"])
    reg.discard("")
    holders = defaultdict(int)
    for inn in inst["inn"]:
        if isinstance(inn, str) and inn.strip(STRIP):
            holders[inn.strip(STRIP)] += 1
    exp = []
    for i, inn in zip(inst["institution_id"], inst["inn"]):
        if not isinstance(inn, str):
            s = "null"
        elif not inn.strip(STRIP):
            s = "empty"
        elif inn != inn.strip(STRIP):
            s = "padded"
        elif holders[inn] > 1:
            s = "shared"
        elif not re.fullmatch(r"[0-9]{10}|[0-9]{12}", inn):
            s = "bad_form"
        elif inn not in reg:
            s = "unknown"
        else:
            s = "ok"
        exp.append({"institution_id": i, "inn_state": s})
    assert_same(clients.client_inn_quality(spark, d), exp)

    def state(inn):
        if len(inn) not in (10, 12):
            return "bad_length"
        if not re.fullmatch(r"[0-9]+", inn):
            return "non_digit"
        dg = [int(c) for c in inn]
        chk = lambda w: sum(a * b for a, b in zip(w, dg)) % 11 % 10
        if len(inn) == 10:
            return "ok" if chk([2, 4, 10, 3, 5, 9, 4, 6, 8]) == dg[9] else "bad_checksum"
        ok = chk([7, 2, 4, 10, 3, 5, 9, 4, 6, 8]) == dg[10] and chk([3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8]) == dg[11]
        return "ok" if ok else "bad_checksum"

    vals = {("register", x) for x in reg} | {("clients", x.strip(STRIP)) for x in inst["inn"]
                                             if isinstance(x, str) and x.strip(STRIP)}
    assert_same(clients.inn_format_audit(spark, d), [{"source": s, "inn": x, "state": state(x)} for s, x in vals])


def test_release_completeness_and_encodings(spark, d):
    f = duckdb.sql(f"SELECT file_key, release_date, member, landed_at, content FROM '{d}/register_files.parquet'").df()
    f["release_date"] = f["release_date"].dt.date
    starts = f.groupby("release_date")["landed_at"].min().sort_index()
    nxt = dict(zip(starts.index[:-1], starts.values[1:]))
    exp, enc = [], defaultdict(lambda: [0, 0])
    for r, part in f.groupby("release_date"):
        xml = part[part["member"].str.endswith(".xml")]
        best = xml.sort_values(["landed_at", "file_key"]).groupby("member").tail(1)
        res = [parse(bytes(c)) for c in best["content"]]
        acc = [x for x in res if x[0] is None]
        late = 0
        for m, g in xml.groupby("member"):
            late += r in nxt and all(t >= nxt[r] for t in g["landed_at"])
        exp.append({"release_date": r, "n_candidates": len(best), "n_accepted": len(acc),
                    "n_rejected": len(best) - len(acc), "n_rows": sum(x[1] for x in acc), "n_late": late,
                    "last_landed_at": part["landed_at"].max()})
        for c in best["content"]:
            c = bytes(c)
            e = enc[(r, declared(c) or "none", c.startswith(b"\xef\xbb\xbf"))]
            e[0] += 1
            e[1] += len(c)
    assert_same(register.release_completeness(spark, d), exp)
    assert_same(register.member_encoding_census(spark, d),
                [{"release_date": a, "declared": b, "bom": c, "n_files": n, "n_bytes": s} for (a, b, c), (n, s) in enc.items()])


def test_monthly_categories(spark, d):
    h = clients.replay_release_history(spark, d).toPandas()
    rels = sorted({r[0] for r in snapshots(spark, d).select("release_date").distinct().collect()})
    ends = sorted({(pd.Timestamp(r) + pd.offsets.MonthEnd(0)).date() for r in rels})
    exp = []
    for e in ends:
        v = h[(h["date_start"] <= e) & (h["date_end"].isna() | (h["date_end"] > e))]
        for i, part in v.groupby("institution_id"):
            b = part.sort_values(["date_start", "category", "inn"]).iloc[-1]
            exp.append({"month_end": e, "institution_id": i, "inn": b["inn"], "category": b["category"]})
    assert_same(clients.monthly_client_categories(spark, d), exp)


def test_checklist_vs_register(spark, d):
    cl = checklist.checklist_rows_all(spark, d).toPandas()
    from test_bruteforce import states
    st, rels = states(spark, d)
    exp = []
    for r in cl.itertuples():
        p = r.period_end
        if pd.isna(r.included_on) or not r.included_on <= p or not (pd.isna(r.excluded_on) or r.excluded_on > p):
            continue
        rr = max([x for x in rels if x <= p], default=None)
        inn = r.inn.strip() if isinstance(r.inn, str) else None
        cat = st.get((rr, inn), {}).get("category")
        lc = None if pd.isna(r.category) else int(r.category)
        status = "not_in_register" if cat is None else ("match" if cat == lc else "category_mismatch")
        exp.append({"upload_id": r.upload_id, "row_no": r.row_no, "inn": inn, "list_category": lc,
                    "register_release": rr, "register_category": cat, "status": status})
    assert_same(checklist.checklist_vs_register(spark, d), exp)
