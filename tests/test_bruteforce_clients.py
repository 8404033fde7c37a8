"""Client-side and register-quality jobs against plain-Python versions over the same inputs."""

import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from compare import assert_same
from datadirs import data_root
from test_bruteforce import dmy
from test_loader import _candidates
from xml_oracle import parse
from regsnap import tables
from regsnap.plans import clients, register
from regsnap.plans.common import first_release, snapshots

STRIP = " \u00a0"


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def records(d):
    out = []
    for (r, m), (la, fk, c) in _candidates(d).items():
        reason, n, fid, recs = parse(bytes(c))
        for pos, rec in enumerate(recs, start=1):
            out.append(dict(rec, release_date=r, source_file=m, file_id=fid, position=pos, accepted=reason is None))
    return out


def test_register_records(spark, d, records):
    cols = ["release_date", "source_file", "file_id", "position", "included_raw", "category_raw", "n_ip", "n_org",
            "inn_ip", "inn_ul", "org_name", "region_code"]
    assert_same(register.register_records(spark, d), [{c: r[c] for c in cols} for r in records])


def test_tax_id_anomalies(spark, d, records):
    exp = []
    for r in records:
        a = ("both" if r["n_ip"] and r["n_org"] else "neither" if not r["n_ip"] and not r["n_org"]
             else "repeated_child" if r["n_ip"] > 1 or r["n_org"] > 1 else None)
        if a:
            exp.append({"release_date": r["release_date"], "source_file": r["source_file"], "position": r["position"],
                        "anomaly": a, "n_ip": r["n_ip"], "n_org": r["n_org"]})
    assert_same(register.tax_id_anomalies(spark, d), exp)


def test_enrich_clients(spark, d, records):
    inst = tables.read_table(spark, d, "institutions").select("institution_id", "inn", "name").toPandas()
    best = {}
    for r in records:
        if not r["accepted"]:
            continue
        for col, kind in (("inn_ip", "ip"), ("inn_ul", "org")):
            inn = r[col]
            if inn:
                key = (r["release_date"], r["source_file"], r["position"], kind == "ip")
                if inn not in best or key > best[inn][0]:
                    best[inn] = (key, kind, r)
    exp = []
    for i, inn, name in zip(inst["institution_id"], inst["inn"], inst["name"]):
        t = inn.strip(STRIP) if isinstance(inn, str) else ""
        if not t or t not in best:
            continue
        _, kind, r = best[t]
        org = r["org_name"] if kind == "org" else None
        cat = r["category_raw"].strip() if r["category_raw"] is not None else None
        exp.append({"institution_id": i, "latest_release": r["release_date"], "reg_kind": kind, "org_name": org,
                    "region_code": r["region_code"], "category": int(cat) if cat and re.fullmatch(r"[+-]?\d+", cat) else None,
                    "name_matches": None if org is None else org.strip(STRIP).upper() == name.strip(STRIP).upper()})
    assert_same(clients.enrich_clients_from_register(spark, d), exp)


def test_lookup_status_and_duplicates(spark, d):
    snap = snapshots(spark, d).toPandas()
    inst = tables.read_table(spark, d, "institutions").select("institution_id", "inn").toPandas()
    keys = {x.strip(STRIP) for x in inst["inn"] if isinstance(x, str) and x.strip(STRIP)}
    exp = []
    for r in snap.itertuples():
        for v in (r.inn_ip, r.inn_ul):
            if v in keys:
                exp.append({"inn": v, "release_date": r.release_date, "inn_ip": r.inn_ip, "inn_ul": r.inn_ul,
                            "included_raw": r.included_raw, "category": r.category, "source_file": r.source_file})
    assert_same(clients.lookup_register_by_inn(spark, d), exp)
    occ = defaultdict(list)
    for r in snap.itertuples():
        for v in (r.inn_ip, r.inn_ul):
            if v:
                occ[(r.release_date, v)].append(r)
    dup = [{"release_date": k[0], "inn": k[1], "n_rows": len(v), "n_files": len({x.source_file for x in v}),
            "n_categories": len({x.category for x in v})} for k, v in occ.items() if len(v) > 1]
    from regsnap.plans import analytics
    assert_same(analytics.register_duplicate_inns(spark, d), dup)
    # client status: matched category per release
    keyed = {}
    for (rel, inn), rows in occ.items():
        b = max(rows, key=lambda x: (dmy(x.included_raw) or pd.Timestamp.min.date(), dmy(x.included_raw) is not None,
                                     x.source_file, x.category))
        keyed[(rel, inn)] = b.category
    rels = sorted({r for r, _ in occ})
    status = []
    for i, inn in zip(inst["institution_id"], inst["inn"]):
        t = inn.strip(STRIP) if isinstance(inn, str) else ""
        for rel in rels:
            cat = keyed.get((rel, t)) if t else None
            status.append({"institution_id": i, "release_date": rel, "in_register": cat is not None, "category": cat})
    assert_same(clients.client_register_status(spark, d), status)


def test_inclusion_date_quality_and_load_summary(spark, d):
    snap = snapshots(spark, d).toPandas()
    counts = defaultdict(int)
    for r in snap.itertuples():
        t = r.included_raw
        full = re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", t) is not None
        short = re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", t) is not None
        real = dmy(t) is not None
        form = "dd.MM.yyyy" if full and real else "short" if short and real else "no_such_day" if short else "other"
        counts[(r.release_date, form)] += 1
    assert_same(register.inclusion_date_quality(spark, d),
                [{"release_date": a, "form": b, "n_rows": n} for (a, b), n in counts.items()])
    r0 = first_release(spark, d)
    files = [(m, parse(bytes(c))) for (r, m), (la, fk, c) in _candidates(d).items() if r == r0]
    exp = [{"release_date": r0, "level": "file", "source_file": m, "n_rows": n if reason is None else 0,
            "accepted": reason is None, "files_attempted": None} for m, (reason, n, _, _) in files]
    exp.append({"release_date": r0, "level": "total", "source_file": None, "n_rows": sum(e["n_rows"] for e in exp),
                "accepted": None, "files_attempted": len(files)})
    assert_same(register.load_summary(spark, d), exp)


def test_files_before_failure(spark, d):
    r0 = first_release(spark, d)
    files = sorted(((m, parse(bytes(c))) for (r, m), (la, fk, c) in _candidates(d).items() if r == r0),
                   key=lambda x: x[0].encode("utf-8"))
    exp, total = [], 0
    for m, (reason, n, _, _) in files:
        if reason is not None:
            break
        total += n
        exp.append({"release_date": r0, "source_file": m, "n_rows": n, "running_rows": total})
    assert_same(register.files_before_failure(spark, d), exp)
