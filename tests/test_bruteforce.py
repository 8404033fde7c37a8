"""Jobs checked against plain-Python versions computed over the same inputs."""

import datetime as dt
import math
import os
import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
import pytest

from compare import assert_same
from datadirs import data_root
from regsnap import tables
from regsnap.plans import analytics, checklist, clients, register
from regsnap.plans.common import snapshots


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "odd")


def dmy(s):
    if s is None or not re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", s):
        return None
    try:
        a, b, c = s.split(".")
        return dt.date(int(c), int(b), int(a))
    except ValueError:
        return None


def states(spark, d):
    snap = snapshots(spark, d).toPandas()
    best = {}
    for r in snap.itertuples():
        ip, ul = r.inn_ip or "", r.inn_ul or ""
        if (ip != "") == (ul != ""):
            continue
        inn = ip or ul
        key = (dmy(r.included_raw) or dt.date(1, 1, 1), dmy(r.included_raw) is not None, r.source_file, r.category)
        k = (r.release_date, inn)
        if k not in best or key > best[k][0]:
            best[k] = (key, {"kind": "ip" if ip else "org", "category": r.category, "included_raw": r.included_raw})
    rels = sorted({k[0] for k in best})
    return {k: v[1] for k, v in best.items()}, rels


def test_presence_and_transitions(spark, d):
    st, rels = states(spark, d)
    by_inn = defaultdict(dict)
    for (r, inn), v in st.items():
        by_inn[inn][rels.index(r)] = v
    spells, trans = [], defaultdict(int)
    for inn, m in by_inn.items():
        idx = sorted(m)
        runs, cur = [], [idx[0]]
        for i in idx[1:]:
            if i == cur[-1] + 1:
                cur.append(i)
            else:
                runs.append(cur)
                cur = [i]
        runs.append(cur)
        for n, run in enumerate(runs, start=1):
            cats = [m[i]["category"] for i in run]
            spells.append({"inn": inn, "spell_no": n, "first_release": rels[run[0]], "last_release": rels[run[-1]],
                           "n_releases": len(run), "category_changes": sum(a != b for a, b in zip(cats, cats[1:])),
                           "first_category": cats[0], "last_category": cats[-1]})
        for i in idx:
            if i - 1 in m:
                trans[(rels[i], m[i - 1]["category"], m[i]["category"])] += 1
    assert_same(analytics.presence_spells(spark, d), spells)
    assert_same(analytics.category_transition_matrix(spark, d),
                [{"release_date": a, "from_category": b, "to_category": c, "n_entities": n} for (a, b, c), n in trans.items()])


def test_entrants_ranking_and_rates(spark, d):
    st, rels = states(spark, d)
    present = defaultdict(set)
    for (r, inn) in st:
        present[r].add(inn)
    entrants, ranking, steps = defaultdict(int), [], {}
    for i in range(1, len(rels)):
        r, p = rels[i], rels[i - 1]
        per_region = defaultdict(int)
        for inn in present[r] - present[p]:
            v = st[(r, inn)]
            inc = dmy(v["included_raw"])
            kind = "included_on_release" if inc == r else ("older_date" if inc is not None and inc < r else "other")
            entrants[(r, v["kind"], v["category"], kind)] += 1
            per_region[inn[:2]] += 1
        top = sorted(per_region.items(), key=lambda x: (-x[1], x[0]))[:5]
        ranking += [{"release_date": r, "rank": k + 1, "region": g, "n_entrants": n} for k, (g, n) in enumerate(top)]
        base, changed = defaultdict(int), defaultdict(int)
        for inn in present[r] & present[p]:
            base[inn[:2]] += 1
            changed[inn[:2]] += st[(r, inn)]["category"] != st[(p, inn)]["category"]
        steps[i] = (base, changed)
    assert_same(analytics.new_entrants_by_release(spark, d),
                [{"release_date": a, "kind": b, "category": c, "entry_type": e, "n_entities": n}
                 for (a, b, c, e), n in entrants.items()])
    assert_same(analytics.region_entry_ranking(spark, d), ranking)
    rates = []
    for i in steps:
        window = [steps[j] for j in range(max(1, i - 2), i + 1)]
        regions = set().union(*[set(b) for b, _ in window])
        for g in regions:
            bsum = sum(b.get(g, 0) for b, _ in window)
            if bsum == 0:
                continue
            rates.append({"release_date": rels[i], "region": g, "base": steps[i][0].get(g, 0),
                          "changed": steps[i][1].get(g, 0), "rate3": sum(c.get(g, 0) for _, c in window) / bsum})
    assert_same(analytics.rolling_change_rate(spark, d), rates)


def test_cohorts_and_approx(spark, d):
    st, rels = states(spark, d)
    first = {}
    for (r, inn), v in sorted(st.items()):
        first.setdefault(inn, v)
    cohort = {inn: (dmy(v["included_raw"]).replace(day=1) if dmy(v["included_raw"]) else None) for inn, v in first.items()}
    size = defaultdict(int)
    for c in cohort.values():
        size[c] += 1
    pres = defaultdict(int)
    for (r, inn) in st:
        pres[(cohort[inn], r)] += 1
    exp = [{"cohort_month": c, "release_date": r, "cohort_size": n, "n_present": pres.get((c, r), 0),
            "share": pres.get((c, r), 0) / n} for c, n in size.items() for r in rels]
    assert_same(analytics.inclusion_cohort_retention(spark, d), exp)
    exact = defaultdict(int)
    for (r, inn) in st:
        exact[(r, inn[:2])] += 1
    got = {(x["release_date"], x["region"]): x["approx_inns"] for x in analytics.approx_distinct_inns(spark, d).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


class _Table(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.rows, self.cell, self.row, self.done = 0, [], None, None, False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table" and not self.done and self.depth == 0 and "border_table" in (a.get("class") or "").split():
            self.depth = 1
        elif self.depth and tag == "tr":
            self.row = []
            self.rows.append(self.row)
        elif self.depth and tag == "td":
            self.cell = []
            self.row.append(self.cell)

    def handle_endtag(self, tag):
        if self.depth and tag == "table":
            self.depth, self.done = 0, True
        elif tag == "td":
            self.cell = None

    def handle_data(self, data):
        if self.depth and self.cell is not None:
            self.cell.append(data.strip())


def test_identity_groups_union_find(spark, d):
    inst = tables.read_table(spark, d, "institutions").select("institution_id", "inn").toPandas()
    hist = tables.read_table(spark, d, "category_history").select("institution_id", "inn").toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    strip = lambda s: s.strip(" \u00a0") if isinstance(s, str) else None
    for df in (inst, hist):
        for i, inn in zip(df["institution_id"], df["inn"]):
            find(("id", i))
            t = strip(inn)
            if t:
                parent[find(("id", i))] = find(("inn", t))
    comp = defaultdict(list)
    for node in list(parent):
        comp[find(node)].append(node)
    exp = []
    for members in comp.values():
        ids = [v for k, v in members if k == "id"]
        inns = [v for k, v in members if k == "inn"]
        for i in ids:
            if i in set(inst["institution_id"]):
                exp.append({"institution_id": i, "group_id": min(ids), "group_size": len(ids), "n_inns": len(inns)})
    assert_same(clients.client_identity_groups(spark, d), exp)


def test_reconcile_all_uploads(spark, d):
    cl = checklist.checklist_rows_all(spark, d).toPandas()
    store = clients.replayed_store(spark, d)
    h = store.history().toPandas()
    exp = []
    strip = lambda s: s.strip(" \u00a0") if isinstance(s, str) else None
    for uid, part in cl.groupby("upload_id"):
        p = part["period_end"].iloc[0]
        lst = part[(part["included_on"] <= p) & (part["excluded_on"].isna() | (part["excluded_on"] > p))]
        hv = h[(h["opened_in"] <= p) & (h["date_start"] <= p) & (h["date_end"].isna() | (h["date_end"] > p))]
        hk = defaultdict(list)
        for r in hv.itertuples():
            hk[strip(r.inn)].append(r)
        used = set()
        for r in lst.itertuples():
            k = strip(r.inn)
            matches = hk.get(k, []) if k else []
            cat = None if pd.isna(r.category) else int(r.category)
            for m in matches:
                used.add(id(m))
                exp.append({"upload_id": uid, "inn": k, "institution_id": m.institution_id, "list_category": cat,
                            "history_category": m.category,
                            "status": "match" if cat == m.category else "category_mismatch"})
            if not matches:
                exp.append({"upload_id": uid, "inn": k, "institution_id": None, "list_category": cat,
                            "history_category": None, "status": "only_in_list"})
        for k, ms in hk.items():
            for m in ms:
                if id(m) not in used:
                    exp.append({"upload_id": uid, "inn": k, "institution_id": m.institution_id, "list_category": None,
                                "history_category": m.category, "status": "only_in_history"})
    assert_same(checklist.reconcile_all_uploads(spark, d), exp)


def test_landing_quantiles_within_rank_tolerance(spark, d):
    f = tables.read_table(spark, d, "register_files").select("release_date", "member", "landed_at").toPandas()
    f = f[f["member"].str.endswith(".xml")]
    first = f.groupby(["release_date", "member"])["landed_at"].min().reset_index()
    got = {r["release_date"]: r for r in register.landing_latency_quantiles(spark, d).collect()}
    for rel, part in first.groupby("release_date"):
        lat = sorted(((t - pd.Timestamp(rel)).total_seconds() / 3600 for t in part["landed_at"]))
        n = len(lat)
        g = got[rel]
        assert g["n_members"] == n
        for q, v in ((0.5, g["p50"]), (0.9, g["p90"]), (0.99, g["p99"])):
            ranks = [i + 1 for i, x in enumerate(lat) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
