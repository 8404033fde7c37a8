"""The Spark loader against a brute-force standard-library reading of every landed member,
and jobs over the snapshot against DuckDB statements over that brute-force snapshot."""

import os

import duckdb
import pandas as pd
import pytest

from compare import assert_same
from datadirs import data_root
from xml_oracle import parse
from regsnap.plans import analytics, clients, register
from regsnap.plans.common import snapshots, validated


def _candidates(d):
    rows = duckdb.connect().execute(
        f"SELECT file_key, release_date, member, landed_at, content FROM '{d}/register_files.parquet'"
        " WHERE suffix(member, '.xml')").fetchall()
    best = {}
    for fk, r, m, la, c in rows:
        if (r, m) not in best or (la, fk) > best[(r, m)][:2]:
            best[(r, m)] = (la, fk, c)
    return best


def oracle_snapshot(d):
    out, files = [], []
    for (r, m), (la, fk, c) in _candidates(d).items():
        reason, n, fid, recs = parse(bytes(c))
        files.append({"release_date": r, "member": m, "reason": reason, "n_records": n})
        if reason is None:
            for rec in recs:
                out.append({"release_date": r, "inn_ip": rec["inn_ip"] if rec["n_ip"] else "",
                            "inn_ul": rec["inn_ul"] if rec["n_org"] else "", "included_raw": rec["included_raw"],
                            "category": int(rec["category_raw"].strip()), "source_file": m, "file_id": fid})
    return pd.DataFrame(out), pd.DataFrame(files)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = os.path.join(data_root(), request.param)
    snap, files = oracle_snapshot(d)
    con = duckdb.connect()
    con.register("snapshot", snap)
    for t in ["institutions", "category_history"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, snap, files, con


def q(con, sql):
    cur = con.execute(sql)
    names = [x[0] for x in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def test_file_reasons(spark, case):
    d, snap, files, con = case
    got = validated(spark, d).select("release_date", "member", "reason", "n_records")
    assert_same(got, files.to_dict("records"))


def test_snapshot_rows(spark, case):
    d, snap, files, con = case
    assert_same(snapshots(spark, d), snap.to_dict("records"))


ENTITY_CTE = """
WITH e AS (
  SELECT release_date, CASE WHEN inn_ip <> '' THEN inn_ip ELSE inn_ul END AS inn,
         CASE WHEN inn_ip <> '' THEN 'ip' ELSE 'org' END AS kind, category, included_raw, source_file,
         try_strptime(included_raw, '%d.%m.%Y')::DATE AS included_on
  FROM snapshot WHERE (inn_ip <> '') <> (inn_ul <> '')),
s AS (
  SELECT release_date, inn, arg_max(kind, (coalesce(included_on, DATE '0001-01-01'), included_on IS NOT NULL, source_file, category)) AS kind,
         arg_max(category, (coalesce(included_on, DATE '0001-01-01'), included_on IS NOT NULL, source_file, category)) AS category
  FROM e GROUP BY 1, 2)
"""


def test_region_category_census(spark, case):
    d, snap, files, con = case
    exp = q(con, ENTITY_CTE + "SELECT release_date, substr(inn, 1, 2) AS region, kind, category, count(*) AS n_entities"
                              " FROM s GROUP BY ALL")
    assert_same(analytics.region_category_census(spark, d), exp)


def test_register_category_census(spark, case):
    d, snap, files, con = case
    exp = q(con, """SELECT release_date,
        CASE WHEN inn_ip <> '' AND inn_ul = '' THEN 'ip' WHEN inn_ul <> '' AND inn_ip = '' THEN 'org'
             WHEN inn_ip <> '' THEN 'both' ELSE 'none' END AS kind, category, count(*) AS n_rows,
        count(DISTINCT (inn_ip, inn_ul)) AS n_distinct FROM snapshot GROUP BY ALL""")
    assert_same(register.register_category_census(spark, d), exp)


def test_register_release_diff(spark, case):
    d, snap, files, con = case
    exp = q(con, ENTITY_CTE + """,
      r AS (SELECT release_date, row_number() OVER (ORDER BY release_date) AS i FROM (SELECT DISTINCT release_date FROM s)),
      si AS (SELECT s.*, r.i FROM s JOIN r USING (release_date)),
      j AS (SELECT coalesce(c.i, p.i + 1) AS i, coalesce(c.inn, p.inn) AS inn, p.category AS old_category,
                   c.category AS new_category, c.inn IS NOT NULL AS in_c, p.inn IS NOT NULL AS in_p
            FROM si c FULL OUTER JOIN si p ON c.i = p.i + 1 AND c.inn = p.inn)
      SELECT r.release_date, j.inn,
             CASE WHEN in_c AND NOT in_p THEN 'entered' WHEN in_p AND NOT in_c THEN 'left' ELSE 'recategorised' END AS change,
             old_category, new_category
      FROM j JOIN r ON r.i = j.i
      WHERE j.i >= 2 AND (in_c <> in_p OR old_category IS DISTINCT FROM new_category)""")
    assert_same(analytics.register_release_diff(spark, d), exp)


MATCH_SQL = """
WITH keys AS (
  SELECT inn, arg_max(category, (coalesce(included_on, DATE '0001-01-01'), included_on IS NOT NULL, source_file, category)) AS category,
         arg_max(included_on, (coalesce(included_on, DATE '0001-01-01'), included_on IS NOT NULL, source_file, category)) AS included_on,
         arg_max(source_file, (coalesce(included_on, DATE '0001-01-01'), included_on IS NOT NULL, source_file, category)) AS source_file
  FROM (SELECT unnest([inn_ip, inn_ul]) AS inn, category, source_file,
               try_strptime(included_raw, '%d.%m.%Y')::DATE AS included_on
        FROM snapshot WHERE release_date = (SELECT min(release_date) FROM snapshot))
  WHERE inn <> '' GROUP BY inn)
SELECT i.institution_id, keys.inn, keys.category, keys.included_on, keys.source_file
FROM institutions i JOIN keys ON trim(i.inn) = keys.inn
"""


def test_match_clients(spark, case):
    d, snap, files, con = case
    assert_same(clients.match_clients(spark, d), q(con, MATCH_SQL))


def test_detect_changes(spark, case):
    d, snap, files, con = case
    exp = q(con, """
    WITH m AS (""" + MATCH_SQL + """),
    h AS (SELECT DISTINCT institution_id, inn, category, date_start, date_end FROM category_history),
    o AS (SELECT institution_id, arg_max(inn, (date_start, category)) FILTER (WHERE date_end IS NULL) AS o_inn,
                 arg_max(category, (date_start, category)) FILTER (WHERE date_end IS NULL) AS o_cat,
                 max(date_start) FILTER (WHERE date_end IS NULL) AS o_start,
                 count(*) FILTER (WHERE date_end IS NULL) AS n_open, max(date_end) AS max_end
          FROM h GROUP BY 1),
    r AS (SELECT min(release_date) AS r FROM snapshot),
    j AS (SELECT coalesce(m.institution_id, o.institution_id) AS institution_id, m.inn, m.category, m.included_on,
                 m.source_file, m.institution_id IS NOT NULL AS in_m, coalesce(o.n_open, 0) > 0 AS has_open,
                 o.o_inn, o.o_cat, o.o_start, o.max_end FROM m FULL OUTER JOIN o USING (institution_id))
    SELECT institution_id,
      CASE WHEN in_m AND NOT has_open THEN 'added' WHEN in_m THEN 'changed' ELSE 'removed' END AS change_type,
      CASE WHEN in_m THEN inn ELSE trim(o_inn) END AS inn,
      CASE WHEN in_m THEN category ELSE o_cat END AS category,
      CASE WHEN in_m AND NOT has_open THEN greatest(coalesce(included_on, (SELECT r FROM r)), coalesce(max_end, DATE '0001-01-01'))
           WHEN in_m THEN (SELECT r FROM r) ELSE o_start END AS date_start,
      CASE WHEN NOT in_m THEN (SELECT r FROM r) END AS date_end,
      CASE WHEN in_m THEN source_file END AS source_file
    FROM j
    WHERE (in_m AND NOT has_open) OR (NOT in_m AND has_open)
       OR (in_m AND has_open AND (o_cat IS DISTINCT FROM category OR trim(o_inn) IS DISTINCT FROM inn))""")
    assert_same(clients.detect_category_changes(spark, d), exp)
