"""Comparing a Spark result with rows from another source as multisets."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def assert_same(spark_df, other_rows, columns=None):
    cols = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    exp = rows_of(other_rows, cols)
    missing, extra = exp - got, got - exp
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def duck(data_dir, sql, tables):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]
