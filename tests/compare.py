"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("review_rows", "tracked_products", "marketplaces", "herding_bands")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v + 1e-9, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalise(rows, columns, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, row)) for row in cur.fetchall()]


def diff(spark_df, con, sql, digits: int = 6):
    """Returns a description of differences, or '' when equal as row multisets."""
    names, drows = duck_rows(con, sql)
    cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in names]:
        return f"columns differ: spark {cols} vs reference {names}"
    srows = spark_rows(spark_df)
    drows = [{c: r[n] for c, n in zip(cols, names)} for r in drows]
    a, b = normalise(srows, cols, digits), normalise(drows, cols, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return (f"{sum(a.values())} spark rows vs {sum(b.values())} reference rows;\n"
            f"  only in spark: {only_a}\n  only in reference: {only_b}")
