"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for p in Path(data_dir).glob("*.parquet"):
        con.execute(f"create view {p.stem} as select * from read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def canon_rows(rows):
    out = [tuple(canon(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duckdb_rows(data_dir, sql)
    got = canon_rows(spark_df.collect())
    exp = canon_rows(expected)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    diff = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
