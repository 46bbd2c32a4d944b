"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = (
    "customers", "geolocation", "customer_orders", "order_items", "payments",
    "products", "sellers", "product_updates", "order_reviews",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, ordered: bool):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(spark_df, source_dir: str, sql: str, ordered: bool = False, drop: tuple[str, ...] = ()):
    cols, expected = duckdb_rows(source_dir, sql)
    df = spark_df.drop(*drop) if drop else spark_df
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g, e = normalize(got, ordered), normalize(expected, ordered)
    assert len(g) == len(e), f"{len(g)} rows from Spark, {len(e)} from the reference"
    for a, b in zip(g, e):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"Spark {a} != reference {b}"


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y
