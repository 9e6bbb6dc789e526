"""Run a query's reference SQL in DuckDB and compare it with the Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from importlib import resources

import duckdb

TABLES = ("web_sessions", "funnel_steps", "opportunity_advice", "product_hits", "products")


def reference_sql(name: str) -> str:
    return resources.files("funnelscope.plans").joinpath("sql", f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return resources.files("funnelscope.plans").joinpath("sql", f"{name}.sql").is_file()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalize(v) for v in r) for r in cur.fetchall()]


def normalize(v):
    """Make Spark and DuckDB values comparable: structs as tuples, UTC-naive times."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, tables_dir: str, name: str, ordered: bool = True, digits: int | None = None) -> None:
    """The Spark result equals the reference SQL's, column for column and row for row.

    ``digits`` rounds floats first, for results whose last bits depend on the order of a sum.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, reference_sql(name))
    assert s_cols == d_cols, f"{name}: columns {s_cols} != {d_cols}"
    if digits is not None:
        s_rows, d_rows = ([tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows] for rows in (s_rows, d_rows))
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), f"{name}: {len(s_rows)} rows, reference has {len(d_rows)}"
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert a == b, f"{name}: row {i} differs:\n spark {a}\n ref   {b}"
