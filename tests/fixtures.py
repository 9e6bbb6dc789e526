"""Small session tables built in the tests, with the traps the reports must handle.

All visitors, amounts and codes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from funnelscope.sources.schema import SESSION_SCHEMA

_T0 = dt.datetime(2016, 9, 1, 12, 0, 0)


def session(
    visit_id: int,
    visitor: str | None,
    date: str,
    device: str | None,
    medium: str | None,
    country: str | None,
    actions: list[str] | None,
    transactions: int | None,
    micros: int | None,
    exported_at: dt.datetime | None = None,
    hit_numbers: list[int] | None = None,
):
    """One session row in the declared session schema."""
    hits = None
    if actions is not None:
        numbers = hit_numbers or list(range(1, len(actions) + 1))
        hits = [
            (n, 1000 * n, "PAGE", (f"/p/{n}",), (a, None)) for n, a in zip(numbers, actions)
        ]
    return (
        visit_id,
        visitor,
        1,
        _T0,
        date,
        exported_at or _T0,
        (device, "browser", "os"),
        (medium, "source", "campaign"),
        (country, "city"),
        (len(actions or []), None, transactions, micros, micros),
        hits,
    )


# The edge table: one row per trap. Dates 20160801 to 20170801 select a..f.
EDGE_ROWS = [
    # first day, repeated hit, two transactions
    session(1, "a", "20160801", "desktop", "(none)", "US", ["2", "2", "3", "5"], 2, 30_000_000),
    # last day, one visitor in two mediums
    session(2, "a", "20170801", "desktop", "organic", "US", ["2"], None, None),
    # hits out of order
    session(3, "b", "20160901", "desktop", "organic", "CA", ["3", "2"], None, None, hit_numbers=[2, 1]),
    # country with no revenue
    session(4, "c", "20160901", "mobile", "organic", "CA", ["2"], None, None),
    # purchase with no hits, and a rounding tie (10.005 dollars)
    session(5, "d", "20160902", "mobile", "(none)", "US", [], 1, 10_005_000),
    # NULL hit array, purchase with no revenue
    session(6, "e", "20160902", "mobile", "(none)", "US", None, 1, None),
    # no first step, NULL country, explicit zero transactions
    session(7, "f", "20160903", "tablet", "(not set)", None, ["3", "5"], 0, None),
    # one day too early and one too late
    session(8, "g", "20160731", "desktop", "cpc", "US", ["2", "3", "5"], 1, 99_000_000),
    session(9, "h", "20170802", "desktop", "cpc", "US", ["2", "3", "5"], 1, 99_000_000),
]

EDGE_START, EDGE_END = "20160801", "20170801"


def sessions_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, SESSION_SCHEMA)


def edge_sessions(spark: SparkSession) -> DataFrame:
    return sessions_df(spark, EDGE_ROWS)


def empty_sessions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SESSION_SCHEMA)
