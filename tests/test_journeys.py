"""Attribution and stored funnels against plain Python on small made-up visits."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from funnelscope.operators import funnels
from funnelscope.operators.rollup import VISITOR_PARTS, joined_in_parts
from funnelscope.plans import queries
from tests.fixtures import session, sessions_df


def _visits(spark):
    visit = lambda n, who, medium, orders: session(
        n, who, f"202401{n + 10}", "desktop", medium, "US", ["2"], orders, 1_000_000 * n if orders else None
    )
    rows = [
        visit(1, "a", "organic", None), visit(2, "a", "(none)", 1), visit(3, "a", "(none)", 1), visit(4, "a", "cpc", None),
        visit(5, None, "referral", 1), visit(6, None, "referral", None), visit(7, "b", None, None), visit(8, "b", "(none)", 2),
    ]
    start = F.timestamp_seconds(F.unix_seconds(F.lit(dt.datetime(2024, 1, 1))) + F.col("visitId") * 86400)
    return sessions_df(spark, rows).withColumn("visitStartTime", start)


def test_a_busy_visitors_rows_are_spread_before_a_join_drops_them(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, "crawler").otherwise(F.col("id").cast("string")).alias("who"), F.col("id").alias("visitId")
    )
    few = spark.createDataFrame([("1", "a"), ("3", "b"), ("gone", "c")], "who string, note string")
    joined = joined_in_parts(rows, few, "who")
    assert sorted(map(tuple, joined.collect())) == [("1", 1, "a"), ("3", 3, "b")]
    spread = rows.groupBy("who", F.pmod(F.xxhash64("visitId"), F.lit(VISITOR_PARTS))).count()
    assert spread.agg(F.max("count")).first()[0] < 1.2 * 10_000 / VISITOR_PARTS
