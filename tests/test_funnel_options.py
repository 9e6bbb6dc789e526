"""Funnels with steps, media, order values and advice of the caller's choice, and the plans behind funnels."""

import pytest
from pyspark.sql import functions as F

from funnelscope.operators import funnels
from funnelscope.plans import queries
from tests.fixtures import session, sessions_df

# Made-up visits: three visitors view, two start checkout, one buys for 20 dollars.
ROWS = [
    session(1, "a", "20240105", "desktop", "podcast", "US", ["2", "3", "5"], 1, 20_000_000),
    session(2, "b", "20240105", "mobile", "organic", "US", ["2", "5"], None, None),
    session(3, "c", "20240106", "mobile", None, "US", ["2"], None, None),
]


def test_a_stored_funnel_may_have_any_number_of_steps(spark):
    steps = spark.range(1, 66).select(
        F.lit("long").alias("funnel_name"), F.col("id").alias("step_order"), F.concat(F.lit("s"), "id").alias("step_label"),
        F.lit("hit").alias("signal"), F.lit("2").alias("action_type"),
    )
    got = funnels.configured_funnel(sessions_df(spark, ROWS), steps, "long").collect()
    assert [r.users for r in got] == [3] * 65


def test_the_medium_cross_tab_has_every_medium(spark):
    got = funnels.funnel_pivot(sessions_df(spark, ROWS), "medium", None)
    assert got.columns == ["step_order", "funnel_step", "NULL", "organic", "podcast"]
    assert [tuple(r)[2:] for r in got.collect()] == [(1, 1, 1), (0, 0, 1), (0, 1, 1), (0, 0, 1)]


@pytest.mark.parametrize("name", ["checkout_funnel", "device_funnel", "medium_funnel"])
def test_funnels_scan_once_and_read_only_their_fields(spark, sf0001, name):
    report = {"device_funnel": lambda s: funnels.segment_funnel(s, ["device"]), "medium_funnel": lambda s: funnels.segment_funnel(s, ["medium"])}
    s = queries.load_sessions(spark, sf0001)
    plan = report.get(name, funnels.checkout_funnel)(s)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "pagePath" not in plan and "Python" not in plan and "Generate explode" not in plan
