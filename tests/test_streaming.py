"""Streaming jobs resume from their checkpoint without losing or double-counting rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from funnelscope.operators import funnels
from funnelscope.sources.sessions import read_sessions
from funnelscope.streaming import alerts, jobs, source
from funnelscope.streaming.jobs import daily_conversion_from
from tests.fixtures import session, sessions_df


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _split(spark, sf_dir, landing):
    """Split the session rows into three arrivals: early days, late days, and repeats of early rows.

    Each arrival lands as its own folder under ``landing``; the stream reads ``landing/*``.
    """
    s = read_sessions(spark, os.path.join(sf_dir, "web_sessions.parquet"))
    first = s.where(F.col("date") < "20240701")
    second = s.where(F.col("date") >= "20240701")
    repeats = first.limit(50)
    return s, first, second, repeats


def test_daily_conversion_resumes(spark, scratch_dir, sf001):
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "daily_state")
    whole, first, second, repeats = _split(spark, sf001, landing)
    _land(first, landing, "part1")
    before = jobs.run_daily_conversion(spark, source.read_session_stream(spark, landing + "/*"), state)
    assert before.count() == first.select("date").distinct().count()
    _land(second, landing, "part2")
    _land(repeats, landing, "part3")
    got = jobs.run_daily_conversion(spark, source.read_session_stream(spark, landing + "/*"), state)
    landed_repeats = read_sessions(spark, os.path.join(landing, "part3"))
    expected_input = whole.unionByName(landed_repeats)
    expected = daily_conversion_from(
        expected_input.groupBy("date").agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.sum(F.coalesce(F.col("totals.transactions"), F.lit(0))).alias("total_transactions"),
            F.sum("totals.transactionRevenue").alias("revenue_micros"),
        )
    )
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]


def test_checkout_funnel_resumes_and_counts_users_once(spark, scratch_dir, sf001):
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "funnel_state")
    whole, first, second, repeats = _split(spark, sf001, landing)
    _land(first, landing, "part1")
    jobs.run_checkout_funnel(spark, source.read_session_stream(spark, landing + "/*", max_files_per_trigger=1), state).collect()
    _land(second, landing, "part2")
    _land(repeats, landing, "part3")
    got = jobs.run_checkout_funnel(spark, source.read_session_stream(spark, landing + "/*", max_files_per_trigger=1), state)
    expected = funnels.checkout_funnel(whole)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]


def test_a_running_job_returns_its_handle_and_current_report(spark, scratch_dir, sf0001):
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "running")
    s = read_sessions(spark, os.path.join(sf0001, "web_sessions.parquet"))
    _land(s, landing, "part1")
    assert jobs.current_checkout_funnel(spark, state).collect()[0].users == 0
    query = jobs.run_checkout_funnel(spark, source.read_session_stream(spark, landing + "/*"), state, available_now=False)
    try:
        query.processAllAvailable()
        assert jobs.current_checkout_funnel(spark, state).collect() == funnels.checkout_funnel(s).collect()
    finally:
        query.stop()


def test_alerts_are_raised_once_however_rows_arrive(spark, scratch_dir, sf001):
    s = read_sessions(spark, os.path.join(sf001, "web_sessions.parquet"))
    whole = os.path.join(scratch_dir, "whole")
    _land(s, whole, "part0")
    expected = alerts.run_alerts(spark, source.read_session_stream(spark, whole + "/*"), os.path.join(scratch_dir, "once"))
    assert expected.count() > 100
    # The same rows in four deliveries, with a stop after each; the second ends in the middle of equal arrival times.
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "resumed")
    day, seen = lambda text: F.col("exported_at") >= F.lit(text).cast("timestamp"), 0
    middle = s.where(day("2024-05-01")).agg(F.min("exported_at")).first()[0]
    parts = [
        s.where(~day("2024-03-01")), s.where(day("2024-03-01") & (F.col("exported_at") <= F.lit(middle))),
        s.where((F.col("exported_at") == F.lit(middle)) | (day("2024-05-01") & ~day("2024-09-01"))), s.where(day("2024-09-01")),
    ]
    for number, part in enumerate(parts):
        _land(part, landing, f"part{number}")
        got = alerts.run_alerts(spark, source.read_session_stream(spark, landing + "/*"), state)
        assert got.count() > seen
        seen = got.count()
    assert sorted(got.collect()) == sorted(expected.collect())


def test_a_purchase_in_time_prevents_an_alert(spark, scratch_dir):
    def arrival(visit, visitor, start, arrived, actions, transactions):
        row = list(session(visit, visitor, "20240101", "desktop", "(none)", "US", actions, transactions, None))
        row[3], row[5] = (dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in (start, arrived))
        return tuple(row)

    rows = [
        arrival(1, "left", 0, 1, ["5"], None), arrival(1, "left", 0, 9, ["5"], None),
        arrival(2, "bought", 0, 1, ["5"], None), arrival(3, "bought", 2, 25, ["2"], 1),
        arrival(4, "late", 0, 1, ["5"], None), arrival(5, "late", 2, 26, ["2"], 1),
        arrival(6, "before", 3, 4, ["5"], None), arrival(7, "before", 2, 5, ["2"], 1),
        arrival(8, "same", 0, 1, ["5"], 1), arrival(9, None, 0, 1, ["5"], None),
        # Moves the time on; its own alert is not yet due.
        arrival(10, "last", 0, 100, ["5"], None), arrival(11, "edge", 0, 76, ["5"], None),
    ]
    _land(sessions_df(spark, rows), scratch_dir, "rows")
    got = alerts.run_alerts(spark, source.read_session_stream(spark, scratch_dir + "/rows"), os.path.join(scratch_dir, "state"))
    assert sorted((r.fullVisitorId, r.visitId, r.alert_at) for r in got.collect()) == [
        ("before", 6, dt.datetime(2024, 1, 2, 4)), ("late", 4, dt.datetime(2024, 1, 2, 1)), ("left", 1, dt.datetime(2024, 1, 2, 1)),
    ]


def test_visitors_of_one_group_keep_their_own_checkouts(spark, scratch_dir, sf0001, monkeypatch):
    stream = lambda: source.read_session_stream(spark, os.path.join(sf0001, "web_sessions.parquet"))
    expected = alerts.run_alerts(spark, stream(), os.path.join(scratch_dir, "spread")).collect()
    monkeypatch.setattr(alerts, "VISITOR_GROUPS", 1)
    together = alerts.run_alerts(spark, stream(), os.path.join(scratch_dir, "together")).collect()
    assert sorted(together) == sorted(expected)
    assert len({r.fullVisitorId for r in together}) > 5
