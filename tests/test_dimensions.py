"""Derived segment dimensions: week, weekday and hour of the local calendar, landing page, visit type."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.functions import measures
from funnelscope.operators import segments
from tests.fixtures import session, sessions_df


def _with_visit_number(row, n):
    return row[:2] + (n,) + row[3:]


def test_week_starts_on_monday(spark):
    days = [
        ("20231231", "20231225"),  # a Sunday belongs to the week before
        ("20240101", "20240101"),  # a Monday starts its own week
        ("20240107", "20240101"),
        ("20240229", "20240226"),  # leap day
        ("20241231", "20241230"),  # the week runs into the next year
        ("20240230", None),  # not a calendar day
        ("2024-01-01", None),  # not yyyyMMdd text
        ("", None),
    ]
    df = spark.createDataFrame([(d,) for d, _ in days], "date string")
    got = [tuple(r) for r in df.select("date", measures.week_start().alias("w")).collect()]
    assert got == days


def test_visit_type_splits_first_visits(spark):
    df = spark.createDataFrame([(1,), (2,), (37,), (None,)], "visitNumber long")
    got = [r.t for r in df.select(measures.visit_type().alias("t")).collect()]
    assert got == ["new", "returning", "returning", "returning"]


def test_visit_type_conversion_counts_a_visitor_in_both_rows(spark):
    # Made-up visitors: "a" views on a first visit and buys on a return visit;
    # "b" only visits once; one returning session has no visitor id.
    rows = [
        _with_visit_number(session(1, "a", "20240105", "desktop", "organic", "US", ["2"], None, None), 1),
        _with_visit_number(session(2, "a", "20240106", "desktop", "organic", "US", ["2", "5"], 1, 25_000_000), 2),
        _with_visit_number(session(3, "b", "20240106", "mobile", "(none)", "US", ["2"], None, None), 1),
        _with_visit_number(session(4, None, "20240107", "mobile", "(none)", "US", ["2"], 2, 10_000_000), 3),
    ]
    out = [tuple(r) for r in segments.visit_type_conversion(sessions_df(spark, rows)).collect()]
    assert out == [
        ("new", 2, 2, 0, 0.0, None, None, 2, 0, 0.0),
        ("returning", 2, 1, 3, 150.0, 35.0, 11.67, 1, 1, 100.0),
    ]


def test_weekly_trend_sums_days_and_counts_visitors_once(spark):
    # Made-up visitor "a" comes on two days of the same week.
    rows = [
        session(1, "a", "20240101", "desktop", "organic", "US", ["2"], None, None),
        session(2, "a", "20240107", "desktop", "organic", "US", ["2"], 1, 5_000_000),
        session(3, "b", "20240108", "mobile", "(none)", "US", [], None, None),
    ]
    out = segments.weekly_conversion_trend(sessions_df(spark, rows))
    assert [tuple(r) for r in out.collect()] == [
        ("20240101", 2, 1, 1, 50.0, 5.0, 5.0),
        ("20240108", 1, 1, 0, 0.0, None, None),
    ]
    assert out.columns[0] == "week_start"
    assert out.where(F.col("week_start").isNull()).count() == 0


def test_iso_weekday_of_the_local_day(spark):
    days = [
        ("20240101", 1),  # a Monday
        ("20240107", 7),  # a Sunday
        ("20240229", 4),  # leap day, a Thursday
        ("20240230", None),  # not a calendar day
        ("", None),
    ]
    df = spark.createDataFrame([(d,) for d, _ in days], "date string")
    got = [tuple(r) for r in df.select("date", measures.iso_weekday().alias("w")).collect()]
    assert got == days


def test_local_hour_ignores_the_session_time_zone(spark):
    utc = dt.timezone.utc
    starts = [
        (dt.datetime(2024, 1, 1, 0, 30, tzinfo=utc), 16),  # UTC midnight is 16:00 the day before
        (dt.datetime(2024, 1, 1, 8, 0, tzinfo=utc), 0),
        (dt.datetime(2024, 7, 1, 7, 59, 59, tzinfo=utc), 23),  # no daylight saving
        (dt.datetime(1969, 12, 31, 23, 0, tzinfo=utc), 15),  # before the epoch
        (None, None),
    ]
    schema = T.StructType([T.StructField("visitStartTime", T.TimestampType())])
    df = spark.createDataFrame([(t,) for t, _ in starts], schema)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.h for r in df.select(measures.local_hour().alias("h")).collect()]
            assert got == [h for _, h in starts], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_landing_page_is_the_lowest_numbered_hit(spark):
    hit = T.StructType(
        [
            T.StructField("hitNumber", T.LongType()),
            T.StructField("page", T.StructType([T.StructField("pagePath", T.StringType())])),
        ]
    )
    schema = T.StructType([T.StructField("hits", T.ArrayType(hit))])
    cases = [
        ([(3, ("/c",)), (1, ("/a",)), (2, ("/b",))], "/a"),  # stored out of order
        ([(None, ("/z",)), (5, ("/e",))], "/e"),  # unnumbered hits are skipped
        ([(1, ("/y",)), (1, ("/x",))], "/x"),  # a tie goes to the smallest path
        ([(1, (None,)), (1, ("/p",))], "/p"),  # a NULL path loses a tie
        ([(1, (None,)), (2, ("/q",))], None),  # the first page may have no path
        ([(1, None)], None),  # nor a page at all
        ([None, (2, ("/n",))], "/n"),  # NULL hits are skipped
        ([(None, ("/u",))], None),  # no numbered hit
        ([], None),
        (None, None),
    ]
    df = spark.createDataFrame([(h,) for h, _ in cases], schema)
    got = [r.p for r in df.select(measures.landing_page().alias("p")).collect()]
    assert got == [p for _, p in cases]


def _with_pageviews(row, pageviews):
    totals = row[9]
    return row[:9] + ((totals[0], pageviews) + totals[2:],) + row[10:]


def test_depth_buckets_double_in_width(spark):
    # Made-up sessions, one per pageview count.
    counts = [0, 1, 2, 3, 4, 7, 8, 31, 32, 500, None]
    rows = [
        _with_pageviews(session(i, f"v{i}", "20240105", "desktop", "organic", "US", ["2"], None, None), pv)
        for i, pv in enumerate(counts)
    ]
    out = segments.depth_conversion(sessions_df(spark, rows))
    got = [(r.min_pageviews, r.depth, r.total_sessions) for r in out.collect()]
    assert got == [
        (0, "0", 1),
        (1, "1", 1),
        (2, "2-3", 2),
        (4, "4-7", 2),
        (8, "8-15", 1),
        (16, "16-31", 1),
        (32, "32+", 2),
        (None, None, 1),
    ]


def test_repeat_purchase_rate_counts_visits_not_transactions(spark):
    # Made-up visitors: "a" buys twice in one visit and once in another,
    # "b" buys once, "c" never buys; a visit with no visitor id buys and is left out.
    rows = [
        session(1, "a", "20240105", "desktop", "organic", "US", ["2"], 2, 10_000_000),
        session(2, "a", "20240106", "desktop", "organic", "US", ["2"], 1, 5_000_000),
        session(3, "b", "20240106", "mobile", "(none)", "US", [], 1, None),
        session(4, "b", "20240107", "mobile", "(none)", "US", [], 0, None),
        session(5, "c", "20240107", "mobile", "(none)", "US", ["2"], None, None),
        session(6, None, "20240107", "mobile", "(none)", "US", ["2"], 3, 1_000_000),
    ]
    got = [tuple(r) for r in segments.repeat_purchase_rate(sessions_df(spark, rows)).collect()]
    assert got == [(2, 1, 50.0, 3, 1.5)]
    empty = segments.repeat_purchase_rate(sessions_df(spark, []))
    assert [tuple(r) for r in empty.collect()] == [(0, 0, None, 0, None)]
