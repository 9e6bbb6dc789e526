"""Conversion, revenue and share reports per segment.

Segments are raw values of a session field: case and white space matter,
NULL is its own group, and ``(none)`` or ``(not set)`` are ordinary values.
Every function takes a session DataFrame already restricted to a date range
and returns a small report DataFrame; nothing is collected to the driver.

Windows without a partition key appear only over aggregated rows (one per
segment), never over sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions import measures
from funnelscope.functions.rounding import (
    aov_cents,
    cents_to_double,
    exact,
    money_r2,
    percent_cents,
    percent_r2,
    r2,
)
from funnelscope.functions.steps import VIEW_CODE, hit_step, purchase_step
from funnelscope.operators.rollup import segment_totals, step_column, visitor_rollup

# Output column name of each dimension in segment reports.
SEGMENT_LABELS = {
    "device": "device_type",
    "browser": "browser",
    "operating_system": "operating_system",
    "medium": "traffic_medium",
    "country": "country",
    "date": "date",
    "source": "traffic_source",
    "campaign": "campaign",
    "visit_type": "visit_type",
    "week": "week_start",
    "weekday": "iso_weekday",
    "local_hour": "local_hour",
    "landing_page": "landing_page",
    "depth": "min_pageviews",
}

# English day names in ISO order, Monday (1) to Sunday (7).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Sketch size of the approximate distinct counts: 2^14 buckets per sketch.
APPROX_LG_K = 14


def _all_rows() -> Window:
    """A window over every row: used only on aggregated rows, one per segment."""
    return Window.partitionBy()


def _keys(by: Sequence[str]) -> list[Column]:
    return [F.col(d).alias(SEGMENT_LABELS[d]) for d in by]


def _key_order(by: Sequence[str]) -> list[Column]:
    return [F.col(SEGMENT_LABELS[d]).asc_nulls_last() for d in by]


def conversion_pct(tx: Column, sessions: Column) -> Column:
    return percent_r2(tx, sessions)


def dataset_overview(sessions: DataFrame) -> DataFrame:
    """One row: sessions, distinct visitors and the first and last day."""
    return sessions.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct(measures.visitor()).alias("unique_users"),
        F.min(measures.DATE).alias("earliest_date"),
        F.max(measures.DATE).alias("latest_date"),
    )


def session_share(sessions: DataFrame, by: str = "device") -> DataFrame:
    """Each segment's sessions and share of all sessions; sessions descending."""
    t = segment_totals(sessions, [[by]])
    return t.select(
        *_keys([by]),
        F.col("sessions").alias("total_sessions"),
        percent_r2(F.col("sessions"), F.sum("sessions").over(_all_rows())).alias("percentage"),
    ).orderBy(F.col("total_sessions").desc(), *_key_order([by]))


def overall_conversion(sessions: DataFrame) -> DataFrame:
    """One row: sessions, transactions, conversion and revenue."""
    t = sessions.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum(measures.transactions()).alias("total_transactions"),
        F.sum(measures.revenue_micros()).alias("_rev"),
    )
    return t.select(
        "total_sessions",
        "total_transactions",
        conversion_pct(F.col("total_transactions"), F.col("total_sessions")).alias("conversion_rate_pct"),
        money_r2(F.col("_rev")).alias("total_revenue_usd"),
    )


def conversion_rows(
    totals: DataFrame,
    by: Sequence[str],
    sessions_over: int | None = None,
    with_revenue: bool = True,
) -> DataFrame:
    """Conversion columns from per-segment totals (sessions, transactions, revenue_micros)."""
    if sessions_over is not None:
        totals = totals.where(F.col("sessions") > F.lit(sessions_over))
    cols = [
        *_keys(by),
        F.col("sessions").alias("total_sessions"),
        F.col("transactions"),
        conversion_pct(F.col("transactions"), F.col("sessions")).alias("conversion_rate_pct"),
    ]
    if with_revenue:
        cols.append(money_r2(F.col("revenue_micros")).alias("revenue_usd"))
    return totals.select(*cols)


def segment_conversion(
    sessions: DataFrame,
    by: Sequence[str],
    sessions_over: int | None = None,
    with_revenue: bool = True,
) -> DataFrame:
    """Sessions, transactions, conversion (and revenue) per segment, unsorted.

    ``sessions_over`` keeps only segments with strictly more sessions.
    """
    return conversion_rows(segment_totals(sessions, [list(by)]), by, sessions_over, with_revenue)


def medium_conversion(sessions: DataFrame) -> DataFrame:
    """Conversion per traffic medium, no floor; sessions descending."""
    return segment_conversion(sessions, ["medium"], with_revenue=False).orderBy(
        F.col("total_sessions").desc(), *_key_order(["medium"])
    )


def medium_revenue_from(totals: DataFrame) -> DataFrame:
    """The medium revenue report from per-medium totals."""
    return conversion_rows(totals, ["medium"]).orderBy(
        F.col("conversion_rate_pct").desc_nulls_last(), *_key_order(["medium"])
    )


def medium_revenue(sessions: DataFrame) -> DataFrame:
    """Conversion and revenue per traffic medium, no floor; conversion descending."""
    return medium_revenue_from(segment_totals(sessions, [["medium"]]))


def country_conversion_from(totals: DataFrame, sessions_over: int = 200) -> DataFrame:
    """The country conversion report from per-country totals."""
    return conversion_rows(totals, ["country"], sessions_over=sessions_over).orderBy(
        F.col("revenue_usd").desc_nulls_last(), *_key_order(["country"])
    )


def country_conversion(sessions: DataFrame, sessions_over: int = 200) -> DataFrame:
    """Conversion and revenue per country above a session floor; revenue descending."""
    return country_conversion_from(segment_totals(sessions, [["country"]]), sessions_over)


def performance_rows(r: DataFrame, by: Sequence[str]) -> DataFrame:
    """The six session measures from visitor rollup rows of one segmentation."""
    return r.select(
        *_keys(by),
        F.col("sessions").alias("total_sessions"),
        F.col("users").alias("unique_users"),
        F.col("transactions"),
        conversion_pct(F.col("transactions"), F.col("sessions")).alias("conversion_rate_pct"),
        money_r2(F.col("revenue_micros")).alias("revenue_usd"),
        cents_to_double(aov_cents(F.col("revenue_micros"), F.col("transactions"))).alias("aov_usd"),
    )


def segment_performance(sessions: DataFrame, by: Sequence[str]) -> DataFrame:
    """All six session measures per segment, unsorted.

    Users are exact distinct visitors; one visitor may count in several
    segments.
    """
    return performance_rows(visitor_rollup(sessions, [list(by)]), by)


def device_performance_from(r: DataFrame) -> DataFrame:
    """The device performance report from per-device visitor rollup rows."""
    return performance_rows(r, ["device"]).orderBy(F.col("revenue_usd").desc_nulls_last(), *_key_order(["device"]))


def device_performance(sessions: DataFrame) -> DataFrame:
    """All measures per device category; revenue descending, NULLs last."""
    return device_performance_from(visitor_rollup(sessions, [["device"]]))


def performance_by(sessions: DataFrame, by: Sequence[str]) -> DataFrame:
    """All measures per segment, ordered by the segment keys."""
    return segment_performance(sessions, by).orderBy(*_key_order(by))


def daily_conversion_trend(sessions: DataFrame) -> DataFrame:
    """Sessions, users, transactions, conversion, revenue and AOV per day."""
    p = segment_performance(sessions, ["date"])
    return p.select(
        "date",
        "total_sessions",
        "unique_users",
        F.col("transactions").alias("total_transactions"),
        "conversion_rate_pct",
        F.col("revenue_usd").alias("total_revenue_usd"),
        "aov_usd",
    ).orderBy("date")


def weekly_conversion_trend(sessions: DataFrame) -> DataFrame:
    """The daily trend rolled up to ISO weeks (Monday to Sunday) of the local calendar.

    Weeks are keyed by their Monday as ``yyyyMMdd`` text; the first and last
    weeks of a range may hold fewer than seven days. Visitors are distinct
    within the week, so a week's users are not the sum of its days' users.
    """
    p = segment_performance(sessions, ["week"])
    return p.select(
        "week_start",
        "total_sessions",
        "unique_users",
        F.col("transactions").alias("total_transactions"),
        "conversion_rate_pct",
        F.col("revenue_usd").alias("total_revenue_usd"),
        "aov_usd",
    ).orderBy(F.col("week_start").asc_nulls_last())


def weekday_conversion(sessions: DataFrame) -> DataFrame:
    """All measures per day of the week of the local calendar, Monday first.

    Visitors are distinct within the weekday, across all weeks of the range.
    """
    p = segment_performance(sessions, ["weekday"])
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return p.select(
        "iso_weekday",
        F.element_at(names, F.col("iso_weekday")).alias("weekday"),
        *[c for c in p.columns if c != "iso_weekday"],
    ).orderBy(F.col("iso_weekday").asc_nulls_last())


def hourly_conversion(sessions: DataFrame) -> DataFrame:
    """All measures per hour of the day at which visits began, on the store's clock."""
    return performance_by(sessions, ["local_hour"])


def landing_page_performance(sessions: DataFrame) -> DataFrame:
    """All measures per landing page; most sessions first, then page path.

    Visits with no numbered hit form the NULL landing page row.
    """
    return segment_performance(sessions, ["landing_page"]).orderBy(
        F.col("total_sessions").desc(), F.col("landing_page").asc_nulls_last()
    )


def _depth_label(floor: Column) -> Column:
    """``1``, ``2-3``, ... ``32+`` for a depth bucket's lower bound; ``0`` below one pageview."""
    out = F.when(floor == F.lit(0), F.lit("0"))
    floors = measures.DEPTH_FLOORS
    for lo, hi in zip(floors, floors[1:]):
        text = str(lo) if hi - 1 == lo else f"{lo}-{hi - 1}"
        out = out.when(floor == F.lit(lo), F.lit(text))
    return out.when(floor == F.lit(floors[-1]), F.lit(f"{floors[-1]}+"))


def depth_conversion(sessions: DataFrame) -> DataFrame:
    """All measures per session depth bucket (pageviews 1, 2-3, 4-7, 8-15, 16-31, 32+).

    Sessions with no recorded pageview count form the NULL bucket, last.
    """
    p = segment_performance(sessions, ["depth"])
    return p.select(
        "min_pageviews",
        _depth_label(F.col("min_pageviews")).alias("depth"),
        *[c for c in p.columns if c != "min_pageviews"],
    ).orderBy(F.col("min_pageviews").asc_nulls_last())


def repeat_purchase_rate(sessions: DataFrame) -> DataFrame:
    """One row: visitors who bought, visitors who bought in two or more visits, and their share.

    A visit with a transaction is a purchase visit; a visitor's purchase visits
    are counted in one visitor-keyed aggregation (map-side partial counts, so
    a visitor with a large share of all rows moves as one row per task).
    Sessions with no visitor id are not visitors and are left out.
    """
    per_visitor = (
        sessions.where(measures.visitor().isNotNull())
        .groupBy(measures.VISITOR)
        .agg(F.count_if(measures.purchased()).alias("_buys"))
    )
    totals = per_visitor.agg(
        F.count_if(F.col("_buys") >= 1).alias("purchasers"),
        F.count_if(F.col("_buys") >= 2).alias("repeat_purchasers"),
        F.coalesce(F.sum("_buys"), F.lit(0).cast("long")).alias("purchase_visits"),
    )
    return totals.select(
        "purchasers",
        "repeat_purchasers",
        percent_r2(F.col("repeat_purchasers"), F.col("purchasers")).alias("repeat_rate_pct"),
        "purchase_visits",
        r2(F.col("purchase_visits"), F.col("purchasers")).alias("visits_per_purchaser"),
    )


def visit_type_conversion(sessions: DataFrame) -> DataFrame:
    """First visits against returning visits: conversion, revenue and funnel ends.

    A session is ``new`` when its visitNumber is 1. A visitor with both kinds
    of visit counts in both rows. ``viewers`` viewed a product and
    ``purchasers`` bought, each in a session of that kind; the completion
    rate is purchasers over viewers. One pruned scan and one visitor-level
    shuffle produce every column.
    """
    steps = (hit_step(1, "view", VIEW_CODE), purchase_step(2, "purchase"))
    r = visitor_rollup(sessions, [["visit_type"]], steps)
    viewers, purchasers = F.col(step_column(0)), F.col(step_column(1))
    return r.select(
        "visit_type",
        F.col("sessions").alias("total_sessions"),
        F.col("users").alias("unique_users"),
        F.col("transactions"),
        conversion_pct(F.col("transactions"), F.col("sessions")).alias("conversion_rate_pct"),
        money_r2(F.col("revenue_micros")).alias("revenue_usd"),
        cents_to_double(aov_cents(F.col("revenue_micros"), F.col("transactions"))).alias("aov_usd"),
        viewers.alias("viewers"),
        purchasers.alias("purchasers"),
        percent_r2(purchasers, viewers).alias("completion_rate_pct"),
    ).orderBy("visit_type")


def top_segments(
    sessions: DataFrame,
    by: Sequence[str] = ("device", "medium"),
    sessions_over: int = 200,
    k: int = 10,
) -> DataFrame:
    """The k best-converting segments above a session floor.

    Ties on the rounded conversion go to the segment keys ascending, NULLs
    last, so the membership of the top k is deterministic.
    """
    return (
        segment_conversion(sessions, by, sessions_over=sessions_over)
        .orderBy(F.col("conversion_rate_pct").desc_nulls_last(), *_key_order(by))
        .limit(k)
    )


def conversion_per_user(sessions: DataFrame, by: str = "device") -> DataFrame:
    """Transactions per distinct visitor per segment, with revenue and AOV."""
    r = visitor_rollup(sessions, [[by]])
    return r.select(
        *_keys([by]),
        F.col("users").alias("unique_users"),
        F.col("transactions"),
        percent_r2(F.col("transactions"), F.col("users")).alias("user_conversion_pct"),
        money_r2(F.col("revenue_micros")).alias("revenue_usd"),
        cents_to_double(aov_cents(F.col("revenue_micros"), F.col("transactions"))).alias("aov_usd"),
    ).orderBy(*_key_order([by]))


def _shares(sessions: DataFrame, by: str) -> DataFrame:
    t = segment_totals(sessions, [[by]])
    return t.select(
        *_keys([by]),
        F.col("sessions").alias("_seg_sessions"),
        F.col("revenue_or_zero").alias("_seg_revenue"),
        F.sum("sessions").over(_all_rows()).alias("_all_sessions"),
        F.sum("revenue_or_zero").over(_all_rows()).alias("_all_revenue"),
    )


def revenue_imbalance(sessions: DataFrame, by: str = "device") -> DataFrame:
    """Share of sessions against share of revenue, and their ratio.

    The ratio is taken from the unrounded shares:
    ``(s / S) / (r / R) = s * R / (S * r)``.
    """
    t = _shares(sessions, by)
    label = SEGMENT_LABELS[by]
    return t.select(
        label,
        percent_r2(F.col("_seg_sessions"), F.col("_all_sessions")).alias("session_share_pct"),
        percent_r2(F.col("_seg_revenue"), F.col("_all_revenue")).alias("revenue_share_pct"),
        r2(
            exact(F.col("_seg_sessions")) * exact(F.col("_all_revenue")),
            exact(F.col("_all_sessions")) * exact(F.col("_seg_revenue")),
        ).alias("imbalance_ratio"),
    ).orderBy(*_key_order([by]))


def revenue_concentration(sessions: DataFrame, by: str = "country") -> DataFrame:
    """Each segment's share of all sessions and of all revenue; revenue share descending."""
    t = _shares(sessions, by)
    return t.select(
        SEGMENT_LABELS[by],
        percent_r2(F.col("_seg_sessions"), F.col("_all_sessions")).alias("session_share_pct"),
        percent_r2(F.col("_seg_revenue"), F.col("_all_revenue")).alias("revenue_share_pct"),
    ).orderBy(F.col("revenue_share_pct").desc_nulls_last(), *_key_order([by]))


def conversion_gap(sessions: DataFrame, by: str = "device", benchmark: str = "desktop") -> DataFrame:
    """How many times the benchmark segment's conversion exceeds each segment's.

    Both conversion rates are rounded first; NULL when a segment converts
    nothing or the benchmark has no sessions.
    """
    t = segment_totals(sessions, [[by]])
    conv = percent_cents(F.col("transactions"), F.col("sessions"))
    t = t.select(*_keys([by]), conv.alias("_c"))
    label = SEGMENT_LABELS[by]
    bench = F.max(F.when(F.col(label) == F.lit(benchmark), F.col("_c"))).over(_all_rows())
    return t.select(
        label,
        cents_to_double(F.col("_c")).alias("conversion_rate_pct"),
        r2(bench, F.col("_c")).alias("gap_ratio"),
    ).orderBy(*_key_order([by]))


def zero_conversion_segments(sessions: DataFrame, by: str = "country", sessions_over: int = 500) -> DataFrame:
    """Segments with more sessions than the floor and no transaction at all."""
    t = segment_totals(sessions, [[by]])
    return (
        t.where((F.col("sessions") > F.lit(sessions_over)) & (F.col("transactions") == 0))
        .select(*_keys([by]), F.col("sessions").alias("total_sessions"))
        .orderBy(F.col("total_sessions").desc(), *_key_order([by]))
    )


def segment_extremes(
    sessions: DataFrame, by: Sequence[str] = ("device", "medium"), sessions_over: int = 200
) -> DataFrame:
    """The best and the worst converting segment above a session floor.

    Ties go to the segment keys ascending, NULLs last, in both directions.
    One qualifying segment fills both rows; none gives no rows.
    """
    t = segment_conversion(sessions, by, sessions_over=sessions_over)
    keys = _key_order(by)
    best = Window.orderBy(F.col("conversion_rate_pct").desc_nulls_last(), *keys)
    worst = Window.orderBy(F.col("conversion_rate_pct").asc_nulls_last(), *keys)
    ranked = t.select(
        "*", F.row_number().over(best).alias("_best"), F.row_number().over(worst).alias("_worst")
    ).where((F.col("_best") == 1) | (F.col("_worst") == 1))
    tags = F.array_compact(
        F.array(
            F.when(F.col("_best") == 1, F.lit("best")),
            F.when(F.col("_worst") == 1, F.lit("worst")),
        )
    )
    labels = [SEGMENT_LABELS[d] for d in by]
    return (
        ranked.select(F.explode(tags).alias("extreme"), *labels, "conversion_rate_pct")
        .orderBy("extreme")
    )


def approx_unique_users(sessions: DataFrame, by: str = "device", lg_config_k: int = APPROX_LG_K) -> DataFrame:
    """Exact sessions and estimated distinct visitors per segment.

    The estimate is a HyperLogLog sketch per segment, merged across tasks, so
    no visitor id is shuffled and memory per segment is fixed by
    ``lg_config_k`` (14 gives about 0.8% relative standard error).
    """
    return (
        sessions.groupBy(measures.dimension(by))
        .agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.hll_sketch_estimate(F.hll_sketch_agg(measures.visitor(), lg_config_k)).alias("approx_unique_users"),
        )
        .select(F.col(by).alias(SEGMENT_LABELS[by]), "total_sessions", "approx_unique_users")
        .orderBy(F.col("total_sessions").desc(), *_key_order([by]))
    )
