"""Runnable reports: each function reads the tables in a folder and returns a DataFrame.

Every function takes the Spark session and the folder holding the tables
(``web_sessions``, ``funnel_steps``, ``opportunity_advice``, one Parquet file
or folder each), plus optional parameters: ``start`` and ``end`` restrict the
sessions to an inclusive ``yyyyMMdd`` range (open by default), and jobs that
write files take ``out_dir`` (a fresh folder under the session's shared
checkpoint folder by default).

Reports that are exported are written as CSV and returned as read back from
the file, so collecting them does not recompute the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.operators import (
    baskets,
    changes,
    funnels,
    intervals,
    paths,
    propensity,
    quality,
    segments,
    summaries,
    traffic,
)
from funnelscope.sources import reports, sessions, storage
from funnelscope.sources.schema import REPORT_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return storage.join(tables_dir, f"{name}.parquet")


def load_sessions(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The session table of ``tables_dir``, checked and restricted to a day range."""
    return sessions.date_range(sessions.read_sessions(spark, table_path(tables_dir, "web_sessions")), start, end)


def _advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "opportunity_advice"))


def _definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "funnel_steps"))


def _export(spark: SparkSession, report: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    folder = out_dir if out_dir is not None else storage.new_output_dir(spark, name)
    return reports.export_report(report, storage.join(folder, name), REPORT_SCHEMAS[name])


# Size and share -------------------------------------------------------------------------


def dataset_overview(spark, tables_dir, start=None, end=None):
    """Sessions, distinct visitors, and first and last day of the selected sessions."""
    return segments.dataset_overview(load_sessions(spark, tables_dir, start, end))


def device_session_share(spark, tables_dir, start=None, end=None):
    """Each device category's share of all sessions, most sessions first."""
    return segments.session_share(load_sessions(spark, tables_dir, start, end), "device")


def medium_session_share(spark, tables_dir, start=None, end=None):
    """Each traffic medium's share of all sessions, most sessions first."""
    return segments.session_share(load_sessions(spark, tables_dir, start, end), "medium")


def country_session_share(spark, tables_dir, start=None, end=None):
    """Each country's share of all sessions, most sessions first."""
    return segments.session_share(load_sessions(spark, tables_dir, start, end), "country")


# Conversion and revenue ------------------------------------------------------------------


def overall_conversion(spark, tables_dir, start=None, end=None):
    """One row: sessions, transactions, conversion rate and revenue."""
    return segments.overall_conversion(load_sessions(spark, tables_dir, start, end))


def medium_conversion(spark, tables_dir, start=None, end=None):
    """Sessions, transactions and conversion rate per traffic medium, most sessions first."""
    return segments.medium_conversion(load_sessions(spark, tables_dir, start, end))


def device_performance(spark, tables_dir, start=None, end=None, out_dir=None):
    """All session measures per device category, highest revenue first; exported as CSV."""
    report = segments.device_performance(load_sessions(spark, tables_dir, start, end))
    return _export(spark, report, "device_performance", out_dir)


def medium_revenue(spark, tables_dir, start=None, end=None, out_dir=None):
    """Conversion and revenue per traffic medium, best conversion first; exported as CSV."""
    report = segments.medium_revenue(load_sessions(spark, tables_dir, start, end))
    return _export(spark, report, "medium_revenue", out_dir)


def country_conversion(spark, tables_dir, start=None, end=None, sessions_over=200, out_dir=None):
    """Conversion and revenue per country above a session floor, highest revenue first; exported as CSV."""
    report = segments.country_conversion(load_sessions(spark, tables_dir, start, end), sessions_over)
    return _export(spark, report, "country_conversion", out_dir)


def top_device_medium_segments(spark, tables_dir, start=None, end=None, sessions_over=200, k=10):
    """The k best-converting device and medium pairs above a session floor."""
    return segments.top_segments(load_sessions(spark, tables_dir, start, end), ("device", "medium"), sessions_over, k)


def segment_extremes(spark, tables_dir, start=None, end=None, sessions_over=200):
    """The best and the worst converting device and medium pair above a session floor."""
    return segments.segment_extremes(load_sessions(spark, tables_dir, start, end), ("device", "medium"), sessions_over)


def device_medium_performance(spark, tables_dir, start=None, end=None):
    """All session measures per device category and traffic medium."""
    return segments.performance_by(load_sessions(spark, tables_dir, start, end), ["device", "medium"])


def device_browser_performance(spark, tables_dir, start=None, end=None):
    """Where a device's conversion gap sits: all measures per device category and browser."""
    return segments.performance_by(load_sessions(spark, tables_dir, start, end), ["device", "browser"])


def device_os_performance(spark, tables_dir, start=None, end=None):
    """All measures per device category and operating system."""
    return segments.performance_by(load_sessions(spark, tables_dir, start, end), ["device", "operating_system"])


def country_performance(spark, tables_dir, start=None, end=None):
    """All session measures per country."""
    return segments.performance_by(load_sessions(spark, tables_dir, start, end), ["country"])


def source_medium_performance(spark, tables_dir, start=None, end=None):
    """All session measures per traffic source and medium pair."""
    return segments.performance_by(load_sessions(spark, tables_dir, start, end), ["source", "medium"])


def campaign_performance(spark, tables_dir, start=None, end=None):
    """All session measures per campaign name, exactly as exported."""
    return segments.performance_by(load_sessions(spark, tables_dir, start, end), ["campaign"])


def daily_conversion_trend(spark, tables_dir, start=None, end=None):
    """Sessions, visitors, transactions, conversion, revenue and order value per day."""
    return segments.daily_conversion_trend(load_sessions(spark, tables_dir, start, end))


def weekly_conversion_trend(spark, tables_dir, start=None, end=None):
    """The daily trend rolled up to ISO weeks of the local calendar, keyed by their Monday."""
    return segments.weekly_conversion_trend(load_sessions(spark, tables_dir, start, end))


def weekday_conversion(spark, tables_dir, start=None, end=None):
    """All session measures per ISO day of the week of the local calendar, Monday first."""
    return segments.weekday_conversion(load_sessions(spark, tables_dir, start, end))


def hourly_conversion(spark, tables_dir, start=None, end=None):
    """All session measures per hour of the day, on the store's clock."""
    return segments.hourly_conversion(load_sessions(spark, tables_dir, start, end))


def landing_page_performance(spark, tables_dir, start=None, end=None):
    """All session measures per landing page, most sessions first."""
    return segments.landing_page_performance(load_sessions(spark, tables_dir, start, end))


def depth_conversion(spark, tables_dir, start=None, end=None):
    """All session measures per session depth bucket of pageviews."""
    return segments.depth_conversion(load_sessions(spark, tables_dir, start, end))


def repeat_purchase_rate(spark, tables_dir, start=None, end=None):
    """Visitors who bought, those who bought in two or more visits, and their share."""
    return segments.repeat_purchase_rate(load_sessions(spark, tables_dir, start, end))


def new_vs_returning_conversion(spark, tables_dir, start=None, end=None):
    """First visits against returning visits: conversion, revenue and funnel ends."""
    return segments.visit_type_conversion(load_sessions(spark, tables_dir, start, end))


def device_conversion_per_user(spark, tables_dir, start=None, end=None):
    """Transactions per distinct visitor, revenue and order value per device category."""
    return segments.conversion_per_user(load_sessions(spark, tables_dir, start, end), "device")


def medium_conversion_per_user(spark, tables_dir, start=None, end=None):
    """Transactions per distinct visitor, revenue and order value per traffic medium."""
    return segments.conversion_per_user(load_sessions(spark, tables_dir, start, end), "medium")


def device_revenue_imbalance(spark, tables_dir, start=None, end=None):
    """Each device category's session share against its revenue share."""
    return segments.revenue_imbalance(load_sessions(spark, tables_dir, start, end), "device")


def medium_revenue_imbalance(spark, tables_dir, start=None, end=None):
    """Each traffic medium's session share against its revenue share."""
    return segments.revenue_imbalance(load_sessions(spark, tables_dir, start, end), "medium")


def country_revenue_concentration(spark, tables_dir, start=None, end=None):
    """Each country's share of sessions and of revenue."""
    return segments.revenue_concentration(load_sessions(spark, tables_dir, start, end), "country")


def device_conversion_gap(spark, tables_dir, start=None, end=None, benchmark="desktop"):
    """Benchmark device conversion over each device category's conversion."""
    return segments.conversion_gap(load_sessions(spark, tables_dir, start, end), "device", benchmark)


def medium_conversion_gap(spark, tables_dir, start=None, end=None, benchmark="(none)"):
    """Benchmark medium conversion over each traffic medium's conversion."""
    return segments.conversion_gap(load_sessions(spark, tables_dir, start, end), "medium", benchmark)


def zero_conversion_countries(spark, tables_dir, start=None, end=None, sessions_over=500):
    """Countries above a session floor with no transactions."""
    return segments.zero_conversion_segments(load_sessions(spark, tables_dir, start, end), "country", sessions_over)


def approx_device_unique_users(spark, tables_dir, start=None, end=None):
    """Estimated distinct visitors per device category, from HLL sketches."""
    return segments.approx_unique_users(load_sessions(spark, tables_dir, start, end), "device")


def approx_country_unique_users(spark, tables_dir, start=None, end=None):
    """Estimated distinct visitors per country, from HLL sketches."""
    return segments.approx_unique_users(load_sessions(spark, tables_dir, start, end), "country")


# Funnels ---------------------------------------------------------------------------------


def checkout_funnel(spark, tables_dir, start=None, end=None):
    """Distinct visitors at each of the four checkout steps, with share of the top step and drop-off."""
    return funnels.checkout_funnel(load_sessions(spark, tables_dir, start, end))


def device_funnel(spark, tables_dir, start=None, end=None, out_dir=None):
    """The checkout funnel per device category, each with its own baseline; exported as CSV."""
    report = funnels.segment_funnel(load_sessions(spark, tables_dir, start, end), ["device"])
    return _export(spark, report, "device_funnel", out_dir)


def medium_funnel(spark, tables_dir, start=None, end=None):
    """The checkout funnel per traffic medium, each with its own baseline."""
    return funnels.segment_funnel(load_sessions(spark, tables_dir, start, end), ["medium"])


def country_funnel(spark, tables_dir, start=None, end=None):
    """The checkout funnel per country, each with its own baseline."""
    return funnels.segment_funnel(load_sessions(spark, tables_dir, start, end), ["country"])


def device_medium_funnel(spark, tables_dir, start=None, end=None):
    """The checkout funnel per device category and traffic medium pair."""
    return funnels.segment_funnel(load_sessions(spark, tables_dir, start, end), ["device", "medium"])


def landing_page_funnel(spark, tables_dir, start=None, end=None, sessions_over=200):
    """The checkout funnel per landing page above a session floor."""
    return funnels.landing_page_funnel(load_sessions(spark, tables_dir, start, end), sessions_over)


def configured_funnel(spark, tables_dir, start=None, end=None, funnel_name="checkout"):
    """A funnel whose steps are read from the funnel_steps table."""
    return funnels.configured_funnel(
        load_sessions(spark, tables_dir, start, end), _definitions(spark, tables_dir), funnel_name
    )


def medium_funnel_completion(spark, tables_dir, start=None, end=None):
    """Product viewers, purchasers and their ratio per traffic medium."""
    return funnels.funnel_completion(load_sessions(spark, tables_dir, start, end), "medium")


def funnel_completion_rate(spark, tables_dir, start=None, end=None):
    """Product viewers, purchasers and their ratio over all sessions."""
    return funnels.funnel_completion(load_sessions(spark, tables_dir, start, end), None)


def device_dropoff_profile(spark, tables_dir, start=None, end=None):
    """Where each device category's funnel loses most, how flat its losses are, and its last loss."""
    return funnels.dropoff_profile(load_sessions(spark, tables_dir, start, end), "device")


def medium_dropoff_profile(spark, tables_dir, start=None, end=None):
    """Where each traffic medium's funnel loses most, how flat its losses are, and its last loss."""
    return funnels.dropoff_profile(load_sessions(spark, tables_dir, start, end), "medium")


def country_dropoff_profile(spark, tables_dir, start=None, end=None, sessions_over=200):
    """Where each country's funnel loses most, for countries above a session floor."""
    return funnels.dropoff_profile(load_sessions(spark, tables_dir, start, end), "country", sessions_over=sessions_over)


def purchase_signal_audit(spark, tables_dir, start=None, end=None, action="7"):
    """Buyers found by a hit action code against buyers found by session transactions."""
    return funnels.purchase_signal_audit(load_sessions(spark, tables_dir, start, end), action)


def device_funnel_pivot(spark, tables_dir, start=None, end=None, values: Sequence[str] = ("desktop", "mobile", "tablet")):
    """Step-by-device cross-tab of funnel visitors, missing cells 0."""
    return funnels.funnel_pivot(load_sessions(spark, tables_dir, start, end), "device", values)


def medium_funnel_pivot(spark, tables_dir, start=None, end=None, values: Sequence[str] | None = None):
    """Step-by-medium cross-tab of funnel visitors, a column for every medium, missing cells 0."""
    return funnels.funnel_pivot(load_sessions(spark, tables_dir, start, end), "medium", values)


def approx_checkout_funnel(spark, tables_dir, start=None, end=None):
    """The checkout funnel with visitors estimated from HLL sketches."""
    return funnels.approx_funnel(load_sessions(spark, tables_dir, start, end))


def session_step_flags(spark, tables_dir, start=None, end=None):
    """One row per session with a flag for each checkout step it reached."""
    return funnels.session_step_flags(load_sessions(spark, tables_dir, start, end))


def _flags_table(out_dir, start, end):
    """Where the visitor flags of a day range are stored; each range has a table of its own."""
    days = [] if start is None and end is None else [start or "first", end or "last"]
    return storage.join(out_dir, "-".join(["visitor_step_flags", *days]))


def visitor_step_flags(spark, tables_dir, start=None, end=None, out_dir=None):
    """Store one row per visitor with step flags and totals, and return the stored table."""
    flags = funnels.visitor_step_flags(load_sessions(spark, tables_dir, start, end))
    target = _flags_table(out_dir or storage.new_output_dir(spark, "visitor_step_flags"), start, end)
    flags.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Money -----------------------------------------------------------------------------------


def opportunity_intervals(spark, tables_dir, start=None, end=None):
    """How far each opportunity's value, and their total, could be off by chance."""
    return intervals.opportunity_intervals(load_sessions(spark, tables_dir, start, end), _advice(spark, tables_dir))


# Journeys and products -------------------------------------------------------------------


def _visits(spark, tables_dir, described=lambda rows: rows):
    """The newest copy of every visit, or of what ``described`` makes of each row, so that only this is moved."""
    return sessions.latest_copies(described(load_sessions(spark, tables_dir)))


def _lines(spark, tables_dir):
    return spark.read.parquet(table_path(tables_dir, "product_hits"))


def cart_value_analysis(spark, tables_dir):
    """Number and value of baskets per device that were bought, left at checkout or left before."""
    return baskets.cart_values(_lines(spark, tables_dir), _visits(spark, tables_dir))


def abandoned_basket_visitors(spark, tables_dir):
    """Visitors whose last basket was never bought, with its products and value."""
    return baskets.abandoned_baskets(_lines(spark, tables_dir), _visits(spark, tables_dir))


def products_bought_together(spark, tables_dir):
    """Products bought in the same visit, and how much more often than by chance."""
    return baskets.bought_together(_lines(spark, tables_dir), _visits(spark, tables_dir))


def checkout_exit_pages(spark, tables_dir, start=None, end=None):
    """The pages on which visits end without a purchase after checkout has started."""
    visits = _visits(spark, tables_dir, baskets.checkout_parts)
    return baskets.checkout_exit_pages(sessions.date_range(visits, start, end))


def ordered_checkout_funnel(spark, tables_dir, start=None, end=None):
    """Visitors who took the purchase steps in order, beside all who took each step."""
    return baskets.ordered_checkout_funnel(load_sessions(spark, tables_dir, start, end))


def conversion_change_breakdown(
    spark, tables_dir, before: tuple[str, str] = ("20240101", "20240630"), after: tuple[str, str] = ("20240701", "20241231")
):
    """How much of a change in conversion comes from other traffic, and how much from segments converting differently."""
    return changes.conversion_change(load_sessions(spark, tables_dir), before, after)


def unusual_days(spark, tables_dir, threshold=3.5):
    """Days whose sessions, transactions or revenue are far from what their weekday and season let expect."""
    return changes.unusual_days(load_sessions(spark, tables_dir), threshold)


def leaving_page_paths(spark, tables_dir, min_pct=5):
    """Page sequences common among visits that left a basket behind, beside those that bought."""
    storage.shared_dir(spark)
    return paths.leaving_paths(_visits(spark, tables_dir, paths.basket_paths), min_pct)


def visitors_of_date_ranges(spark, tables_dir, ranges: Sequence[tuple[str, str]] | None = None, out_dir=None):
    """Visitors at each step in date ranges (every month by default), and those back from the range before.

    Daily summaries are stored in ``out_dir`` once; any range is then answered from them.
    """
    table = storage.join(out_dir or storage.new_output_dir(spark, "daily_visitors"), "daily_visitors")
    daily = summaries.stored_daily_visitors(spark, load_sessions(spark, tables_dir), table)
    return summaries.range_visitors(daily, summaries.months(daily) if ranges is None else ranges)


def purchase_propensity(spark, tables_dir, cut="20241001", out_dir=None):
    """How likely each visit from day ``cut`` on is to end in a purchase, learned from all visits before.

    The model is stored in ``out_dir``; if it already holds the one for ``cut``, that is used again.
    """
    model = storage.join(out_dir or storage.new_output_dir(spark, "purchase_propensity"), f"before_{cut}")
    storage.shared_dir(spark)
    visits = propensity.described(_visits(spark, tables_dir)).checkpoint()
    if not propensity.is_trained(spark, model):
        propensity.train(visits.where(F.col("date") < cut), model)
    return propensity.score(visits.where(F.col("date") >= cut), model)


# Data handling ---------------------------------------------------------------------------


def load_session_shards(spark, tables_dir, out_dir=None):
    """Check the raw shards, store them partitioned by day, and return the stored table."""
    target = table_path(out_dir or storage.new_output_dir(spark, "sessions_by_day"), "web_sessions")
    return sessions.load_session_shards(spark, table_path(tables_dir, "web_sessions"), target)


def load_session_deliveries(spark, tables_dir, out_dir=None, days: Sequence[str] | None = None):
    """Add each day's delivery to the stored table, and list which published days it changes."""
    target = table_path(out_dir or storage.new_output_dir(spark, "deliveries"), "web_sessions")
    return sessions.load_deliveries(spark, table_path(tables_dir, "web_sessions"), target, days)


def sessions_in_date_range(spark, tables_dir, start=None, end=None):
    """The session rows of an inclusive day range, unchanged."""
    return load_sessions(spark, tables_dir, start, end)


def flatten_hits(spark, tables_dir, start=None, end=None):
    """One row per hit with its session's identifying columns."""
    return sessions.flatten_hits(load_sessions(spark, tables_dir, start, end))


def latest_session_copies(spark, tables_dir, out_dir=None):
    """Store the newest copy of each visit and return the stored table."""
    target = storage.join(out_dir or storage.new_output_dir(spark, "latest_sessions"), "web_sessions")
    return sessions.store_latest_copies(load_sessions(spark, tables_dir), target)


def hit_action_profile(spark, tables_dir, start=None, end=None):
    """Per hit action code: hits, sessions, visitors, and visitors who bought."""
    return quality.hit_action_profile(load_sessions(spark, tables_dir, start, end))


def session_quality_profile(spark, tables_dir, start=None, end=None):
    """One row counting each data problem in the session table."""
    return quality.session_quality_profile(load_sessions(spark, tables_dir, start, end))


def full_report_run(spark, tables_dir, start=None, end=None, out_dir=None, country_floor=200):
    """Write the seven published reports as CSV files in one folder; one row per report."""
    from funnelscope.plans import report_run

    folder = out_dir or storage.new_output_dir(spark, "reports")
    return report_run.full_report_run(
        spark, load_sessions(spark, tables_dir, start, end), _advice(spark, tables_dir), folder, country_floor
    )


def automated_visitors(spark, tables_dir, start=None, end=None, min_pct=2, out_dir=None):
    """Find crawlers among the visitors, and store the sessions without them for other reports."""
    folder = out_dir or storage.new_output_dir(spark, "automated_visitors")
    found = storage.join(folder, "automated_visitors")
    chosen = load_sessions(spark, tables_dir, start, end)
    traffic.automated_visitors(chosen, min_pct).write.mode("overwrite").parquet(found)
    visitors = spark.read.parquet(found)
    target = table_path(folder, "web_sessions")
    sessions.write_sessions_by_day(traffic.without_visitors(chosen, visitors), target)
    return traffic.automated_report(visitors, sessions.read_sessions(spark, target))


def check_product_lines(spark, tables_dir, out_dir=None):
    """Store good product lines for other reports, and list faulty ones with what is wrong."""
    folder = out_dir or storage.new_output_dir(spark, "product_lines")
    checked = quality.product_line_faults(
        _lines(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "products")), load_sessions(spark, tables_dir)
    )
    faulty, good = storage.join(folder, "faulty_product_hits"), table_path(folder, "product_hits")
    storage.shared_dir(spark)
    checked = checked.checkpoint()
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(faulty)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(good)
    return spark.read.parquet(faulty)


# Streams ---------------------------------------------------------------------------------


def streaming_daily_conversion(spark, tables_dir, state_dir=None, max_files_per_trigger=None):
    """Process the session rows as a stream into a checkpointed daily table; return the report."""
    from funnelscope.streaming import jobs, source

    state = state_dir or storage.new_output_dir(spark, "daily_conversion_stream")
    stream = source.read_session_stream(spark, table_path(tables_dir, "web_sessions"), max_files_per_trigger)
    return jobs.run_daily_conversion(spark, stream, state)


def streaming_checkout_funnel(spark, tables_dir, state_dir=None, max_files_per_trigger=None):
    """Process the session rows as a stream into checkpointed step visitors; return the funnel."""
    from funnelscope.streaming import jobs, source

    state = state_dir or storage.new_output_dir(spark, "checkout_funnel_stream")
    stream = source.read_session_stream(spark, table_path(tables_dir, "web_sessions"), max_files_per_trigger)
    return jobs.run_checkout_funnel(spark, stream, state)


def checkout_abandonment_alerts(spark, tables_dir, wait_hours=24, state_dir=None, max_files_per_trigger=None):
    """Process the session rows as a stream and return an alert for each checkout left for ``wait_hours``."""
    from funnelscope.streaming import alerts, source

    state = state_dir or storage.new_output_dir(spark, "checkout_alerts_stream")
    stream = source.read_session_stream(spark, table_path(tables_dir, "web_sessions"), max_files_per_trigger)
    return alerts.run_alerts(spark, stream, state, wait_hours)
