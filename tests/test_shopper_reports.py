"""Paths before leaving, unusual days, automated traffic and checked lines on small made-up rows."""

import datetime as dt
import math
import os
import random
from itertools import combinations

from pyspark.sql import functions as F

from funnelscope.operators import changes, paths, quality, traffic
from funnelscope.plans import queries
from funnelscope.sources import sessions
from tests.fixtures import session, sessions_df


def with_pages(number, pages, bought, numbers=None):
    """A visit that filled a basket, with the given page of each hit."""
    row = list(session(number, f"v{number}", "20240101", "desktop", "(none)", "US", ["3"] * len(pages), int(bought) or None, None))
    numbers = numbers or range(1, len(pages) + 1)
    row[10] = [(n, 0, "PAGE", (p,), ("3", None)) for n, p in zip(numbers, pages)]
    return tuple(row)


def test_leaving_paths_equal_all_subsequences(spark):
    rng = random.Random(6)
    visits = [([rng.choice("abcde") for _ in range(rng.randint(1, 7))], rng.random() < 0.3) for _ in range(150)]
    rows = [with_pages(i, [f"/{p}?q={rng.random()}" for p in pages], bought) for i, (pages, bought) in enumerate(visits)]
    spark.sparkContext.getCheckpointDir() or spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = {tuple(r.pages): tuple(r)[1:] for r in paths.leaving_paths(sessions_df(spark, rows), 10).collect()}
    held = {True: [], False: []}
    for pages, bought in visits:
        path = [f"/{p}" for i, p in enumerate(pages) if i == 0 or pages[i - 1] != p]
        held[bought].append({tuple(path[i] for i in c) for n in range(1, len(path) + 1) for c in combinations(range(len(path)), n)})
    left, share = len(held[False]), lambda n, of: math.floor(10_000 * n / of + 0.5) / 100
    count = lambda pages, bought: sum(pages in found for found in held[bought])
    common = {p for found in held[False] for p in found if 10 * count(p, False) >= left}
    assert got == {p: (count(p, False), share(count(p, False), left), share(count(p, True), len(held[True]))) for p in common}
    assert max(map(len, got)) >= 3


def test_page_paths_follow_hit_numbers(spark):
    row = with_pages(1, ["/b?x", None, "/a", "/c", "/c?y", "/a", "/0"], False, [3, 4, 1, 5, 6, 5, None])
    assert sessions_df(spark, [row]).select(paths.page_path().alias("p")).first().p == ["/a", "/b", "/a", "/c"]
    assert paths.leaving_paths(sessions_df(spark, [])).count() == 0


def moved_for_newest(report):
    """What the plan does after the newest copies are chosen."""
    return report._jdf.queryExecution().optimizedPlan().toString().split("Window [")[0]


def test_checkout_exits_come_from_newest_copies_without_moving_hits(spark, scratch_dir):
    def visit(number, hits, bought=None, month=1):
        row = list(session(number, "v", "20240101", "desktop", "(none)", "US", [], bought, None, exported_at=dt.datetime(2024, month, 1)))
        row[10] = hits and [(n, 0, "PAGE", (page,), (action, None)) for n, page, action in hits]
        return tuple(row)

    left = visit(1, [(3, "/pay?x=1", "0"), (1, "/basket", "3"), (2, "/details", "5"), (None, "/lost", "5"), (3, "/help", "0")])
    rows = [
        left, left,
        visit(2, [(1, "/details", "5"), (2, None, "5"), (1, "/details", "5")]),
        visit(3, [(1, "/details", "5"), (2, "/pay", "6")], bought=1),
        # The newest copies of these began no checkout, or went on after it.
        visit(4, [(1, "/details", "5")]), visit(4, [(1, "/details", "2")], month=2),
        visit(5, [(1, "/details", "5")]), visit(5, None, month=2),
        visit(6, [(1, "/details", "5")]), visit(6, [(1, "/details", "5"), (2, "/pay", None)], month=2),
        visit(7, [(None, "/details", "5"), (1, "/pay", None)]), visit(8, []),
    ]
    sessions_df(spark, rows).write.parquet(os.path.join(scratch_dir, "web_sessions.parquet"))
    report = queries.checkout_exit_pages(spark, scratch_dir)
    assert {tuple(r) for r in report.collect()} == {
        ("/details", 4, 0, 0.0), ("/pay", 3, 2, 66.67), ("/help", 1, 0, 0.0), (None, 1, 1, 100.0)
    }
    assert "pagePath" not in moved_for_newest(report)
    assert queries.checkout_exit_pages(spark, scratch_dir, start="20240102").count() == 0


def test_leaving_paths_come_from_newest_copies_without_moving_hits(spark, scratch_dir, monkeypatch):
    later = lambda row, actions: (*row[:5], dt.datetime(2024, 2, 1), *row[6:10], actions and [(1, 0, "PAGE", ("/z",), (a, None)) for a in actions])
    first, second, bought = with_pages(1, ["/a", "/b"], False), with_pages(2, ["/a"], False), with_pages(3, ["/b", "/a"], True)
    emptied, no_hits, filled = with_pages(4, ["/a"], False), with_pages(5, ["/a"], False), with_pages(6, [None], False)
    rows = [first, first, second, bought, emptied, later(emptied, ["2"]), no_hits, later(no_hits, None), filled, later(filled, ["3"])]
    sessions_df(spark, rows).write.parquet(os.path.join(scratch_dir, "web_sessions.parquet"))
    found = {(*r.pages, *tuple(r)[1:]) for r in queries.leaving_page_paths(spark, scratch_dir, 10).collect()}
    assert found == {
        ("/a", 2, 66.67, 100.0), ("/b", 1, 33.33, 100.0), ("/a", "/b", 1, 33.33, 0.0), ("/z", 1, 33.33, 0.0)
    }
    monkeypatch.setattr(paths, "leaving_paths", lambda visits, min_pct: visits)
    assert "hits" not in queries.leaving_page_paths(spark, scratch_dir).columns


def test_planted_bad_days_are_found_and_weekly_swings_are_not(spark):
    # Weekends are twice as busy; one day is missing and one has four times its visits.
    day = F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int"))
    visits = F.when(F.dayofweek(day).isin(1, 7), 100).otherwise(50) + F.col("id") % 5
    visits = F.when(F.col("id") == 60, 0).when(F.col("id") == 90, 4 * visits).otherwise(visits)
    rows = spark.range(180).select(
        F.date_format(day, "yyyyMMdd").alias("date"), F.explode(F.array_repeat(F.lit(1), visits.cast("int"))).alias("one")
    )
    totals = F.struct(F.lit(1).cast("long").alias("transactions"), F.lit(5_000_000).cast("long").alias("transactionRevenue"))
    found = changes.unusual_days(rows.select("date", totals.alias("totals"))).where("unusual")
    assert sorted((r.date, r.measure) for r in found.collect()) == [
        (date, measure) for date in ("20240301", "20240331") for measure in ("revenue", "sessions", "transactions")
    ]


def test_effects_add_up_to_the_change(spark, odd_dir):
    first, second = ("20240101", "20240331"), ("20240301", "20240930")
    rows = queries.conversion_change_breakdown(spark, odd_dir, first, second).collect()
    rate = lambda days: queries.load_sessions(spark, odd_dir, *days).agg(
        100 * F.sum(F.coalesce("totals.transactions", F.lit(0))) / F.count("*")
    ).first()[0]
    for dimension in changes.DIMENSIONS:
        effects = sum(r.mix_effect + r.rate_effect for r in rows if r.dimension == dimension)
        assert abs(effects - (rate(second) - rate(first))) < 1e-9
    assert queries.conversion_change_breakdown(spark, odd_dir, first, ("20300101", "20301231")).count() == 0


def test_reports_can_leave_automated_visitors_out(spark, sf0001, scratch_dir):
    found = queries.automated_visitors(spark, sf0001, out_dir=scratch_dir).collect()
    assert len(found) == 1
    raw = queries.load_sessions(spark, sf0001)
    left = raw.where(~F.col("fullVisitorId").eqNullSafe(found[0].fullVisitorId))
    stored = sessions.read_sessions(spark, os.path.join(scratch_dir, "web_sessions.parquet"))
    assert stored.exceptAll(left).count() == left.exceptAll(stored).count() == 0
    assert queries.overall_conversion(spark, scratch_dir).first().conversion_rate_pct == found[0].conversion_without_pct
    assert traffic.automated_visitors(raw.limit(0)).count() == 0


def test_every_line_is_good_or_faulty_once(spark, odd_dir, scratch_dir):
    faulty = queries.check_product_lines(spark, odd_dir, out_dir=scratch_dir)
    good = spark.read.parquet(os.path.join(scratch_dir, "product_hits.parquet"))
    lines = spark.read.parquet(os.path.join(odd_dir, "product_hits.parquet"))
    both = good.select("line_id").union(faulty.select("line_id"))
    assert both.count() == both.distinct().count() == lines.select("line_id").distinct().count()
    assert good.columns == lines.columns
    assert good.where("sku is null or price is null").count() == 0


def test_lines_are_checked_without_a_row_for_each_hit(spark, sf0001):
    lines, products = (spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")) for name in ("product_hits", "products"))
    lines = lines.withColumn("hitNumber", F.col("hitNumber") + F.when(F.col("line_id") % 2 == 0, 1000).otherwise(0))
    checked = quality.product_line_faults(lines, products, queries.load_sessions(spark, sf0001))
    assert "Generate" not in checked._jdf.queryExecution().optimizedPlan().toString()
    unknown = F.array_contains("reasons", "unknown hit") | F.array_contains("reasons", "unknown visit")
    assert checked.where((F.col("line_id") % 2 == 0) & ~unknown).count() == 0
    assert checked.where((F.col("line_id") % 2 == 1) & ~unknown).count() > 0
