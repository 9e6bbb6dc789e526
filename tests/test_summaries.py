"""Visitors of date ranges from daily summaries, against exact counts."""

import os

import pytest

from funnelscope.plans import queries

CODES = {"visit": None, "view": "2", "cart": "3", "checkout": "5"}


def exact(rows, start, end, step):
    chosen = [r for r in rows if r.date is not None and start <= r.date <= end and r.fullVisitorId is not None]
    if step == "purchase":
        return {r.fullVisitorId for r in chosen if (r.transactions or 0) >= 1}
    return {r.fullVisitorId for r in chosen if step == "visit" or CODES[step] in (r.codes or [])}


@pytest.mark.parametrize("scale, ranges", [
    ("sf0.1", None),
    ("odd", [("20240101", "20240630"), ("20240401", "20240930"), ("20300101", "20300131"), ("20240101", "20241231")]),
])
def test_estimates_are_near_exact_counts(spark, data_root, scratch_dir, scale, ranges):
    tables = f"{data_root}/{scale}"
    rows = queries.load_sessions(spark, tables).selectExpr(
        "date", "fullVisitorId", "totals.transactions", "hits.eCommerceAction.action_type as codes"
    ).collect()
    got = queries.visitors_of_date_ranges(spark, tables, ranges, out_dir=scratch_dir).collect()
    months = sorted({r.date[:6] for r in rows})
    ranges = ranges or [(f"{m}01", f"{m}31") for m in months]
    found = {(r.range_start, r.range_end, r.step): r for r in got}
    assert len(got) == len(found) == 5 * len(ranges)
    for step in [*CODES, "purchase"]:
        before = None
        for start, end in ranges:
            row, users = found[start, end, step], exact(rows, start, end, step)
            near = lambda estimate, count, of: abs(estimate - count) <= (2 if of < 40 else 0.05 * of)
            assert near(row.users_estimate, len(users), len(users))
            if before is None:
                assert row.returning_estimate is None
            else:
                assert near(row.returning_estimate, len(users & before), len(users | before))
            before = users


def test_ranges_are_answered_without_sessions(spark, sf0001, scratch_dir):
    queries.visitors_of_date_ranges(spark, sf0001, out_dir=scratch_dir)
    files = {f: os.path.getmtime(os.path.join(scratch_dir, "daily_visitors", f)) for f in os.listdir(f"{scratch_dir}/daily_visitors")}
    got = queries.visitors_of_date_ranges(spark, sf0001, [("20240110", "20240220")], out_dir=scratch_dir)
    assert got.count() == 5
    assert all("web_sessions" not in f for f in got.inputFiles())
    assert files == {f: os.path.getmtime(os.path.join(scratch_dir, "daily_visitors", f)) for f in files}
