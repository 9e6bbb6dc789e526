"""The reports on a nine-row table that holds one trap per row, and on empty input."""

import pytest

from funnelscope.operators import funnels, segments
from funnelscope.sources.sessions import date_range
from tests.fixtures import EDGE_END, EDGE_START, edge_sessions


@pytest.fixture()
def edge(spark):
    return date_range(edge_sessions(spark), EDGE_START, EDGE_END)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_date_range_is_inclusive_text(edge):
    assert edge.count() == 7
    assert sorted(r.date for r in edge.select("date").distinct().collect())[0] == "20160801"


def test_global_funnel_counts_each_step_alone(edge):
    assert rows(funnels.checkout_funnel(edge)) == [
        ("Step 1 - Product View", 3, 100.0, 0.0),
        ("Step 2 - Add to Cart", 3, 100.0, 33.33),
        ("Step 3 - Checkout Started", 2, 66.67, -50.0),
        ("Step 4 - Purchase Complete", 3, 100.0, None),
    ]


def test_segmented_funnel_drops_empty_steps(edge):
    got = rows(funnels.segment_funnel(edge, ["device"]))
    assert got == [
        ("desktop", "Step 1 - Product View", 1, 2, 100.0, 0.0),
        ("desktop", "Step 2 - Add to Cart", 2, 2, 100.0, 50.0),
        ("desktop", "Step 3 - Checkout Started", 3, 1, 50.0, 0.0),
        ("desktop", "Step 4 - Purchase Complete", 4, 1, 50.0, None),
        ("mobile", "Step 1 - Product View", 1, 1, 100.0, -100.0),
        ("mobile", "Step 4 - Purchase Complete", 4, 2, 200.0, None),
        ("tablet", "Step 2 - Add to Cart", 2, 1, 100.0, 0.0),
        ("tablet", "Step 3 - Checkout Started", 3, 1, 100.0, None),
    ]


def test_country_floor_is_strict_and_keeps_null_revenue(edge):
    assert rows(segments.country_conversion(edge, sessions_over=1)) == [
        ("US", 4, 4, 100.0, 40.01),
        ("CA", 2, 0, 0.0, None),
    ]
    assert [r[0] for r in rows(segments.country_conversion(edge, sessions_over=2))] == ["US"]


def test_null_country_is_its_own_segment(edge):
    shares = {r[0]: r[1] for r in rows(segments.session_share(edge, "country"))}
    assert shares == {"US": 4, "CA": 2, None: 1}


def test_purchase_signal_audit_counts_present_code(edge):
    assert rows(funnels.purchase_signal_audit(edge, "5")) == [(2, 3, 1)]
    assert rows(funnels.purchase_signal_audit(edge)) == [(0, 3, 0)]


def test_segment_extremes_best_and_worst(edge):
    got = rows(segments.segment_extremes(edge, ("device", "medium"), sessions_over=1))
    assert [r[0] for r in got] == ["best", "worst"]
    assert got[0][1:] == ("mobile", "(none)", 100.0)
    assert got[1][1:3] == ("desktop", "organic")
