"""Sketch-based estimates against the exact counts of the same tables."""

import pytest

from funnelscope.plans import queries

# lg_k 14 has a relative standard error of about 0.8%; allow about four of them.
TOLERANCE = 0.03


def _close(estimate, exact):
    return abs(estimate - exact) <= TOLERANCE * max(exact, 1)


def test_device_estimates_track_exact_visitors(spark, sf001, scratch_dir):
    exact = {r.device_type: r for r in queries.device_performance(spark, sf001, out_dir=scratch_dir).collect()}
    approx = {r.device_type: r for r in queries.approx_device_unique_users(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for device, row in approx.items():
        assert row.total_sessions == exact[device].total_sessions
        assert _close(row.approx_unique_users, exact[device].unique_users), device


def test_country_estimates_track_exact_visitors(spark, sf001):
    exact = {r.country: r for r in queries.country_performance(spark, sf001).collect()}
    approx = {r.country: r for r in queries.approx_country_unique_users(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for country, row in approx.items():
        assert row.total_sessions == exact[country].total_sessions
        assert _close(row.approx_unique_users, exact[country].unique_users), country


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_funnel_estimates_track_exact_funnel(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    exact = queries.checkout_funnel(spark, folder).collect()
    approx = queries.approx_checkout_funnel(spark, folder).collect()
    assert [r.funnel_step for r in approx] == [r.funnel_step for r in exact]
    for a, e in zip(approx, exact):
        assert _close(a.users_estimate, e.users), a.funnel_step
