"""Intervals of the opportunities against a plain simulation that draws each visitor alone."""

import numpy as np
from funnelscope.plans import queries

DRAWS = 4_000


def simulated(rows, advice):
    """Values of every opportunity and their total in random draws of visitors, by the published rules."""
    rng, keys = np.random.default_rng(1), {}
    for r in rows:
        keys.setdefault((r.fullVisitorId, None if r.fullVisitorId else r.visitId), len(keys))
    who = np.array([keys[r.fullVisitorId, None if r.fullVisitorId else r.visitId] for r in rows])
    column = lambda f: np.array([f(r) for r in rows])
    known, bought = column(lambda r: r.fullVisitorId is not None), column(lambda r: r.transactions or 0)
    micros, medium, device = column(lambda r: r.micros or 0), column(lambda r: r.medium or ""), column(lambda r: r.device or "")
    code = lambda c: column(lambda r: c in (r.codes or []))
    times = rng.poisson(1, (len(keys), DRAWS)).astype(np.int32)
    users = lambda rows_in: np.unique(who[rows_in & known])
    count = lambda rows_in: times[users(rows_in)].sum(axis=0)
    total = lambda rows_in, value: value[rows_in] @ times[who[rows_in]]
    every = np.ones(len(rows), bool)
    order_value = lambda rows_in: total(rows_in, micros / 1e6) / total(rows_in, bought)
    values = {}
    for a in advice:
        if a.dimension == "checkout":
            values[a.opportunity] = (count(code("5")) - count(bought > 0)) * order_value(every)
        elif a.dimension == "medium":
            own, best = medium == a.segment, medium == a.benchmark
            rate = count(best & (bought > 0)) / count(best & code("2"))
            gap = total(own, np.ones(len(rows))) * rate - count(own & (bought > 0))
            values[a.opportunity] = np.maximum(gap, 0) * order_value(every)
        else:
            own, best = device == a.segment, device == a.benchmark
            gap = count(own) * total(best, bought) / count(best) - total(own, bought)
            values[a.opportunity] = np.maximum(gap, 0) * order_value(own)
    return values | {"total": sum(values.values())}


def test_intervals_hold_the_middle_of_plain_draws(spark, sf001):
    rows = queries.load_sessions(spark, sf001).selectExpr(
        "fullVisitorId", "visitId", "totals.transactions", "totals.transactionRevenue as micros", "trafficSource.medium",
        "device.deviceCategory as device", "hits.eCommerceAction.action_type as codes",
    ).collect()
    draws = simulated(rows, spark.read.parquet(f"{sf001}/opportunity_advice.parquet").collect())
    got = queries.opportunity_intervals(spark, sf001).collect()
    assert {r.opportunity for r in got} == set(draws)
    for r in got:
        # Rates and order values are published in rounded form, which moves values a little.
        slack = 0.003 * r.revenue_opportunity_usd
        assert np.mean(draws[r.opportunity] < r.low_usd - slack) < 0.04 and np.mean(draws[r.opportunity] <= r.low_usd + slack) > 0.01
        assert np.mean(draws[r.opportunity] > r.high_usd + slack) < 0.04 and np.mean(draws[r.opportunity] >= r.high_usd - slack) > 0.01
        assert r.low_usd < r.revenue_opportunity_usd < r.high_usd
