"""Purchase propensity: quality on later visits, and no look at what isn't known yet."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from funnelscope.functions import measures
from funnelscope.operators import propensity
from funnelscope.plans import queries
from funnelscope.sources import sessions
from tests.fixtures import session, sessions_df

START = dt.datetime(2024, 3, 1, 23, 0)


def visit(number, visitor, hours, actions, transactions):
    row = list(session(number, visitor, "20240301", "desktop", "(none)", "US", actions, transactions, None))
    row[3] = START + dt.timedelta(hours=hours)
    return tuple(row)


def test_history_holds_only_visits_that_began_earlier(spark):
    # Made-up visits over a few days, some beginning at the same moment.
    rng = random.Random(8)
    rows = [
        visit(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 60), rng.choices("235", k=2), rng.choice([None, 1]))
        for i in range(200)
    ]
    got = {r.visitId: r for r in propensity.with_history(sessions_df(spark, rows)).collect()}
    assert len(got) == len(rows)
    for row in rows:
        before = [r for r in rows if r[1] is not None and r[1] == row[1] and r[3] < row[3]]
        found = got[row[0]]
        assert found.earlier_visits == len(before)
        assert found.earlier_purchases == sum(r[9][2] == 1 for r in before)
        assert found.earlier_carts == sum(any(h[4][0] == "3" for h in r[10]) for r in before)
        days = min(((row[3] - r[3]).total_seconds() / 86_400 for r in before), default=None)
        assert found.days_since_visit == (days if days is None else pytest.approx(days))


def test_scores_tell_buyers_apart_and_the_model_is_reused(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.1"
    scored = queries.purchase_propensity(spark, tables, out_dir=scratch_dir)
    later = sessions.latest_copies(queries.load_sessions(spark, tables, "20241001"))
    both = later.select("visitId", measures.purchased().alias("bought")).join(scored, "visitId").toPandas()
    assert len(both) == later.count() == scored.count()
    ranks, buyers = both.purchase_probability.rank(), both.bought.sum()
    above = (ranks[both.bought].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(both) - buyers))
    assert above > 0.8
    assert 0.5 < both.purchase_probability.mean() / both.bought.mean() < 2
    # The stored model is loaded, so a table without anything to learn from gives the same scores.
    few = f"{scratch_dir}/later"
    queries.load_sessions(spark, tables).where("visitId % 50 = 0 and date >= '20241001'").write.parquet(f"{few}/web_sessions.parquet")
    again = queries.purchase_propensity(spark, few, out_dir=scratch_dir)
    assert 0 < again.count() < scored.count() and again.where("purchase_probability is null").count() == 0


def test_a_visits_own_outcome_does_not_change_its_score(spark, sf0001, scratch_dir):
    tables = sessions.latest_copies(queries.load_sessions(spark, sf0001))
    propensity.train(propensity.described(tables), f"{scratch_dir}/model")
    last = tables.groupBy("fullVisitorId").agg(F.max("visitStartTime").alias("visitStartTime"))
    blank = tables.join(last.withColumn("last", F.lit(True)), ["fullVisitorId", "visitStartTime"], "left").select(
        *[
            F.when(F.col("last"), F.lit(None)).otherwise(F.col(c)).alias(c) if c in ("totals", "hits") else F.col(c)
            for c in tables.columns
        ]
    )
    scores = lambda visits: {
        r.visitId: r.purchase_probability for r in propensity.score(propensity.described(visits), f"{scratch_dir}/model").collect()
    }
    assert scores(tables) == pytest.approx(scores(blank))


def test_odd_and_empty_tables_have_scores(spark, odd_dir, scratch_dir):
    for cut in ("20241001", "00000000"):
        scored = queries.purchase_propensity(spark, odd_dir, cut=cut, out_dir=scratch_dir)
        assert scored.where("purchase_probability between 0 and 1").count() == scored.count() > 0
        assert scored.select("visitId").distinct().count() == scored.count()
