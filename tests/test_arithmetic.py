"""Rates, amounts and opportunity values from given counts, and exact rounding."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelscope.functions.rounding import money_r2, percent_r2, r2, round_cents
from funnelscope.functions.steps import CHECKOUT_STEPS
from funnelscope.operators.funnels import funnel_from_counts
from funnelscope.operators.rollup import step_column


def half_away_cents(num: int, den: int) -> int:
    q = Fraction(100 * num, den)
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = q.numerator // q.denominator
    return sign * (whole + (1 if q - whole >= Fraction(1, 2) else 0))


def test_funnel_rates_from_published_counts(spark):
    counts = spark.createDataFrame(
        [(99256, 39817, 18280, 10022, 12712)],
        [step_column(i) for i in range(4)] + ["aov_cents"],
    )
    rows = funnel_from_counts(counts, CHECKOUT_STEPS, carry=["aov_cents"]).orderBy("step_order").collect()
    assert [r.pct_of_top for r in rows] == [100.0, 40.12, 18.42, 10.1]
    assert [r.dropoff_rate for r in rows] == [59.88, 54.09, 45.18, None]
    lost = [
        None if r._dropoff_users is None else r._dropoff_users * r.aov_cents / 100 for r in rows
    ]
    assert lost == [7555885.68, 2737783.44, 1049756.96, None]


def test_segment_rates_from_published_counts(spark):
    counts = spark.createDataFrame([(23102, 7553, 2450, 812)], [step_column(i) for i in range(4)])
    rows = funnel_from_counts(counts, CHECKOUT_STEPS).orderBy("step_order").collect()
    assert [r.pct_of_top for r in rows] == [100.0, 32.69, 10.61, 3.51]
    assert [r.dropoff_rate for r in rows] == [67.31, 67.56, 66.86, None]


def test_conversion_and_aov_from_published_totals(spark):
    df = spark.createDataFrame([(903653, 12115, 1540071240000)], ["sessions", "tx", "micros"])
    row = df.select(
        percent_r2(F.col("tx"), F.col("sessions")).alias("conv"),
        r2(F.col("micros"), F.col("tx") * 1_000_000).alias("aov"),
        money_r2(F.col("micros")).alias("revenue"),
    ).collect()[0]
    assert (row.conv, row.aov, row.revenue) == (1.34, 127.12, 1540071.24)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(0, 10**12)),
        min_size=1,
        max_size=40,
    )
)
def test_rounding_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_cents(F.col("n"), F.col("d"))).collect()]
    want = [None if d == 0 else half_away_cents(n, d) for n, d in pairs]
    assert got == want


def test_known_double_rounding_trap(spark):
    # 100 * 29 / 20000 = 0.145 exactly; a double holds 0.14499999...
    df = spark.createDataFrame([(29, 20000)], "n long, d long")
    assert df.select(percent_r2(F.col("n"), F.col("d"))).first()[0] == 0.15
