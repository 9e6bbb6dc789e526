"""Purchase funnels: visitors per step, share of the top step and drop-off.

Each step is counted on its own (see :mod:`funnelscope.functions.steps`).
Visitor counts come from :func:`~funnelscope.operators.rollup.visitor_rollup`,
so a funnel is one pruned scan and one visitor-level shuffle; the rates are
computed afterwards on a handful of aggregated rows.

The global funnel always has one row per step, zero visitors included. A
segmented funnel keeps only steps with visitors, so its baseline is the
segment's first present step and drop-off compares with the next present
step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.functions import measures
from funnelscope.functions.rounding import cents_to_double, exact, percent_cents, percent_r2
from funnelscope.functions.steps import (
    CHECKOUT_CODE,
    CHECKOUT_STEPS,
    VIEW_CODE,
    Step,
    hit_step,
    purchase_step,
)
from funnelscope.operators.rollup import step_column, visitor_rollup
from funnelscope.operators.segments import SEGMENT_LABELS
from funnelscope.sources import storage

# Output name of the segment column in segmented funnel reports.
FUNNEL_LABELS = {
    "device": "device_category",
    "medium": "traffic_medium",
    "country": "country",
    "date": "date",
    "source": "traffic_source",
    "campaign": "campaign",
    "visit_type": "visit_type",
    "week": "week_start",
    "landing_page": "landing_page",
}


def funnel_from_counts(counts: DataFrame, steps: Sequence[Step], carry: Sequence[str] = ()) -> DataFrame:
    """Rows of a global funnel from a one-row frame of ``step_<n>_users``.

    Output: step_order, funnel_step, users, pct_of_top, dropoff_rate,
    ``_dropoff_users`` (visitors lost to the next step, for pricing losses)
    and the ``carry`` columns of the counts row, repeated on every step.
    """
    users = [F.col(step_column(i)) for i in range(len(steps))]
    rows = []
    for i, step in enumerate(steps):
        nxt = users[i + 1] if i + 1 < len(steps) else None
        lost = (users[i] - nxt) if nxt is not None else F.lit(None).cast("long")
        rows.append(
            F.struct(
                F.lit(step.order).cast("long").alias("step_order"),
                F.lit(step.label).alias("funnel_step"),
                users[i].cast("long").alias("users"),
                percent_r2(users[i], users[0]).alias("pct_of_top"),
                percent_r2(lost, users[i]).alias("dropoff_rate"),
                lost.alias("_dropoff_users"),
                *[F.col(c).alias(c) for c in carry],
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def global_funnel(sessions: DataFrame, steps: Sequence[Step] = CHECKOUT_STEPS) -> DataFrame:
    """One row per step over all sessions, with rates; internal columns kept."""
    return funnel_from_counts(visitor_rollup(sessions, [[]], steps), steps)


def checkout_funnel(sessions: DataFrame, steps: Sequence[Step] = CHECKOUT_STEPS) -> DataFrame:
    """The global funnel: funnel_step, users, pct_of_top, dropoff_rate, in step order."""
    return (
        global_funnel(sessions, steps)
        .orderBy("step_order")
        .select("funnel_step", "users", "pct_of_top", "dropoff_rate")
    )


def funnel_rows_from(counts: DataFrame, by: Sequence[str], steps: Sequence[Step] = CHECKOUT_STEPS) -> DataFrame:
    """Segmented funnel rows from visitor rollup rows carrying ``step_<n>_users``."""
    by = list(by)
    cells = F.array(
        *[
            F.struct(
                F.lit(s.order).cast("long").alias("step_order"),
                F.lit(s.label).alias("funnel_step"),
                F.col(step_column(i)).alias("users"),
            )
            for i, s in enumerate(steps)
        ]
    )
    rows = counts.select(*by, F.inline(cells)).where(F.col("users") > 0)
    w = Window.partitionBy(*by).orderBy("step_order")
    top = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.lead("users").over(w)
    drop_cents = percent_cents(exact(F.col("users")) - exact(nxt), F.col("users"))
    return rows.select(
        *by,
        "step_order",
        "funnel_step",
        "users",
        percent_r2(F.col("users"), top).alias("pct_of_top"),
        cents_to_double(drop_cents).alias("dropoff_rate"),
        drop_cents.alias("_dropoff_cents"),
    )


def segment_funnel(
    sessions: DataFrame,
    by: Sequence[str],
    steps: Sequence[Step] = CHECKOUT_STEPS,
    pct_name: str | None = None,
) -> DataFrame:
    """A funnel per segment with its own baseline; by segment, then step."""
    return segment_funnel_from(visitor_rollup(sessions, [list(by)], steps), by, steps, pct_name)


def segment_funnel_from(
    counts: DataFrame,
    by: Sequence[str],
    steps: Sequence[Step] = CHECKOUT_STEPS,
    pct_name: str | None = None,
) -> DataFrame:
    """The segmented funnel report from visitor rollup rows of one segmentation."""
    by = list(by)
    rows = funnel_rows_from(counts, by, steps)
    if pct_name is None:
        pct_name = f"pct_of_{by[0]}_top" if len(by) == 1 else "pct_of_segment_top"
    return rows.orderBy(*[F.col(d).asc_nulls_last() for d in by], "step_order").select(
        *[F.col(d).alias(FUNNEL_LABELS[d]) for d in by],
        "funnel_step",
        "step_order",
        "users",
        F.col("pct_of_top").alias(pct_name),
        "dropoff_rate",
    )


def landing_page_funnel(
    sessions: DataFrame, sessions_over: int = 200, steps: Sequence[Step] = CHECKOUT_STEPS
) -> DataFrame:
    """The funnel per landing page with more than ``sessions_over`` sessions.

    Shows which entry pages lose buyers on the way to purchase. The floor is
    applied to the per-page rollup rows, before the funnel windows, so the
    windows only see pages that pass it; each page's windows hold one row per
    step however busy the page is.
    """
    counts = visitor_rollup(sessions, [["landing_page"]], steps).where(F.col("sessions") > F.lit(sessions_over))
    return segment_funnel_from(counts, ["landing_page"], steps, "pct_of_page_top")


def dropoff_profile(
    sessions: DataFrame,
    by: str = "device",
    steps: Sequence[Step] = CHECKOUT_STEPS,
    sessions_over: int | None = None,
) -> DataFrame:
    """Where each segment's funnel loses most, how flat the loss is, and the last loss.

    Works on the segmented funnel rows that have a drop-off (all but each
    segment's last present step). The earlier step wins ties for the worst.
    ``sessions_over`` keeps only segments with strictly more sessions, so
    small segments with noisy rates stay out of the profile.
    """
    counts = visitor_rollup(sessions, [[by]], steps)
    if sessions_over is not None:
        counts = counts.where(F.col("sessions") > F.lit(sessions_over))
    rows = funnel_rows_from(counts, [by], steps).where(F.col("_dropoff_cents").isNotNull())
    prof = rows.groupBy(by).agg(
        F.max_by("funnel_step", F.struct(F.col("_dropoff_cents"), -F.col("step_order"))).alias("worst_step"),
        F.max("_dropoff_cents").alias("_max"),
        F.min("_dropoff_cents").alias("_min"),
        F.max_by("_dropoff_cents", "step_order").alias("_final"),
    )
    return prof.select(
        F.col(by).alias(FUNNEL_LABELS[by]),
        "worst_step",
        cents_to_double(F.col("_max")).alias("max_dropoff_rate"),
        cents_to_double(F.col("_min")).alias("min_dropoff_rate"),
        cents_to_double(F.col("_max") - F.col("_min")).alias("dropoff_spread"),
        cents_to_double(F.col("_final")).alias("final_dropoff_rate"),
    ).orderBy(F.col(FUNNEL_LABELS[by]).asc_nulls_last())


def funnel_completion(sessions: DataFrame, by: str | None = "medium") -> DataFrame:
    """Visitors who viewed a product, visitors who purchased, and their ratio.

    Purchasers need no view. With ``by=None`` the result is one row over all
    sessions; otherwise one row per segment present, rate descending.
    """
    steps = (hit_step(1, "view", VIEW_CODE), purchase_step(2, "purchase"))
    segs = [[]] if by is None else [[by]]
    r = visitor_rollup(sessions, segs, steps)
    out = r.select(
        *([] if by is None else [F.col(by).alias(SEGMENT_LABELS[by])]),
        F.col(step_column(0)).alias("viewers"),
        F.col(step_column(1)).alias("purchasers"),
        percent_r2(F.col(step_column(1)), F.col(step_column(0))).alias("completion_rate_pct"),
    )
    if by is None:
        return out
    return out.orderBy(
        F.col("completion_rate_pct").desc_nulls_last(), F.col(SEGMENT_LABELS[by]).asc_nulls_last()
    )


def purchase_signal_audit(sessions: DataFrame, action: str = "7") -> DataFrame:
    """Buyers found by a hit code against buyers found by session totals.

    ``both_users`` are visitors found both ways, possibly in different
    sessions.
    """
    known = sessions.where(measures.visitor().isNotNull())
    flags = known.groupBy(measures.VISITOR).agg(
        F.bool_or(measures.has_action(action)).alias("_hit"),
        F.bool_or(measures.purchased()).alias("_tx"),
    )
    return flags.agg(
        F.count_if("_hit").alias("hit_signal_users"),
        F.count_if("_tx").alias("transaction_users"),
        F.count_if(F.col("_hit") & F.col("_tx")).alias("both_users"),
    )


def funnel_pivot(
    sessions: DataFrame,
    by: str = "device",
    values: Sequence[str] | None = ("desktop", "mobile", "tablet"),
    steps: Sequence[Step] = CHECKOUT_STEPS,
) -> DataFrame:
    """Step-by-segment cross-tab of per-segment funnel visitors; missing cells 0.

    Sessions of other segment values are filtered at the scan. Without ``values``
    there is a column for every value present, in order, and one named NULL for
    sessions without any; the values are read from the counts per segment.
    """
    if values is None:
        storage.shared_dir(sessions.sparkSession)
        unnamed = F.coalesce(F.col(by), F.lit("NULL")).alias(by)
        counts = visitor_rollup(sessions, [[by]], steps).withColumn(by, unnamed).checkpoint()
        values = sorted(r[0] for r in counts.select(by).distinct().collect())
    else:
        values = list(values)
        counts = visitor_rollup(sessions.where(measures.dimension_value(by).isin(values)), [[by]], steps)
    cells = counts.agg(
        *[
            F.coalesce(F.sum(F.when(F.col(by) == F.lit(v), F.col(step_column(i)))), F.lit(0))
            .cast("long")
            .alias(f"_{i}_{j}")
            for i in range(len(steps))
            for j, v in enumerate(values)
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(s.order).cast("long").alias("step_order"),
                F.lit(s.label).alias("funnel_step"),
                *[F.col(f"_{i}_{j}").alias(v) for j, v in enumerate(values)],
            )
            for i, s in enumerate(steps)
        ]
    )
    return cells.select(F.inline(rows)).orderBy("step_order")


def step_from_definition(row: Row) -> Step:
    """The step that one stored definition row describes."""
    if row.signal == "hit":
        return hit_step(int(row.step_order), row.step_label, row.action_type)
    if row.signal == "totals":
        return purchase_step(int(row.step_order), row.step_label)
    raise ValueError(f"unknown step signal {row.signal!r} in step {row.step_label!r}")


def steps_from_definitions(definitions: DataFrame, funnel_name: str) -> list[Step]:
    """Build the steps of one stored funnel definition, in step order.

    A definition is a handful of configuration rows (step_order, step_label,
    signal, action_type); they are read to build the step predicates.
    """
    rows = (
        definitions.where(F.col("funnel_name") == F.lit(funnel_name))
        .select("step_order", "step_label", "signal", "action_type")
        .orderBy("step_order")
        .collect()
    )
    return [step_from_definition(r) for r in rows]


CONFIGURED_FUNNEL_SCHEMA = T.StructType(
    [
        T.StructField("funnel_step", T.StringType()),
        T.StructField("step_order", T.LongType()),
        T.StructField("users", T.LongType()),
        T.StructField("pct_of_top", T.DoubleType()),
        T.StructField("dropoff_rate", T.DoubleType()),
    ]
)


def configured_funnel(sessions: DataFrame, definitions: DataFrame, funnel_name: str = "checkout") -> DataFrame:
    """A global funnel whose steps come from stored definitions; no rows for an unknown name."""
    steps = steps_from_definitions(definitions, funnel_name)
    if not steps:
        spark: SparkSession = sessions.sparkSession
        return spark.createDataFrame([], CONFIGURED_FUNNEL_SCHEMA)
    return (
        global_funnel(sessions, steps)
        .orderBy("step_order")
        .select("funnel_step", "step_order", "users", "pct_of_top", "dropoff_rate")
    )


def visitor_step_flags(sessions: DataFrame, steps: Sequence[Step] = CHECKOUT_STEPS[:3]) -> DataFrame:
    """One row per known visitor: sessions, step flags, purchase flag and totals."""
    names = ["viewed", "carted", "checked_out"]
    known = sessions.where(measures.visitor().isNotNull())
    return known.groupBy(measures.VISITOR).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.bool_or(s.flag()).alias(n) for s, n in zip(steps, names)],
        F.bool_or(measures.purchased()).alias("purchased"),
        F.sum(measures.transactions()).alias("transactions"),
        F.sum(measures.revenue_micros()).alias("revenue_micros"),
    )


def visitor_flag_counts(flags: DataFrame) -> DataFrame:
    """One row with the visitors that reached each checkout step, from a stored visitor flag table."""
    return flags.agg(
        *[
            F.count_if(F.col(c)).alias(step_column(i))
            for i, c in enumerate(["viewed", "carted", "checked_out", "purchased"])
        ]
    )


def session_step_flags(sessions: DataFrame) -> DataFrame:
    """One row per session with segment keys, step flags and totals; hits not flattened."""
    return sessions.select(
        "visitId",
        measures.VISITOR,
        measures.DATE,
        F.col("device.deviceCategory").alias("device_type"),
        F.col("trafficSource.medium").alias("traffic_medium"),
        F.col("geoNetwork.country").alias("country"),
        measures.has_action(VIEW_CODE).alias("has_view"),
        measures.has_action("3").alias("has_cart"),
        measures.has_action(CHECKOUT_CODE).alias("has_checkout"),
        measures.purchased().alias("purchased"),
        measures.transactions().alias("transactions"),
        measures.revenue_micros().alias("revenue_micros"),
    )


def approx_funnel(sessions: DataFrame, steps: Sequence[Step] = CHECKOUT_STEPS, lg_config_k: int = 14) -> DataFrame:
    """The global funnel with estimated distinct visitors per step.

    Each step is a HyperLogLog sketch over the visitors of qualifying
    sessions, merged across tasks: no visitor-level shuffle at all, and a
    fixed few kilobytes of state per step whatever the date range.
    """
    counts = sessions.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(s.flag(), measures.visitor()), lg_config_k)).alias(
                step_column(i)
            )
            for i, s in enumerate(steps)
        ]
    )
    return (
        funnel_from_counts(counts, steps)
        .orderBy("step_order")
        .select("funnel_step", F.col("users").alias("users_estimate"), "pct_of_top", "dropoff_rate")
    )
