"""The two aggregation kernels every report is built on.

``segment_totals`` counts sessions, transactions and revenue per segment with
one partial/final aggregation; no visitor ever crosses the network.

``visitor_rollup`` adds exact distinct visitors and per-step visitor counts.
It first reduces the sessions to one row per (segment, visitor), computing
each step as a ``bool_or`` of a session flag, and then counts those rows per
segment. Steps are evaluated on the session row from nested leaves, so the
hit arrays are never exploded and the scan reads only the leaves it needs.

Several segmentations (for example device, medium and the whole range) can be
computed in one pass: they become grouping sets of a single aggregation, so
the table is scanned once and shuffled once, whatever the number of
segmentations. Map-side partial aggregation collapses a hot visitor or a hot
segment to one row per task before the shuffle, so a visitor holding a large
share of all rows does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions import measures
from funnelscope.functions.steps import Step

SEGMENTATION = "segmentation"


# Parts into which the rows of one visitor are dealt when they meet a smaller table.
VISITOR_PARTS = 16


def joined_in_parts(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join of visit rows with a much smaller table that has each ``key`` once.

    A key's rows are dealt into parts by their visit, and the smaller table is repeated for
    each part, so the rows of a crawler are spread over many tasks until the join drops them.
    """
    part = F.pmod(F.xxhash64("visitId"), F.lit(VISITOR_PARTS)).alias("_part")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(VISITOR_PARTS - 1).cast("long"))).alias("_part")
    return rows.select("*", part).join(few.select("*", every), [key, "_part"]).drop("_part")


def _ordered_dims(segmentations: Sequence[Sequence[str]]) -> list[str]:
    dims: list[str] = []
    for seg in segmentations:
        for d in seg:
            if d not in dims:
                dims.append(d)
    return dims


def segmentation_name(seg: Sequence[str]) -> str:
    """Name of a segmentation in the ``segmentation`` column ('' for all sessions)."""
    return ",".join(seg)


def _set_label(dims: list[str], extra: list[str], segmentations: Sequence[Sequence[str]]):
    """Map Spark's grouping id back to the segmentation name.

    The id has one bit per grouping column, the first column highest, set
    when that column is not grouped; ``extra`` keys are always grouped.
    """
    n = len(dims) + len(extra)
    label = None
    for seg in segmentations:
        gid = sum(1 << (n - 1 - i) for i, d in enumerate(dims) if d not in seg)
        cond = F.col("_gid") == F.lit(gid)
        name = F.lit(segmentation_name(seg))
        label = F.when(cond, name) if label is None else label.when(cond, name)
    return label


def _grouped(base: DataFrame, segmentations: Sequence[Sequence[str]], extra: list[str], aggs):
    """Aggregate ``base`` per segmentation (plus ``extra`` keys) in one pass."""
    dims = _ordered_dims(segmentations)
    if len(segmentations) == 1:
        seg = list(segmentations[0])
        keys = seg + extra
        grouped = base.groupBy(*keys).agg(*aggs) if keys else base.agg(*aggs)
        grouped = grouped.withColumn(SEGMENTATION, F.lit(segmentation_name(seg)))
        for d in dims:
            if d not in seg:
                grouped = grouped.withColumn(d, F.lit(None).cast("string"))
        return grouped
    sets = [list(seg) + extra for seg in segmentations]
    grouped = base.groupingSets(sets, *dims, *extra).agg(*aggs, F.grouping_id().alias("_gid"))
    return grouped.withColumn(SEGMENTATION, _set_label(dims, extra, segmentations)).drop("_gid")


def segment_totals(sessions: DataFrame, segmentations: Sequence[Sequence[str]]) -> DataFrame:
    """Sessions, transactions and revenue per segment, without visitors.

    Output: ``segmentation``, one column per dimension used, ``sessions``,
    ``transactions`` (NULL as 0; NULL only when there are no rows),
    ``revenue_micros`` (NULL when every session's revenue is NULL) and
    ``revenue_or_zero`` (revenue with NULL as 0).
    """
    dims = _ordered_dims(segmentations)
    base = sessions.select(
        *[measures.dimension(d) for d in dims],
        measures.transactions().alias("_tx"),
        measures.revenue_micros().alias("_rev"),
    )
    out = _grouped(
        base,
        segmentations,
        [],
        [
            F.count(F.lit(1)).alias("sessions"),
            F.sum("_tx").alias("transactions"),
            F.sum("_rev").alias("revenue_micros"),
        ],
    )
    return out.withColumn("revenue_or_zero", F.coalesce("revenue_micros", F.lit(0).cast("long")))


def step_column(i: int) -> str:
    """Name of the visitor-count column of the i-th step (from 0)."""
    return f"step_{i + 1}_users"


def visitor_rollup(
    sessions: DataFrame,
    segmentations: Sequence[Sequence[str]],
    steps: Sequence[Step] = (),
) -> DataFrame:
    """Exact visitor measures per segment, for one or more segmentations.

    Output: ``segmentation``, one column per dimension used (NULL outside its
    segmentation; a NULL segment value is its own group), ``sessions``,
    ``users`` (distinct non-NULL visitors), ``transactions``,
    ``revenue_micros`` and, per step, ``step_<n>_users``: the visitors with at
    least one session in the segment that satisfies the step.

    An all-sessions segmentation (``[]``) always yields its row, also on empty
    input.
    """
    dims = _ordered_dims(segmentations)
    base = sessions.select(
        *[measures.dimension(d) for d in dims],
        measures.visitor(),
        measures.transactions().alias("_tx"),
        measures.revenue_micros().alias("_rev"),
        *[s.flag().alias(f"_flag{i}") for i, s in enumerate(steps)],
    )
    per_visitor = _grouped(
        base,
        segmentations,
        [measures.VISITOR],
        [
            F.count(F.lit(1)).alias("_sessions"),
            F.sum("_tx").alias("_tx"),
            F.sum("_rev").alias("_rev"),
            *[F.bool_or(f"_flag{i}").alias(f"_flag{i}") for i in range(len(steps))],
        ],
    )
    known = F.col(measures.VISITOR).isNotNull()
    aggs = [
        F.coalesce(F.sum("_sessions"), F.lit(0).cast("long")).alias("sessions"),
        F.count(measures.VISITOR).alias("users"),
        F.sum("_tx").alias("transactions"),
        F.sum("_rev").alias("revenue_micros"),
        *[F.count_if(F.col(f"_flag{i}") & known).alias(step_column(i)) for i in range(len(steps))],
    ]
    keys = [SEGMENTATION, *dims]
    if len(segmentations) == 1 and not segmentations[0]:
        out = per_visitor.agg(*aggs).withColumn(SEGMENTATION, F.lit(""))
        return out.select(SEGMENTATION, *[c for c in out.columns if c != SEGMENTATION])
    if [] in [list(s) for s in segmentations]:
        # A row that counts nothing, so that all sessions have their row even when there are none.
        nothing = {SEGMENTATION: F.lit(""), "_sessions": F.lit(0)}
        empty = sessions.sparkSession.range(1).select(
            *[nothing.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in per_visitor.schema.fields]
        )
        per_visitor = per_visitor.unionByName(empty)
    return per_visitor.groupBy(*keys).agg(*aggs)
