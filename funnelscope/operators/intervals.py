"""How far the revenue opportunities could be off by the chance of who happened to visit.

In a draw every visitor occurs a random number of times (Poisson with mean 1), with all of
their sessions, and the opportunities are valued as usual. The middle 95% of many draws is
the interval. All draws are made in one pass over the sessions.

Visitors with equal figures are drawn together: n visitors occur a number of times that is
Poisson with mean n. As most visitors buy nothing and differ little, far fewer figures are
drawn than there are visitors. Each draw depends on the figures alone, so reruns agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions import measures
from funnelscope.functions.rounding import cents_to_double
from funnelscope.operators import opportunities
from funnelscope.operators.rollup import SEGMENTATION

DRAWS = 2_000
OUTSIDE = 0.05
TOTAL = "total"
FIGURES = ("sessions", "users", "transactions", "revenue_micros", "with_revenue", "viewers", "checkout_users", "purchasers")


def visitor_figures(sessions: DataFrame, advice: DataFrame) -> DataFrame:
    """How many visitors have the same figures in the segments that ``advice`` is about.

    Returns (visitors, figures), figures being an array of the segments a visitor was in with
    what they did there. A session without a visitor id stands for itself, by its visit, and
    is no user.
    """
    known = measures.visitor().isNotNull()
    rows = sessions.select(
        F.struct(measures.visitor(), F.when(~known, F.col("visitId")).alias("visit")).alias("who"),
        measures.dimension("medium"), measures.dimension("device"), measures.transactions().alias("transactions"),
        measures.revenue_micros().alias("revenue"), known.cast("int").alias("known"),
        (known & measures.has_action("2")).cast("int").alias("viewed"),
        (known & measures.has_action("5")).cast("int").alias("checkout"), (known & measures.purchased()).cast("int").alias("bought"),
    )
    sums = [
        F.count("*"), F.max("known"), F.sum("transactions"), F.coalesce(F.sum("revenue"), F.lit(0)), F.count("revenue"),
        F.max("viewed"), F.max("checkout"), F.max("bought"),
    ]
    grouped = rows.groupingSets([["who"], ["who", "medium"], ["who", "device"]], "who", "medium", "device").agg(
        F.grouping_id().alias("id"), *[s.cast("long").alias(name) for s, name in zip(sums, FIGURES)]
    )
    # The id has a bit for each column that is not grouped: medium 2, device 1.
    of_set = F.when(F.col("id") == 3, "").when(F.col("id") == 1, "medium").otherwise("device")
    segments = grouped.select("who", of_set.alias(SEGMENTATION), F.coalesce("medium", "device").alias("segment"), *FIGURES)
    named = advice.select("dimension", F.explode(F.array("segment", "benchmark")).alias("named")).distinct()
    asked = (F.col(SEGMENTATION) == F.col("dimension")) & F.col("segment").eqNullSafe(F.col("named"))
    wanted = segments.where(F.col(SEGMENTATION) == "").union(
        segments.where(F.col(SEGMENTATION) != "").join(named, asked, "left_semi")
    )
    by_visitor = wanted.groupBy("who").agg(F.sort_array(F.collect_list(F.struct(SEGMENTATION, "segment", *FIGURES))).alias("figures"))
    return by_visitor.groupBy("figures").agg(F.count("*").alias("visitors"))


def drawn_rollups(figures: DataFrame, draws: int = DRAWS) -> DataFrame:
    """The sums of all figures per segment in each of ``draws`` random draws of visitors."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros((len(FIGURES), draws), np.int64))
        for batch in batches:
            for seed, visitors, segments in zip(*(batch[c].to_pylist() for c in ("seed", "visitors", "figures"))):
                times = np.random.Generator(np.random.Philox(seed % 2**64)).poisson(visitors, draws)
                for s in segments:
                    sums[s[SEGMENTATION], s["segment"]] += np.outer([s[name] for name in FIGURES], times)
        for (name, segment), values in sums.items():
            texts = [pa.array([v] * draws, pa.string()) for v in (name, segment)]
            yield pa.RecordBatch.from_arrays([*texts, pa.array(np.arange(draws)), *map(pa.array, values)], columns)

    columns = [SEGMENTATION, "segment", "draw", *FIGURES]
    schema = f"{SEGMENTATION} string, segment string, draw long, " + ", ".join(f"{name} long" for name in FIGURES)
    drawn = figures.select(F.xxhash64("figures").alias("seed"), "visitors", "figures").mapInArrow(draw, schema)
    return drawn.groupBy(SEGMENTATION, "segment", "draw").agg(*[F.sum(name).alias(name) for name in FIGURES])


def opportunity_intervals(sessions: DataFrame, advice: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Each opportunity's value and that of their total, with the interval of its random error.

    Returns (opportunity, revenue_opportunity_usd, low_usd, high_usd).
    """
    rollups = drawn_rollups(visitor_figures(sessions, advice), draws).where("sessions > 0").select(
        SEGMENTATION, F.when(F.col(SEGMENTATION) == "medium", F.col("segment")).alias("medium"),
        F.when(F.col(SEGMENTATION) == "device", F.col("segment")).alias("device"), "draw", "sessions", "users", "transactions",
        F.when(F.col("with_revenue") > 0, F.col("revenue_micros")).alias("revenue_micros"), "viewers", "checkout_users", "purchasers",
    )
    inputs = opportunities.opportunity_inputs(rollups, "viewers", "checkout_users", "purchasers", by=["draw"])
    each = advice.withColumn("draw", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(draws - 1).cast("long"))))
    drawn = opportunities.opportunity_values_from(inputs, each, by=["draw"]).select("opportunity", "draw", "_value_cents")
    drawn = drawn.union(drawn.groupBy("draw").agg(F.sum("_value_cents").alias("cents")).select(F.lit(TOTAL), "draw", "cents"))
    ends = F.percentile_approx("_value_cents", [OUTSIDE / 2, 1 - OUTSIDE / 2], 100 * draws)
    bounds = drawn.groupBy("opportunity").agg(ends.alias("ends")).select(F.col("opportunity").alias("drawn"), "ends")
    values = opportunities.opportunity_values(sessions, advice).select("opportunity", "_value_cents")
    values = values.union(values.agg(F.lit(TOTAL), F.sum("_value_cents")))
    end = lambda i: F.when(F.col("_value_cents").isNotNull(), cents_to_double(F.col("ends")[i]))
    return values.join(bounds, F.col("opportunity") == F.col("drawn"), "left").select(
        "opportunity", cents_to_double(F.col("_value_cents")).alias("revenue_opportunity_usd"),
        end(0).alias("low_usd"), end(1).alias("high_usd"),
    )
