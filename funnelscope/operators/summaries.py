"""Visitors of any date range from small daily summaries, without going back to the sessions.

For each day and funnel step a summary holds a sketch of the visitors who reached it. Sketches
of different days can be joined and intersected, so they also answer who came back. A
sketch keeps up to 16,384 hashed ids: it is exact below that, and above it off by about 0.8%
of the visitors of both ranges together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions import measures
from funnelscope.sources import storage

SKETCH_SIZE_LOG2 = 14
STEPS = {
    "visit": lambda: F.lit(True),
    "view": lambda: measures.has_action("2"),
    "cart": lambda: measures.has_action("3"),
    "checkout": lambda: measures.has_action("5"),
    "purchase": measures.purchased,
}


def daily_visitors(sessions: DataFrame) -> DataFrame:
    """One row per day with a sketch of the distinct visitors at each step."""
    rows = sessions.where(F.col(measures.DATE).isNotNull()).select(
        measures.DATE, *[F.when(reached(), measures.visitor()).alias(step) for step, reached in STEPS.items()]
    )
    return rows.groupBy(measures.DATE).agg(*[F.theta_sketch_agg(step, SKETCH_SIZE_LOG2).alias(step) for step in STEPS])


def stored_daily_visitors(spark: SparkSession, sessions: DataFrame, table_dir: str) -> DataFrame:
    """The summaries stored in ``table_dir``, made from ``sessions`` if there are none yet."""
    if "_SUCCESS" not in storage.folder_names(spark, table_dir):
        daily_visitors(sessions).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def months(daily: DataFrame) -> list[tuple[str, str]]:
    """The range of every month that has a summary, in order."""
    found = daily.select(F.substring(measures.DATE, 1, 6).alias("month")).distinct().orderBy("month").collect()
    return [(f"{r.month}01", f"{r.month}31") for r in found]


def range_visitors(daily: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Estimated visitors per range and step, and those also in the range listed before.

    Returns (range_start, range_end, step, users_estimate, returning_estimate); ranges
    include both ends and may overlap. Ranges without sessions have 0 visitors.
    """
    spark = daily.sparkSession
    asked = spark.createDataFrame(
        [(i, start, end) for i, (start, end) in enumerate(ranges)], "place int, range_start string, range_end string"
    )
    inside = F.col(measures.DATE).between(F.col("range_start"), F.col("range_end"))
    sketches = F.broadcast(asked).join(daily, inside, "left").groupBy("place", "range_start", "range_end").agg(
        *[F.theta_union_agg(step, SKETCH_SIZE_LOG2).alias(step) for step in STEPS]
    )
    steps = F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("sketch")) for s in STEPS])
    long = sketches.select("place", "range_start", "range_end", F.inline(steps))
    before = F.lag("sketch").over(Window.partitionBy("step").orderBy("place"))
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "before"))
    return long.withColumn("before", before).select(
        "range_start", "range_end", "step", F.theta_sketch_estimate("sketch").alias("users_estimate"),
        F.when(F.col("before").isNotNull(), both).alias("returning_estimate"),
    )

