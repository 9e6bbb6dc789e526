"""Reports kept current while session rows arrive as a stream.

Both jobs are incremental Structured Streaming queries whose progress and
state live in a checkpoint folder, so a stopped job resumes where it left
off without losing or double-counting rows. Each micro-batch writes the
complete current answer, a few rows, into a folder of its own; readers take the
newest one that is complete. Replaying a batch after a failure writes the same
rows again.

A job either works off what has arrived and returns its report, or
(``available_now=False``) keeps running and returns its query handle;
:func:`current_daily_conversion` and :func:`current_checkout_funnel` then give
the report as of the latest batch.

- Daily conversion keeps one state row per day and uses no watermark: a row
  that arrives weeks late still updates its own day, and state stays bounded
  by the number of days.
- The funnel keeps, per step, the set of visitors already counted, in a RocksDB
  state store on disk. A first de-duplication also keyed by a piece of the visit
  id spreads a very busy visitor's rows over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelscope.functions import measures
from funnelscope.functions.rounding import money_r2, percent_r2
from funnelscope.functions.steps import CHECKOUT_STEPS, Step
from funnelscope.operators.funnels import funnel_from_counts
from funnelscope.operators.rollup import step_column
from funnelscope.sources import storage


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
VISIT_PIECES = 64


def start(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool, mode: str = "complete"
) -> StreamingQuery:
    """Start the stream, and wait for its end if it only works off what has arrived."""

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(storage.join(table_dir, f"{number:012d}"))

    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)
    if available_now:
        query.awaitTermination()
    return query


def _latest(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest complete result in ``table_dir``; no rows before the first batch."""
    for name in reversed(storage.folder_names(spark, table_dir)):
        folder = storage.join(table_dir, name)
        if "_SUCCESS" in storage.folder_names(spark, folder):
            return spark.read.schema(schema).parquet(folder)
    return spark.createDataFrame([], schema)


def daily_totals_stream(sessions: DataFrame) -> DataFrame:
    """Streaming per-day sessions, transactions and revenue micros."""
    return sessions.groupBy(measures.DATE).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum(measures.transactions()).alias("total_transactions"),
        F.sum(measures.revenue_micros()).alias("revenue_micros"),
    )


def daily_conversion_from(totals: DataFrame) -> DataFrame:
    """The daily conversion report from the stored per-day totals."""
    return totals.select(
        measures.DATE,
        "total_sessions",
        "total_transactions",
        percent_r2(F.col("total_transactions"), F.col("total_sessions")).alias("conversion_rate_pct"),
        money_r2(F.col("revenue_micros")).alias("total_revenue_usd"),
    ).orderBy(measures.DATE)


def current_daily_conversion(spark: SparkSession, state_dir: str) -> DataFrame:
    """The daily conversion report as of the latest batch."""
    schema = f"{measures.DATE} string, total_sessions long, total_transactions long, revenue_micros long"
    return daily_conversion_from(_latest(spark, storage.join(state_dir, "daily_totals"), schema))


def run_daily_conversion(
    spark: SparkSession, sessions_stream: DataFrame, state_dir: str, available_now: bool = True
) -> DataFrame | StreamingQuery:
    """Bring the daily conversion in ``state_dir`` up to date and return it, or keep it current."""
    table, state = storage.join(state_dir, "daily_totals"), storage.join(state_dir, "checkpoint")
    query = start(daily_totals_stream(sessions_stream), table, state, available_now)
    return current_daily_conversion(spark, state_dir) if available_now else query


def step_visitors_stream(sessions: DataFrame, steps: Sequence[Step] = CHECKOUT_STEPS) -> DataFrame:
    """Streaming count of distinct visitors per step.

    Each session contributes one (visitor, step) row per step it satisfies;
    repeats across rows and batches are dropped against the checkpointed
    state before counting.
    """
    reached = F.array_compact(
        F.array(*[F.when(s.flag(), F.lit(s.order).cast("long")) for s in steps])
    )
    piece = F.pmod(F.xxhash64("visitId"), F.lit(VISIT_PIECES)).alias("piece")
    pairs = sessions.where(measures.visitor().isNotNull()).select(
        measures.VISITOR, piece, F.explode(reached).alias("step_order")
    )
    return (
        pairs.dropDuplicates([measures.VISITOR, "step_order", "piece"])
        .dropDuplicates([measures.VISITOR, "step_order"])
        .groupBy("step_order").agg(F.count(F.lit(1)).alias("users"))
    )


def funnel_from_step_visitors(counts: DataFrame, steps: Sequence[Step] = CHECKOUT_STEPS) -> DataFrame:
    """The global funnel from stored (step_order, users) rows; missing steps count 0."""
    row = counts.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("step_order") == F.lit(s.order), F.col("users"))), F.lit(0))
            .cast("long")
            .alias(step_column(i))
            for i, s in enumerate(steps)
        ]
    )
    return (
        funnel_from_counts(row, steps)
        .orderBy("step_order")
        .select("funnel_step", "users", "pct_of_top", "dropoff_rate")
    )


def current_checkout_funnel(spark: SparkSession, state_dir: str) -> DataFrame:
    """The checkout funnel as of the latest batch."""
    return funnel_from_step_visitors(
        _latest(spark, storage.join(state_dir, "step_visitors"), "step_order long, users long")
    )


def run_checkout_funnel(
    spark: SparkSession, sessions_stream: DataFrame, state_dir: str, available_now: bool = True
) -> DataFrame | StreamingQuery:
    """Bring the funnel in ``state_dir`` up to date and return it, or keep it current."""
    table, state = storage.join(state_dir, "step_visitors"), storage.join(state_dir, "checkpoint")
    query = start(step_visitors_stream(sessions_stream), table, state, available_now)
    return current_checkout_funnel(spark, state_dir) if available_now else query
