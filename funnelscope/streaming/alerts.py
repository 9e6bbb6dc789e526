"""Alerts for checkouts that visitors leave without buying, raised as session rows arrive.

State is kept per group of visitors, as each call of Python costs far more than one visitor's
rows: checkouts whose time isn't up, visits that already had their checkout, and each
visitor's latest visit with a purchase. Only rows with a checkout or a purchase reach it, so
a crawler has none. A timer on the arrival times wakes a group's state when an alert is due.
Rows are expected in the order in which they were delivered.

Every batch writes its alerts to a folder of its own, and a batch that runs again after a
failure replaces its folder, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from funnelscope.functions import measures
from funnelscope.functions.steps import CHECKOUT_CODE
from funnelscope.sources import storage
from funnelscope.streaming import jobs

ALERTS = f"{measures.VISITOR} string, visitId long, visitStartTime timestamp, alert_at timestamp"
HOUR_MICROS = 3_600_000_000
# Checkouts waiting for their time (visitor, visit, its start, time of the alert), visits that had a checkout,
# and the start of each buyer's latest visit with a purchase.
STATE = (
    "visitors array<string>, visits array<long>, starts array<long>, times array<long>, "
    "seen_visitors array<string>, seen array<long>, buyers array<string>, bought array<long>"
)
NEVER = -(2**62)
VISITOR_GROUPS = 16_384


def _follow(wait: int):
    """The step that takes new rows of a group of visitors, or the end of a timer, and yields alerts that are due.

    Times are microseconds; Spark's watermark and timers are milliseconds. Spark drops rows that
    arrived at or before the watermark, so it is one behind the latest arrival, and so are the timers.
    """

    def columns(rows: Iterable[tuple], width: int) -> list[list]:
        return [list(column) for column in zip(*rows)] or [[] for _ in range(width)]

    def follow(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = state.get if state.exists else [[]] * 8
        waiting, seen, bought = defaultdict(list), set(zip(*stored[4:6])), dict(zip(*stored[6:]))
        for visitor, *checkout in zip(*stored[:4]):
            waiting[visitor].append(checkout)
        rows = [] if state.hasTimedOut else [r for batch in batches for r in batch.itertuples(index=False)]
        for row in sorted(rows, key=lambda r: r.arrived):
            visitor, visit, started, arrived = row.visitor, int(row.visitId), int(row.started), int(row.arrived)
            if row.checkout and (visitor, visit) not in seen:
                seen.add((visitor, visit))
                if bought.get(visitor, NEVER) < started:
                    waiting[visitor].append([visit, started, arrived + wait])
            if row.purchase:
                bought[visitor] = max(bought.get(visitor, NEVER), started)
                waiting[visitor] = [w for w in waiting[visitor] if w[1] > started or w[2] < arrived]
        now = state.getCurrentWatermarkMs()
        checkouts = [(visitor, *w) for visitor, own in waiting.items() for w in own]
        due, later = [w for w in checkouts if w[3] // 1000 <= now], [w for w in checkouts if w[3] // 1000 > now]
        state.update((*columns(later, 4), *columns(seen, 2), *columns(bought.items(), 2)))
        if later:
            state.setTimeoutTimestamp(min(w[3] for w in later) // 1000 - 1)
        if due:
            yield pd.DataFrame(due, columns=["visitor", "visit", "started", "alert"])

    return follow


def alerts_stream(sessions: DataFrame, wait_hours: float = 24) -> DataFrame:
    """Streaming alerts (fullVisitorId, visitId, visitStartTime, alert_at) from arriving session rows."""
    checkout, purchase = measures.has_action(CHECKOUT_CODE), measures.purchased()
    # The condition reads the arrival time so that it stays above the watermark, which all rows move on.
    wanted = F.when(F.col("exported_at").isNotNull(), measures.visitor().isNotNull() & (checkout | purchase))
    rows = sessions.withWatermark("exported_at", "1 millisecond").where(wanted).select(
        F.pmod(F.xxhash64(measures.VISITOR), F.lit(VISITOR_GROUPS)).alias("visitors"),
        measures.visitor().alias("visitor"), "visitId", F.unix_micros("visitStartTime").alias("started"),
        F.unix_micros("exported_at").alias("arrived"), "exported_at", checkout.alias("checkout"), purchase.alias("purchase"),
    )
    found = rows.groupBy("visitors").applyInPandasWithState(
        _follow(round(wait_hours * HOUR_MICROS)), "visitor string, visit long, started long, alert long", STATE, "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return found.select(
        F.col("visitor").alias(measures.VISITOR), F.col("visit").alias("visitId"),
        F.timestamp_micros("started").alias("visitStartTime"), F.timestamp_micros("alert").alias("alert_at"),
    )


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts raised so far."""
    table = storage.join(state_dir, "alerts")
    folders = [storage.join(table, name) for name in storage.folder_names(spark, table)]
    done = [folder for folder in folders if "_SUCCESS" in storage.folder_names(spark, folder)]
    return spark.read.schema(ALERTS).parquet(*done) if done else spark.createDataFrame([], ALERTS)


def run_alerts(
    spark: SparkSession, sessions_stream: DataFrame, state_dir: str, wait_hours: float = 24, available_now: bool = True
) -> DataFrame | StreamingQuery:
    """Raise the alerts that are due and return all in ``state_dir``, or keep raising them."""
    table, state = storage.join(state_dir, "alerts"), storage.join(state_dir, "checkpoint")
    query = jobs.start(alerts_stream(sessions_stream, wait_hours), table, state, available_now, "append")
    return current_alerts(spark, state_dir) if available_now else query
