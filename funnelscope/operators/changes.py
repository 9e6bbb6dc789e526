"""Why conversion changed between two periods, and which days stand out.

Both work on sums per segment or per day; sessions are only counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions import measures

DIMENSIONS = ("device", "medium", "country")
WEEKS_AROUND = (1, 2, 3, 4)
# Scale the median and the mean of absolute deviations to a standard deviation.
MEDIAN_SCALE, MEAN_SCALE = 1.4826, 1.2533


def conversion_change(sessions: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """How much each segment added to the change of the store's conversion rate between two day ranges.

    The mix effect comes from the segment's share of traffic, weighed by how far its rate is
    from the store's; the rate effect from its own rate. In each dimension all effects add up
    to the change. A segment without sessions in a period is given its rate of the other.
    """
    rows = sessions.select(
        *[F.col(measures.DATE).between(*days).alias(name) for name, days in (("in_before", before), ("in_after", after))],
        measures.transactions().alias("transactions"),
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), measures.dimension_value(d).alias("segment")) for d in DIMENSIONS])),
    ).where("in_before or in_after")
    counts = rows.groupBy("dimension", "segment").agg(*[
        count.alias(f"{what}_{period}") for period in ("before", "after") for what, count in (
            ("sessions", F.count_if(f"in_{period}")), ("bought", F.coalesce(F.sum(F.when(F.col(f"in_{period}"), F.col("transactions"))), F.lit(0))),
        )
    ])
    store = lambda name: F.sum(name).over(Window.partitionBy("dimension"))
    share = lambda period: F.col(f"sessions_{period}") / F.col(f"all_{period}")
    rate = lambda period: F.when(F.col(f"sessions_{period}") > 0, 100 * F.col(f"bought_{period}") / F.col(f"sessions_{period}"))
    known = counts.select(
        "*", store("sessions_before").alias("all_before"), store("sessions_after").alias("all_after"),
        store("bought_before").alias("all_bought_before"), store("bought_after").alias("all_bought_after"),
    ).where("all_before > 0 and all_after > 0").select(
        "dimension", "segment", share("before").alias("share_before"), share("after").alias("share_after"),
        F.coalesce(rate("before"), rate("after")).alias("rate_before"), F.coalesce(rate("after"), rate("before")).alias("rate_after"),
        ((100 * F.col("all_bought_before") / F.col("all_before") + 100 * F.col("all_bought_after") / F.col("all_after")) / 2).alias("store"),
    )
    middle = lambda name: (F.col(f"{name}_before") + F.col(f"{name}_after")) / 2
    moved = lambda name: F.col(f"{name}_after") - F.col(f"{name}_before")
    return known.select(
        "dimension", "segment", "share_before", "share_after", "rate_before", "rate_after",
        (moved("share") * (middle("rate") - F.col("store"))).alias("mix_effect"), (moved("rate") * middle("share")).alias("rate_effect"),
    )


def _median(value: Column) -> Column:
    return F.percentile(value, F.lit(0.5))


def unusual_days(sessions: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Days whose sessions, transactions or revenue are far from those of the same weekday around them.

    What is expected of a day is the median of the same weekday up to four weeks before and
    after, so neither weekly swings nor seasons stand out, and one bad day doesn't hide
    another. The score counts typical deviations of that measure. Days without sessions are
    included, and count as 0.
    """
    day = F.when(F.col(measures.DATE).rlike("^[0-9]{8}$"), F.unix_date(F.try_to_date(measures.DATE, "yyyyMMdd")))
    daily = sessions.select(day.alias("day"), measures.transactions().alias("bought"), measures.revenue_micros().alias("micros"))
    daily = daily.where("day is not null").groupBy("day").agg(
        F.count("*").alias("sessions"), F.sum("bought").alias("transactions"), F.sum("micros").alias("micros")
    )
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    value = lambda name, column: F.struct(F.lit(name).alias("measure"), F.coalesce(column.cast("double"), F.lit(0.0)).alias("value"))
    values = calendar.join(daily, "day", "left").select("day", F.inline(F.array(
        value("sessions", F.col("sessions")), value("transactions", F.col("transactions")), value("revenue", F.col("micros") / 1_000_000)
    )))
    weeks = F.array(*[F.lit(7 * w * side) for w in WEEKS_AROUND for side in (-1, 1)])
    around = values.select(F.explode(weeks).alias("days"), "day", "measure", "value").groupBy(
        (F.col("day") + F.col("days")).alias("day"), "measure"
    ).agg(_median(F.col("value")).alias("expected"))
    of_measure, off = Window.partitionBy("measure"), F.abs(F.col("value") - F.col("expected"))
    middle = MEDIAN_SCALE * _median(off).over(of_measure)
    spread = F.when(middle == 0, MEAN_SCALE * F.avg(off).over(of_measure)).otherwise(middle)
    scored = values.join(around, ["day", "measure"], "left").withColumn("spread", spread).withColumn(
        "score", F.when(F.col("spread") != 0, (F.col("value") - F.col("expected")) / F.col("spread"))
    )
    return scored.select(
        F.date_format(F.date_from_unix_date("day"), "yyyyMMdd").alias("date"), "measure", "value", "expected", "score",
        F.coalesce(F.abs("score") > threshold, F.lit(False)).alias("unusual"),
    )
