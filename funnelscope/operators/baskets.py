"""What visitors put into their baskets, which baskets are given up, and where.

Product lines are counted once however often they were delivered, and visits come as
their newest copies. A basket holds what was added and not removed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions import measures
from funnelscope.functions.rounding import MICROS_PER_DOLLAR, exact, money_r2, percent_r2, r2
from funnelscope.functions.steps import CHECKOUT_CODE, CHECKOUT_STEPS
from funnelscope.operators import funnels
from funnelscope.operators.rollup import joined_in_parts, step_column


def baskets(lines: DataFrame, *by: str) -> DataFrame:
    """Units and value in micros left in the basket per ``by``, where any are left."""
    sign = F.when(F.col("action_type") == "3", 1).when(F.col("action_type") == "4", -1).otherwise(0)
    units = sign * F.coalesce("quantity", F.lit(0))
    return lines.dropDuplicates(["line_id"]).groupBy(*by).agg(
        F.sum(units).alias("units"), F.sum(units * F.coalesce("price", F.lit(0))).alias("micros")
    ).where("units > 0")


def cart_values(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Number and value of baskets per device, by whether and where they were left.

    Equal values are counted before they are put in order for the median.
    """
    outcome = (
        F.when(measures.purchased(), "bought").when(measures.has_action(CHECKOUT_CODE), "left at checkout")
        .otherwise("left in basket")
    )
    described = visits.select("visitId", measures.dimension_value("device").alias("device_type"), outcome.alias("outcome"))
    group = Window.partitionBy("device_type", "outcome")
    values = (
        baskets(lines, "visitId").join(described, "visitId")
        .groupBy("device_type", "outcome", "micros").agg(F.count("*").alias("n"))
        .withColumn("upto", F.sum("n").over(group.orderBy("micros"))).withColumn("baskets", F.sum("n").over(group))
    )
    ranked = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("micros")))
    return values.groupBy("device_type", "outcome", "baskets").agg(
        F.sum(F.col("n") * F.col("micros")).alias("total"),
        (ranked(F.floor((F.col("baskets") + 1) / 2)) + ranked(F.floor(F.col("baskets") / 2) + 1)).alias("middle_two"),
    ).select(
        "device_type", "outcome", "baskets", money_r2(F.col("total")).alias("total_value_usd"),
        r2(F.col("total"), exact(F.col("baskets")) * MICROS_PER_DOLLAR).alias("avg_value_usd"),
        r2(F.col("middle_two"), F.lit(2 * MICROS_PER_DOLLAR)).alias("median_value_usd"),
    )


def abandoned_baskets(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """The last basket of each visitor who bought nothing in that visit or later."""
    filled = baskets(lines.where("sku is not null"), "visitId", "sku").groupBy("visitId").agg(
        F.sort_array(F.collect_list("sku")).alias("skus"), F.sum("micros").alias("micros")
    )
    known = visits.where(measures.visitor().isNotNull()).select(
        measures.visitor(), "visitId", F.struct("visitStartTime", "visitId").alias("when"),
        measures.purchased().alias("bought"), measures.has_action(CHECKOUT_CODE).alias("reached_checkout"),
    )
    last = known.join(filled, "visitId", "left").groupBy(measures.VISITOR).agg(
        F.max(F.when(F.col("skus").isNotNull(), F.struct("when", "reached_checkout", "skus", "micros"))).alias("basket"),
        F.max(F.when(F.col("bought"), F.col("when"))).alias("purchase"),
    )
    return last.where("basket is not null and (purchase is null or purchase < basket.when)").select(
        measures.VISITOR, "basket.when.visitId", "basket.when.visitStartTime", "basket.reached_checkout", "basket.skus",
        money_r2(F.col("basket.micros")).alias("basket_value_usd"),
    )


def bought_together(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Pairs of products bought in one visit, and how much more often than by chance."""
    buying = visits.where(measures.purchased()).select("visitId")
    purchases = baskets(lines.where("sku is not null"), "visitId", "sku").join(buying, "visitId").groupBy("visitId").agg(
        F.sort_array(F.collect_list("sku")).alias("skus")
    )
    single = purchases.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("n"))
    of = lambda name: single.select(F.col("sku").alias(f"sku_{name}"), F.col("n").alias(f"n_{name}"))
    pairs = (
        purchases.select("skus", F.posexplode("skus").alias("at", "sku_a"))
        .select("sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
        .groupBy("sku_a", "sku_b").agg(F.count("*").alias("purchases_together"))
    )
    together, every = F.col("purchases_together"), purchases.agg(F.count("*")).scalar()
    return pairs.join(of("a"), "sku_a").join(of("b"), "sku_b").select(
        "sku_a", "sku_b", "purchases_together",
        percent_r2(together, F.col("n_a")).alias("pct_of_a"), percent_r2(together, F.col("n_b")).alias("pct_of_b"),
        r2(exact(together) * exact(every), exact(F.col("n_a")) * exact(F.col("n_b"))).alias("lift"),
    )


def checkout_parts(sessions: DataFrame) -> DataFrame:
    """Per session the pages seen from the start of checkout on and the last of them, NULL without a checkout.

    Made before the newest copy of each visit is chosen, so that no hits are moved for it.
    """
    hits = F.arrays_zip("hits.hitNumber", "hits.page.pagePath", "hits.eCommerceAction.action_type")
    first = F.array_min(F.filter("hit", lambda h: h["action_type"] == CHECKOUT_CODE)["hitNumber"])
    seen = F.transform(
        F.filter("hit", lambda h: h["hitNumber"] >= F.col("first")),
        lambda h: F.struct(h["hitNumber"].alias("n"), F.substring_index(h["pagePath"], "?", 1).alias("page")),
    )
    return (
        sessions.select(
            "visitId", "exported_at", measures.DATE, measures.purchased().alias("bought"),
            F.when(measures.has_action(CHECKOUT_CODE), hits).alias("hit"),
        )
        .withColumn("first", first)
        .withColumn("seen", F.when(F.col("first").isNotNull(), seen))
        .withColumns({"exit": F.array_max("seen")["page"], "checkout_pages": F.array_distinct("seen.page")})
        .drop("hit", "first", "seen")
    )


def checkout_exit_pages(visits: DataFrame) -> DataFrame:
    """Per page seen from the start of checkout on: visits, and those that ended there unsold.

    ``visits`` are session rows, or what :func:`checkout_parts` made of them.
    """
    parts = visits if "checkout_pages" in visits.columns else checkout_parts(visits)
    return parts.select("bought", "exit", F.explode("checkout_pages").alias("page")).groupBy("page").agg(
        F.count("*").alias("checkout_visits"),
        F.count_if(~F.col("bought") & F.col("page").eqNullSafe(F.col("exit"))).alias("exits"),
    ).withColumn("exit_rate_pct", percent_r2(F.col("exits"), F.col("checkout_visits")))


def _times(code: str) -> Column:
    """When the session's hits with an action code happened, in microseconds."""
    hits = F.arrays_zip("hits.time", "hits.eCommerceAction.action_type")
    known = F.filter(hits, lambda h: (h["action_type"] == code) & h["time"].isNotNull())
    return F.transform(known, lambda h: F.unix_micros("visitStartTime") + h["time"] * 1000)


def ordered_checkout_funnel(sessions: DataFrame) -> DataFrame:
    """Visitors who took the purchase steps one after the other, beside all who took each step.

    Each step looks only at the hits of visitors who reached the one before. For the last
    step a visitor's latest purchase decides.
    """
    known = sessions.where(measures.visitor().isNotNull())
    bought_at = F.unix_micros("visitStartTime") + F.coalesce(F.array_max("hits.time"), F.lit(0)) * 1000
    reached = [
        known.groupBy(measures.visitor()).agg(
            F.min(F.array_min(_times("2"))).alias("since"), F.max(F.when(measures.purchased(), bought_at)).alias("bought_at")
        ).where("since is not null")
    ]
    for code in ("3", CHECKOUT_CODE):
        hits = known.select(measures.visitor(), "visitId", F.explode(_times(code)).alias("at"))
        reached.append(
            joined_in_parts(hits, reached[-1], measures.VISITOR).where("at >= since")
            .groupBy(measures.VISITOR).agg(F.min("at").alias("since"), F.first("bought_at").alias("bought_at"))
        )
    numbers = reached[0].select(F.lit(0).alias("step"))
    for i, visitors in enumerate(reached[1:], 1):
        numbers = numbers.union(visitors.select(F.when((F.lit(i) == 2) & (F.col("bought_at") >= F.col("since")), 3).otherwise(i)))
    step = F.col("step")
    counts = numbers.agg(
        F.count_if(step == 0).alias(step_column(0)), F.count_if(step == 1).alias(step_column(1)),
        F.count_if(step >= 2).alias(step_column(2)), F.count_if(step == 3).alias(step_column(3)),
    )
    any_order = funnels.global_funnel(sessions).select("step_order", F.col("users").alias("any_order_users"))
    return funnels.funnel_from_counts(counts, CHECKOUT_STEPS).drop("_dropoff_users").join(any_order, "step_order").orderBy("step_order")
