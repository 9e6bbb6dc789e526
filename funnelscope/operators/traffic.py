"""Telling automated visitors from shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions import measures
from funnelscope.functions.rounding import percent_r2


def automated_visitors(sessions: DataFrame, min_pct: float = 2) -> DataFrame:
    """Visitors with more than ``min_pct`` percent of all visits who never filled a basket, checked out or bought.

    Returns (fullVisitorId, visits, all_visits). There are fewer than ``100 / min_pct`` of them.
    Repeated deliveries of a visit count once.
    """
    if min_pct <= 0:
        raise ValueError("min_pct must be above 0")
    shops = measures.purchased() | measures.has_action("3") | measures.has_action("5")
    visits = sessions.select(measures.visitor(), "visitId", shops.alias("shops")).groupBy(measures.VISITOR, "visitId").agg(
        F.bool_or("shops").alias("shops")
    )
    every = visits.select("visitId").distinct().agg(F.count("*").alias("all_visits"))
    by_visitor = visits.where(measures.visitor().isNotNull()).groupBy(measures.VISITOR).agg(
        F.count("*").alias("visits"), F.bool_or("shops").alias("shops")
    )
    busy = F.col("visits") * 100 > F.lit(min_pct) * F.col("all_visits")
    return by_visitor.where("not shops").join(F.broadcast(every), busy).select(measures.VISITOR, "visits", "all_visits")


def without_visitors(sessions: DataFrame, visitors: DataFrame) -> DataFrame:
    """The rows of ``sessions``, unchanged, that belong to none of a few ``visitors``."""
    return sessions.join(F.broadcast(visitors.select(measures.VISITOR)), measures.VISITOR, "left_anti").select(*sessions.columns)


def automated_report(visitors: DataFrame, remaining: DataFrame) -> DataFrame:
    """Each automated visitor's share of visits, and the conversion rate of the ``remaining`` sessions."""
    rate = remaining.agg(percent_r2(F.sum(measures.transactions()), F.count("*")).alias("conversion_without_pct"))
    return visitors.join(F.broadcast(rate)).select(
        measures.VISITOR, "visits", percent_r2(F.col("visits"), F.col("all_visits")).alias("visit_share_pct"), "conversion_without_pct"
    )
