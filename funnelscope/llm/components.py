"""Connected components of a graph of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm import text as tx


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to the smallest node near it."""
    both = links.union(links.select("b", "a")) if larger else links
    near = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least")
    )
    joined = both.join(near, F.col("a") == F.col("node"))
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            near.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node of its component.

    Returns (node, root) for all nodes but the roots themselves; no links give no rows.
    Alternates linking larger neighbours to the smallest one around each node with the
    same for smaller neighbours, until every node hangs on its root. The number of links
    never grows, and each pass is saved, so a lost executor costs one pass at most.
    """
    current = tx.saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        current = tx.saved(_towards_smallest(_towards_smallest(current, larger=True), larger=False))
