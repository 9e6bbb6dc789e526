"""Profiles of the raw session data: action codes and data problems.

These tell an analyst which hit codes are reliable step signals and how many
rows carry each known data problem (repeats, missing ids, empty or unordered
hit arrays, purchases without revenue) before the reports are trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions import measures


def hit_action_profile(sessions: DataFrame) -> DataFrame:
    """Per action code: hits, sessions, visitors, and visitors who bought in such a session.

    Each session contributes one row per distinct code it carries (not one
    per hit), holding how many of its hits carry the code; the rows are then
    reduced per (code, visitor) and per code. NULL codes form their own group.
    """
    codes = measures.action_codes()
    per_session = sessions.select(
        measures.visitor(),
        measures.purchased().alias("_bought"),
        codes.alias("_codes"),
    ).select(
        measures.VISITOR,
        "_bought",
        "_codes",
        F.explode(F.array_distinct("_codes")).alias("action_type"),
    ).select(
        measures.VISITOR,
        "_bought",
        "action_type",
        F.size(F.filter("_codes", lambda c: c.eqNullSafe(F.col("action_type")))).alias("_hits"),
    )
    per_visitor = per_session.groupBy("action_type", measures.VISITOR).agg(
        F.sum("_hits").alias("_hits"),
        F.count(F.lit(1)).alias("_sessions"),
        F.bool_or("_bought").alias("_bought"),
    )
    known = F.col(measures.VISITOR).isNotNull()
    return (
        per_visitor.groupBy("action_type")
        .agg(
            F.sum("_hits").alias("hits"),
            F.sum("_sessions").alias("sessions"),
            F.count(measures.VISITOR).alias("users"),
            F.count_if(F.col("_bought") & known).alias("buyer_users"),
        )
        .orderBy(F.col("action_type").asc_nulls_last())
    )


def _out_of_order(numbers) -> F.Column:
    """True when some hit number is smaller than the one before it."""
    n = F.size(numbers)
    later = F.slice(numbers, 2, n - 1)
    earlier = F.slice(numbers, 1, n - 1)
    drops = F.zip_with(later, earlier, lambda b, a: b < a)
    return F.when(n >= 2, F.coalesce(F.array_contains(drops, True), F.lit(False))).otherwise(F.lit(False))


def _repeated(numbers) -> F.Column:
    """True when two hits share a hit number."""
    known = F.filter(numbers, lambda x: x.isNotNull())
    return F.coalesce(F.size(F.array_distinct(known)) < F.size(known), F.lit(False))


def session_quality_profile(sessions: DataFrame) -> DataFrame:
    """One row counting each data problem the reports must handle.

    Copies of a row share ``visitId`` and ``exported_at``, so distinct rows
    are counted on that pair rather than on whole rows with their hit arrays;
    the shuffle carries two fixed-width columns instead of entire sessions.
    """
    numbers = F.col("hits.hitNumber")
    tx = F.col("totals.transactions")
    flags = sessions.select(
        "visitId",
        "exported_at",
        measures.visitor().isNull().alias("_null_visitor"),
        F.col("hits").isNull().alias("_null_hits"),
        (F.size("hits") == 0).alias("_empty_hits"),
        (tx == 0).alias("_zero_tx"),
        ((tx >= 1) & F.col("totals.transactionRevenue").isNull()).alias("_tx_no_rev"),
        _out_of_order(numbers).alias("_unordered"),
        _repeated(numbers).alias("_repeated"),
    )
    per_copy = flags.groupBy("visitId", "exported_at").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.sum(F.col(c).cast("long")).alias(c)
            for c in ["_null_visitor", "_null_hits", "_empty_hits", "_zero_tx", "_tx_no_rev", "_unordered", "_repeated"]
        ],
    )
    per_visit = per_copy.groupBy("visitId").agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        *[
            F.sum(c).alias(c)
            for c in ["_null_visitor", "_null_hits", "_empty_hits", "_zero_tx", "_tx_no_rev", "_unordered", "_repeated"]
        ],
    )
    zero = F.lit(0).cast("long")
    t = per_visit.agg(
        F.coalesce(F.sum("_rows"), zero).alias("rows"),
        F.count("visitId").alias("distinct_visit_ids"),
        (F.coalesce(F.sum("_rows"), zero) - F.coalesce(F.sum("_distinct_rows"), zero)).alias("exact_repeat_rows"),
        F.coalesce(F.sum("_null_visitor"), zero).alias("null_visitor_rows"),
        F.coalesce(F.sum("_null_hits"), zero).alias("null_hits_rows"),
        F.coalesce(F.sum("_empty_hits"), zero).alias("empty_hits_rows"),
        F.coalesce(F.sum("_zero_tx"), zero).alias("explicit_zero_rows"),
        F.coalesce(F.sum("_tx_no_rev"), zero).alias("purchase_without_revenue_rows"),
        F.coalesce(F.sum("_unordered"), zero).alias("unordered_hits_rows"),
        F.coalesce(F.sum("_repeated"), zero).alias("repeated_hit_rows"),
    )
    return t


def product_line_faults(lines: DataFrame, products: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each product line once, with the array ``reasons`` why it can't be matched or valued; empty for good lines.

    A line's visit must be in ``sessions`` and, in its newest copy, have a hit with the line's
    number and action. Basket lines need a quantity, all lines a price and a known product.
    """
    def named(number: Column, action: Column) -> Column:
        return F.concat(number.cast("string"), F.lit(":"), action)

    # A visit's hits stay one short array: a row for each hit would take many times the memory.
    hits = F.zip_with("hits.hitNumber", "hits.eCommerceAction.action_type", named)
    newest = sessions.select("visitId", "exported_at", hits.alias("hits")).groupBy("visitId").agg(
        F.max_by("hits", "exported_at").alias("hits"), F.lit(True).alias("known_visit")
    )
    known_products = products.select("sku", F.lit(True).alias("known_sku")).distinct()
    checked = lines.dropDuplicates(["line_id"]).join(newest, "visitId", "left").join(known_products, "sku", "left")
    known_hit = F.coalesce(F.array_contains("hits", named(F.col("hitNumber"), F.col("action_type"))), F.lit(False))
    reasons = {
        "unknown visit": F.col("known_visit").isNull(),
        "unknown hit": F.col("known_visit").isNotNull() & ~known_hit,
        "no sku": F.col("sku").isNull(),
        "unknown sku": F.col("sku").isNotNull() & F.col("known_sku").isNull(),
        "no price": F.col("price").isNull(),
        "no quantity": F.col("quantity").isNull() & F.col("action_type").isin("3", "4"),
    }
    return checked.select(*lines.columns, F.array_compact(F.array(*[F.when(c, r) for r, c in reasons.items()])).alias("reasons"))
