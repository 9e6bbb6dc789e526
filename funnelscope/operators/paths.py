"""Page sequences that are common among shoppers who fill a basket and leave."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions import measures
from funnelscope.functions.rounding import percent_r2

ANY_LENGTH = 2**31 - 1


def page_path() -> Column:
    """The pages of a visit in the order of its hits, without queries and repeats in a row.

    Hits without a number or page are skipped; of hits sharing a number the page first in code
    point order counts.
    """
    # The two leaves are taken out before any lambda, so the scan reads no others.
    pairs = F.arrays_zip(F.col("hits.hitNumber"), F.col("hits.page.pagePath"))
    cut = F.transform(pairs, lambda h: F.struct(h["hitNumber"].alias("n"), F.substring_index(h["pagePath"], "?", 1).alias("page")))
    known = F.array_sort(F.filter(cut, lambda h: h["n"].isNotNull() & h["page"].isNotNull()))

    def changes(items: Column, name: str) -> Column:
        # Taking the item before from ``items`` by its position would build the array again for each item.
        before = F.concat(F.array(F.lit(None)), items)
        return F.array_compact(F.zip_with(items, before, lambda h, last: F.when(~h[name].eqNullSafe(last[name]), h)))

    return changes(changes(known, "n"), "page")["page"]


def follows(path: Column, pages: Column) -> Column:
    """Whether a path has all ``pages`` in their order, others between them or not."""
    found = F.aggregate(path, F.lit(0), lambda n, page: n + F.coalesce((page == F.get(pages, n)).cast("int"), F.lit(0)))
    return found == F.size(pages)


def basket_paths(sessions: DataFrame) -> DataFrame:
    """Per session whether it bought, and the path of its pages, NULL if nothing was put in the basket.

    Made before the newest copy of each visit is chosen, so that no hits are moved for it.
    """
    path = F.when(measures.has_action("3"), page_path())
    return sessions.select("visitId", "exported_at", path.alias("path"), measures.purchased().alias("bought"))


def leaving_paths(visits: DataFrame, min_pct: float = 5) -> DataFrame:
    """Page sequences in at least ``min_pct`` percent of the visits that left a basket behind.

    ``visits`` are session rows, or what :func:`basket_paths` made of them. Returns (pages,
    leavers, leaver_pct, buyer_pct), the last being how common the sequence is among visits
    that bought.
    """
    described = visits if "path" in visits.columns else basket_paths(visits)
    baskets = described.where("path is not null").select("path", "bought").checkpoint()
    total, left = baskets.agg(F.count("*"), F.count_if(~F.col("bought"))).first()
    schema = "pages array<string>, leavers long, leaver_pct double, buyer_pct double"
    if not left:
        return visits.sparkSession.createDataFrame([], schema)
    # Half a visit below the least number, as the share is rounded before it is compared.
    least = max(1, math.ceil(Fraction(str(min_pct)) * left / 100)) - 0.5
    sequences = baskets.where("not bought").select(F.transform("path", lambda page: F.array(page)).alias("sequence"))
    found = PrefixSpan(minSupport=least / left, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(sequences)
    common = found.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("leavers")).checkpoint()
    # A buyer is compared with the sequences that end with one of their pages.
    by_end = common.select("pages", F.element_at("pages", -1).alias("end"))
    buyers = baskets.where("bought").select("path", F.explode(F.array_distinct("path")).alias("end"))
    also = buyers.join(by_end, "end").where(follows(F.col("path"), F.col("pages"))).groupBy("pages").agg(F.count("*").alias("buyers"))
    return common.join(also, "pages", "left").select(
        "pages", "leavers", percent_r2(F.col("leavers"), F.lit(left)).alias("leaver_pct"),
        percent_r2(F.coalesce("buyers", F.lit(0)), F.lit(total - left)).alias("buyer_pct"),
    )
