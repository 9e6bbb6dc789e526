"""How likely a visit is to end in a purchase, judged when it begins.

The model is a logistic regression over hashed features, so it stays small however many
cities or campaigns there are, and values it has never seen count as neutral. It knows how
and where the visit comes from, when it begins, and what the same visitor did before.
Nothing of the visit itself, and nothing later, is a feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions import measures
from funnelscope.sources import storage

CATEGORIES = ("device", "browser", "operating_system", "medium", "source", "campaign", "country", "weekday")
HASHED_FEATURES = 1 << 14
PENALTY = 1e-3
ITERATIONS = 40
# What is assumed before any visit is seen: so many visits, and the share that bought.
PRIOR_VISITS, PRIOR_SHARE = 1.0, 0.01
DAY_MICROS = 86_400_000_000
HISTORY = {
    "visits": lambda: F.lit(1),
    "purchases": lambda: measures.purchased().cast("int"),
    "carts": lambda: measures.has_action("3").cast("int"),
    "checkouts": lambda: measures.has_action("5").cast("int"),
    "views": lambda: measures.has_action("2").cast("int"),
}


def with_history(visits: DataFrame) -> DataFrame:
    """Add what each visit's visitor did in visits that began earlier.

    Adds ``earlier_<name>`` for every entry of :data:`HISTORY` and ``days_since_visit``, NULL
    for a first visit. Visits that begin at the same moment don't count for each other, and
    visits without a visitor id have no history. Sums are made per visitor and day first, so
    a crawler's visits are ordered by day in many tasks, not all in one.
    """
    start = F.unix_micros("visitStartTime")
    day = F.floor(start / F.lit(DAY_MICROS)).alias("_day")
    rows = visits.select("*", start.alias("_start"), day, *[make().cast("long").alias(f"_{n}") for n, make in HISTORY.items()])
    by_day = Window.partitionBy(measures.VISITOR).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(measures.VISITOR, "_day").orderBy("_start").rangeBetween(Window.unboundedPreceding, -1)
    days = rows.where(measures.visitor().isNotNull()).groupBy(measures.VISITOR, "_day").agg(
        F.max("_start").alias("_start"), *[F.sum(f"_{n}").alias(f"_{n}") for n in HISTORY]
    ).select(
        F.col(measures.VISITOR).alias("_visitor"), F.col("_day").alias("_on"), F.max("_start").over(by_day).alias("_last"),
        *[F.sum(f"_{n}").over(by_day).alias(f"_past_{n}") for n in HISTORY],
    )
    known = rows.where(measures.visitor().isNotNull()).select(
        "*", F.max("_start").over(within).alias("_last_today"), *[F.sum(f"_{n}").over(within).alias(f"_today_{n}") for n in HISTORY]
    ).join(days, (F.col(measures.VISITOR) == F.col("_visitor")) & (F.col("_day") == F.col("_on")))
    either = lambda n: (F.coalesce(f"_past_{n}", F.lit(0)) + F.coalesce(f"_today_{n}", F.lit(0))).alias(f"earlier_{n}")
    since = ((F.col("_start") - F.coalesce("_last_today", "_last")) / DAY_MICROS).alias("days_since_visit")
    unknown = rows.where(measures.visitor().isNull()).select(
        *visits.columns, *[F.lit(0).cast("long").alias(f"earlier_{n}") for n in HISTORY],
        F.lit(None).cast("double").alias("days_since_visit"),
    )
    return known.select(*visits.columns, *map(either, HISTORY), since).union(unknown)


def _features() -> list[Column]:
    """The features of a visit with history; numbers are damped, and NULL is a value of its own."""
    damped = lambda value, name: F.log1p(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)).cast("double")).alias(name)
    named = lambda name: F.coalesce(measures.dimension_value(name).cast("string"), F.lit("NULL")).alias(name)
    hour = F.coalesce(measures.local_hour().cast("string"), F.lit("NULL")).alias("hour")
    history = F.when(F.col("earlier_purchases") > 0, "bought").when(F.col("earlier_checkouts") > 0, "checkout").when(
        F.col("earlier_carts") > 0, "cart"
    ).when(F.col("earlier_views") > 0, "viewed").when(F.col("earlier_visits") > 0, "came").otherwise("new")
    return [
        *map(named, CATEGORIES), hour, history.alias("furthest_step"), damped(F.col("visitNumber"), "visit_number"),
        damped(F.col("days_since_visit"), "days_since"), *[damped(F.col(f"earlier_{n}"), n) for n in HISTORY],
    ]


def described(visits: DataFrame) -> DataFrame:
    """What the model reads of each visit, and whether it bought: small rows without hits."""
    return with_history(visits).select("visitId", measures.DATE, measures.purchased().alias("bought"), *_features())


def train(rows: DataFrame, model_dir: str) -> None:
    """Learn from :func:`described` visits and store the model in the new folder ``model_dir``.

    Beside the model lies a one-row summary of what it has learned from, written last.
    """
    learned = rows.agg(F.count("*").alias("visits"), F.count_if("bought").alias("purchases"), F.max(measures.DATE).alias("last_date"))
    rows = rows.select(F.col("bought").cast("double").alias("label"), F.lit(1.0).alias("weight"), *rows.columns[3:])
    share = F.when(F.col("id") == 1, PRIOR_SHARE).otherwise(1 - PRIOR_SHARE) * PRIOR_VISITS
    prior = rows.sparkSession.range(2).select(
        F.col("id").cast("double").alias("label"), share.alias("weight"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields[2:]],
    )
    stages = [
        FeatureHasher(inputCols=rows.columns[2:], outputCol="features", numFeatures=HASHED_FEATURES),
        LogisticRegression(weightCol="weight", regParam=PENALTY, maxIter=ITERATIONS),
    ]
    Pipeline(stages=stages).fit(rows.union(prior)).write().save(storage.join(model_dir, "model"))
    learned.write.parquet(storage.join(model_dir, "summary"))


def is_trained(spark: SparkSession, model_dir: str) -> bool:
    """Whether ``model_dir`` holds a completely stored model."""
    return "_SUCCESS" in storage.folder_names(spark, storage.join(model_dir, "summary"))


def score(rows: DataFrame, model_dir: str) -> DataFrame:
    """The chance (visitId, purchase_probability) that each of the :func:`described` visits ends in a purchase."""
    scored = PipelineModel.load(storage.join(model_dir, "model")).transform(rows)
    return scored.select("visitId", vector_to_array("probability")[1].alias("purchase_probability"))
