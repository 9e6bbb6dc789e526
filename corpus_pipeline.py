"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and applies its operator's
decisions. All stages but the last return documents with the same columns. Run it with
:func:`run`, or stage by stage through :data:`STAGES`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm import language, lines, mixing, packing, simhash
from funnelscope.llm.queries import default_tokenizer
from funnelscope.sources import storage


# Shorter lines are often the end of a wrapped sentence, a heading or a bracket, which a text needs
# even if another text has the same.
LEAST_LINE_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is undetermined; unusual texts that have one stay."""
    model = language.fit(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    found = docs.select(F.struct("*").alias("row"), language.predict(docs, model).alias("found"))
    return found.where(F.col("found.lang") != language.UNDETERMINED).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines of ``LEAST_LINE_WORDS`` words or more out of the texts that repeat an earlier line."""
    return lines.without_repeated_lines(docs, LEAST_LINE_WORDS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return (
        mixing.mix(docs).where("copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(packing.token_pieces(docs, default_tokenizer()))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each result is stored and read again."""
    docs = spark.read.parquet(storage.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = storage.new_output_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
