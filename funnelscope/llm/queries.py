"""Corpus jobs: each reads a table, applies one operator to all of it, and returns the result.

Every function takes the Spark session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm import alignment, language, lines, mixing, neighbours, packing, personal, search, secrets, simhash, warc
from funnelscope.llm import text as tx
from funnelscope.sources import storage

HELD_OUT_PARTS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_STEP = 20
NEAREST = 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join(tables_dir, f"{name}.parquet"))


def default_tokenizer() -> str:
    """The byte-level BPE tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _held_out(key: str) -> Column:
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(HELD_OUT_PARTS)) == 0


def _written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths not held out."""
    docs = _table(spark, tables_dir, "documents")
    labelled = docs.where(~_held_out("doc_id")).select(F.col("doc_id").alias("key"), "text", "lang")
    found = docs.select("doc_id", language.predict(docs, language.fit(labelled)).alias("found"))
    return found.select(
        "doc_id", _held_out("doc_id").alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"))
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages as web archives and list the records read back from them.

    Pages whose record is damaged or missing have ``intact`` false and no length.
    """
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    path = storage.new_output_dir(spark, "archives")
    warc.write_archives(pages, path)
    read = tx.saved(
        warc.reassemble(warc.read_records(spark, path))
        .withColumn("bytes", F.octet_length("payload").cast("long")).drop("payload")
    )
    stored = read.where("type = 'response'").select(F.col("record_id").alias("stored_id"), F.col("bytes").alias("stored"))
    number = lambda name: warc.page_id(F.col(name)).cast("long")
    size = F.when(F.col("refers_to").isNull(), F.col("bytes")).otherwise(F.col("stored"))
    # A record without its first segment has no copy to count.
    copies = F.array_repeat(F.lit(0), F.greatest("copies", F.lit(1)).cast("int"))
    return read.join(stored, F.col("refers_to") == F.col("stored_id"), "left").select(
        number("record_id").alias("page_id"), size.alias("payload_bytes"), "payload_digest",
        F.regexp_replace("type", "continuation", "response").alias("record_type"), number("refers_to").alias("refers_to"),
        (F.col("intact") & size.isNotNull()).alias("intact"), F.explode(copies).alias("copy"),
    ).drop("copy")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all places."""
    spans = F.col("spans")
    of_kind = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"] != secrets.KINDS[-1])
    found = _table(spark, tables_dir, "documents").select("doc_id", secrets.secret_spans("text").alias("spans"))
    return found.select(
        "doc_id", *map(of_kind, secrets.KINDS[:-1]), F.sha2(_written(base), 256).alias("base_sha256"),
        _written(spans).alias("spans"),
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file or default_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEAREST)


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that repeat an earlier line but for one word at most."""
    return lines.repeated_lines(_table(spark, tables_dir, "documents"))


def aligned_tokens(
    spark: SparkSession, tables_dir: str, byte_tokenizer: str | None = None, piece_model: str | None = None
) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how usual their links are."""
    return alignment.link_quality(
        _table(spark, tables_dir, "documents"), byte_tokenizer or default_tokenizer(),
        piece_model or alignment.default_piece_model(),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and terms that reveal it in every document: counts by kind, and all places."""
    spans = F.col("spans")
    of_kind = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"].isin(*personal.ENTITIES))
    found = personal.personal_spans(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *map(of_kind, personal.ENTITIES), F.sha2(_written(base), 256).alias("base_sha256"),
        _written(spans).alias("spans"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
