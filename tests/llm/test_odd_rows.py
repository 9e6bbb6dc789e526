"""Repeated ids, repeated rows, missing ids and clashing columns in all corpus operators.

All rows are made up for these tests.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from funnelscope.llm import lines, neighbours, packing, queries, simhash
from funnelscope.llm.queries import default_tokenizer

LARGE = 2**60 + 1
CLASHING = [
    "document", "size", "step", "rank", "key", "found", "row", "of", "copies", "component_id", "fingerprint", "at",
    "near", "version", "dropped", "id", "whole", "left", "best", "piece", "length", "ids", "sequence_id",
]
SHARED = "this line of ten words stands in more than one"
TEXTS = {
    name: " ".join(f"{name}{i}" for i in range(40)) for name in ("apple", "birch", "cedar", "daisy", "elder")
}


@pytest.fixture
def odd_documents(spark):
    rows = [
        (1, f"{TEXTS['apple']}\n{SHARED}"),
        (LARGE, f"{TEXTS['birch']}\n{SHARED}"),
        (LARGE, f"{TEXTS['cedar']}\n{TEXTS['daisy']}"),
        (LARGE, f"{TEXTS['cedar']}\n{TEXTS['daisy']}"),
        (None, TEXTS["elder"]),
        (7, None),
        (8, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    return docs.select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("a").alias("source"),
        F.char_length("text").cast("long").alias("n_chars"), *[F.lit("clash").alias(c) for c in CLASHING],
    )


def test_line_dedup_tells_texts_under_one_id_apart(odd_documents):
    left = lines.without_repeated_lines(odd_documents)
    assert left.columns == odd_documents.columns
    assert Counter((r.doc_id, r.text, r.n_chars) for r in left.collect()) == Counter(
        (i, t, None if t is None else len(t)) for i, t in [
            (1, f"{TEXTS['apple']}\n{SHARED}"), (LARGE, TEXTS["birch"]),
            *[(LARGE, f"{TEXTS['cedar']}\n{TEXTS['daisy']}")] * 2, (None, TEXTS["elder"]), (7, None), (8, ""),
        ]
    )


def test_near_duplicate_stage_keeps_different_texts_under_one_id(odd_documents):
    kept = simhash.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((str(r.doc_id), (r.text or "")[:5]) for r in kept.collect()) == sorted(
        [("1", "apple"), (str(LARGE), "birch"), (str(LARGE), "cedar"), ("None", "elder"), ("7", "")]
    )


def test_packing_keeps_large_ids_and_repeats_itself(spark, odd_documents):
    pieces = packing.token_pieces(odd_documents, default_tokenizer())
    packed = lambda rows: sorted(map(str, packing.pack(rows).collect()))
    assert packed(pieces) == packed(pieces.orderBy(F.desc("length")))
    assert Counter(r.doc_id for r in packing.pack(pieces).collect()) == Counter([1, *[LARGE] * 3, None, 7, 8])


def test_every_page_row_comes_back_from_archives(spark, scratch_dir):
    long_page = "<p>" + "long page " * 5000
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, "b", "x"), (None, "c", "z"), (3, None, None), (4, "d", long_page), (4, "d", long_page)]
    path = f"{scratch_dir}/odd_pages"
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    got = queries.page_archives(spark, path).collect()
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got) == Counter([
        (1, 1, "response", None), (1, 1, "response", None), (1, 1, "response", None), (2, 1, "revisit", 1),
        (None, 1, "response", None), (3, 0, "response", None), *[(4, len(long_page), "response", None)] * 2,
    ])


def test_vectors_without_an_id_take_no_part(spark):
    rows = [(None, [1.0, 5.0]), (1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 2"), 5).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(2, 1, 1.0), (2, 3, 1.0)]


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_all_stages_take_odd_and_empty_tables(spark, odd_documents, rows):
    docs = odd_documents if rows == "odd" else odd_documents.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        assert name == "packing" or result.columns == docs.columns
        assert (result.count() > 0) == (rows == "odd")
