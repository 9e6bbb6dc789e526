"""Ranked search against a plain count of every document's score."""

import math
import random
import re
from collections import Counter

from funnelscope.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_definition(docs, items, best):
    """Every item's best documents, all scores computed in full."""
    known = [(i, Counter(words(t))) for i, t in docs if i is not None and words(t)]
    n, total = len(known), sum(sum(c.values()) for _, c in known)
    held = Counter(t for _, c in known for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in known:
            m = 25 + 75 * sum(counts.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in words(text) if counts[t])
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return found


def test_search_equals_scores_in_full(spark, monkeypatch):
    # Small reads and shards, so that bounds and results are carried over many of them.
    rng = random.Random(5)
    vocabulary = [f"W{i}" for i in range(60)] + ["É", "日本", "a-b"]
    text = lambda n: rng.choice(" \n,_").join(rng.choice(vocabulary[: rng.choice([4, 20, 63])]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(600)]
    docs += [(700 + i, docs[3][1]) for i in range(30)] + [(800, None), (801, ""), (802, "?!"), (None, "W1 W2"), (3, docs[3][1])]
    items = [(i, text(12)) for i in range(25)] + [(30, docs[3][1]), (30, docs[3][1]), (31, None), (32, "absent"), (None, "w1 w1 W2")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    expected = by_definition(docs, items, 10)
    numbers, block = next(search.item_blocks(frames[1]))
    index = search.term_index(frames[0], spark.sparkContext.broadcast(numbers)).toArrow().combine_chunks()
    statistics = search.statistics(search.term_index(frames[0], spark.sparkContext.broadcast(numbers)), len(numbers))
    monkeypatch.setattr(search, "FIRST_READ", 2)
    searcher = search.Searcher(block, statistics, 10)
    for batch in index.to_batches(max_chunksize=90):
        searcher.add([batch])
    got = [
        (item.item_id, rank, int(doc), int(score))
        for item, (ids, scores) in zip(searcher.items, searcher.found) for rank, (doc, score) in enumerate(zip(ids, scores), 1)
    ]
    assert got == expected
    order = lambda rows: sorted(rows, key=str)
    assert order(map(tuple, search.search(*frames).collect())) == order(expected)


def test_items_are_taken_in_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b{i} c{i % 3}") for i in range(30)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"b{i} c1") for i in range(9)], "item_id long, text string")
    whole = sorted(map(tuple, search.search(docs, items).collect()))
    monkeypatch.setattr(search.item_blocks, "__defaults__", (4,))
    assert len(list(search.item_blocks(items))) == 5
    assert sorted(map(tuple, search.search(docs, items).collect())) == whole
    assert search.search(docs.limit(0), items).count() == search.search(docs, items.limit(0)).count() == 0
