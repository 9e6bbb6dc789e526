"""Ranked lexical search by sequential reads of impact-sorted lists (NRA, no random access).

The documents are indexed once for the terms that the items hold. Each task then takes its
documents a shard at a time, sorts every term's list by impact (what the term adds to a
document's score) and answers all items. An item's lists are read together from the top.
A document's score lies between what was read for it and that plus, for each list in which
it has not appeared, the list's last impact. Reading ends when all documents that could
still be among the best have the two bounds equal, so members, ties and scores are exact.
The best of earlier shards stay with the task and raise the bar for later ones.

Items are taken in blocks of bounded size, each block in one pass over the index.

Defined results: texts without terms, NULL texts and documents without an id take no part
and do not count in the statistics; repeated documents are found as often as they occur;
items without terms have no rows and repeated items have repeated rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm import text as tx

BEST = 10
# Most terms of the items of one block, which are broadcast.
BLOCK_TERMS = 500_000
# A shard ends at so many documents or list entries.
SHARD_DOCUMENTS = 32_768
SHARD_ENTRIES = 4_000_000
FIRST_READ = 64

# Terms are runs of ASCII letters and digits and of all other characters; A-Z count as a-z.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Item(NamedTuple):
    """An item's id, the numbers of its terms in the block, and how often it has each."""

    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


def terms(text: str | None) -> list[bytes]:
    """The terms of a text as UTF-8, in order."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def item_blocks(items: DataFrame, most_terms: int = BLOCK_TERMS) -> Iterator[tuple[dict[bytes, int], list[Item]]]:
    """The numbered terms and the items of one block after the other."""
    numbers: dict[bytes, int] = {}
    block: list[Item] = []
    size = 0
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        counts = Counter(terms(text))
        if block and size + len(counts) > most_terms:
            yield numbers, block
            numbers, block, size = {}, [], 0
        if counts:
            own = np.array([numbers.setdefault(t, len(numbers)) for t in counts])
            block.append(Item(item_id, own, np.array(list(counts.values()))))
            size += len(counts)
    if block:
        yield numbers, block


def term_index(docs: DataFrame, numbers: Broadcast[dict[bytes, int]]) -> DataFrame:
    """Length (all terms) and, of the numbered terms, those in each document with their counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = terms(text.as_py())
                if found:
                    counts = Counter(number[t] for t in found if t in number)
                    rows.append((doc_id, len(found), list(counts), list(counts.values())))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("length", pa.int64()), ("term", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())),
    ])
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(read, "doc_id long, length long, term array<int>, times array<long>")


class Statistics(NamedTuple):
    """Number of documents, their terms in all, and the weight of each numbered term."""

    documents: int
    length: int
    weights: np.ndarray

    def impacts(self, lengths: list[int], term: np.ndarray, times: np.ndarray, row: np.ndarray) -> np.ndarray:
        """What each entry adds to the score of its document, whose length is at ``row``."""
        relative = np.array([25 + 75 * n * self.documents // self.length for n in lengths], np.int64)
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * relative[row]))


def statistics(index: DataFrame, size: int) -> Statistics:
    """Statistics over the whole index; ``size`` is the number of numbered terms."""
    documents, length = index.agg(F.count("*"), F.sum("length")).first()
    holders = np.zeros(size, np.int64)
    for term, count in index.select(F.explode("term").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = count
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders]
    return Statistics(documents, length or 0, np.array(weights, np.int64))


def resolve(lists: list[tuple[np.ndarray, np.ndarray]], size: int, bar: np.ndarray, best: int) -> np.ndarray:
    """Exact scores of those of ``size`` documents that are among the ``best``, 0 for others.

    Each list has the documents of a term by falling impact. ``bar`` holds scores already
    found elsewhere.
    """
    lower, seen = np.zeros(size, np.int64), np.zeros((len(lists), size), bool)
    at, depth = 0, FIRST_READ
    while True:
        last = np.zeros(len(lists), np.int64)
        for i, (rows, impacts) in enumerate(lists):
            read = rows[at : at + depth]
            lower[read] += impacts[at : at + depth]
            seen[i, read] = True
            last[i] = impacts[at + depth - 1] if at + depth < len(rows) else 0
        scores = np.concatenate([lower, bar])
        least = max(1, int(np.partition(scores, -best)[-best]) if len(scores) >= best else 0)
        # Only lists not read to their end leave a document's score open.
        unread = np.flatnonzero(last)
        upper = lower + last.sum() - last[unread] @ seen[unread]
        if not ((upper > lower) & (upper >= least)).any():
            return np.where(lower >= least, lower, 0)
        at, depth = at + depth, depth * 2


class Searcher:
    """The best documents of every item over the shards that one task has seen."""

    def __init__(self, items: list[Item], statistics: Statistics, best: int):
        self.items, self.statistics, self.best = items, statistics, best
        nothing = np.empty(0, np.int64)
        self.found = [(nothing, nothing)] * len(items)

    def add(self, shard: list[pa.RecordBatch]) -> None:
        """Search one shard of the index for all items."""
        table = pa.Table.from_batches(shard).combine_chunks()
        ids = table["doc_id"].to_numpy()
        row = np.repeat(np.arange(len(ids)), table["term"].combine_chunks().value_lengths().to_numpy())
        term, times = (table[c].combine_chunks().flatten().to_numpy() for c in ("term", "times"))
        impact = self.statistics.impacts(table["length"].to_pylist(), term, times, row)
        order = np.lexsort((-impact, term))
        row, impact = row[order], impact[order]
        starts = np.searchsorted(term[order], np.arange(len(self.statistics.weights) + 1))
        for number, item in enumerate(self.items):
            lists = [
                (row[a:b], impact[a:b] * repeats)
                for a, b, repeats in zip(starts[item.terms], starts[item.terms + 1], item.repeats) if b > a
            ]
            if lists:
                earlier, bar = self.found[number]
                scores = resolve(lists, len(ids), bar, self.best)
                new = np.flatnonzero(scores)
                all_ids, all_scores = np.concatenate([earlier, ids[new]]), np.concatenate([bar, scores[new]])
                first = np.lexsort((all_ids, -all_scores))[: self.best]
                self.found[number] = all_ids[first], all_scores[first]


def _search_block(index: DataFrame, items: list[Item], statistics: Statistics, best: int) -> DataFrame:
    """The best documents (number, item_id, doc_id, score) of every task for each item of a block."""
    asked = index.sparkSession.sparkContext.broadcast((items, statistics))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher, shard, documents, entries = Searcher(*asked.value, best), [], 0, 0
        for batch in batches:
            shard.append(batch)
            documents, entries = documents + batch.num_rows, entries + len(batch["term"].flatten())
            if documents >= SHARD_DOCUMENTS or entries >= SHARD_ENTRIES:
                searcher.add(shard)
                shard, documents, entries = [], 0, 0
        if documents:
            searcher.add(shard)
        for number, (item, (ids, scores)) in enumerate(zip(searcher.items, searcher.found)):
            same = lambda value: pa.array([value] * len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [same(number), same(item.item_id), pa.array(ids), pa.array(scores)], ["number", "item_id", "doc_id", "score"]
            )

    return index.mapInArrow(search, "number long, item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns (item_id, rank, doc_id, score); equal scores are ranked by doc_id.
    """
    spark, results = docs.sparkSession, []
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    for numbers, block in item_blocks(items):
        index = tx.stored(term_index(docs, spark.sparkContext.broadcast(numbers)), "term_index")
        found = _search_block(index, block, statistics(index, len(numbers)), best)
        ranked = found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= best)
        results.append(ranked.select("item_id", "rank", "doc_id", "score"))
    nothing = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results, nothing)
