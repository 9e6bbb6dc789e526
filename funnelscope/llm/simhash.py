"""Near-duplicate documents by SimHash, found with BK-trees.

Each document gets a 64-bit fingerprint: bit i is set when more than half of the hashes
of its word shingles have it set. Documents whose fingerprints differ in at most
``MAX_BITS`` bits are linked, and linked documents form components.

Fingerprints are cut into four bands of 16 bits. Two fingerprints at most two bits apart
agree in at least two bands, so each of the six pairs of bands deals the distinct
fingerprints out into shards, and every link lies within some shard. A shard's
fingerprints form a BK-tree: the children of a node are keyed by their Hamming distance
to it, and by the triangle inequality a search at distance d from a node need only
follow the edges d - radius to d + radius. Tree and searches of a shard run in one task,
over whole levels of the tree at a time.

Copies and near copies never become pairs of documents: equal fingerprints are one node,
and a shard returns one link per node towards its component in that shard.

Defined results: NULL and texts without words have fingerprint 0 and are linked like any
other; repeated rows share a component; rows with a NULL id count as the largest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import xxhash

from funnelscope.llm import text as tx
from funnelscope.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BANDS = 4
BLOCK_HASHES = 1 << 14
BLOCK_SEARCHES = 1 << 12


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number."""
    words = tx.words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    count = max(1, len(words) - shingle_words + 1)
    h = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK_HASHES):
        octets = h[at : at + BLOCK_HASHES].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


@F.pandas_udf(T.LongType())
def text_simhash(texts: pd.Series, shingle_words: pd.Series) -> pd.Series:
    """Column function: the SimHash of each text over shingles of so many words."""
    return pd.Series([fingerprint(t, n) for t, n in zip(texts, shingle_words)], dtype="int64")


class BKTree:
    """A BK-tree over distinct 64-bit numbers, built and searched a level at a time."""

    def __init__(self, values: np.ndarray):
        self.values = values
        parent, edge = np.full(len(values), -1), np.zeros(len(values), np.int64)
        at, below = np.zeros(len(values), np.int64), np.arange(1, len(values))
        while len(below):
            distance = np.bitwise_count(values[below] ^ values[at[below]]).astype(np.int64)
            _, first, group = np.unique(at[below] * 65 + distance, return_index=True, return_inverse=True)
            child = below[first]  # the first value at a new distance becomes that edge's child
            parent[child], edge[child] = at[child], distance[first]
            at[below] = child[group]
            below = below[at[below] != below]
        self.keys = parent * 65 + edge
        self.order = np.argsort(self.keys, kind="stable")
        self.keys = self.keys[self.order]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (query, value) of all pairs at most ``radius`` bits apart."""
        found, query = [], np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 1), "left")
            high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            query, node = np.repeat(query, n), self.order[np.repeat(low, n) + step]
        return np.concatenate([q for q, _ in found]), np.concatenate([v for _, v in found])


def shard_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value that has a smaller one in its component of the shard, with the smallest."""
    values = np.sort(values)
    bits, root = values.view(np.uint64), np.arange(len(values))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    tree = BKTree(bits)
    for at in range(0, len(values), BLOCK_SEARCHES):
        query, found = tree.within(bits[at : at + BLOCK_SEARCHES], radius)
        while (root[root] != root).any():
            root = root[root]
        a, b = root[query + at], root[found]
        for pair in np.unique(a[a != b] * len(values) + b[a != b]):
            x, y = sorted((top(pair // len(values)), top(pair % len(values))))
            root[y] = x
    while (root[root] != root).any():
        root = root[root]
    moved = root != np.arange(len(values))
    return values[moved], values[root[moved]]


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    if not 0 <= radius <= BANDS - 1:
        raise ValueError(f"radius must be 0 to {BANDS - 1}")
    width = 64 // BANDS
    keys = []
    for number, bands in enumerate(combinations(range(BANDS), BANDS - radius)):
        mask = sum(((1 << width) - 1) << (width * band) for band in bands)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("bands"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    shards = (
        fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))
        .groupBy("shard").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                a, b = shard_links(np.array(members, np.int64), radius)
                yield pd.DataFrame({"a": a, "b": b})

    return shards.select("members").mapInPandas(linked, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Per row of ``docs``: doc_id, version of the text, fingerprint, and root and smallest id of its component."""
    marked = tx.saved(docs.select(
        "doc_id", tx.version().alias("version"), text_simhash("text", F.lit(shingle_words)).alias("fingerprint")
    ))
    distinct = tx.saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id in the component.
    """
    return _grouped(docs, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the row of the smallest id of each group of near duplicates.

    Different texts under one id are told apart; of rows that repeat id and text one stays.
    """
    candidate = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "version")
    best = _grouped(docs, shingle_words, radius).groupBy("root").agg(F.min(candidate).alias("best"))
    row = F.struct(*docs.columns)
    kept = docs.select(row.alias("document"), F.col("doc_id").alias("id"), tx.version().alias("version")).join(
        best.select(F.col("best.doc_id").alias("best_id"), F.col("best.version").alias("best_version")),
        F.col("id").eqNullSafe(F.col("best_id")) & (F.col("version") == F.col("best_version")), "left_semi",
    )
    return kept.dropDuplicates(["id", "version"]).select("document.*")
