"""Approximate nearest neighbours by inner product on an NN-descent graph.

Vectors are dealt out by a hash into blocks of about ``BLOCK_VECTORS``. Within each block
a neighbour graph is built by NN-descent: it starts from small groups of vectors that lie
on the same sides of random planes, divided anew a few times, and then repeatedly joins every vector with the
neighbours of its neighbours and keeps the nearest. These joins run in Spark on vector
numbers alone; only the scoring needs a block's vectors, in one task.

A query searches the graph of every block greedily: from a few entry points it keeps the
best ``BEAM`` vectors seen and always expands the nearest that it hasn't expanded yet,
until none is left. The best of all blocks are its result. A task searches one block for
about ``TASK_QUERIES`` queries, so more vectors or queries mean more tasks, not larger ones.

Equal vectors are one graph node that lists its smallest ids, as many as a result can use.

Defined results: vectors that are NULL, empty, all zero, or hold NULL or non-finite
values take no part, nor do those of another length than most or without an id; a query's own row is never
its neighbour; ties go to the smaller id; with fewer candidates than asked for, all are
returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm import text as tx

BLOCK_VECTORS = 16_384
DEGREE = 20
ROUNDS = 3
# Starting groups: how often the vectors are divided anew, and into groups of what size.
DIVISIONS = 3
GROUP_VECTORS = 256
BEAM = 240
EXPANDED_AT_ONCE = 4
ENTRY_POINTS = 64
BLOCK_QUERIES = 256
TASK_QUERIES = 32_768
SEED = 5


def usable(vector: Column) -> Column:
    """Whether a vector can take part in a search."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float32)


def _nearest(scores: np.ndarray, k: int) -> np.ndarray:
    """Column positions of the ``k`` greatest scores of each row."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.empty((len(scores), 0), int)


def plane_groups(vectors: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Vector numbers divided in halves by random planes until groups are small."""
    groups, large = [], [np.arange(len(vectors))]
    while large:
        group = large.pop()
        if len(group) <= GROUP_VECTORS:
            groups.append(group)
            continue
        side = vectors[group] @ rng.standard_normal(vectors.shape[1]).astype(np.float32)
        large += np.array_split(group[np.argsort(side, kind="stable")], 2)
    return groups


def first_neighbours(vectors: np.ndarray, degree: int, seed: int = SEED) -> list[list[int]]:
    """Neighbours of each vector from its groups in several divisions.

    Overlapping divisions connect the graph; one alone would leave every group to itself.
    """
    rng, found = np.random.default_rng(seed), [dict() for _ in vectors]
    for _ in range(DIVISIONS):
        for group in plane_groups(vectors, rng):
            scores = vectors[group] @ vectors[group].T
            np.fill_diagonal(scores, -np.inf)
            near = _nearest(scores, min(degree, len(group) - 1))
            for row, others, values in zip(group, group[near], np.take_along_axis(scores, near, 1)):
                found[row].update(zip(others.tolist(), values.tolist()))
    return [sorted(near, key=near.get, reverse=True)[:degree] for near in found]


def build_graph(nodes: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """Neighbour lists (block, number, near) of ``nodes`` (block, number, vector).

    Numbers count from 0 within each block.
    """

    def begin(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("number")
        near = first_neighbours(_matrix(block["vector"]), degree)
        return pd.DataFrame({"block": block["block"], "number": block["number"], "near": near})

    def nearest(block: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        vectors = _matrix(block.sort_values("number")["vector"])
        near = []
        for number, others in zip(candidates["number"], candidates["others"]):
            others = others[others != number]
            scores = vectors[others] @ vectors[number]
            near.append(others[_nearest(scores[None, :], degree)[0]].tolist())
        return pd.DataFrame({"block": candidates["block"], "number": candidates["number"], "near": near})

    schema, key = "block int, number int, near array<int>", ["block", "number"]
    vectors = nodes.select("block", "number", "vector")
    graph = tx.saved(vectors.groupBy("block").applyInPandas(begin, schema))
    for _ in range(rounds):
        around = both_ways(graph, 2 * degree)
        links = graph.select("block", F.col("number").alias("from"), F.explode("near").alias("number"))
        second = links.join(around, key).select("block", F.col("from").alias("number"), "around")
        candidates = second.union(around).groupBy(key).agg(
            F.array_distinct(F.flatten(F.collect_list("around"))).alias("others")
        )
        scored = vectors.groupBy("block").cogroup(candidates.groupBy("block")).applyInPandas(nearest, schema)
        graph = tx.saved(scored)
    return graph


def both_ways(graph: DataFrame, most: int) -> DataFrame:
    """Per node up to ``most`` nodes (around) that it lists or that list it, its own first."""
    links = graph.select("block", "number", F.posexplode("near").alias("rank", "other"))
    back = links.select("block", F.col("other").alias("number"), (F.col("rank") + most).alias("rank"), F.col("number").alias("other"))
    listed = F.sort_array(F.collect_list(F.struct("rank", "other")))["other"]
    return links.union(back).groupBy("block", "number").agg(F.slice(F.array_distinct(listed), 1, most).alias("around"))


def greedy_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, k: int, beam: int = BEAM
) -> np.ndarray:
    """Numbers of the ``k`` best vectors found for each query, -1 where there are fewer.

    ``graph`` holds a row of neighbour numbers for each vector, padded with its own number.
    """
    beam = min(max(beam, k), len(vectors))
    rows = np.arange(len(queries))
    entry = np.unique(np.linspace(0, len(vectors) - 1, max(ENTRY_POINTS, beam)).astype(int))[:beam]
    pool = np.tile(entry, (len(queries), 1))
    scores = queries @ vectors[entry].T
    pad = beam - len(entry)
    if pad:
        pool, scores = np.pad(pool, ((0, 0), (0, pad))), np.pad(scores, ((0, 0), (0, pad)), constant_values=-np.inf)
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[:, entry] = True
    expanded = np.isneginf(scores)
    while len(rows):
        open_scores = np.where(expanded[rows], -np.inf, scores[rows])
        rows_open = ~np.isneginf(open_scores).all(axis=1)
        rows, open_scores = rows[rows_open], open_scores[rows_open]
        if not len(rows):
            break
        chosen = _nearest(open_scores, EXPANDED_AT_ONCE)
        usable_choice = ~np.isneginf(np.take_along_axis(open_scores, chosen, 1))
        expanded[rows[:, None], chosen] = True
        near = graph[pool[rows[:, None], chosen]]
        near[~usable_choice] = pool[rows, 0][:, None].repeat(chosen.shape[1], 1)[~usable_choice][:, None]
        near = np.sort(near.reshape(len(rows), -1), axis=1)
        fresh = ~seen[rows[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows[:, None], near] = True
        new = np.where(fresh, np.einsum("qd,qnd->qn", queries[rows], vectors[near], optimize=True), -np.inf)
        all_scores = np.concatenate([scores[rows], new], axis=1)
        best = _nearest(all_scores, beam)
        scores[rows] = np.take_along_axis(all_scores, best, 1)
        pool[rows] = np.take_along_axis(np.concatenate([pool[rows], near], axis=1), best, 1)
        expanded[rows] = np.take_along_axis(np.concatenate([expanded[rows], ~fresh], axis=1), best, 1)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.where(np.isneginf(np.take_along_axis(scores, best, 1)), -1, np.take_along_axis(pool, best, 1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each of ``queries``, both (vec_id, embedding).

    Returns (query_id, rank, vec_id, score) with the exact inner product in double
    precision; a query's own id is left out of its result.
    """
    doubles = F.col("embedding").cast("array<double>").alias("vector")
    good = tx.saved(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", doubles))
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width, total = (length["n"], length["count"]) if length else (0, 0)
    good = good.where(F.size("vector") == width)
    # Of equal vectors a result can hold k at most, besides the query itself.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    classes = (
        good.withColumn("copy", copy).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    blocks = max(1, -(-total // BLOCK_VECTORS))
    block = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(blocks)).cast("int")
    number = F.row_number().over(Window.partitionBy("block").orderBy(F.col("ids")[0])) - 1
    nodes = tx.saved(classes.withColumn("block", block).withColumn("number", number))
    index = nodes.join(both_ways(build_graph(nodes), 2 * DEGREE), ["block", "number"], "left")
    asked = queries.where(usable(F.col("embedding")) & (F.size("embedding") == width)).select(
        F.col("vec_id").alias("query_id"), doubles
    )
    parts = max(1, -(-asked.count() // TASK_QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")).withColumn("block", each(blocks))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block = block.sort_values("number")
        exact, ids = np.array(block["vector"].tolist()), block["ids"].tolist()
        graph = np.tile(np.arange(len(block))[:, None], 2 * DEGREE)
        for row, near in enumerate(block["around"]):
            if near is not None:
                graph[row, : len(near)] = near
        found = []
        for at in range(0, len(asked), BLOCK_QUERIES):
            part = asked.iloc[at : at + BLOCK_QUERIES]
            query = np.array(part["vector"].tolist())
            best = greedy_search(exact.astype(np.float32), graph, query.astype(np.float32), k + 1, beam)
            score = (exact[best] * query[:, None, :]).sum(axis=2)
            for query_id, numbers, values in zip(part["query_id"], best, score):
                found += [(query_id, i, s) for n, s in zip(numbers, values) if n >= 0 for i in ids[n] if i != query_id]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    found = index.withColumn("part", each(parts)).groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        search, f"query_id {id_type}, vec_id {id_type}, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
