"""Near duplicates, line dedup, mixing, packing and neighbours against brute force on small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from funnelscope.llm import components, lines, mixing, neighbours, packing, simhash
from funnelscope.llm.queries import default_tokenizer

DOCS = "doc_id long, text string"


def roots(count, linked):
    """Smallest member of each element's component, by repeated relabelling."""
    root = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_fingerprints_are_grouped_as_by_comparing_all(spark):
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 30)
    values = [int(seeds[i % 30]) ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 5))) for i in range(600)]
    values = sorted(set(values))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.node: r.root for r in components.components(simhash.fingerprint_links(frame)).collect()}
    pairs = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= 2]
    assert [got.get(v, v) for v in values] == [values[r] for r in roots(len(values), pairs)]
    assert len(set(got.values())) > 5


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {501: 500}


def test_one_document_of_each_near_duplicate_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text), (3, text), (9, None), (8, "  "), (1, "one two"), (2, "Two One")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", component_id string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 8]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def edits(a, b):
    """Word edit distance by dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_repeated_lines_are_those_that_comparing_all_finds(spark):
    rng = random.Random(1)
    line = lambda: " ".join(rng.choice("abcd") if rng.random() < 0.12 else "abcd"[i % 4] for i in range(rng.choice([4, 5, 10, 11, 12])))
    rows = [(i, "\n".join(line() for _ in range(4))) for i in range(60)] + [(100, None), (101, ""), (-3, "a b c d a b c d a b\n\n")]
    docs = spark.createDataFrame(rows, DOCS)
    places = [((i, n), x.split()) for i, t in rows for n, x in enumerate((t or "").split("\n")) if len(x.split()) >= lines.LEAST_WORDS]
    near = lambda x, y: x == y or min(len(x), len(y)) >= lines.NEAR_WORDS and edits(x, y) <= 1
    want = {p for p, x in places if any(q < p and near(x, y) for q, y in places)}
    assert {(r.doc_id, r.line) for r in lines.repeated_lines(docs).collect()} == want
    left = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    for doc_id, text in rows:
        kept = [x for n, x in enumerate((text or "").split("\n")) if (doc_id, n) not in want]
        assert left.get(doc_id) == (text if text is None else "\n".join(kept)) or not "".join(kept).strip()


def test_short_lines_repeat_when_equal_and_lines_of_five_words_but_for_one(spark):
    rows = [(1, "Yes.\none two three four five\na b c d\n\n"), (2, "yes.\none two three four six\na b c e\n\nend"), (3, "one two three four five six")]
    docs = spark.createDataFrame(rows, DOCS)
    found = lines.repeated_lines(docs).collect()
    assert sorted(map(tuple, found)) == [(2, 0, 1, 0, 0), (2, 1, 1, 1, 1), (3, 0, 1, 1, 1)]
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {1: rows[0][1], 2: "yes.\na b c e\n\nend"}


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(1000, None, "z")]
    docs = spark.createDataFrame(rows, DOCS + ", source string").withColumn("size", F.lit("clashing"))
    mixed = mixing.mix(docs).select("document.source", "size", "source_size", "target", "copies").collect()
    assert len(mixed) == len(rows) and max(r.copies for r in mixed) <= 3
    total, weights = sum(r["size"] for r in mixed), {"a": 1, "b": 2, "c": 3, "z": 1, None: 2}
    # Share out by weight, over and over, what sources above three times their size leave.
    size = {s: sum(r["size"] for r in mixed if r.source == s) for s in weights}
    target, bound = {}, set()
    while True:
        free = total - sum(3 * size[s] for s in bound)
        target = {s: 3 * size[s] if s in bound else free * w / sum(w for t, w in weights.items() if t not in bound) for s, w in weights.items()}
        above = {s for s in weights if s not in bound and target[s] > 3 * size[s]}
        if not above:
            break
        bound |= above
    for source in weights:
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(target[source])
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(target[source], abs=3)
    again = mixing.mix(docs.repartition(7)).select("document.doc_id", "copies").collect()
    assert sorted(again) == sorted(mixing.mix(docs).select("document.doc_id", "copies").collect())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_documents_are_taken_as_often_as_their_odds_say(spark, monkeypatch):
    # Equal sources are repeated draws; those of weight 1 take two thirds of their words, those of weight 2 four thirds.
    sizes = list(range(1, 241))
    rows = [(s * 1000 + i, "w " * n, f"s{s:03}") for s in range(120) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    mixed = mixing.mix(docs, weights=(1, 2)).select("document.doc_id", "document.source", "size", "target", "copies").toPandas()
    words = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (words["taken"] - words["target"]).abs().max() <= 2.5
    for turn, share in ((0, 2 / 3), (1, 1 / 3)):
        own = mixed[mixed["source"].str[1:].astype(int) % 2 == turn]
        odds = lambda scale, n: scale * (n + 1) ** 0.5 / (1 + scale * (n + 1) ** 0.5)
        low, high = 0.0, 100.0
        for _ in range(60):
            scale = (low + high) / 2
            low, high = (scale, high) if sum(n * odds(scale, n) for n in sizes) < share * sum(sizes) else (low, scale)
        for part, copies in own.groupby((own["size"] - 1) // 40)["copies"]:
            want = np.mean([odds(scale, n) for n in sizes[part * 40 : part * 40 + 40]])
            assert copies.mean() - turn == pytest.approx(want, abs=0.03)
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    doubled = docs.union(docs.where("doc_id < 50"))
    shuffled = mixing.mix(doubled, weights=(1, 2)).select("document.doc_id", "copies").collect()
    monkeypatch.undo()
    assert sorted(shuffled) == sorted(mixing.mix(doubled, weights=(1, 2)).select("document.doc_id", "copies").collect())


def test_packed_pieces_give_back_all_tokens(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(200).select("doc_id", "text").union(
        spark.createDataFrame([(-1, "a<|endoftext|>b"), (-2, None), (-3, "x " * 5000), (-4, "a" + " " * 20000 + "b")], DOCS)
    )
    rows = packing.pack(packing.token_pieces(docs, default_tokenizer())).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc in docs.collect():
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == plain.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert len(own) == 1 or {r.length for r in own[1:]} == {1024}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 1024 + 1


def test_every_capacity_limits_a_sequence():
    lengths = np.random.default_rng(3).integers(1, 60, 500)
    packer = packing.Packer((100, 3, 4000), packing.WEIGHTS)
    number = np.concatenate([packer.place(lengths[:250])[0], packer.place(lengths[250:])[0]])
    for n in set(number.tolist()):
        own = lengths[number == n]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 4000


def test_neighbours_reach_the_recall_of_the_documented_search(spark, data_root, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_QUERIES", 200)
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding")
    # Made-up rows that can't take part, and a vector that occurs thirty times.
    odd = spark.createDataFrame([(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64), (-4, [1.0, None]), (-5, [1.0])], "vec_id long, embedding array<float>")
    copies = vectors.where("vec_id = 40").select((F.explode(F.sequence(F.lit(10**6), F.lit(10**6 + 29)))).alias("vec_id"), "embedding")
    everything = vectors.union(odd).union(copies)
    got = neighbours.nearest_neighbours(everything, everything.where("vec_id % 20 = 0"), 20).toPandas()
    usable = vectors.union(copies).toPandas().sort_values("vec_id")
    matrix, ids = np.array(usable["embedding"].tolist(), float), usable["vec_id"].to_numpy()
    found = total = 0
    for query, rows in got.groupby("query_id"):
        scores = matrix @ matrix[ids == query][0]
        others = ids != query
        found += (rows["score"] >= np.sort(scores[others])[-20] - 1e-9).sum()
        total += 20
        assert query not in set(rows["vec_id"]) and len(rows) == 20
    assert total == 20 * (ids % 20 == 0).sum() and found / total >= 0.9
    copied = got[got["query_id"] == 40].sort_values("rank")["vec_id"].tolist()
    assert copied == list(range(10**6, 10**6 + 20))


def test_long_texts_lose_their_repeated_lines_in_proportion(spark):
    # 200,000 lines, all but the first ten thousand of them repeats.
    line = lambda i: f"line number {i % 10_000} has some words"
    docs = spark.createDataFrame([(1, "\n".join(map(line, range(200_000))))], "doc_id long, text string")
    left = lines._without(F.col("text"), F.sequence(F.lit(10_000), F.lit(199_999)))
    assert docs.select(left.alias("text")).first().text == "\n".join(map(line, range(10_000)))


def test_many_open_sequences_keep_the_packing_tight():
    packer, rng = packing.Packer((1024, 1024, 1024**2), packing.WEIGHTS), np.random.default_rng(3)
    total, ends = 0, {}
    for _ in range(12):
        lengths = np.clip(rng.lognormal(5.5, 1, 10_000).astype(int), 1, 1024)
        for length, sequence, offset in sorted(zip(lengths, *packer.place(lengths)), key=lambda placed: placed[2]):
            assert ends.get(sequence, 0) == offset and offset + length <= 1024
            ends[sequence] = offset + length
        total += lengths.sum()
    assert packer.opened < 1.001 * total / 1024 + 1
