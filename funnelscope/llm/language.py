"""Language identification by prediction by partial matching.

For each language a context tree over bytes holds how often each byte followed each
context of up to three bytes in a sample of labelled texts. A text is scored by its
exact code length under the frozen counts: in the deepest known context a byte seen
``n`` of ``N`` times beside ``d`` distinct bytes costs ``-log2(n / (N + d))`` bits; an
unseen one costs the escape ``-log2(d / (N + d))`` plus its cost in the next shorter
context, down to 8 bits without any. The language with the shortest code wins.

Because the counts are frozen, the cost of a byte depends on at most four bytes, so each
tree is laid out as tables when the model is built and a text is scored by lookups. Tables
hold only the bytes and contexts of their own language, a few megabytes each, so the model
grows with the number of languages and no faster.

Defined results: NULL, texts without letters, and any text when no language was learned
give ``und`` with score 0; ties go to the language that sorts first; texts are scored
whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# About how many labelled texts per language the counts are taken from.
SAMPLE_TEXTS = 2000
# A three-byte context seen less often than this uses the next shorter one.
CONTEXT_COUNT = 8
BLOCK_BYTES = 1 << 16
RAW_BITS = 8.0


@dataclass(frozen=True)
class ContextTree:
    """One language's tree as tables: byte to symbol, three symbols to state, (state, symbol) to bits."""

    symbol: np.ndarray
    state: np.ndarray
    bits: np.ndarray

    def code_length(self, data: np.ndarray) -> float:
        """Bits needed for the bytes of ``data`` after its first three."""
        size, total = self.bits.shape[1], 0.0
        for at in range(3, len(data), BLOCK_BYTES):
            s = self.symbol.take(data[at - 3 : at + BLOCK_BYTES])
            context = (s[:-3] * size + s[1:-2]) * size + s[2:-1]
            total += self.bits.take(self.state.take(context) * size + s[3:]).sum(dtype=float)
        return total


@dataclass(frozen=True)
class LanguageModel:
    """The languages in order, and the context tree of each."""

    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        data = np.frombuffer(b"\0\0\0" + text.encode("utf-8", "replace"), np.uint8)
        return np.array([tree.code_length(data) for tree in self.trees])


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language and batch, how often each run of four bytes occurs."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            grams = []
            for text in texts:
                b = np.frombuffer(b"\0\0\0" + text.encode("utf-8", "replace"), np.uint8).astype(np.int64)
                grams.append((b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:])
            found, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": found, "n": n})


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from rows (key, text, lang); rows with a NULL text or lang teach nothing.

    About ``sample_texts`` whole texts per language are used, chosen by a hash of ``key``;
    their byte counts, whose number that bound limits, meet on the driver.
    """
    usable = labelled.where("lang is not null and text is not null")
    rows = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not rows:
        return LanguageModel([], [])
    parts = 1 << 30
    kept = F.lit(False)
    for lang, n in sorted(rows.items()):
        share = min(parts, parts * sample_texts // n)
        kept = kept | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("key"), F.lit(parts)) < share))
    counts = (
        usable.where(kept).select("lang", "text")
        .mapInPandas(_gram_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    by_language = sorted(counts.toPandas().groupby("lang"))
    return LanguageModel([lang for lang, _ in by_language], [build(own) for _, own in by_language])


def build(counts: pd.DataFrame) -> ContextTree:
    """Lay out the context tree of one language's (gram, n) counts as lookup tables."""
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(float)
    known = np.setdiff1d(gram & 255, [0])
    symbol = np.zeros(256, np.int32)  # symbol 0: bytes never seen; 1: the start of a text
    symbol[0], symbol[known] = 1, np.arange(2, len(known) + 2)
    size = len(known) + 2
    s = [symbol[(gram >> shift) & 255].astype(np.int64) for shift in (24, 16, 8, 0)]
    levels, first, state = [np.full((1, size), RAW_BITS)], 0, np.zeros(size**3, np.int32)
    parents = np.zeros(1, np.int64)  # context of the order below -> its row there
    for order in range(4):
        code = np.zeros(len(gram), np.int64)
        for i in range(3 - order, 3):
            code = code * size + s[i]
        contexts = np.flatnonzero(np.bincount(code, n, minlength=size**order) >= (CONTEXT_COUNT if order == 3 else 1))
        row = np.full(size**order, -1)
        row[contexts] = np.arange(len(contexts))
        used = row[code] >= 0
        seen = np.zeros((len(contexts), size))
        np.add.at(seen, (row[code][used], s[3][used]), n[used])
        total, distinct = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        shorter = levels[-1][parents[contexts % size ** max(0, order - 1)]]
        with np.errstate(divide="ignore"):
            known_bits = -np.log2(seen / (total + distinct))
        levels.append(np.where(seen > 0, known_bits, shorter - np.log2(distinct / (total + distinct))))
        state.reshape(-1, size**order)[:, contexts] = first + np.arange(len(contexts))
        first, parents = first + len(contexts), row
    return ContextTree(symbol, state, np.concatenate(levels[1:]).astype(np.float32))


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Column of struct(lang, score, bits_per_byte) for each whole text.

    ``score`` is the probability of the language when all are equally likely beforehand.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, bits_per_byte double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(shared.value, t) for t in texts], columns=["lang", "score", "bits_per_byte"])

    return scored(F.col(text))


def identify(model: LanguageModel, text: str | None) -> tuple[str, float, float | None]:
    """Language, score and bits per byte of one text."""
    if text is None or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, None
    bits = model.code_lengths(text)
    best = int(bits.argmin())
    score = 1 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum()
    return model.languages[best], float(score), float(bits[best] / len(text.encode("utf-8", "replace")))
