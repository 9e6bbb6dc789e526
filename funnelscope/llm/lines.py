"""Removing lines that repeat across documents, exactly or but for one word.

A line that equals an earlier one, or is one word edit (a word changed, added or left
out) away from an earlier one, is dropped; the earliest stays. "Earlier" follows the
document id and then the line number. A line is compared with all earlier lines, also
with those that are dropped themselves.

Equal lines are reduced to their first occurrence. Among these, near lines are found by
a deletion-neighbourhood join: every line emits a hashed key for itself and for each of
its variants with one word deleted. Lines with an equal variant whose deleted word stood
in the same place differ in that word; a line equal to a variant of another lacks that
word. Joined lines are then compared word by word. Within a key only the earliest line
matters, so frequent lines give no pairs among each other.

Only lines that share their first or last half with another line can be one edit from
it, and only those emit variants.

Defined results: lines are compared by words, ignoring the case of A-Z and the kind of
white space; lines without words are never dropped, and lines under ``NEAR_WORDS`` words
only when equal, as one word changes what a short line says; rows that repeat id and text
count as one document, different texts under one id as several, and a document without an
id comes before all others; NULL and empty texts have no lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.llm import text as tx

LEAST_WORDS = 1
NEAR_WORDS = 5


def _described(batches: Iterator[pd.DataFrame], least_words: int) -> Iterator[pd.DataFrame]:
    """Per line of enough words: its place, a 128-bit digest in two numbers, and the keys of its halves."""
    for batch in batches:
        rows = []
        for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"]):
            for number, line in enumerate((text or "").split("\n")):
                words = tx.words(line)
                if len(words) < max(1, least_words):
                    continue
                whole = b" ".join(words)
                halves = []
                if len(words) >= NEAR_WORDS:
                    # A pair of n and n or n + 1 words is compared by halves of n // 2 words.
                    for half in {len(words) // 2, (len(words) - 1) // 2}:
                        halves += [b"%d<" % half + b" ".join(words[:half]), b"%d>" % half + b" ".join(words[-half:])]
                digest = tx.hashes([whole], 1)[0], tx.hashes([whole], 1, 1)[0]
                rows.append((doc_id, version, number, *np.array(digest).view(np.int64), tx.hashes(halves, len(halves)).view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "version", "line", "low", "high", "halves"])


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per wanted line: its words and the keys of the line and of its one-word deletions."""
    for batch in batches:
        rows = []
        for doc_id, version, text, wanted in zip(batch["doc_id"], batch["version"], batch["text"], batch["wanted"]):
            lines = text.split("\n")
            for number in wanted:
                words = tx.words(lines[number])
                h = tx.hashes(words, len(words))
                # Position-dependent sums: word i counts with the i-th power of an odd number.
                power = np.cumprod(np.full(len(h) + 1, 0x9E3779B97F4A7C15, np.uint64))
                before = np.concatenate([[np.uint64(0)], np.cumsum(h * power[:-1], dtype=np.uint64)])
                moved = np.concatenate([[np.uint64(0)], np.cumsum(h[1:] * power[:-2], dtype=np.uint64)])
                keys = before[:-1] + (moved[-1] - moved) if len(h) else h
                keys = np.concatenate([before[-1:], keys]).view(np.int64)
                rows.append((doc_id, version, number, b" ".join(words), keys))
        yield pd.DataFrame(rows, columns=["doc_id", "version", "line", "words", "keys"])


def _by_line(docs: DataFrame, described: Callable, *columns: str, fields: str) -> DataFrame:
    """Rows of ``described`` for each line, with the line's place as the struct ``at``.

    Ids travel as text, as pandas would round large numbers beside a NULL.
    """
    rows = docs.select(F.col("doc_id").cast("string"), *columns).mapInPandas(
        described, f"doc_id string, version long, line int, {fields}"
    )
    at = F.struct(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "version", "line")
    return rows.select(at.alias("at"), *[c for c in rows.columns if c not in ("doc_id", "version", "line")])


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether two lines are at most one word edit apart."""
    x, y = sorted((a.split(), b.split()), key=len)
    if len(y) - len(x) > 1:
        return False
    same = next((i for i, (u, v) in enumerate(zip(x, y)) if u != v), len(x))
    return x[same + (len(x) == len(y)) :] == y[same + 1 :]


@F.pandas_udf(T.BooleanType())
def _verified(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([one_edit(u, v) for u, v in zip(a, b)], dtype=bool)


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines whose numbers are in the array ``dropped``."""

    def left(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The array around the lines has them split once, not again for each line kept.
    return F.transform(F.array(F.split(text, "\n", -1)), left)[0]


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` stands in more than one of them.

    Keys are counted before they move, and a join can split the rows of a frequent key.
    """
    repeated = rows.groupBy(key).count().where("count > 1").select(key)
    return rows.join(repeated, key, "left_semi")


def _near_lines(docs: DataFrame, first: DataFrame) -> DataFrame:
    """Each distinct line (at) that is one edit from an earlier one (near)."""
    sharing = _shared(first.select("at", F.explode("halves").alias("half")), "half")
    wanted = sharing.groupBy(F.col("at.doc_id").alias("of"), F.col("at.version").alias("text_version")).agg(
        F.collect_set("at.line").alias("wanted")
    )
    chosen = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("text_version")))
    texts = tx.stored(
        _by_line(chosen, _variants, "version", "text", "wanted", fields="words binary, keys array<long>"), "near_lines"
    )
    # Deleted 0 is the whole line.
    keys = tx.stored(_shared(texts.select("at", F.posexplode("keys").alias("deleted", "key")), "key"), "shared_variants")
    whole, by_key = F.col("deleted") == 0, Window.partitionBy("key")
    least = lambda which: F.min(F.when(which, F.col("least"))).over(by_key)
    # At most one row per place in a line for each key, however many lines share it.
    earliest = keys.groupBy("key", "deleted").agg(F.min("at").alias("least")).select(
        "key", "deleted",
        F.when(whole, least(~whole)).otherwise(F.least("least", least(whole))).alias("near"),
    )
    pairs = keys.join(earliest, ["key", "deleted"]).where("near < at").select("at", "near").distinct()
    words = texts.select(F.col("at").alias("of"), "words")
    return (
        pairs.join(words.withColumnRenamed("words", "a"), F.col("at") == F.col("of")).drop("of")
        .join(words.withColumnRenamed("words", "b"), F.col("near") == F.col("of"))
        .where(_verified("a", "b"))
        .groupBy("at").agg(F.min("near").alias("near"))
    )


def _repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Places ``at`` of the lines to drop, each with the place ``kept`` of an earlier line like it."""
    docs = docs.select("doc_id", "text", tx.version().alias("version")).where("text is not null")
    described = lambda batches: _described(batches, least_words)
    lines = tx.stored(
        _by_line(docs, described, "version", "text", fields="low long, high long, halves array<long>"), "lines"
    )
    first = tx.stored(
        lines.groupBy("low", "high").agg(F.min("at").alias("at"), F.count("*").alias("n"), F.first("halves").alias("halves")),
        "distinct_lines",
    )
    near = _near_lines(docs, first)
    known = first.join(near.withColumnRenamed("at", "of"), F.col("at") == F.col("of"), "left").where("n > 1 or near is not null")
    found = lines.select("at", "low", "high").join(
        known.select("low", "high", F.col("at").alias("first"), "near"), ["low", "high"]
    )
    kept = F.coalesce("near", "first")
    edits = F.when(F.col("near").isNull(), 0).otherwise(1)
    return found.where(kept < F.col("at")).select("at", kept.alias("kept"), edits.alias("edits")).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) to drop, each with an earlier line like it.

    Returns (doc_id, line, kept_doc_id, kept_line, edits); lines count from 0.
    """
    return _repeats(docs).select(
        "at.doc_id", "at.line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"), "edits"
    )


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_chars`` counted anew.

    Lines under ``least_words`` words stay, and so do lines without words.
    Documents left without any words by that are dropped; all others keep their rows.
    """
    drop = _repeats(docs, least_words).groupBy(F.col("at.doc_id").alias("of"), F.col("at.version").alias("text_version")).agg(
        F.collect_list("at.line").alias("dropped")
    )
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").alias("id"), tx.version().alias("version"))
    text, dropped = F.col("document.text"), F.col("dropped")
    kept = _without(text, dropped)
    edited = rows.join(
        drop, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("text_version")), "left"
    ).select("document", F.when(dropped.isNull(), text).otherwise(kept).alias("left"), dropped.isNull().alias("whole"))
    new = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("left").cast(docs.schema["n_chars"].dataType)
    return edited.where(F.col("whole") | F.col("left").rlike(tx.WORD_PATTERN)).select(
        *[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns]
    )
