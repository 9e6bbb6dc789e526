"""Aligning the tokens of a byte-level BPE vocabulary (A) with those of a piece vocabulary (B).

Both tokenizers read the same bytes, a space and the text. Where tokens of both end at the
same byte, the text is cut into groups; tokens of a group whose bytes overlap are linked.
How often two ids are linked in the whole corpus says how well one stands for the other.

Most groups are one token of each with equal bytes. An array from each A id to the B id
with the same bytes, made once, recognises them, and each task counts them in a vector as
long as the vocabulary. Only other pairs of ids are counted by a shuffle. Pairs with more
than a ``FREQUENT``-th of these links, of which there can't be more than ``FREQUENT``, are
then sent to all tasks, so that no pair left for the join has many rows.

Defined results: texts that are NULL, empty, or not given back exactly by the tokens of
both vocabularies have no tokens; repeated rows count as often as they occur; an empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm import packing
from funnelscope.llm import text as tx

FREQUENT = 100_000
# A pair of ids as one number: the A id, then the B id in this many bits.
B_BITS = 32
SPACE = "▁"
# The groups of a text are several times as long as the text.
ROWS_AT_ONCE = 500
ALIGNED = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "same", "same_times", "pair", "pair_times"]
_NONE = np.empty(0, np.int64)


class Vocabularies:
    """Both tokenizers, the bytes of their ids, and the B id with the same bytes as each A id."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.a = packing.encoder(byte_tokenizer)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array([*map(len, v)]) for v in (self.a_bytes, self.b_bytes))
        # Where a byte is also a piece of its own, text is given the piece.
        numbers = range(len(self.b_bytes))
        by_bytes = {self.b_bytes[i]: i for i in sorted(numbers, key=lambda i: not self.b.is_byte(i))}
        self.same = np.array([by_bytes.get(v, -1) for v in self.a_bytes])
        # Each id as the digest of the groups writes it: within a group, and as the last of its side.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_bytes), len(self.b_bytes)))]

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(number) else piece.replace(SPACE, " ").encode()

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """The A and B ids of a text, or None if they don't give back its bytes."""
        if not text:
            return None
        spaced = " " + text
        cuts = [0, *(m.end() - 1 for m in packing.LONG_SPACE.finditer(spaced) if m.end() < len(spaced)), len(spaced)]
        a = [i for start, end in zip(cuts, cuts[1:]) for i in self.a.encode_ordinary(spaced[start:end])]
        b, expected = self.b.encode(text), spaced.encode("utf-8", "replace")
        # Byte-level tokens never change a byte, pieces may.
        if b"".join(map(self.b_bytes.__getitem__, b)) != expected:
            return None
        return np.array(a), np.array(b)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray, np.ndarray]:
        """The number of groups, all groups written as ``a1,a2|b1;a3|b2,b3``, and the linked ids.

        Between two successive ends of tokens lie bytes of just one pair, so there is a link
        for each end: those of A, and those of B where no token of A ends.
        """
        a_ends, b_ends = self.a_lengths[a].cumsum(), self.b_lengths[b].cumsum()
        over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
        a_last, b_last = b_ends[over_a] == a_ends, a_ends[over_b] == b_ends
        # Each group writes its A tokens after the B tokens of all groups before, then its B tokens.
        a_cuts, b_cuts = np.flatnonzero(a_last) + 1, np.append(0, np.flatnonzero(b_last) + 1)
        order, size = np.empty(len(a) + len(b), np.int64), len(self.written) // 3
        order[np.arange(len(a)) + b_cuts[a_last.cumsum() - a_last]] = a + size * a_last
        order[np.arange(len(b)) + a_cuts[b_last.cumsum() - b_last]] = b + 2 * size * b_last
        groups = "".join(map(self.written.__getitem__, order.tolist()))[:-1]
        inside = ~b_last
        return len(a_cuts), groups, np.append(a, a[over_b[inside]]), np.append(b[over_a], b[inside])


@cache
def vocabularies(byte_tokenizer: str, piece_model: bytes) -> Vocabularies:
    """The vocabularies for the contents of two tokenizer files, made once per process."""
    return Vocabularies(byte_tokenizer, piece_model)


def _lists(flat: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Arrow lists of the given lengths with the values of ``flat``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64()))


def _joined(values: list[np.ndarray]) -> pa.ListArray:
    return _lists(np.concatenate([_NONE, *values]), np.array([len(v) for v in values], np.int64))


def aligned_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Groups and links of every document of ``docs`` (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, n_links, groups, and the links of equal bytes (A
    ids ``same``, with ``same_times``) and others (``pair``, with ``pair_times``). The
    tokenizer files are read on the driver and sent along.
    """
    with open(byte_tokenizer, encoding="utf-8") as a_file, open(piece_model, "rb") as b_file:
        files = docs.sparkSession.sparkContext.broadcast((a_file.read(), b_file.read()))

    def align_text(both: Vocabularies, text: str | None) -> tuple:
        found = both.tokens(text)
        if found is None:
            return 0, 0, 0, 0, "", _NONE, _NONE, _NONE, _NONE
        count, groups, a, b = both.align(*found)
        equal = both.same[a] == b
        return (
            len(found[0]), len(found[1]), count, len(a), groups,
            *np.unique(a[equal], return_counts=True), *np.unique(a[~equal] << B_BITS | b[~equal], return_counts=True),
        )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(*files.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = zip(*(align_text(both, text.as_py()) for text in part["text"]))
                columns = [pa.array(c) if i < 5 else _joined(c) for i, c in enumerate(rows)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ALIGNED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "same array<long>, same_times array<long>, pair array<long>, pair_times array<long>"
    )


def _same_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each A id is linked to the B id with the same bytes, in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, *(batch[c].flatten().to_numpy() for c in ("same", "same_times")))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["a", "times"])

    counts = np.zeros(size, np.int64)
    by_task = aligned.select("same", "same_times").mapInArrow(count, "a long, times long")
    for a, times in by_task.groupBy("a").agg(F.sum("times")).toLocalIterator():
        counts[a] = times
    return counts


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often two ids of unequal bytes are linked in the whole corpus: (pair, count)."""
    pairs = aligned.select(F.explode(F.arrays_zip("pair", "pair_times")).alias("link")).select("link.*")
    return pairs.groupBy("pair").agg(F.sum("pair_times").alias("count"))


def _b_id(pair: str) -> Column:
    return F.col(pair).bitwiseAND(F.lit((1 << B_BITS) - 1))


def link_quality(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How well the links of each document agree with those of the whole corpus.

    Adds to doc_id, n_a, n_b, n_groups, n_links and ``groups_sha256``: ``n_best``, the links
    whose pair is the most frequent of its B id, and ``count_sum``, the sum of the pairs'
    frequencies over all links.
    """
    with open(byte_tokenizer, encoding="utf-8") as a_file, open(piece_model, "rb") as b_file:
        both = vocabularies(a_file.read(), b_file.read())
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = aligned_documents(docs, byte_tokenizer, piece_model).select(
        F.monotonically_increasing_id().alias("row"), "*", digest
    ).drop("groups")
    aligned = tx.stored(aligned, "aligned_documents")
    same = _same_counts(aligned, len(both.a_bytes))
    counts = tx.stored(link_counts(aligned), "link_counts")
    # One number for each id of a vocabulary comes to the driver.
    best = np.zeros(len(both.b_bytes), np.int64)
    np.maximum.at(best, both.same[both.same >= 0], same[both.same >= 0])
    for b, most in counts.groupBy(_b_id("pair").alias("b")).agg(F.max("count")).toLocalIterator():
        best[b] = max(best[b], most)
    least = counts.agg(F.sum("count") / FREQUENT).first()[0] or 0
    frequent = np.array([*counts.where(F.col("count") > least).orderBy("pair").toLocalIterator()], np.int64).reshape(-1, 2)
    known = docs.sparkSession.sparkContext.broadcast((same, both.same, best, frequent))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, same_b, best, frequent = known.value
        for batch in batches:
            total, highest = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)

            def add(row: np.ndarray, times: np.ndarray, count: np.ndarray, b: np.ndarray) -> None:
                np.add.at(total, row, times * count)
                np.add.at(highest, row, times * (count == best[b]))

            rows = lambda column: np.repeat(np.arange(batch.num_rows), batch[column].value_lengths().to_numpy())
            flat = lambda column: batch[column].flatten().to_numpy()
            a = flat("same")
            add(rows("same"), flat("same_times"), same[a], same_b[a])
            row, pair, times = rows("pair"), flat("pair"), flat("pair_times")
            at = np.searchsorted(frequent[:, 0], pair)
            held = np.append(frequent[:, 0], -1)[at] == pair
            add(row[held], times[held], frequent[at[held], 1], pair[held] & ((1 << B_BITS) - 1))
            rest = np.bincount(row[~held], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(highest), pa.array(total), *[_lists(v[~held], rest) for v in (pair, times)]],
                ["row", "n_best", "count_sum", "pair", "pair_times"],
            )

    rated = tx.stored(
        aligned.select("row", "same", "same_times", "pair", "pair_times").mapInArrow(
            rate, "row long, n_best long, count_sum long, pair array<long>, pair_times array<long>"
        ), "rated_links",
    )
    best_of = F.broadcast(docs.sparkSession.createDataFrame(enumerate(best.tolist()), "b long, most long"))
    rare = counts.where(F.col("count") <= least).withColumn("b", _b_id("pair")).join(best_of, "b").select(
        "pair", "count", (F.col("count") == F.col("most")).cast("long").alias("is_best")
    )
    links = rated.select("row", F.explode(F.arrays_zip("pair", "pair_times")).alias("link")).select("row", "link.*")
    by_pair = links.join(rare, "pair").select(
        "row", (F.col("pair_times") * F.col("is_best")).alias("n_best"), (F.col("pair_times") * F.col("count")).alias("count_sum")
    )
    sums = rated.select("row", "n_best", "count_sum").union(by_pair).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return aligned.drop("same", "same_times", "pair", "pair_times").join(sums, "row").drop("row")


def default_piece_model() -> str:
    """The piece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
