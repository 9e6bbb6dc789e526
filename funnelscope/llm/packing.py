"""Packing tokenised documents into fixed-length training sequences by vector best fit.

Every document becomes its token ids and an end id. Documents longer than a sequence are
cut into full-length pieces, the first piece taking the remainder. A sequence has three
capacities: tokens, number of pieces, and attention cost (the sum of squared piece
lengths). Pieces are placed longest first; each goes to the open sequence that has room
in every capacity and the smallest weighted norm of what is left there afterwards, or
opens a new one.

Pieces are dealt out evenly over tasks by a hash and packed a batch at a time, with open
sequences carried from batch to batch, so a task holds lengths and no tokens. They are
packed in the order of the hash, so a task that has to run again packs them as before.

Defined results: NULL and empty texts are a single end id; repeated rows are packed as
often as they occur; an empty table gives no sequences.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 1024
END_ID = 2
WEIGHTS = (1.0, 0.001, 0.001)

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# Longer runs of white space exhaust the splitter unless they end a text.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def _printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabulary files write for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder for the contents of a byte-level BPE tokenizer file; gives the same ids."""
    file = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    to_byte = _printable_bytes()
    ranks = {
        bytes(to_byte[c] for c in token): number
        for token, number in file["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encode: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text.

    The last character of a run of white space always belongs to what follows, so cutting
    the text before it changes no id.
    """
    cuts = [0, *(m.end() - 1 for m in LONG_SPACE.finditer(text) if m.end() < len(text)), len(text)]
    return [i for start, end in zip(cuts, cuts[1:]) for i in encode.encode(text[start:end], allowed_special="all")]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids) of every text of ``docs`` (doc_id, text).

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers; ``start`` is the
    number of the document's ids before the piece. The tokenizer file is read on the driver
    and sent along, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    # Ids travel as text, as pandas would round large numbers beside a NULL.
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(encode, text or "") + [end_id]
                data = np.array(ids, "<u4")
                first = len(ids) % sequence_tokens or sequence_tokens
                starts = [0, *range(first, len(ids), sequence_tokens)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, start, end - start, data[start:end].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids binary"
    )
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


class Packer:
    """Open sequences and their remaining capacities: tokens, pieces, attention cost.

    Sequences are kept by the tokens they have left, and of those with equally many only the
    one with most attention cost left is a candidate. So a piece is compared with one sequence
    for each number of tokens, however many are open.
    """

    def __init__(self, limits: tuple[int, int, int], weights: tuple[float, float, float]):
        self.limits, self.weights = limits, np.array(weights, float) / np.square(np.array(limits, float))
        self.levels: list[list[tuple[int, int, int]]] = [[] for _ in range(limits[0])]
        # Pieces and attention cost left in each level's candidate; -1 where no sequence is open.
        self.left = np.full((2, limits[0]), -1.0)
        self.opened = 0

    def _update(self, level: int) -> None:
        first = self.levels[level][0] if self.levels[level] else (1, 1, 0)
        self.left[:, level] = -first[1], -first[0]

    def _choose(self, length: int) -> tuple[int, int, int, int]:
        """Take out the best sequence for a piece: tokens, pieces and cost left, and its number."""
        rest = self.left[:, length:] - np.array([[1.0], [float(length) ** 2]])
        tokens = np.arange(rest.shape[1], dtype=float)
        norm = self.weights[0] * tokens**2 + self.weights[1:] @ np.square(rest)
        norm[rest.min(axis=0) < 0] = np.inf
        at = int(norm.argmin()) if len(norm) else 0
        if not len(norm) or norm[at] == np.inf:
            self.opened += 1
            return *self.limits, self.opened - 1
        cost, pieces, number = heapq.heappop(self.levels[length + at])
        self._update(length + at)
        return length + at, -pieces, -cost, number

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and offset of each piece of a batch."""
        sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for i in np.argsort(-lengths, kind="stable").tolist():
            length = int(lengths[i])
            tokens, pieces, cost, sequence[i] = self._choose(length)
            offset[i] = self.limits[0] - tokens
            left = tokens - length
            if left and pieces > 1:
                heapq.heappush(self.levels[left], (length**2 - cost, 1 - pieces, int(sequence[i])))
                self._update(left)
        return sequence, offset


def pack(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    most_pieces: int | None = None,
    most_attention: int | None = None,
    weights: tuple[float, float, float] = WEIGHTS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have doc_id, piece and length.

    Without other limits a sequence may hold as many pieces as tokens and the attention
    cost of one full-length piece.
    """
    limits = (sequence_tokens, most_pieces or sequence_tokens, most_attention or sequence_tokens**2)
    if limits[1] < 1 or limits[2] < sequence_tokens**2:
        raise ValueError("each limit must admit one piece of full length")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, task = Packer(limits, weights), TaskContext.get().partitionId() << 40
        for batch in batches:
            sequence, offset = packer.place(batch.column("length").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence + task), pa.array(offset)], schema.names)

    schema = T.StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")
    order = F.xxhash64(*pieces.columns)
    return pieces.repartition(order).sortWithinPartitions(order).mapInArrow(placed, schema)
