"""Words, hashes and saved intermediate tables shared by the corpus operators."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.sources import storage

# The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes with A-Z lower-cased; none for NULL."""
    return (text or "").encode("utf-8", "replace").lower().split()


def hashes(items, count: int, seed: int = 0) -> np.ndarray:
    """The 64-bit XXH64 of each of ``count`` byte strings."""
    return np.fromiter(map(xxhash.xxh64_intdigest, items, repeat(seed)), np.uint64, count)


def version(text: str = "text") -> Column:
    """A number that tells apart different texts under the same document id."""
    return F.xxhash64(text)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for results used several times."""
    storage.shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`saved`, as a compressed Parquet table, for tables that grow with the texts."""
    path = storage.new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
