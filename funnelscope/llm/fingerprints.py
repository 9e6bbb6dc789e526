"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its runs of five words, each weighing as often as
it occurs. For every slot of the fingerprint each term gets gamma-distributed draws
``r`` and ``c`` and a uniform ``b``; a term of weight ``w`` then arrives at

    t = floor(ln w / r + b),   ln a = ln c - r (t - b) - r

and the earliest arrival ``a`` fills the slot with the pair (term, t). Two texts agree
in a slot with a probability equal to their generalised Jaccard similarity (sum of the
smaller weights over sum of the larger ones), so the share of equal slots estimates it.

The draws come from a frozen pool of ``POOL`` triples, sorted by the arrival of a term
of weight 1. For a term that occurs once, the number of its triple therefore is its
arrival order, and only repeated terms need the formula.

Defined results: NULL and texts without words share one all-zero fingerprint; a text of
one to four words has its whole word sequence as its only term; case of A-Z and the kind
of white space don't matter; equal texts have equal fingerprints.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.llm import text as tx

SLOTS = 128
SHINGLE_WORDS = 5
POOL = 1 << 16
BLOCK_TERMS = 1024

_STEP = np.uint64(0x9E3779B97F4A7C15)
# One odd multiplier per slot.
_SLOT = ((np.arange(1, SLOTS + 1, dtype=np.uint64) * _STEP >> np.uint64(32)).astype(np.uint32) | np.uint32(1))[:, None]


def _draws(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A 32-bit draw for each slot and each term, given the halves of the terms' hashes."""
    x = _SLOT * low
    x += high
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x2C1B3C6D)
    x ^= x >> np.uint32(12)
    x *= np.uint32(0x297A2D39)
    x ^= x >> np.uint32(15)
    return x


@cache
def _pool() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The frozen draws r, ln c and b, and the unit-weight arrivals they are sorted by."""
    number = tx.hashes((i.to_bytes(4, "little") for i in range(5 * POOL)), 5 * POOL)
    u = (((number >> np.uint64(11)).astype(float) + 0.5) / 2.0**53).reshape(5, POOL)
    r, log_c, b = -np.log(u[0] * u[1]), np.log(-np.log(u[2] * u[3])), u[4]
    arrival = log_c - r * (1 - b)
    order = np.argsort(arrival)
    return r[order], log_c[order], b[order], arrival[order]


def weighted_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct five-word runs and how often each occurs."""
    words = tx.words(text)
    h = tx.hashes(words, len(words))
    span = max(1, min(SHINGLE_WORDS, len(h)))
    terms = np.zeros(max(0, len(h) - span + 1), np.uint64)
    for i in range(span):
        terms = terms * _STEP + h[i : i + len(terms)]
    return np.unique(terms, return_counts=True)


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text: ``SLOTS`` groups of four hex digits."""
    terms, weights = weighted_terms(text)
    best = np.full(SLOTS, 0 if not len(terms) else 0xFFFFFFFF, np.uint32)
    for at in range(0, len(terms), BLOCK_TERMS):
        block = terms[at : at + BLOCK_TERMS]
        # Upper 16 bits: number of the triple drawn for (slot, term); lower 16: name of the term.
        drawn = _draws(block.astype(np.uint32), (block >> np.uint64(32)).astype(np.uint32))
        repeated = np.flatnonzero(weights[at : at + BLOCK_TERMS] > 1)
        if len(repeated):
            drawn[:, repeated] = _repeated_arrivals(drawn[:, repeated], weights[at + repeated])
        best = np.minimum(best, drawn.min(axis=1))
    return (best & np.uint32(0xFFFF)).astype(">u2").tobytes().hex()


def _repeated_arrivals(drawn: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Arrival order and name of terms that weigh more than 1."""
    r, log_c, b, arrivals = _pool()
    triple = drawn >> np.uint32(16)
    t = np.floor(np.log(weight) / r[triple] + b[triple])
    arrival = log_c[triple] - r[triple] * (t - b[triple]) - r[triple]
    order = np.where(t == 0, triple, np.minimum(np.searchsorted(arrivals, arrival), POOL - 1))
    name = (drawn + t.astype(np.uint32) * np.uint32(40503)) & np.uint32(0xFFFF)
    return (order.astype(np.uint32) << np.uint32(16)) | name


@F.pandas_udf(T.StringType())
def text_fingerprint(texts: pd.Series) -> pd.Series:
    """Column function: the fingerprint of each text."""
    return texts.map(fingerprint)


def _equal_slots(x: str | None, y: str | None) -> float | None:
    if x is None or y is None:
        return None
    slots = [np.frombuffer(bytes.fromhex(v), np.uint16) for v in (x, y)]
    return float((slots[0] == slots[1]).mean())


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: the share of equal slots of two fingerprints, 0 to 1; NULL if either is."""
    return pd.Series(map(_equal_slots, a, b), dtype="float64")


@F.pandas_udf(T.StructType().add("fingerprint", T.StringType()).add("likeness", T.DoubleType()))
def compared(texts: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Column function: the fingerprint of each text and its likeness to another fingerprint.

    One call needs half the Python workers of :func:`likeness` over :func:`text_fingerprint`.
    """
    own = texts.map(fingerprint)
    return pd.DataFrame({"fingerprint": own, "likeness": pd.Series(map(_equal_slots, own, other), dtype="float64")})
