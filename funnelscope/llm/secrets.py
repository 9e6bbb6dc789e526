"""Finding secrets in texts by known forms and by character entropy.

Three forms are always reported: values assigned to a name such as ``password`` or
``api_key``, access key ids, and long hexadecimal strings. Beyond these, every long
unbroken string is scanned with a sliding window whose character counts are updated one
character at a time. Each character class (hexadecimal, letters and digits, Base64) has
its own least Shannon entropy, and a window is held to that of the narrowest class that
has all its characters. Windows at or above it that mix letters and digits, or capitals
and small letters more than joined words mostly do, are merged into ``entropy`` spans.

Windows that touch an allowed value are left out, the rest of the string is scanned:
UUIDs, dates, and sample values, which reach from one ``/`` or ``=`` to the next. Entropy
spans inside a span already reported are left out too.

Defined results: NULL and empty texts have no spans; texts are scanned whole; positions
count code points from 0, ends exclusive; repeated rows give repeated results.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_ASSIGNED = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Runs of a character class and the least entropy, in bits per character, of a window in them.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]{%d,}" % WINDOW), 3.0),
    (re.compile(r"[A-Za-z0-9]{%d,}" % WINDOW), 3.6),
    (CANDIDATE, 3.8),
)
# A window with fewer digits must have as many capitals and small letters as joined words rarely have.
LEAST_DIGITS = 2
LEAST_OF_EACH_CASE = 6
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
SAMPLE = re.compile(r"example|sample|dummy|placeholder", re.I)
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
PART = re.compile(r"[^/=]+")
# n log2 n for each count that a window can hold.
_N_LOG_N = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]

Span = tuple[int, int, int]


def entropy_spans(value: str, least: float) -> list[tuple[int, int]]:
    """Merged windows of ``value`` that mix kinds of characters and reach the entropy."""
    counts: dict[str, int] = {}
    total, digits, capitals, small, spans = 0.0, 0, 0, 0, []
    for i, c in enumerate(value):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _N_LOG_N[n + 1] - _N_LOG_N[n]
        digits += c.isdigit()
        capitals += c.isupper()
        small += c.islower()
        if i < WINDOW - 1:
            continue
        start = i - WINDOW + 1
        mixed = LEAST_DIGITS <= digits < WINDOW or min(capitals, small) >= LEAST_OF_EACH_CASE
        if mixed and math.log2(WINDOW) - total / WINDOW >= least:
            if spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
        old = value[start]
        counts[old] -= 1
        total -= _N_LOG_N[counts[old] + 1] - _N_LOG_N[counts[old]]
        digits -= old.isdigit()
        capitals -= old.isupper()
        small -= old.islower()
    return spans


def _without_allowed(value: str) -> str:
    """``value`` with spaces in place of allowed values."""
    blank = lambda m: " " * len(m[0])
    value = DATE.sub(blank, UUID.sub(blank, value))
    return PART.sub(lambda m: blank(m) if SAMPLE.search(m[0]) else m[0], value) if SAMPLE.search(value) else value


def _random_spans(value: str) -> list[tuple[int, int]]:
    """Spans of an unbroken string that are random by the measure of any character class."""
    value, merged = _without_allowed(value), []
    for start, end in sorted(
        (run.start() + s, run.start() + e)
        for members, least in CLASSES for run in members.finditer(value) for s, e in entropy_spans(run[0], least)
    ):
        if merged and merged[-1][1] >= start:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_secrets(text: str | None) -> list[Span]:
    """Spans (start, kind as a position in ``KINDS``, end) in order."""
    text = text or ""
    lowered, found = text.lower(), []
    if any(name in lowered for name in ASSIGN_NAMES):
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(found)
    starts, furthest = [s for s, _, _ in known], list(accumulate((e for _, _, e in known), max))
    for m in CANDIDATE.finditer(text):
        for start, end in _random_spans(m[0]):
            start, end = start + m.start(), end + m.start()
            # Of the known spans that begin no later, does any reach as far?
            before = bisect_right(starts, start)
            if not before or furthest[before - 1] < end:
                found.append((start, 3, end))
    return sorted(found)


SPAN_TYPE = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType())
)


@F.pandas_udf(SPAN_TYPE)
def secret_spans(texts: pd.Series) -> pd.Series:
    """Column function: the spans (kind, start, end) of each text, by start and kind."""
    return texts.map(lambda text: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(text)])
