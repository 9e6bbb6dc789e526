"""Exact two-place rounding for rates and money.

Every published rate and amount is rounded to two decimals, half away from
zero. Rounding a double (``round(x, 2)``) is not exact: ``100 * 29 / 20000``
is stored as 0.14499999... and rounds down. The helpers here keep the inputs
as integers (counts, micros, cents), widen them to ``decimal(38,0)`` and do
the rounding with integer division, so the result is the exact half-away
rounding of the rational value ``num / den``. Only the final hundredths are
turned into a double.

A zero or NULL denominator gives NULL instead of raising, which also keeps
the expressions safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def exact(c: Column | int) -> Column:
    """Cast a whole-number column or literal to ``decimal(38,0)``."""
    if not isinstance(c, Column):
        c = F.lit(c)
    return c.cast(EXACT)


def round_cents(num: Column, den: Column) -> Column:
    """``num / den`` in hundredths, rounded half away from zero, as a long.

    ``num`` and ``den`` must hold whole numbers. NULL when either is NULL or
    ``den`` is 0.
    """
    n = exact(num)
    d = F.nullif(exact(den), exact(0))
    q = F.call_function("div", F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    rounded = F.when(n == 0, F.lit(0).cast("long")).otherwise((q * sign).cast("long"))
    return F.when(d.isNotNull(), rounded)


def cents_to_double(cents: Column) -> Column:
    """Turn a count of hundredths into the nearest double."""
    return cents.cast("double") / F.lit(100.0)


def r2(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to two places, as a double."""
    return cents_to_double(round_cents(num, den))


def percent_cents(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` in hundredths of a percent."""
    return round_cents(exact(part) * 100, whole)


def percent_r2(part: Column, whole: Column) -> Column:
    """``r2(100 * part / whole)``: a percentage with two decimals."""
    return cents_to_double(percent_cents(part, whole))


MICROS_PER_DOLLAR = 1_000_000


def money_cents(micros: Column) -> Column:
    """Micros of a dollar to whole cents, rounded half away from zero."""
    return round_cents(micros, F.lit(MICROS_PER_DOLLAR))


def money_r2(micros: Column) -> Column:
    """Micros of a dollar to dollars with two decimals."""
    return cents_to_double(money_cents(micros))


def aov_cents(micros: Column, transactions: Column) -> Column:
    """Average order value in cents: ``r2(micros / 1e6 / transactions)``.

    NULL when there are no transactions or no revenue.
    """
    return round_cents(micros, exact(transactions) * MICROS_PER_DOLLAR)
