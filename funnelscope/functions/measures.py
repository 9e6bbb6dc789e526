"""Column expressions for the session measures every report shares.

A session is one row of the session table. The expressions read nested
leaves directly (``totals.transactions``, ``hits.eCommerceAction.action_type``)
so that Parquet column pruning reads only those leaves, never whole hits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VISITOR = "fullVisitorId"
DATE = "date"

# Segment dimensions: short name -> nested session field.
DIMENSIONS = {
    "device": "device.deviceCategory",
    "browser": "device.browser",
    "operating_system": "device.operatingSystem",
    "medium": "trafficSource.medium",
    "source": "trafficSource.source",
    "campaign": "trafficSource.campaign",
    "country": "geoNetwork.country",
    "date": "date",
}


def visit_type() -> Column:
    """``new`` for a visitor's first visit (visitNumber 1), else ``returning``."""
    return F.when(F.col("visitNumber") == F.lit(1), F.lit("new")).otherwise(F.lit("returning"))


def week_start() -> Column:
    """Monday of the ISO week holding the session's local day, as ``yyyyMMdd`` text.

    Pure calendar arithmetic on the ``date`` text, so the session time zone
    plays no part; a day that is not valid ``yyyyMMdd`` text gives NULL.
    """
    day = F.try_to_date(F.col(DATE), "yyyyMMdd")
    monday = F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
    return F.date_format(monday, "yyyyMMdd")


def iso_weekday() -> Column:
    """ISO day of the week of the session's local day: 1 is Monday, 7 is Sunday.

    Calendar arithmetic on the ``date`` text; invalid text gives NULL.
    """
    day = F.try_to_date(F.col(DATE), "yyyyMMdd")
    return ((F.dayofweek(day) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


# The store's calendar is UTC-8 with no daylight saving: the offset, in hours.
STORE_UTC_OFFSET_HOURS = -8

_MICROS_PER_HOUR = 3_600_000_000


def local_hour() -> Column:
    """Hour of the day (0 to 23) at which the visit began, on the store's clock.

    Taken from the epoch microseconds of ``visitStartTime``, so the session
    time zone plays no part; a NULL start time gives NULL.
    """
    hours = F.floor(F.unix_micros(F.col("visitStartTime")) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours + F.lit(STORE_UTC_OFFSET_HOURS), F.lit(24)).cast("int")


def landing_page() -> Column:
    """Path of the page the visit landed on: its hit with the lowest ``hitNumber``.

    Hits without a number are skipped; among hits sharing the lowest number
    the smallest path wins, a NULL path only when every such path is NULL.
    A visit with no numbered hit has NULL. Reads only the ``hitNumber`` and
    ``page.pagePath`` leaves of the hits, and never explodes them.
    """
    # Extract the two leaves before any lambda: a lambda over whole hits would
    # make the scan read every field of every hit.
    pairs = F.arrays_zip(F.col("hits.hitNumber"), F.col("hits.page.pagePath"))
    numbered = F.filter(pairs, lambda h: h["hitNumber"].isNotNull())
    keyed = F.transform(
        numbered,
        lambda h: F.struct(
            h["hitNumber"].alias("n"),
            h["pagePath"].isNull().alias("no_path"),
            h["pagePath"].alias("path"),
        ),
    )
    return F.array_min(keyed).getField("path")


# Lower bounds of the session depth buckets, in pageviews: 1, 2-3, 4-7, 8-15, 16-31, 32+.
DEPTH_FLOORS = (1, 2, 4, 8, 16, 32)


def depth_floor() -> Column:
    """Lower bound of the session's depth bucket, from ``totals.pageviews``.

    Buckets double in width (see :data:`DEPTH_FLOORS`); fewer than one
    pageview is bucket 0 and a NULL count gives NULL.
    """
    pv = F.col("totals.pageviews")
    out = F.when(pv < F.lit(DEPTH_FLOORS[0]), F.lit(0))
    for lo in reversed(DEPTH_FLOORS):
        out = out.when(pv >= F.lit(lo), F.lit(lo))
    return out.cast("int")


# Segment dimensions computed from session fields: short name -> expression.
DERIVED_DIMENSIONS = {
    "visit_type": visit_type,
    "week": week_start,
    "weekday": iso_weekday,
    "local_hour": local_hour,
    "landing_page": landing_page,
    "depth": depth_floor,
}


def dimension_value(name: str) -> Column:
    """The unnamed expression behind a segment dimension."""
    if name in DIMENSIONS:
        return F.col(DIMENSIONS[name])
    if name in DERIVED_DIMENSIONS:
        return DERIVED_DIMENSIONS[name]()
    known = sorted([*DIMENSIONS, *DERIVED_DIMENSIONS])
    raise ValueError(f"unknown segment dimension {name!r}; known: {known}")


def dimension(name: str) -> Column:
    """The expression behind a segment dimension, named by the dimension."""
    return dimension_value(name).alias(name)


def visitor() -> Column:
    return F.col(VISITOR)


def transactions() -> Column:
    """Transactions of a session, NULL read as 0."""
    return F.coalesce(F.col("totals.transactions"), F.lit(0).cast("long"))


def revenue_micros() -> Column:
    """Revenue of a session in micros; NULL when none was recorded."""
    return F.col("totals.transactionRevenue")


def action_codes() -> Column:
    """The e-commerce action codes of a session's hits, as an array."""
    return F.col("hits.eCommerceAction.action_type")


def has_action(code: str) -> Column:
    """True when any hit of the session has this action code, else False.

    NULL or empty hit arrays give False; hit order and repeats do not matter.
    """
    return F.coalesce(F.array_contains(action_codes(), F.lit(code)), F.lit(False))


def purchased() -> Column:
    """True when the session recorded at least one transaction."""
    return F.coalesce(F.col("totals.transactions") >= 1, F.lit(False))
