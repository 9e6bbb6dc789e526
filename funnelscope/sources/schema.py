"""Declared schemas of the session table and of the exported reports."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, TS = T.StringType(), T.LongType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HIT_SCHEMA = _struct(
    ("hitNumber", L),
    ("time", L),
    ("type", S),
    ("page", _struct(("pagePath", S))),
    ("eCommerceAction", _struct(("action_type", S), ("step", L))),
)

# One row per visit, as the web-store export delivers it.
SESSION_SCHEMA = _struct(
    ("visitId", L),
    ("fullVisitorId", S),
    ("visitNumber", L),
    ("visitStartTime", TS),
    ("date", S),
    ("exported_at", TS),
    ("device", _struct(("deviceCategory", S), ("browser", S), ("operatingSystem", S))),
    ("trafficSource", _struct(("medium", S), ("source", S), ("campaign", S))),
    ("geoNetwork", _struct(("country", S), ("city", S))),
    (
        "totals",
        _struct(
            ("hits", L), ("pageviews", L), ("transactions", L), ("transactionRevenue", L),
            ("totalTransactionRevenue", L),
        ),
    ),
    ("hits", T.ArrayType(HIT_SCHEMA, True)),
)
SESSION_COLUMNS = [f.name for f in SESSION_SCHEMA.fields]

# Fields the reports read, with the type each must have in the input.
REQUIRED_FIELDS = {
    "fullVisitorId": T.StringType(),
    "date": T.StringType(),
    "device.deviceCategory": T.StringType(),
    "trafficSource.medium": T.StringType(),
    "geoNetwork.country": T.StringType(),
    "totals.transactions": T.LongType(),
    "totals.transactionRevenue": T.LongType(),
    "hits[].eCommerceAction.action_type": T.StringType(),
}


class SchemaMismatch(ValueError):
    """An input lacks a field the reports need, or has it with another type."""


def _lookup(schema: T.DataType, path: str) -> T.DataType | None:
    current = schema
    for part in path.split("."):
        is_array = part.endswith("[]")
        name = part[:-2] if is_array else part
        if not isinstance(current, T.StructType) or name not in current.fieldNames():
            return None
        current = current[name].dataType
        if is_array:
            if not isinstance(current, T.ArrayType):
                return T.NullType()
            current = current.elementType
    return current


def check_session_fields(schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` naming the first missing or mistyped field."""
    for path, expected in REQUIRED_FIELDS.items():
        found = _lookup(schema, path)
        if found is None:
            raise SchemaMismatch(f"session field {path} is missing")
        if found != expected:
            raise SchemaMismatch(
                f"session field {path} has type {found.simpleString()}, expected {expected.simpleString()}"
            )


# Schemas of the reports that are exported as CSV files.
D = T.DoubleType()
REPORT_SCHEMAS = {
    "funnel_overview": _struct(
        ("funnel_step", S), ("step_order", L), ("users", L), ("pct_of_top", D), ("dropoff_rate", D),
        ("revenue_lost_usd", D),
    ),
    "device_performance": _struct(
        ("device_type", S), ("total_sessions", L), ("unique_users", L), ("transactions", L),
        ("conversion_rate_pct", D), ("revenue_usd", D), ("aov_usd", D),
    ),
    "medium_revenue": _struct(
        ("traffic_medium", S), ("total_sessions", L), ("transactions", L), ("conversion_rate_pct", D),
        ("revenue_usd", D),
    ),
    "device_funnel": _struct(
        ("device_category", S), ("funnel_step", S), ("step_order", L), ("users", L),
        ("pct_of_device_top", D), ("dropoff_rate", D),
    ),
    "country_conversion": _struct(
        ("country", S), ("total_sessions", L), ("transactions", L), ("conversion_rate_pct", D),
        ("revenue_usd", D),
    ),
    "opportunity_summary": _struct(
        ("opportunity", S), ("priority", L), ("users_affected", L), ("revenue_opportunity_usd", D),
        ("recommendation", S),
    ),
    "headline_kpis": _struct(
        ("total_sessions", L), ("total_transactions", L), ("conversion_rate_pct", D),
        ("total_revenue_usd", D), ("avg_order_value", D), ("checkout_abandonment_users", L),
        ("checkout_revenue_opportunity", D),
    ),
}
