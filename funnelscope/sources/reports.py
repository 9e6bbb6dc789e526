"""Exporting reports as CSV files and reading them back.

A report is a small aggregated table (one row per step, segment or
opportunity). It is written as one CSV file with a header, UTF-8 text, NULL
as an empty field and fields with commas or quotes quoted, then read back
with its declared schema so numbers come back as numbers and NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writing: NULL is an empty field and an empty string is a quoted "".
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": ""}

# Reading: an unquoted empty field is handed over as this token and turned
# into NULL, while a quoted "" stays the empty string. Reading with an empty
# token instead would turn both into NULL.
READ_NULL_TOKEN = "\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": READ_NULL_TOKEN}


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write ``report`` as a single CSV file in folder ``path``, replacing it.

    The report's row order is kept: it is one partition after the final sort,
    which is bounded by the number of segments, not by the input size.
    """
    report.coalesce(1).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_report_csv` with a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).option("mode", "FAILFAST").csv(path)


def export_report(report: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write a report as CSV and return it as read back from the file.

    The returned DataFrame reads the written file, so using it does not
    recompute the report from the session table.
    """
    schema = schema or report.schema
    write_report_csv(report.select(*schema.fieldNames()), path)
    return read_report_csv(report.sparkSession, path, schema)
