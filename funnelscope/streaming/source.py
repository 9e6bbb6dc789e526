"""Reading session rows as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.sources.schema import SESSION_COLUMNS, SESSION_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_session_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Session rows from the Parquet files landing in folder ``path``, in arrival order.

    ``path`` may also name one file; the stream then watches its folder for
    that file name only.
    """
    reader = spark.readStream.schema(SESSION_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).select(*SESSION_COLUMNS)
