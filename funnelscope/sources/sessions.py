"""Reading, range-selecting, storing and flattening session rows.

The session table holds one row per visit, delivered as daily shards (one file
or folder each). Every report starts from :func:`read_sessions` and
:func:`date_range`; the day filter is pushed into the Parquet scan, and on a
table stored by :func:`load_session_shards` it prunes whole folders.

The stored table is partitioned by the visits' day and, below it, by the UTC
day of delivery. Late rows of a day so become folders of their own beside the
rows already stored, and loading a delivery again replaces just its folders.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.functions import measures
from funnelscope.sources import storage
from funnelscope.sources.schema import (
    REQUIRED_FIELDS,
    SESSION_COLUMNS,
    SESSION_SCHEMA,
    SchemaMismatch,
    check_session_fields,
)

# Upper bound on rows per written file, so a busy day becomes several files.
MAX_RECORDS_PER_FILE = 5_000_000
# Most visit ids, of 8 bytes each, that a load sends to every task.
BROADCAST_VISITS = 5_000_000
# Rows that a task holds at once when copies are compared; busier days are dealt to several tasks.
DAY_PIECE_ROWS = 100_000

DELIVERY = "delivery"
STORED_SCHEMA = T.StructType([*SESSION_SCHEMA.fields, T.StructField(DELIVERY, T.StringType())])
CHECKS_AT_ONCE = 16


def is_stored_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds sessions partitioned by day, checked when they were stored."""
    if any(c in path for c in "*?{["):
        return False
    return any(name.startswith(f"{measures.DATE}=") for name in storage.folder_names(spark, path))


def read_sessions(spark: SparkSession, path: str | list[str], validate: bool = True) -> DataFrame:
    """Read sessions at ``path``, raw shards (a file, folder or glob) or a stored table.

    Of raw shards the fields that reports use are checked first; a missing or
    mistyped one raises :class:`~funnelscope.sources.schema.SchemaMismatch`
    naming it. All are read with the declared schema, so ``date`` stays text.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if validate and not all(is_stored_table(spark, p) for p in paths):
        check_session_fields(spark.read.parquet(*paths).schema)
    return spark.read.schema(SESSION_SCHEMA).parquet(*paths).select(*SESSION_COLUMNS)


def _check_types(spark: SparkSession, files: list[str]) -> None:
    """Raise for the first of ``files`` in which a field has another type than in the reports.

    Executors read and merge the schemas of all files at once. Only if they disagree are the
    files halved, until the one at fault is alone.
    """
    try:
        check_session_fields(spark.read.option("mergeSchema", True).parquet(*files).schema)
    except (SchemaMismatch, PySparkException, Py4JJavaError) as error:
        if len(files) == 1:
            raise SchemaMismatch(f"{files[0]}: {error}") from None
        middle = len(files) // 2
        _check_types(spark, files[:middle])
        _check_types(spark, files[middle:])


def _files_without_values(rows: DataFrame) -> list[str]:
    """Files in which a field that reports need has no value in any row, as if it were missing."""

    def has_value(path: str) -> Column:
        leaf = F.col(path.replace("[]", ""))
        return F.coalesce(F.exists(leaf, lambda v: v.isNotNull()), F.lit(False)) if "[]" in path else leaf.isNotNull()

    held = [F.bool_or(has_value(path)).alias(f"held_{i}") for i, path in enumerate(REQUIRED_FIELDS)]
    by_file = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*held)
    return [r.file for r in by_file.where(~F.least(*by_file.columns[1:])).select("file").toLocalIterator()]


def check_shards(spark: SparkSession, path: str) -> None:
    """Check the fields of every file at ``path``; an error names the file and the field.

    Both passes run on the executors: one reads the files' schemas, one looks for fields
    without values. The driver opens only the files that the second pass names, to tell a
    missing field from one that is NULL throughout.
    """
    rows = spark.read.schema(SESSION_SCHEMA).parquet(path)
    files = rows.inputFiles()
    if files:
        _check_types(spark, files)
    with ThreadPoolExecutor(CHECKS_AT_ONCE) as pool:
        list(pool.map(lambda file: _check_types(spark, [file]), _files_without_values(rows)))


def date_range(sessions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep sessions with ``start <= date <= end``, compared as text.

    Either bound may be None to leave that side open. A row belongs to its
    ``date`` however late it was exported.
    """
    cond: Column | None = None
    if start is not None:
        cond = F.col(measures.DATE) >= F.lit(start)
    if end is not None:
        upper = F.col(measures.DATE) <= F.lit(end)
        cond = upper if cond is None else cond & upper
    return sessions if cond is None else sessions.where(cond)


def delivery_day() -> Column:
    """The UTC day, as ``yyyyMMdd``, on which a row was delivered."""
    days = F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def write_sessions_by_day(sessions: DataFrame, out_dir: str) -> None:
    """Add whole deliveries to the table in ``out_dir``, partitioned by day and delivery.

    Rows are shuffled once on these two; adaptive execution splits busy days over
    several tasks and joins quiet ones. Folders of other deliveries stay as they are,
    and those of the same deliveries are replaced.
    """
    (
        sessions.select(*SESSION_COLUMNS, delivery_day().alias(DELIVERY))
        .hint("rebalance", measures.DATE, DELIVERY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(measures.DATE, DELIVERY)
        .parquet(out_dir)
    )


def load_session_shards(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Check every raw shard, add them to the stored table, and return that table.

    Every row is kept with its values unchanged, repeated rows included.
    """
    check_shards(spark, source)
    write_sessions_by_day(read_sessions(spark, source, validate=False), out_dir)
    return read_sessions(spark, out_dir)


def load_deliveries(spark: SparkSession, source: str, out_dir: str, days: Sequence[str] | None = None) -> DataFrame:
    """Add the deliveries of the given UTC days (all by default) to the stored table.

    Returns one row per delivery loaded: its rows, visits that no earlier delivery
    holds, days it has rows of, and those of them that an earlier delivery also held.
    Earlier deliveries are those in the stored table, so load them in their order.

    A load of given days reads only the ids of the stored history, and moves only those
    that it delivers again, unless it holds more than ``BROADCAST_VISITS`` visits.
    """
    check_shards(spark, source)
    raw = read_sessions(spark, source, validate=False)
    wanted = raw if days is None else raw.where(delivery_day().isin(list(days)))
    write_sessions_by_day(wanted, out_dir)
    stored = spark.read.schema(STORED_SCHEMA).parquet(out_dir)
    by_date = (
        stored.groupBy(DELIVERY, measures.DATE).agg(F.count("*").alias("rows"))
        .withColumn("first", F.min(DELIVERY).over(Window.partitionBy(measures.DATE)))
        .groupBy(DELIVERY).agg(
            F.sum("rows").alias("rows_delivered"),
            F.count("*").alias("dates_touched"),
            F.count_if(F.col("first") < F.col(DELIVERY)).alias("dates_restated"),
        )
    )
    visits = stored.select("visitId", DELIVERY)
    if days is not None:
        loaded = visits.where(F.col(DELIVERY).isin(list(days))).select("visitId").distinct()
        if loaded.count() <= BROADCAST_VISITS:
            visits = visits.join(F.broadcast(loaded), "visitId", "left_semi")
    new = visits.groupBy("visitId").agg(F.min(DELIVERY).alias(DELIVERY)).groupBy(DELIVERY).agg(F.count("*").alias("new"))
    report = by_date.join(new, DELIVERY, "left")
    if days is not None:
        report = report.where(F.col(DELIVERY).isin(list(days)))
    return report.select(
        F.col(DELIVERY).alias("delivery_day"), "rows_delivered", F.coalesce("new", F.lit(0)).alias("new_visits"),
        "dates_touched", "dates_restated",
    )


def latest_copies(sessions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep one row per ``visitId``, or one in each group of ``within``: the copy with the greatest ``exported_at``.

    Rows sharing ``visitId`` and ``exported_at`` are identical copies, so
    which of them survives does not matter. Whole rows are kept, never merged
    field by field. Spark applies the rank limit on each map task before the
    shuffle, so repeated visits are thinned before they move.
    """
    newest_first = Window.partitionBy(*within, "visitId").orderBy(F.col("exported_at").desc())
    return (
        sessions.withColumn("_copy_rank", F.row_number().over(newest_first))
        .where(F.col("_copy_rank") == 1)
        .drop("_copy_rank")
    )


def _moved_visits(sessions: DataFrame) -> DataFrame:
    """Visits with copies on several days, and the day of the newest."""
    day = F.coalesce(measures.DATE, F.lit(""))
    newest = F.max(F.struct("exported_at", day.alias("day")))["day"]
    return (
        sessions.groupBy("visitId").agg(newest.alias("newest_day"), (F.min(day) < F.max(day)).alias("moved"))
        .where("moved").select(F.col("visitId").alias("moved_visit"), "newest_day")
    )


def _dealt_by_day(sessions: DataFrame) -> DataFrame:
    """Sessions shuffled by day and, on busy days, a ``piece`` of the visits; all copies on a day meet in one task."""
    rows = F.count("*")
    days = sessions.groupBy(measures.DATE).agg(F.ceil(rows / DAY_PIECE_ROWS).alias("pieces"))
    piece = F.pmod(F.xxhash64("visitId"), F.coalesce("pieces", F.lit(1)))
    tasks = max(sessions.sparkSession.sparkContext.defaultParallelism, sessions.count() // DAY_PIECE_ROWS)
    dealt = sessions.join(F.broadcast(days), measures.DATE, "left").select(*SESSION_COLUMNS, piece.alias("piece"))
    return dealt.repartition(tasks, measures.DATE, "piece")


def store_latest_copies(sessions: DataFrame, out_dir: str) -> DataFrame:
    """Write the newest copy of each visit as a Parquet table and return it.

    ``sessions`` must be the whole input, old rows and new; the table is
    recomputed from it and replaces what was stored, so a rerun after rows were
    added still holds exactly one row per visit. The table is partitioned by day,
    so a day range reads only its own folders.

    Whole rows move once, to the tasks that write their day, and copies are compared
    there. Visits whose copies lie on several days are found from three columns before,
    and their copies on other days than the newest are left out.
    """
    spark = sessions.sparkSession
    moved = _moved_visits(sessions).persist()
    try:
        few = moved.count() <= BROADCAST_VISITS
        other_day = F.coalesce(measures.DATE, F.lit("")) != F.col("newest_day")
        left = sessions.join(
            F.broadcast(moved) if few else moved, F.col("visitId").eqNullSafe(F.col("moved_visit")) & other_day, "left_anti"
        )
        (
            latest_copies(_dealt_by_day(left), [measures.DATE, "piece"])
            .drop("piece")
            .write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(measures.DATE)
            .parquet(out_dir)
        )
    finally:
        moved.unpersist()
    return spark.read.schema(SESSION_SCHEMA).parquet(out_dir).select(*SESSION_COLUMNS)


def flatten_hits(sessions: DataFrame) -> DataFrame:
    """One row per hit, with its session's identifying columns.

    NULL or empty hit arrays give no row; repeated hits and repeated sessions
    each give their own rows.
    """
    return sessions.select(
        "visitId",
        measures.VISITOR,
        measures.DATE,
        F.col("device.deviceCategory").alias("device_type"),
        F.col("trafficSource.medium").alias("traffic_medium"),
        F.col("geoNetwork.country").alias("country"),
        F.explode("hits").alias("hit"),
    ).select(
        "visitId",
        measures.VISITOR,
        measures.DATE,
        "device_type",
        "traffic_medium",
        "country",
        F.col("hit.hitNumber").alias("hitNumber"),
        F.col("hit.time").alias("time"),
        F.col("hit.type").alias("type"),
        F.col("hit.page.pagePath").alias("page_path"),
        F.col("hit.eCommerceAction.action_type").alias("action_type"),
    )
