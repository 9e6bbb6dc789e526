"""Reading, checking, storing, de-duplicating and exporting session data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.plans import queries
from funnelscope.sources import reports, sessions, storage
from funnelscope.sources.schema import SESSION_COLUMNS, SchemaMismatch
from tests.fixtures import EDGE_ROWS, session, sessions_df


def _web_sessions(tables_dir):
    return os.path.join(tables_dir, "web_sessions.parquet")


def test_schema_check_names_missing_field(spark, scratch_dir, sf0001):
    raw = spark.read.parquet(_web_sessions(sf0001))
    broken = raw.withColumn("totals", F.col("totals").dropFields("transactions"))
    path = os.path.join(scratch_dir, "missing")
    broken.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="totals.transactions"):
        sessions.read_sessions(spark, path)


def test_schema_check_names_mistyped_field(spark, scratch_dir, sf0001):
    raw = spark.read.parquet(_web_sessions(sf0001))
    broken = raw.withColumn("date", F.col("date").cast("int"))
    path = os.path.join(scratch_dir, "mistyped")
    broken.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="date has type int"):
        sessions.read_sessions(spark, path)


def test_date_range_bounds(spark):
    s = sessions_df(spark, EDGE_ROWS)
    assert sessions.date_range(s, "20160901", "20160902").count() == 4
    assert sessions.date_range(s, "20170101", "20160101").count() == 0
    assert sessions.date_range(s).count() == len(EDGE_ROWS)


def test_load_session_shards_keeps_rows_and_replaces_on_rerun(spark, scratch_dir, sf001):
    out = os.path.join(scratch_dir, "by_day")
    first = queries.load_session_shards(spark, sf001, out_dir=out)
    assert first.schema["date"].dataType == T.StringType()
    assert first.columns == SESSION_COLUMNS
    raw = spark.read.parquet(_web_sessions(sf001))
    assert first.count() == raw.count()
    assert first.exceptAll(raw.select(*SESSION_COLUMNS)).count() == 0
    days = [d for d in os.listdir(os.path.join(out, "web_sessions.parquet")) if d.startswith("date=")]
    assert len(days) == raw.select("date").distinct().count()
    again = queries.load_session_shards(spark, sf001, out_dir=out)
    assert again.count() == raw.count()
    assert again.where(F.col("date") == "20240315").count() == raw.where(F.col("date") == "20240315").count()


def test_reports_read_the_stored_table_by_day(spark, scratch_dir, sf001):
    queries.load_session_shards(spark, sf001, out_dir=scratch_dir)
    got = queries.checkout_funnel(spark, scratch_dir, start="20240301", end="20240331")
    want = queries.checkout_funnel(spark, sf001, start="20240301", end="20240331")
    assert got.collect() == want.collect()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


@pytest.mark.parametrize("most_sent", [0, sessions.BROADCAST_VISITS])
def test_late_deliveries_keep_the_rows_of_their_days(spark, scratch_dir, monkeypatch, most_sent):
    monkeypatch.setattr(sessions, "BROADCAST_VISITS", most_sent)

    def delivered(visit, day, month):
        return session(visit, "v", day, "desktop", "(none)", "US", ["2"], None, None, exported_at=dt.datetime(2024, month, 9))

    rows = [delivered(1, "20240105", 1), delivered(2, "20240105", 1), delivered(3, "20240106", 1)]
    rows += [delivered(4, "20240105", 2), delivered(1, "20240105", 2)]
    source, out = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "stored")
    sessions_df(spark, rows).write.parquet(source)
    first = sessions.load_deliveries(spark, source, out, ["20240109"]).collect()
    assert [tuple(r) for r in first] == [("20240109", 3, 3, 2, 0)]
    for _ in range(2):
        late = sessions.load_deliveries(spark, source, out, ["20240209"]).collect()
        assert [tuple(r) for r in late] == [("20240209", 2, 1, 1, 1)]
        assert sessions.read_sessions(spark, out).count() == 5


@pytest.mark.parametrize("fault", ["missing", "mistyped"])
def test_a_bad_later_shard_stops_the_load(spark, scratch_dir, sf0001, fault):
    raw = spark.read.parquet(_web_sessions(sf0001)).limit(20).coalesce(1)
    totals = F.col("totals").dropFields("transactions")
    if fault == "mistyped":
        totals = totals.withField("transactions", F.lit("1"))
    raw.write.parquet(os.path.join(scratch_dir, "in"))
    raw.withColumn("totals", totals).write.mode("append").parquet(os.path.join(scratch_dir, "in"))
    with pytest.raises(SchemaMismatch, match=r"part-.*totals.transactions"):
        sessions.load_session_shards(spark, os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out"))


def test_a_session_without_shared_folder_is_told_the_setting():
    class Context:
        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext, conf = Context(), {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_output_dir(Session(), "reports")


def test_latest_copies_keeps_newest_and_reruns_cleanly(spark, scratch_dir):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        session(1, "v1", "20240101", "desktop", "(none)", "US", ["2"], None, None, exported_at=old),
        session(1, "v1", "20240101", "desktop", "(none)", "US", ["2", "3"], None, None, exported_at=new),
        session(1, "v1", "20240101", "desktop", "(none)", "US", ["2", "3"], None, None, exported_at=new),
        session(2, "v2", "20240102", "mobile", "organic", "CA", None, 1, 5_000_000, exported_at=old),
    ]
    out = os.path.join(scratch_dir, "latest")
    stored = sessions.store_latest_copies(sessions_df(spark, rows), out)
    got = {r.visitId: r for r in stored.collect()}
    assert sorted(got) == [1, 2]
    assert len(got[1].hits) == 2
    later = rows + [
        session(2, "v2", "20240102", "mobile", "organic", "CA", ["5"], 1, 5_000_000, exported_at=new)
    ]
    again = sessions.store_latest_copies(sessions_df(spark, later), out).collect()
    assert sorted(r.visitId for r in again) == [1, 2]
    assert [r.hits for r in again if r.visitId == 2][0] is not None


def test_latest_copies_are_found_where_their_day_is_written(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sessions, "DAY_PIECE_ROWS", 3)
    month = lambda m: dt.datetime(2024, m, 1)
    # Visits 0 to 19 have a copy a month on one busy day; the newest copy of visits 20 to 22 is on another day.
    rows = [
        session(v, "v", "20240101", "desktop", "(none)", "US", [str(m)], None, None, exported_at=month(m))
        for v in range(23) for m in (1, 2, 3)
    ] + [
        session(v, "v", "20240102", "desktop", "(none)", "US", ["4"], None, None, exported_at=month(4)) for v in range(20, 23)
    ]
    df = sessions_df(spark, rows)
    stored = sessions.store_latest_copies(df, os.path.join(scratch_dir, "latest")).collect()
    got = sorted((r.visitId, r.date, r.hits[0].eCommerceAction.action_type) for r in stored)
    assert got == [(v, "20240101", "3") if v < 20 else (v, "20240102", "4") for v in range(23)]
    plan = sessions.latest_copies(sessions._dealt_by_day(df), ["date", "piece"])._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "visitId" in line]


def test_flatten_hits_skips_null_and_empty_arrays(spark):
    s = sessions_df(spark, EDGE_ROWS)
    flat = sessions.flatten_hits(s)
    assert flat.count() == sum(len(r[10] or []) for r in EDGE_ROWS)
    assert flat.where(F.col("visitId").isin(5, 6)).count() == 0
