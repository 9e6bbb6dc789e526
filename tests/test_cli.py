"""The command-line runner stores what the report functions return."""

import os

import pytest

from funnelscope.__main__ import available_reports, main, run_report
from funnelscope.plans import queries
from funnelscope.sources import reports
from funnelscope.sources.schema import REPORT_SCHEMAS


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    listed = {line.split("\t")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"checkout_funnel", "device_funnel", "flatten_hits", "full_report_run"} <= listed
    assert "load_sessions" not in listed and "table_path" not in listed
    assert set(available_reports()) == listed


def test_writes_an_aggregated_report_as_one_ordered_csv(spark, sf0001, scratch_dir):
    where = run_report(spark, "medium_conversion", sf0001, scratch_dir, start="20240101", end="20240630")
    got = spark.read.option("header", "true").option("inferSchema", "true").csv(where)
    expected = queries.medium_conversion(spark, sf0001, start="20240101", end="20240630")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]


def test_exporting_reports_write_their_own_files(spark, sf0001, scratch_dir):
    assert run_report(spark, "device_funnel", sf0001, scratch_dir) == scratch_dir
    stored = reports.read_report_csv(spark, os.path.join(scratch_dir, "device_funnel"), REPORT_SCHEMAS["device_funnel"])
    assert stored.count() == queries.device_funnel(spark, sf0001, out_dir=os.path.join(scratch_dir, "again")).count()


def test_row_level_results_go_to_parquet(spark, sf0001, scratch_dir):
    where = run_report(spark, "flatten_hits", sf0001, scratch_dir, fmt="parquet")
    stored = spark.read.parquet(where)
    assert stored.exceptAll(queries.flatten_hits(spark, sf0001)).count() == 0
    assert stored.count() == queries.flatten_hits(spark, sf0001).count()


def test_unknown_report_and_unused_range_are_refused(spark, sf0001, scratch_dir):
    with pytest.raises(ValueError):
        run_report(spark, "no_such_report", sf0001, scratch_dir)
    with pytest.raises(ValueError):
        run_report(spark, "load_session_shards", sf0001, scratch_dir, start="20240101")
