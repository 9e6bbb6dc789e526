"""Run one report from the command line and store its result.

    python -m funnelscope REPORT TABLES OUT [--start yyyyMMdd] [--end yyyyMMdd] [--format csv|parquet]
    python -m funnelscope --list

REPORT is a function name of :mod:`funnelscope.plans.queries`; TABLES is the
folder holding ``web_sessions``, ``funnel_steps`` and ``opportunity_advice``.
Reports that export themselves write their CSV under OUT; any other result is
written to ``OUT/REPORT``: as one ordered CSV file for aggregated reports, or as
Parquet (``--format parquet``) for row-level results such as ``flatten_hits``.
Run it with ``spark-submit`` on a cluster; the session comes from the
environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from funnelscope.plans import queries
from funnelscope.sources import reports, storage

# Helpers of the queries module that are not reports.
_NOT_REPORTS = {"table_path", "load_sessions"}


def available_reports() -> dict[str, Callable]:
    """Report name -> function of (spark, tables folder, ...)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_") or name in _NOT_REPORTS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


# Results with a row per session or hit, too large for the one file of a CSV report.
ROW_LEVEL = {"flatten_hits", "session_step_flags", "sessions_in_date_range"}


def run_report(
    spark: SparkSession,
    name: str,
    tables_dir: str,
    out_dir: str,
    start: str | None = None,
    end: str | None = None,
    fmt: str | None = None,
) -> str:
    """Run report ``name`` and store it under ``out_dir``; return where it went.

    Without ``fmt``, row-level results are stored as Parquet and reports as CSV.
    """
    known = available_reports()
    if name not in known:
        raise ValueError(f"unknown report {name!r}; run with --list to see them")
    fn = known[name]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if start is not None or end is not None:
        if "start" not in params:
            raise ValueError(f"report {name!r} takes no day range")
        kwargs.update(start=start, end=end)
    if "out_dir" in params:
        if fmt is not None:
            raise ValueError(f"report {name!r} writes its own files; it takes no format")
        # The report writes its own files there; the returned rows are read back from them.
        fn(spark, tables_dir, out_dir=out_dir, **kwargs)
        return out_dir
    result = fn(spark, tables_dir, **kwargs)
    target = storage.join(out_dir, name)
    if (fmt or ("parquet" if name in ROW_LEVEL else "csv")) == "csv":
        reports.write_report_csv(result, target)
    else:
        result.write.mode("overwrite").parquet(target)
    return target


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m funnelscope", description="Run one report and store its result.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="folder to write the result under")
    parser.add_argument("--start", help="first day, yyyyMMdd (inclusive)")
    parser.add_argument("--end", help="last day, yyyyMMdd (inclusive)")
    parser.add_argument("--format", choices=("csv", "parquet"), dest="fmt", help="default: csv, or parquet for row-level results")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(available_reports().items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}\t{doc[0]}" if doc else name)
        return 0
    if not (args.report and args.tables and args.out):
        parser.error("REPORT, TABLES and OUT are required")
    spark = SparkSession.builder.appName(f"funnelscope {args.report}").getOrCreate()
    where = run_report(spark, args.report, args.tables, args.out, args.start, args.end, args.fmt)
    print(where)
    return 0


if __name__ == "__main__":
    sys.exit(main())
