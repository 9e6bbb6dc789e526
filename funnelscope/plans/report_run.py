"""The published report set, built from one pass over the sessions.

The seven reports (funnel overview, device performance, medium revenue,
device funnel, country conversion, opportunity summary and headline KPIs)
all derive from per-segment visitor figures. They are computed together as a
single grouping-sets rollup (all sessions, device, medium, country) over the
default checkout steps: one pruned scan and one visitor-level shuffle for the
whole run, instead of one per report. The rollup is a few hundred rows; it is
checkpointed to the shared folder so every report reads it without
recomputing it, even if executors are lost meanwhile.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.steps import CHECKOUT_STEPS
from funnelscope.operators import funnels, opportunities, segments
from funnelscope.operators.rollup import SEGMENTATION, step_column, visitor_rollup
from funnelscope.sources import reports, storage
from funnelscope.sources.schema import REPORT_SCHEMAS

REPORT_NAMES = (
    "funnel_overview",
    "device_performance",
    "medium_revenue",
    "device_funnel",
    "country_conversion",
    "opportunity_summary",
    "headline_kpis",
)


def shared_rollup(sessions: DataFrame) -> DataFrame:
    """Visitor figures for all sessions and per device, medium and country, checkpointed."""
    storage.shared_dir(sessions.sparkSession)
    rollup = visitor_rollup(sessions, [[], ["device"], ["medium"], ["country"]], CHECKOUT_STEPS)
    return rollup.checkpoint(eager=True)


def build_reports(sessions: DataFrame, advice: DataFrame, country_floor: int = 200) -> dict[str, DataFrame]:
    """The seven reports, each derived from the one shared rollup."""
    r = shared_rollup(sessions)

    def part(name: str) -> DataFrame:
        return r.where(F.col(SEGMENTATION) == F.lit(name))

    views, checkout, purchases = step_column(0), step_column(2), step_column(3)
    inputs = opportunities.opportunity_inputs(r, viewers=views, checkout=checkout, purchasers=purchases)
    return {
        "funnel_overview": opportunities.funnel_overview_from(part("")),
        "device_performance": segments.device_performance_from(part("device")),
        "medium_revenue": segments.medium_revenue_from(part("medium")),
        "device_funnel": funnels.segment_funnel_from(part("device"), ["device"], CHECKOUT_STEPS),
        "country_conversion": segments.country_conversion_from(part("country"), country_floor),
        "opportunity_summary": opportunities.opportunity_summary_from(inputs, advice),
        "headline_kpis": opportunities.headline_kpis_from(part(""), checkout, purchases),
    }


def full_report_run(
    spark: SparkSession, sessions: DataFrame, advice: DataFrame, out_dir: str, country_floor: int = 200
) -> DataFrame:
    """Write the seven reports as CSV under ``out_dir`` and list how many rows each holds.

    Each report goes to ``out_dir/<report>/`` as one CSV file; a rerun into
    the same folder replaces the files. The returned rows (report,
    rows_written) are counted from the written files.
    """
    built = build_reports(sessions, advice, country_floor)

    def write(name: str) -> DataFrame:
        path = storage.join(out_dir, name)
        reports.write_report_csv(built[name].select(*REPORT_SCHEMAS[name].fieldNames()), path)
        written = reports.read_report_csv(spark, path, REPORT_SCHEMAS[name])
        return written.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("report"), "rows_written")

    # The seven writes are independent jobs over the one stored rollup; submitted
    # together, Spark runs their small stages side by side instead of in turn.
    with ThreadPoolExecutor(max_workers=len(REPORT_NAMES)) as pool:
        counts = list(pool.map(write, REPORT_NAMES))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
