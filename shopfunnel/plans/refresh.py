"""The full dashboard refresh: seven reports for one as_of date, then the run manifest.

Every run writes its reports and then its manifest into a new version of the output folder,
which becomes the current one at the very end. So readers find the reports and the manifest of
one and the same run, and a run that stops half-way leaves them those of the run before.
Reports are deterministic for fixed inputs and as_of.

Every report scans only the columns and shards that it needs. Sharing one wider scan would
mean holding it on the executors' disks.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import Calendar, calendar
from ..functions.events import to_money
from ..functions.segments import Rules
from ..sources import versions
from ..sources.events import read_events
from ..sources.sink import read_report, write_report
from . import reports as R

REPORT_KEYS = {
    "weekly_category": ["week", "category"],
    "weekly_subcategory": ["week", "subcategory"],
    "monthly_sessions": ["month", "category"],
    "daily_segment": ["day", "segment"],
    "items_week_over_week": None,
    "segment_breakdown": ["day", "segment", "product_range", "subcategory"],
    "daily_channel": ["day", "channel"],
}
MANIFEST = "manifest"
MANIFEST_SCHEMA = "generated timestamp, hist_start string, cur_start string, cur_end string, prev_start string, focus map<string,string>"


def build_reports(spark: SparkSession, events_path: str, rules: Rules, cal: Calendar) -> dict[str, DataFrame]:
    """The seven reports as DataFrames."""

    def events(start: dt.date, fields: Sequence[str]) -> DataFrame:
        return read_events(spark, events_path, start, cal.cur_end, fields)

    return {
        "weekly_category": R.weekly_category(events(cal.hist_start, R.WEEKLY_CATEGORY_FIELDS)),
        "weekly_subcategory": R.weekly_subcategory(events(cal.hist_start, R.WEEKLY_SUBCATEGORY_FIELDS), 40),
        "monthly_sessions": R.monthly_sessions(events(cal.hist_start, R.MONTHLY_FIELDS)),
        "daily_segment": R.daily_segment(events(cal.hist_start, R.segment_report_fields(rules)), rules),
        "items_week_over_week": R.items_two_periods(events(cal.prev_start, R.items_fields(rules)), rules, cal.cur_start, 1500),
        "segment_breakdown": R.segment_breakdown(events(cal.breakdown_start, R.breakdown_fields(rules)), rules),
        "daily_channel": R.daily_channel(events(cal.channel_start, R.CHANNEL_FIELDS)),
    }


def manifest(cal: Calendar, rules: Rules) -> DataFrame:
    """One row: run time, hist_start, cur_start, cur_end, prev_start (yyyy-MM-dd), focus map."""
    labels = rules.table.where("rule_key is not null").groupBy("rule_key").agg(F.min_by("label", "position").alias("label"))
    focus = labels.agg(F.map_from_entries(F.collect_list(F.struct("rule_key", "label"))).alias("focus"))
    return focus.select(
        F.current_timestamp().alias("generated"),
        F.lit(cal.hist_start.isoformat()).alias("hist_start"),
        F.lit(cal.cur_start.isoformat()).alias("cur_start"),
        F.lit(cal.cur_end.isoformat()).alias("cur_end"),
        F.lit(cal.prev_start.isoformat()).alias("prev_start"),
        "focus",
    )


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The manifest row of the last complete run under ``out_dir``."""
    return spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(versions.current(spark, out_dir), MANIFEST))


def read_published(spark: SparkSession, out_dir: str, report: str) -> DataFrame:
    """A report of the last complete run under ``out_dir``."""
    return read_report(spark, os.path.join(versions.current(spark, out_dir), report))


def refresh_all(spark: SparkSession, events_path: str, rules: Rules, cal: Calendar, out_dir: str) -> DataFrame:
    """Writes the seven reports and then the manifest as a new version of ``out_dir``; returns the manifest row."""
    folder = versions.begin(spark, out_dir)
    for name, df in build_reports(spark, events_path, rules, cal).items():
        order = REPORT_KEYS[name] or [F.desc("sessions"), F.desc("revenue"), "item_name"]
        write_report(df, os.path.join(folder, name), order_by=order, files=1)
    manifest(cal, rules).coalesce(1).write.option("ignoreNullFields", "false").json(os.path.join(folder, MANIFEST))
    versions.publish(spark, folder)
    return read_manifest(spark, out_dir)


def version_dir(out_dir: str, as_of: dt.date) -> str:
    return os.path.join(out_dir, f"as_of={as_of.isoformat()}")


def completed(spark: SparkSession, out_dir: str, cal: Calendar) -> Row | None:
    """The last run under ``out_dir``, if it is complete and covers the same windows."""
    if not versions.is_settled(spark, out_dir):
        return None
    run = read_manifest(spark, out_dir).first()
    return run if run and (run.hist_start, run.cur_start) == (cal.hist_start.isoformat(), cal.cur_start.isoformat()) else None


def backfill(
    spark: SparkSession, events_path: str, rules: Rules, dates: Sequence[dt.date], hist_start: dt.date, out_dir: str, again: bool = False
) -> DataFrame:
    """Runs the refresh for each of ``dates`` into its own folder under ``out_dir``.

    Dates that are complete already are skipped, so a stopped backfill can simply be started
    again; ``again`` replaces them. A date whose last run stopped is run again. Returns one row per (as_of, report): ``rows``, and the sums
    of ``sessions`` and ``revenue``, null where the report has no such column.
    """
    totals = []
    for as_of in dates:
        cal, folder = calendar(as_of, hist_start), version_dir(out_dir, as_of)
        if again or completed(spark, folder, cal) is None:
            refresh_all(spark, events_path, rules, cal, folder)
        for name in REPORT_KEYS:
            report = read_published(spark, folder, name)
            sessions = F.coalesce(F.sum("sessions"), F.lit(0)) if "sessions" in report.columns else F.lit(None)
            revenue = F.coalesce(F.round(F.sum(to_money("revenue")), 2), F.lit(0)) if "revenue" in report.columns else F.lit(None)
            totals.append(
                report.agg(F.count("*").alias("rows"), sessions.cast("bigint").alias("sessions"), revenue.cast("double").alias("revenue")).select(
                    F.lit(as_of.isoformat()).alias("as_of"), F.lit(name).alias("report"), "rows", "sessions", "revenue"
                )
            )
    return reduce(DataFrame.unionByName, totals)
