"""Keeping the daily segment report current as shards arrive.

Shards are processed in ascending order, a batch of shards at a time. Distinct counts must
be exact over the whole day, so the report cannot add batch counts; instead two state
tables keep what a day's figures are made of, both partitioned by month of the day:

* ``members`` -- distinct (segment, kind, member, shard): the session keys of view lines and
  the order ids of purchase lines seen on that day;
* ``sums`` -- per (segment, shard): purchase units and exact revenue, and a row for every
  (day, segment, shard) that has any line, so groups without countable members survive.

Every state row names its shard and the batch that wrote it. A batch appends its state rows,
then records its shards in the commit log, then recomputes the months it touched and replaces
those month partitions of the report. Only a shard's latest committed batch counts, so state
left by a batch that stopped before its commit is never read, and a shard delivered again
replaces its old figures. A stop between commit and report is made good at the next start,
which recomputes the months of the last committed batch first.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import iso
from ..functions.events import to_money
from ..functions.segments import Rules
from ..operators.lines import PURCHASE, VIEW
from ..session import written
from ..sources.events import read_events
from . import reports as R

MEMBERS = "members"
SUMS = "sums"
REPORT = "daily_segment"
COMMITS = "_commits"

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("table_suffix", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)
_COMMIT_SCHEMA = "batch string, table_suffix string, committed_at long"


def _state_rows(events: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    lines = R.segment_lines(events, rules).withColumn("day", iso(F.col("day")))
    is_view = F.col("event_name") == F.lit(VIEW)
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    member = F.when(is_view, F.col("session_key")).when(is_purchase, F.col("transaction_id"))
    kind = F.when(is_view, F.lit("s")).otherwise(F.lit("t"))
    members = (
        lines.select("day", "segment", "table_suffix", kind.alias("kind"), member.alias("member"))
        .where(F.col("member").isNotNull())
        .distinct()
    )
    sums = lines.groupBy("day", "segment", "table_suffix").agg(
        F.coalesce(F.sum(F.when(is_purchase, F.col("units"))), F.lit(0).cast("bigint")).alias("units"),
        F.coalesce(F.sum(F.when(is_purchase, to_money("revenue"))), F.lit(0).cast("decimal(28,6)")).alias("revenue"),
    )
    return members, sums


PART = "month"


def _month(day: str = "day"):
    return F.substring(F.col(day), 1, 7)


def _state(spark: SparkSession, root: str, table: str, months: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """The given month partitions of a state table (partition pruning on ``month``)."""
    try:
        df = spark.read.parquet(os.path.join(root, table))
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    # One row per shard, so at most one per day of the calendar.
    return df.where(F.col(PART).isin(*months)).join(F.broadcast(latest_batches(spark, root)), ["table_suffix", "batch"], "left_semi")


def _report_for(spark: SparkSession, root: str, months: Sequence[str]) -> DataFrame:
    """daily_segment rows of the given months, recomputed from the state of all shards so far.

    Only those months' state partitions are read. A month whose lines never carried a
    session key or order id has sums but no members.
    """
    sums = _state(spark, root, SUMS, months)
    members = _state(spark, root, MEMBERS, months, MEMBER_SCHEMA)
    counts = members.groupBy("day", "segment").agg(
        F.count_distinct(F.when(F.col("kind") == F.lit("s"), F.col("member"))).alias("sessions"),
        F.count_distinct(F.when(F.col("kind") == F.lit("t"), F.col("member"))).alias("transactions"),
    )
    totals = (
        sums.groupBy(PART, "day", "segment").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    zero = F.lit(0).cast("bigint")
    return totals.join(counts, ["day", "segment"], "left").select(
        F.col(PART).cast("string").alias(PART),
        F.col("day").cast("string").alias("day"),
        "segment",
        F.coalesce("sessions", zero).alias("sessions"),
        F.coalesce("transactions", zero).alias("transactions"),
        F.col("units").cast("bigint").alias("units"),
        F.round("revenue", 2).cast("double").alias("revenue"),
    )


def committed_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards recorded in the commit log (empty before the first batch)."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(os.path.join(root, COMMITS))
    except AnalysisException:
        return spark.createDataFrame([], _COMMIT_SCHEMA)


def latest_batches(spark: SparkSession, root: str) -> DataFrame:
    """The batch that last committed each shard."""
    log = committed_shards(spark, root)
    return log.groupBy("table_suffix").agg(F.max_by("batch", "committed_at").alias("batch"))


def append_state(events: DataFrame, rules: Rules, root: str, batch: str) -> None:
    """Appends the state rows of ``events``, which count once ``batch`` is committed."""
    for name, rows in zip((MEMBERS, SUMS), _state_rows(events, rules), strict=True):
        rows = rows.withColumns({"batch": F.lit(batch), PART: _month()}).hint("rebalance", PART)
        rows.write.mode("append").partitionBy(PART).parquet(os.path.join(root, name))


def refresh_months(spark: SparkSession, root: str, shards: Sequence[str]) -> None:
    """Recomputes the report for every month that any version of ``shards`` has figures for.

    A month whose last figures are gone is emptied.
    """
    stored = spark.read.parquet(os.path.join(root, SUMS)).where(F.col("table_suffix").isin(*shards))
    months = sorted(str(r[PART]) for r in stored.select(PART).distinct().collect())
    if not months:
        return
    report = written(_report_for(spark, root, months), "months")
    writer = report.repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PART).parquet(os.path.join(root, REPORT))
    for month in set(months) - {r[PART] for r in report.select(PART).distinct().collect()}:
        report.drop(PART).limit(0).write.mode("overwrite").parquet(os.path.join(root, REPORT, f"{PART}={month}"))


def apply_batch(spark: SparkSession, events: DataFrame, rules: Rules, root: str, shards: Sequence[str]) -> None:
    """Merges the rows of ``events`` (the rows of ``shards``) into the state and the report."""
    batch = uuid.uuid4().hex[:12]
    append_state(events, rules, root, batch)
    commit = spark.createDataFrame([(batch, s, time.time_ns()) for s in shards], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").json(os.path.join(root, COMMITS))
    refresh_months(spark, root, shards)


def incremental_refresh(
    spark: SparkSession,
    events_path: str,
    rules: Rules,
    root: str,
    first_shard: str,
    batch_shards: int = 100,
    max_batches: int | None = None,
) -> DataFrame:
    """Processes every shard from ``first_shard`` on that is not yet committed under ``root``,
    ``batch_shards`` shards per batch (at most ``max_batches`` batches), and returns the
    stored report."""
    source = read_events(spark, events_path, first_shard, None, R.segment_report_fields(rules))
    done = committed_shards(spark, root)
    last = done.groupBy("batch").agg(F.max("committed_at").alias("at"), F.collect_set("table_suffix").alias("shards")).orderBy(F.desc("at")).first()
    if last:
        refresh_months(spark, root, last.shards)
    # Shard names are a listing bounded by the calendar (one per day), not data rows.
    pending = sorted(
        r.table_suffix
        for r in source.select("table_suffix").distinct().join(done, "table_suffix", "left_anti").collect()
    )
    batches = [pending[i : i + batch_shards] for i in range(0, len(pending), batch_shards)]
    for n, shards in enumerate(batches):
        if max_batches is not None and n >= max_batches:
            break
        batch_events = source.where(F.col("table_suffix").between(shards[0], shards[-1]))
        apply_batch(spark, batch_events, rules, root, shards)
    return stored_report(spark, root)


def stored_report(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("day", T.StringType()),
            T.StructField("segment", T.StringType()),
            T.StructField("sessions", T.LongType()),
            T.StructField("transactions", T.LongType()),
            T.StructField("units", T.LongType()),
            T.StructField("revenue", T.DoubleType()),
            T.StructField("month", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(os.path.join(root, REPORT)).select(
        "day", "segment", "sessions", "transactions", "units", "revenue"
    )
