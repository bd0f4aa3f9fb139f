"""Loading raw daily shards into a store partitioned by shard, with a quarantine.

Rows are read with the declared nested schema (never inferred). A row is bad when its
``event_date`` or ``table_suffix`` is not a valid yyyyMMdd calendar date, or its
``event_name`` is null or blank after stripping Unicode white space. Bad rows go to the
quarantine with their reason; every other row is stored unchanged -- repeated and late rows
included -- partitioned by ``table_suffix``.

Both outputs are written with dynamic partition overwrite, and a shard that has no rows left
for one of them is emptied there, so loading a shard again replaces exactly that shard. The
rows read are counted in the source, those kept and quarantined in what was stored, so a lost
row would show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import SUFFIX_FORMAT
from ..functions.text import strip
from .events import read_events

REASON = "_quarantine_reason"


def _valid_day(c: str) -> Column:
    text = F.col(c)
    return text.rlike("^[0-9]{8}$") & F.try_to_date(text, SUFFIX_FORMAT).isNotNull()


def quarantine_reason() -> Column:
    """Why a row is bad (the first failing check), or null for a good row."""
    return (
        F.when(F.col("table_suffix").isNull() | ~_valid_day("table_suffix"), F.lit("invalid_table_suffix"))
        .when(F.col("event_date").isNull() | ~_valid_day("event_date"), F.lit("invalid_event_date"))
        .when(F.col("event_name").isNull() | (strip("event_name") == F.lit("")), F.lit("blank_event_name"))
    )


def ingest_event_shards(
    spark: SparkSession,
    source: str,
    store: str,
    quarantine: str,
    lo: str | None = None,
    hi: str | None = None,
    mixed: bool = False,
) -> DataFrame:
    """Loads the shards ``lo`` .. ``hi`` of ``source`` (all when unset) and returns, per shard
    value read, rows_read, rows_kept and rows_quarantined.

    A daily delivery arrives one shard per file, so every task writes into one shard folder.
    With ``mixed``, for files that hold many shards each, rows are first dealt out by shard;
    adaptive execution cuts large shards into several tasks.
    """
    raw = read_events(spark, source, lo, hi)
    checked = raw.withColumn(REASON, quarantine_reason())
    read = checked.groupBy("table_suffix").agg(F.count(F.lit(1)).alias("rows_read"), F.count(REASON).alias("bad"))
    # One row per shard, so at most one per day of the calendar.
    rows = read.collect()
    if mixed:
        checked = checked.hint("rebalance", "table_suffix")
    for path, part, empty in (
        (store, checked.where(F.col(REASON).isNull()).drop(REASON), {r.table_suffix for r in rows if r.bad == r.rows_read}),
        (quarantine, checked.where(F.col(REASON).isNotNull()).withColumnRenamed(REASON, "reason"), {r.table_suffix for r in rows if not r.bad}),
    ):
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_suffix").parquet(path)
        empty_shards(part, path, empty)
    counts = spark.createDataFrame([(r.table_suffix, r.rows_read) for r in rows], "table_suffix string, rows_read long")
    stored = stored_counts(spark, store, quarantine, lo, hi).drop("rows_read").withColumnRenamed("table_suffix", "shard")
    zero = F.lit(0).cast("bigint")
    return counts.join(stored, F.col("table_suffix").eqNullSafe(F.col("shard")), "left").select(
        "table_suffix", "rows_read", F.coalesce("rows_kept", zero).alias("rows_kept"), F.coalesce("rows_quarantined", zero).alias("rows_quarantined")
    )


def empty_shards(part: DataFrame, path: str, shards: set[str]) -> None:
    """Overwrite the stored ``shards`` that an earlier load filled with an empty file."""
    only_suffix = T.StructType([T.StructField("table_suffix", T.StringType())])
    stored = part.sparkSession.read.schema(only_suffix).parquet(path).where(F.col("table_suffix").isin(*(shards - {None}))) if shards - {None} else None
    for r in stored.distinct().collect() if stored is not None else ():
        part.drop("table_suffix").limit(0).write.mode("overwrite").parquet(f"{path}/table_suffix={r.table_suffix}")


def stored_counts(spark: SparkSession, store: str, quarantine: str, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Per shard in the store or quarantine (within lo .. hi): rows read, kept and quarantined."""
    only_suffix = T.StructType([T.StructField("table_suffix", T.StringType())])

    def per_shard(path: str, name: str) -> DataFrame:
        df = spark.read.schema(only_suffix).parquet(path)
        if lo is not None:
            df = df.where(F.col("table_suffix") >= F.lit(lo))
        if hi is not None:
            df = df.where(F.col("table_suffix") <= F.lit(hi))
        return df.groupBy("table_suffix").agg(F.count(F.lit(1)).alias(name))

    both = per_shard(store, "rows_kept").join(per_shard(quarantine, "rows_quarantined"), "table_suffix", "full")
    kept = F.coalesce(F.col("rows_kept"), F.lit(0).cast("bigint"))
    bad = F.coalesce(F.col("rows_quarantined"), F.lit(0).cast("bigint"))
    return both.select("table_suffix", (kept + bad).alias("rows_read"), kept.alias("rows_kept"), bad.alias("rows_quarantined"))
