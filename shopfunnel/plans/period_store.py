"""The category funnel in daily pieces that answer any period exactly.

Distinct counts of days do not add up to those of a period. So a piece keeps, for one shard, the
distinct members of each category: the sessions and products of view lines and the orders of
purchase lines, besides the sums. A member counts in a period on its first day there, which
is a day in the period whose previous day with that member lies before it. How many members
have the same day and previous day is all that a period needs to know.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import SUFFIX_FORMAT
from ..functions.events import to_money
from ..operators.lines import PURCHASE, VIEW, funnel_lines
from ..session import dealt, written

#: Shards whose pieces one task writes, about; figures of a day and period that one task adds up.
TASK_SHARDS, TASK_FIGURES = 8, 5_000_000
PIECE_SCHEMA = "category string, kind string, member string, units long, revenue decimal(28,6), table_suffix string"
#: What a piece's rows hold: members of three measures, sums, and a mark that the shard was stored.
SESSION, ITEM, ORDER, SUMS, STORED = "session", "item", "order", "sums", "stored"


def add_pieces(events: DataFrame, store: str) -> None:
    """Stores a piece for each shard of ``events``, in place of the one that it had.

    Every shard gives at least a mark, so one that has lost all its lines is replaced as well.
    """
    lines = funnel_lines(events)
    view = F.col("event_name") == VIEW

    def entry(kind: str, member: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), member.alias("member"))

    sums = entry(SUMS, F.lit(None).cast("string"))
    viewed = F.array(sums, entry(SESSION, F.col("session_key")), entry(ITEM, F.col("item_name_raw")))
    bought = F.array(sums, entry(ORDER, F.col("transaction_id")))
    rows = lines.select("table_suffix", "category", "event_name", "units", to_money("revenue").alias("revenue"), F.inline(F.when(view, viewed).otherwise(bought)))
    counts = (F.col("kind") == SUMS) & (F.col("event_name") == PURCHASE)
    pieces = rows.where((F.col("kind") == SUMS) | F.col("member").isNotNull()).groupBy("category", "kind", "member", "table_suffix").agg(
        F.sum(F.when(counts, F.col("units"))).alias("units"), F.sum(F.when(counts, F.col("revenue"))).cast("decimal(28,6)").alias("revenue")
    )
    marks = events.select("table_suffix").distinct().withColumn("kind", F.lit(STORED))
    # Writing a piece takes time however small it is, so a task gets few.
    out = dealt(pieces.unionByName(marks, allowMissingColumns=True), marks.count(), "table_suffix", task_rows=TASK_SHARDS)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_suffix").parquet(store)


def answer_periods(spark: SparkSession, store: str, periods: DataFrame) -> DataFrame:
    """The category funnel of each of ``periods`` (``period_start``, ``period_end``), from the stored pieces alone.

    Periods without lines give no row.
    """
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(store).withColumn("day", F.to_date("table_suffix", SUFFIX_FORMAT))
    # A member has at most one row per category, kind and day of the calendar.
    seen = F.lag("day").over(Window.partitionBy("category", "kind", "member").orderBy("day"))
    members = pieces.where(F.col("kind").isin(SESSION, ITEM, ORDER)).select("category", "kind", "day", seen.alias("previous"))
    counts = members.groupBy("category", "kind", "day", "previous").agg(F.count("*").alias("n"))
    sums = pieces.where(F.col("kind") == SUMS).select("category", "kind", "day", F.lit(None).cast("date").alias("previous"), F.lit(0).cast("bigint").alias("n"), "units", "revenue")
    figures = written(counts.unionByName(sums, allowMissingColumns=True), "period-figures")

    periods = periods.select("period_start", "period_end").distinct()
    days = periods.select("*", F.explode(F.sequence("period_start", "period_end")).alias("day"))
    # The figures and periods of a day meet in one task, so the tasks are dealt by how many meet.
    pairs = figures.groupBy("day").agg(F.count("*").alias("n")).join(days.groupBy("day").agg(F.count("*").alias("m")), "day").agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0
    fits = F.col("previous").isNull() | (F.col("previous") < F.col("period_start"))

    def members_of(kind: str, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0).cast("bigint")).alias(name)

    return (
        dealt(figures, pairs, "day", task_rows=TASK_FIGURES)
        .join(dealt(days, pairs, "day", task_rows=TASK_FIGURES), "day")
        .where(fits)
        .groupBy("period_start", "period_end", "category")
        .agg(
            members_of(SESSION, "sessions"),
            members_of(ITEM, "items_viewed"),
            members_of(ORDER, "transactions"),
            F.coalesce(F.sum("units"), F.lit(0).cast("bigint")).alias("units"),
            F.coalesce(F.round(F.sum("revenue"), 2).cast("double"), F.lit(0.0)).alias("revenue"),
        )
    )
