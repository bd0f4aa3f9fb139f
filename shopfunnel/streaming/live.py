"""Live reports: exact distinct counts per day or week, revised as late shards arrive.

Streaming aggregations cannot count distinct values, and a day's distinct count cannot be
added up from micro-batch counts. The members of all distinct measures are therefore stacked
into one branch that keeps one row per (group, measure, member) with ``dropDuplicates`` --
state partitioned by that key, so a hot group is spread over all state partitions. That branch
is unioned with the additive measures and aggregated per group. No watermark is set: no late row is ever
dropped, and every group stays revisable. Progress and state live in the query's
checkpoint, so a restarted query resumes exactly after its last committed micro-batch.

Results are written through ``foreachBatch``: in complete mode each micro-batch replaces
the result folder with the full, current result (one row per group, a small table).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import iso, week_of
from ..functions.events import to_money
from ..functions.segments import Rules
from ..operators.lines import PURCHASE, SESSION_START, VIEW, event_facts, funnel_lines
from ..session import remove_folder
from ..sources import versions

MONEY_SUM = "decimal(28,6)"


def live_funnel(
    rows: DataFrame,
    keys: Sequence[str],
    distinct: dict[str, tuple[Column, Column]],
    sums: dict[str, Column],
) -> DataFrame:
    """Streaming aggregate per ``keys``: distinct counts and sums.

    ``distinct`` maps a measure to (condition, member column); ``sums`` maps a measure to
    the column to add (null where it does not apply). Every row of ``rows`` makes its group
    appear, even when it carries no countable member.
    """
    sum_types = {m: ("bigint" if m == "units" else MONEY_SUM) for m in sums}
    nulls = {m: F.lit(None).cast(t) for m, t in sum_types.items()}
    stacked = F.array(*[F.struct(F.lit(name).alias("_measure"), F.when(cond, member).alias("_member")) for name, (cond, member) in distinct.items()])
    members = (
        rows.select(*keys, F.inline(stacked))
        .where(F.col("_member").isNotNull())
        .select("*", *[v.alias(m) for m, v in nulls.items()])
        .dropDuplicates([*keys, "_measure", "_member"])
    )
    additive = rows.select(
        *keys,
        F.lit("_sum").alias("_measure"),
        F.lit(None).cast("string").alias("_member"),
        *[c.cast(sum_types[m]).alias(m) for m, c in sums.items()],
    )
    aggs = [F.count(F.when(F.col("_measure") == F.lit(name), 1)).alias(name) for name in distinct]
    for m, t in sum_types.items():
        aggs.append(F.sum(m).alias(m))
    return additive.unionByName(members).groupBy(*keys).agg(*aggs)


def _finish(agg: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    cols: list[Column] = [F.col(k) for k in keys]
    for c in order:
        if c in ("units",):
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c))
        elif c == "revenue":
            cols.append(F.coalesce(F.round(F.col(c), 2).cast("double"), F.lit(0.0)).alias(c))
        else:
            cols.append(F.col(c).cast("bigint").alias(c))
    return agg.select(*cols)


def live_daily_channel(feed: DataFrame) -> DataFrame:
    """daily_channel over everything the feed delivers: per (day, channel) sessions of
    session_start events, orders and order revenue of purchases."""
    facts = event_facts(feed).where(F.col("event_name").isin(SESSION_START, PURCHASE)).withColumn("day", iso(F.col("day")))
    is_start = F.col("event_name") == F.lit(SESSION_START)
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    agg = live_funnel(
        facts,
        ["day", "channel"],
        {"sessions": (is_start, F.col("session_key")), "transactions": (is_purchase, F.col("transaction_id"))},
        {"revenue": F.when(is_purchase, to_money("order_revenue"))},
    )
    return _finish(agg, ["day", "channel"], ["sessions", "transactions", "revenue"])


def _funnel_lines(feed: DataFrame, rules: Rules | None) -> DataFrame:
    return funnel_lines(feed, rules)


def live_daily_segment(feed: DataFrame, rules: Rules) -> DataFrame:
    """daily_segment over everything the feed delivers."""
    lines = _funnel_lines(feed, rules).where(F.col("segment").isNotNull()).withColumn("day", iso(F.col("day")))
    is_view = F.col("event_name") == F.lit(VIEW)
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    agg = live_funnel(
        lines,
        ["day", "segment"],
        {"sessions": (is_view, F.col("session_key")), "transactions": (is_purchase, F.col("transaction_id"))},
        {"units": F.when(is_purchase, F.col("units")), "revenue": F.when(is_purchase, to_money("revenue"))},
    )
    return _finish(agg, ["day", "segment"], ["sessions", "transactions", "units", "revenue"])


def live_weekly_category(feed: DataFrame) -> DataFrame:
    """weekly_category over everything the feed delivers; distinct counts are over the whole
    week, including sessions that span shards."""
    lines = _funnel_lines(feed, None).withColumn("week", iso(week_of(F.col("day"))))
    is_view = F.col("event_name") == F.lit(VIEW)
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    agg = live_funnel(
        lines,
        ["week", "category"],
        {
            "sessions": (is_view, F.col("session_key")),
            "items_viewed": (is_view, F.col("item_name_raw")),
            "transactions": (is_purchase, F.col("transaction_id")),
        },
        {"units": F.when(is_purchase, F.col("units")), "revenue": F.when(is_purchase, to_money("revenue"))},
    )
    return _finish(agg, ["week", "category"], ["sessions", "items_viewed", "transactions", "units", "revenue"])


def live_first_purchase(feed: DataFrame, not_set: str = "(not set)") -> DataFrame:
    """One row per order id: its earliest purchase event (on equal times the larger non-null
    revenue), that event's day and revenue, and the number of purchase rows of the id.

    A streaming aggregation keyed by the order id: its state is one small row per order,
    distributed by the id's hash, and updated when a copy arrives, however late.
    """
    tid = F.col("ecommerce.transaction_id")
    purchases = feed.where((F.col("event_name") == F.lit(PURCHASE)) & tid.isNotNull() & (tid != F.lit(not_set)))
    revenue = F.col("ecommerce.purchase_revenue")
    # Smallest first: earliest time, then non-null revenue before null, then larger revenue.
    pick = F.struct(
        F.col("event_timestamp").alias("ts"),
        revenue.isNull().alias("no_revenue"),
        (-revenue).alias("neg_revenue"),
        F.col("event_date").alias("day"),
        revenue.alias("revenue"),
    )
    agg = purchases.groupBy(tid.alias("transaction_id")).agg(F.min(pick).alias("_first"), F.count(F.lit(1)).alias("events"))
    return agg.select(
        "transaction_id",
        F.col("_first.ts").alias("first_timestamp"),
        F.col("_first.day").alias("day"),
        F.col("_first.revenue").alias("purchase_revenue"),
        "events",
    )


def replace_result_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for complete mode: every result becomes a new version of ``path``.

    ``read_result`` finds the latest whole one. Of the versions written in this run only the
    last two are kept, for readers that began before the latest.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        made.append(versions.begin(spark, path))
        batch.write.parquet(made[-1])
        versions.publish(spark, made[-1])
        if len(made) > 2:
            remove_folder(spark, made.pop(0))

    return write


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The latest whole result under ``path``."""
    return spark.read.parquet(versions.current(spark, path))


def append_changes(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for update mode: each micro-batch's changed rows go to their own
    ``batch_id`` partition, replaced if the micro-batch is replayed after a failure."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def latest_per_key(spark: SparkSession, path: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Resolves a change folder: the row of each key from its latest micro-batch."""
    changes = spark.read.parquet(path)
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def run_available(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "complete",
    name: str | None = None,
) -> StreamingQuery:
    """Processes everything available in the feed, then stops (restartable from ``checkpoint``)."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
