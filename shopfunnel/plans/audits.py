"""Data-quality audits of the event export: deliveries, copies, session keys, labels, orders.

These explain the numbers in the reports: late shards, repeated rows and repeated orders
inflate or move figures; label variants split groups; refunds net off revenue.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import SUFFIX_FORMAT, iso, parse_day
from ..functions.events import SESSION_PARAM, money_sum, to_money
from ..functions.segments import Rules, with_segment
from ..functions.text import canonical, clean_label
from ..operators.funnel import funnel_measures
from ..operators.lines import PURCHASE, of_type
from ..session import written
from ..sources.store import event_key
from . import reports as R
from .blocks import active_items
from .reports import DAILY_SEGMENT_MEASURES, segment_lines

NOT_SET_ORDER = "(not set)"


def _as_date(c: str) -> Column:
    return F.try_to_date(F.col(c), SUFFIX_FORMAT)


# --- deliveries ---------------------------------------------------------------------------


def shard_profile(events: DataFrame) -> DataFrame:
    """Per (shard, event name): rows, late rows, span of event days, distinct users."""
    late = _as_date("event_date") < _as_date("table_suffix")
    return events.groupBy("table_suffix", "event_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.date_format(F.min(_as_date("event_date")), SUFFIX_FORMAT).alias("min_event_date"),
        F.date_format(F.max(_as_date("event_date")), SUFFIX_FORMAT).alias("max_event_date"),
        F.count_distinct("user_pseudo_id").alias("distinct_users"),
    )


def late_rows_audit(events: DataFrame) -> DataFrame:
    """Rows delivered in a later shard than their event day, per (shard, event day)."""
    ed, sd = _as_date("event_date"), _as_date("table_suffix")
    late = events.where(ed < sd)
    counted = late.groupBy("table_suffix", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("event_name") == F.lit(PURCHASE), 1)).alias("purchase_rows"),
    )
    return counted.select(
        "table_suffix", "event_date", F.datediff(sd, ed).cast("int").alias("lag_days"), "rows", "purchase_rows"
    )


def repeated_rows_audit(events: DataFrame) -> DataFrame:
    """Per event day with copies: all rows, copy groups and extra copies.

    Copies are rows equal in every column but ``table_suffix``. They share the key under which the
    event store files an event, so only a day and a digest per row cross the network, and the
    events are read once.
    """
    content = [f for f in events.schema.fields if f.name != "table_suffix"]
    per_event = events.groupBy("event_date", F.unhex(event_key(content)).alias("event")).agg(F.count("*").alias("n"))
    per_day = per_event.groupBy("event_date").agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"))
    return per_day.where("rows > distinct_rows").withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


# --- session keys -----------------------------------------------------------------------------


def session_key_gaps(events: DataFrame) -> DataFrame:
    """Per event day and kind of defect, events whose session key is missing or doubtful."""
    matches = F.filter(F.col("event_params"), lambda p: p["key"] == F.lit(SESSION_PARAM))
    issues = F.array_compact(
        F.array(
            F.when(F.col("user_pseudo_id").isNull(), F.lit("no_user")),
            F.when(F.size(matches) == 0, F.lit("no_session_param")),
            F.when((F.size(matches) > 0) & F.get(matches, 0)["value"]["int_value"].isNull(), F.lit("session_param_not_int")),
            F.when(F.size(matches) > 1, F.lit("session_param_repeated")),
        )
    )
    flagged = events.select("event_date", F.explode(issues).alias("issue"))
    return flagged.groupBy("event_date", "issue").agg(F.count(F.lit(1)).alias("events"))


# --- labels and segments ------------------------------------------------------------------------

LABEL_FIELDS = ("item_category", "item_category2", "item_brand")


def label_variants(events: DataFrame, fields=LABEL_FIELDS) -> DataFrame:
    """Item labels that differ only by case or surrounding white space.

    Raw values are first counted per field (a partial aggregation: a few hundred distinct
    labels per task, whatever the data size); only those counts are grouped by canonical form.
    """
    items = events.select(F.inline("items"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    raw = items.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counted = raw.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    keyed = counted.withColumn("canonical", canonical("value")).where(F.col("canonical") != F.lit(""))
    grouped = keyed.groupBy("field", "canonical").agg(
        F.array_sort(F.collect_list("value")).alias("variants"), F.sum("n").alias("lines")
    )
    return grouped.where(F.size("variants") >= 2).select("field", "canonical", "variants", "lines")


def segment_map(events: DataFrame, rules: Rules) -> DataFrame:
    """Focus segment and label of every raw (item_category, item_category2) pair seen.

    The segment depends only on the pair, so lines are counted per pair first and the rules
    are evaluated once per distinct pair instead of once per line.
    """
    items = events.select(F.inline("items"))
    pairs = items.groupBy("item_category", "item_category2").agg(F.count(F.lit(1)).alias("lines"))
    return with_segment(pairs, rules).select(
        "item_category", "item_category2", "segment", F.col("segment_label").alias("label"), "lines"
    )


# --- money ----------------------------------------------------------------------------------------


def refund_lines(events: DataFrame) -> DataFrame:
    """Daily negative purchase lines per cleaned sub-category: count and rounded sum."""
    items = of_type(events, PURCHASE).select("event_date", F.inline("items"))
    refunds = items.where(F.col("item_revenue") < 0)
    return refunds.groupBy(
        iso(parse_day("event_date")).alias("day"), clean_label("item_category2").alias("subcategory")
    ).agg(F.count(F.lit(1)).alias("lines"), money_sum("item_revenue").alias("refund"))


def _line_total() -> Column:
    """Exact sum of item_revenue (null as 0) over the items of one event, as a decimal."""
    zero = F.lit(0).cast("decimal(28,6)")
    return F.aggregate(
        F.col("items"),
        zero,
        lambda acc, i: (acc + F.coalesce(i["item_revenue"], F.lit(0.0)).cast("decimal(18,6)")).cast("decimal(28,6)"),
    )


def order_line_reconciliation(events: DataFrame) -> DataFrame:
    """Per order: order-level purchase revenue against the sum of its line revenues.

    Line totals are summed inside each event with an array ``aggregate``, so no explode is
    needed and one row per purchase event reaches the shuffle.
    """
    tid = F.col("ecommerce.transaction_id")
    purchases = of_type(events, PURCHASE).where(tid.isNotNull() & (tid != F.lit(NOT_SET_ORDER)))
    per_event = purchases.select(
        tid.alias("transaction_id"),
        to_money(F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0))).alias("_order"),
        _line_total().alias("_lines"),
    )
    per_order = per_event.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("purchase_events"),
        F.sum("_order").alias("_order"),
        F.sum("_lines").alias("_lines"),
    )
    return per_order.select(
        "transaction_id",
        "purchase_events",
        F.round("_order", 2).cast("double").alias("order_revenue"),
        F.round("_lines", 2).cast("double").alias("line_revenue"),
        F.round(F.col("_order") - F.col("_lines"), 2).cast("double").alias("difference"),
    )


def duplicate_purchases(events: DataFrame) -> DataFrame:
    """Orders sent as more than one purchase event ('(not set)' counts as one order id)."""
    tid = F.col("ecommerce.transaction_id")
    purchases = of_type(events, PURCHASE).where(tid.isNotNull())
    grouped = purchases.groupBy(tid.alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("purchase_events"),
        F.count_distinct("event_timestamp").alias("distinct_timestamps"),
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
        money_sum(F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0))).alias("revenue_counted"),
        F.max("ecommerce.purchase_revenue").alias("revenue_max"),
    )
    return grouped.where(F.col("purchase_events") > 1)


# --- restatement ------------------------------------------------------------------------------------


def late_restatement(events: DataFrame, rules: Rules) -> DataFrame:
    """Daily segment figures from on-time rows only against figures from all rows.

    Both versions come from one aggregation: every measure is computed twice, once limited
    to rows whose shard is their event day. Only (day, segment) rows that differ are kept.
    """
    lines = segment_lines(events, rules).withColumn("day", iso(F.col("day")))
    on_time = F.col("table_suffix") == F.col("event_date")
    both = lines.groupBy("day", "segment").agg(
        *funnel_measures(DAILY_SEGMENT_MEASURES, where=on_time, suffix="_on_time"),
        *funnel_measures(DAILY_SEGMENT_MEASURES, suffix="_final"),
    )
    changed = None
    for m in DAILY_SEGMENT_MEASURES:
        c = F.col(f"{m}_on_time") != F.col(f"{m}_final")
        changed = c if changed is None else changed | c
    return both.where(changed).select(
        "day",
        "segment",
        "sessions_on_time",
        "sessions_final",
        "transactions_on_time",
        "transactions_final",
        "revenue_on_time",
        "revenue_final",
    )





LATE_SHARE_MEASURES = ("sessions", "items_viewed", "transactions", "units", "revenue")


def late_share_by_report(events: DataFrame, rules: Rules, cur_start: dt.date) -> DataFrame:
    """How much of each report's figures for one week arrived late.

    ``events`` holds the rows dated in the week that starts on ``cur_start``, whatever their
    shard. Each report is computed from all of them (``final``) and from those delivered by
    their own day (``on_time``). One row per report and measure; rankings keep every label.
    """
    week = written(events, "week")

    def totals(rows: DataFrame, name: str) -> DataFrame:
        both = []
        made = {
            "weekly_category": lambda: R.weekly_category(rows),
            "weekly_subcategory": lambda: R.weekly_subcategory_all(rows),
            "monthly_sessions": lambda: R.monthly_sessions(rows),
            "daily_segment": lambda: R.daily_segment(rows, rules),
            "items_week_over_week": lambda: active_items(rows, cur_start),
            "segment_breakdown": lambda: R.segment_breakdown(rows, rules),
            "daily_channel": lambda: R.daily_channel(rows),
        }
        for report, build in made.items():
            df = build()
            sums = [
                F.struct(F.lit(m).alias("measure"), F.coalesce(F.round(F.sum(to_money(m)), 2).cast("double"), F.lit(0.0)).alias(name))
                for m in LATE_SHARE_MEASURES
                if m in df.columns
            ]
            both.append(df.agg(F.array(*sums).alias("sums")).select(F.lit(report).alias("report"), F.inline("sums")))
        return reduce(DataFrame.unionByName, both)

    final, on_time = totals(week, "final"), totals(week.where("table_suffix <= event_date"), "on_time")
    share = F.when(F.col("final") != 0, (F.col("final") - F.col("on_time")) / F.col("final"))
    return final.join(on_time, ["report", "measure"]).select("report", "measure", "final", "on_time", share.alias("late_share"))
