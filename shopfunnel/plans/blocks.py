"""Building blocks of the reports, each run on its own over the whole export.

These expose the row-level steps every report is made of -- unnest, parameter lookup,
session key, event filters, label cleaning, measure defaults, product range, period tags,
report windows and the scalar functions -- as tables, for inspection and for checking
each step apart from the aggregations built on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import Calendar, iso, parse_day, suffix, week_of
from ..functions.events import line_revenue, round_money, session_key, session_number, units
from ..functions.text import canonical, clean_label, first_word, strip
from ..operators.lines import FUNNEL_EVENTS, PURCHASE, of_type
from ..operators.periods import tag_period


def explode_items(events: DataFrame) -> DataFrame:
    """One row per items element (events without items disappear), raw fields."""
    return events.select(
        "table_suffix",
        "event_date",
        "event_name",
        F.inline(
            F.transform(
                "items",
                lambda i: F.struct(
                    i["item_id"].alias("item_id"),
                    i["item_name"].alias("item_name"),
                    i["item_brand"].alias("item_brand"),
                    i["item_category"].alias("item_category"),
                    i["item_category2"].alias("item_category2"),
                    i["quantity"].alias("quantity"),
                    i["item_revenue"].alias("item_revenue"),
                ),
            )
        ),
    )


def event_param(events: DataFrame) -> DataFrame:
    """Per event: the integer value of its first ga_session_id parameter (null if none)."""
    return events.select("table_suffix", "event_date", "event_name", session_number().alias("ga_session_id"))


def session_keys(events: DataFrame) -> DataFrame:
    """Per event: its session key (null when the user or the session number is missing)."""
    return events.select("table_suffix", "event_date", "event_name", "user_pseudo_id", session_key().alias("session_key"))


def filter_event_type(events: DataFrame, names=FUNNEL_EVENTS) -> DataFrame:
    """The events of the given names, unchanged."""
    return of_type(events, *names)


def normalize_label(events: DataFrame) -> DataFrame:
    """Every raw item_category value with its cleaned label, its rule form and its lines."""
    raw = events.select(F.inline("items")).groupBy("item_category").agg(F.count(F.lit(1)).alias("lines"))
    return raw.select(
        "item_category",
        clean_label("item_category").alias("label"),
        canonical("item_category").alias("rule_form"),
        "lines",
    )


def measure_defaults(events: DataFrame) -> DataFrame:
    """Purchase lines with raw and defaulted measures: null quantity is 1, null revenue 0."""
    lines = of_type(events, PURCHASE).select(
        "table_suffix", F.col("ecommerce.transaction_id").alias("transaction_id"), F.inline("items")
    )
    return lines.select(
        "table_suffix",
        "transaction_id",
        "item_name",
        "quantity",
        units("quantity").alias("units"),
        "item_revenue",
        line_revenue("item_revenue").alias("revenue"),
    )


def filter_named_items(events: DataFrame) -> DataFrame:
    """View and purchase lines whose stripped item name is non-empty, keyed by that name."""
    lines = of_type(events, *FUNNEL_EVENTS).select("table_suffix", "event_name", F.inline("items"))
    named = lines.select("table_suffix", "event_name", strip("item_name").alias("item_name"))
    return named.where(F.col("item_name") != F.lit(""))


def product_range(events: DataFrame) -> DataFrame:
    """Per distinct (brand, name) of purchase lines: the product range, brand else first word."""
    lines = of_type(events, PURCHASE).select(F.inline("items")).select("item_brand", "item_name").distinct()
    rng = F.coalesce(F.nullif(strip("item_brand"), F.lit("")), first_word("item_name"))
    return lines.select("item_brand", "item_name", rng.alias("product_range"))


def period_tag(events: DataFrame, cur_start: dt.date) -> DataFrame:
    """View and purchase lines tagged 'cur' (dated on or after cur_start) or 'prev'."""
    lines = of_type(events, *FUNNEL_EVENTS).select("table_suffix", "event_date", "event_name", F.inline("items"))
    tagged = tag_period(lines.withColumn("day", parse_day("event_date")), cur_start)
    return tagged.select("table_suffix", "day", "event_name", strip("item_name").alias("item_name"), "period")


def report_windows(events: DataFrame, cal: Calendar) -> DataFrame:
    """Per report window: its first and last shard and the rows it selects, in one pass."""
    windows = {
        "history": (cal.hist_start, cal.cur_end),
        "current_week": (cal.cur_start, cal.cur_end),
        "previous_week": (cal.prev_start, cal.cur_start - dt.timedelta(days=1)),
        "items_two_weeks": (cal.prev_start, cal.cur_end),
        "breakdown_28_days": (cal.breakdown_start, cal.cur_end),
        "channels_14_days": (cal.channel_start, cal.cur_end),
    }
    counts = events.agg(
        *[F.count(F.when(F.col("table_suffix").between(suffix(lo), suffix(hi)), 1)).alias(name) for name, (lo, hi) in windows.items()]
    )
    stacked = F.array(
        *[
            F.struct(F.lit(name).alias("window"), F.lit(suffix(lo)).alias("first_shard"), F.lit(suffix(hi)).alias("last_shard"), F.col(name).alias("rows"))
            for name, (lo, hi) in windows.items()
        ]
    )
    return counts.select(F.inline(stacked))


def scalar_string(events: DataFrame) -> DataFrame:
    """String functions on every distinct (item_name, item_brand) pair: strip, upper-case,
    concatenation, number-to-text cast and split on spaces."""
    pairs = events.select(F.inline("items")).groupBy("item_name", "item_brand").agg(F.count(F.lit(1)).alias("lines"))
    name = strip("item_name")
    return pairs.select(
        "item_name",
        "item_brand",
        name.alias("stripped"),
        F.upper(name).alias("upper"),
        F.concat(name, F.lit(" / "), F.coalesce(strip("item_brand"), F.lit(""))).alias("joined"),
        F.col("lines").cast("string").alias("lines_text"),
        F.get(F.split(name, " "), 0).alias("first_word"),
    )


def scalar_date(events: DataFrame) -> DataFrame:
    """Date functions on every distinct event_date: parse, Monday, month, text form, weekday
    (0 is Monday) and the date 364 days earlier."""
    days = events.select("event_date").distinct()
    day = parse_day("event_date")
    return days.select(
        "event_date",
        day.alias("day"),
        week_of(day).alias("week"),
        F.month(day).cast("int").alias("month"),
        iso(day).alias("day_text"),
        F.weekday(day).cast("int").alias("weekday"),
        F.date_sub(day, 364).alias("year_before"),
    )


def scalar_conditional(events: DataFrame) -> DataFrame:
    """Conditional functions on purchase events: coalesce, nullif, case and rounding."""
    p = of_type(events, PURCHASE)
    revenue = F.col("ecommerce.purchase_revenue")
    return p.select(
        "table_suffix",
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.coalesce(revenue, F.lit(0.0)).alias("revenue_or_zero"),
        F.nullif(F.col("ecommerce.transaction_id"), F.lit("(not set)")).alias("order_id"),
        F.when(revenue.isNull(), F.lit("missing"))
        .when(revenue < 0, F.lit("refund"))
        .when(revenue >= 100, F.lit("large"))
        .otherwise(F.lit("regular"))
        .alias("size"),
        round_money(F.coalesce(revenue, F.lit(0.0)) / 3).alias("third"),
    )


def scalar_array(events: DataFrame) -> DataFrame:
    """Array functions on every event: size, first element (only where one exists) and the
    null-safe first element."""
    has_items = F.size("items") > 0
    return events.select(
        "table_suffix",
        "event_name",
        F.size("items").alias("items"),
        F.when(has_items, F.col("items")[0]["item_name"]).alias("first_item"),
        F.get(F.col("items"), 0)["item_id"].alias("first_item_id"),
        F.get(F.col("event_params"), 0)["key"].alias("first_param_key"),
    )


def nested_fields(events: DataFrame) -> DataFrame:
    """Per event: order id, order revenue and channel projected out of their structs, raw and
    with their defaults (revenue null as 0, channel null as 'Unassigned')."""
    from ..functions.events import channel, order_revenue, transaction_id

    return events.select(
        "table_suffix",
        "event_name",
        transaction_id().alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        order_revenue().alias("order_revenue"),
        F.col("session_traffic_source_last_click.cross_channel_campaign.default_channel_group").alias("channel_group"),
        channel().alias("channel"),
    )


def segment_rules(events: DataFrame, rules) -> DataFrame:
    """Every items element with the focus segment its fields give (first rule by position)."""
    from ..functions.segments import with_segment

    items = events.select("table_suffix", "event_name", F.inline("items"))
    return with_segment(items, rules).select("table_suffix", "event_name", "item_category", "item_category2", "segment")


def weekly_distinct_counts(events: DataFrame) -> DataFrame:
    """Per week over all view and purchase lines: exact distinct sessions, raw item names
    and order ids (never approximate)."""
    from ..operators.lines import funnel_lines

    lines = funnel_lines(events).withColumn("week", iso(week_of(F.col("day"))))
    return lines.groupBy("week").agg(
        F.count_distinct("session_key").alias("sessions"),
        F.count_distinct("item_name_raw").alias("item_names"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


def weekly_rounded_sums(events: DataFrame) -> DataFrame:
    """Per week over purchase lines: units, and revenue summed exactly then rounded."""
    from ..functions.events import money_sum
    from ..operators.lines import item_lines

    lines = item_lines(of_type(events, PURCHASE)).withColumn("week", iso(week_of(F.col("day"))))
    return lines.groupBy("week").agg(F.sum("units").alias("units"), money_sum("revenue").alias("revenue"))


def period_pivot(events: DataFrame, cur_start: dt.date) -> DataFrame:
    """Per stripped item name: funnel measures of the current and prior period side by side,
    every item kept (0 where a period has none)."""
    from ..operators.lines import funnel_lines
    from ..operators.periods import two_period_funnel

    lines = funnel_lines(events).where(F.col("item_name") != F.lit(""))
    return two_period_funnel(lines, ["item_name"], cur_start, ("sessions", "transactions", "units", "revenue"))


def keep_set_lookup(weekly: DataFrame, n: int = 40) -> DataFrame:
    """Every sub-category label with the bucket it reports under: itself when among the ``n``
    top-revenue labels, else 'Other'."""
    from ..operators.ranking import OTHER, top_labels

    keep = F.broadcast(top_labels(weekly, "subcategory", n).select(F.col("subcategory").alias("_kept")))
    labels = weekly.select("subcategory").distinct()
    joined = labels.join(keep, labels["subcategory"] == keep["_kept"], "left")
    bucket = F.when(F.col("_kept").isNotNull(), F.col("subcategory")).otherwise(F.lit(OTHER))
    return joined.select("subcategory", bucket.alias("bucket"))


def active_items(events: DataFrame, cur_start: dt.date) -> DataFrame:
    """The period pivot kept to active items: current sessions, current revenue or previous
    revenue above 0 (the filter the item report applies before its cut)."""
    pivot = period_pivot(events, cur_start)
    return pivot.where((F.col("sessions") > 0) | (F.col("revenue") > 0) | (F.col("revenue_prev") > 0))


def window_attributes(events: DataFrame, rules) -> DataFrame:
    """Modal attributes of every named item over the lines of ``events``."""
    from . import reports as R

    return R.item_attributes(R.named_item_lines(events, rules)).select("item_name", *R.ITEM_ATTRIBUTES)


def items_with_attributes(events: DataFrame, rules, cur_start: dt.date) -> DataFrame:
    """Every named item's two-period measures with its modal attributes attached by a left
    join on the name (both sides one row per item, hash-partitioned on it)."""
    from . import reports as R

    return period_pivot(events, cur_start).join(window_attributes(events, rules), "item_name", "left").select(
        *R.ITEM_COLUMNS
    )
