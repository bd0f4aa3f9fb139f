"""The dashboard reports.

Each report takes the event rows of its window (see ``sources.events.read_events``; the
window is always on the delivery shard, ``table_suffix``) and returns a flat DataFrame.
Reports never collect: the top-N cuts, the 'Other' folding and the period pivots all stay in
the plan. Field lists say which nested fields each report reads, so a scan decodes nothing
else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso, week_of
from ..functions.events import MONEY, money_sum, to_money
from ..functions.segments import Rules
from ..functions.text import first_word
from ..session import written
from ..operators.funnel import channel_funnel, funnel, merge_metrics
from ..operators.lines import (
    EVENT_FACT_FIELDS,
    LINE_EVENT_FIELDS,
    PURCHASE,
    VIEW,
    event_facts,
    funnel_lines,
    item_lines,
    of_type,
    segment_fields,
)
from ..operators.modal import approx_modal, modal_attributes
from ..operators.periods import is_current
from ..operators.ranking import top_items, top_labels, top_n_with_other

# --- read fields -------------------------------------------------------------------------

WEEKLY_CATEGORY_FIELDS = [
    *LINE_EVENT_FIELDS,
    "items.item_name",
    "items.item_category",
    "items.quantity",
    "items.item_revenue",
]
WEEKLY_SUBCATEGORY_FIELDS = [
    *LINE_EVENT_FIELDS,
    "items.item_name",
    "items.item_category2",
    "items.quantity",
    "items.item_revenue",
]
MONTHLY_FIELDS = ["event_date", "event_name", "user_pseudo_id", "event_params.key", "event_params.value.int_value", "items.item_category"]
CHANNEL_FIELDS = EVENT_FACT_FIELDS


def segment_report_fields(rules: Rules) -> list[str]:
    return [*LINE_EVENT_FIELDS, "items.quantity", "items.item_revenue", *segment_fields(rules)]


def items_fields(rules: Rules) -> list[str]:
    return sorted(
        {
            *LINE_EVENT_FIELDS,
            "items.item_id",
            "items.item_name",
            "items.item_brand",
            "items.item_category",
            "items.item_category2",
            "items.quantity",
            "items.item_revenue",
            *segment_fields(rules),
        }
    )


def breakdown_fields(rules: Rules) -> list[str]:
    return sorted(
        {
            "event_date",
            "event_name",
            "items.item_name",
            "items.item_brand",
            "items.item_category2",
            "items.item_revenue",
            *segment_fields(rules),
        }
    )


# --- weekly funnels ----------------------------------------------------------------------

WEEKLY_COLUMNS = ["week", "sessions", "items_viewed", "transactions", "units", "revenue"]


def weekly_funnel(events: DataFrame, label: str) -> DataFrame:
    """Weekly funnel per cleaned item label (``category`` or ``subcategory``).

    One row per (week, label) with any view or purchase line; week is the Monday of the
    event day as yyyy-MM-dd.
    """
    lines = funnel_lines(events).withColumn("week", iso(week_of(F.col("day"))))
    out = funnel(lines, ["week", label])
    return out.select("week", label, "sessions", "items_viewed", "transactions", "units", "revenue")


def weekly_category(events: DataFrame) -> DataFrame:
    """Weekly view-to-purchase funnel per cleaned item category."""
    return weekly_funnel(events, "category")


def weekly_subcategory_all(events: DataFrame) -> DataFrame:
    """Weekly funnel per cleaned item sub-category, every label kept."""
    return weekly_funnel(events, "subcategory")


def weekly_subcategory(events: DataFrame, n: int = 40) -> DataFrame:
    """Weekly sub-category funnel keeping the ``n`` top-revenue labels, the rest as 'Other'.

    The weekly rows are small (weeks x labels): they are built in one heavy pass and
    written to a table first, since the optimizer would otherwise prune the two small
    aggregations on top of them differently and scan the events twice.
    """
    weekly = written(weekly_subcategory_all(events), "weekly-subcategory")
    return top_n_with_other(weekly, "subcategory", n).select(
        "week", "subcategory", "sessions", "items_viewed", "transactions", "units", "revenue"
    )


def top_subcategories(events: DataFrame, n: int = 40) -> DataFrame:
    """The ``n`` sub-categories with the most (weekly rounded) revenue, ranked."""
    return top_labels(weekly_subcategory_all(events), "subcategory", n).select(
        "rank", "subcategory", "revenue", "first_week"
    )


# --- monthly, daily segment ----------------------------------------------------------------


def monthly_sessions(events: DataFrame) -> DataFrame:
    """Viewing sessions per calendar month (all years pooled) and cleaned category."""
    lines = item_lines(of_type(events, VIEW))
    return lines.groupBy(F.month("day").cast("int").alias("month"), "category").agg(
        F.count_distinct("session_key").alias("sessions")
    )


def monthly_sessions_approx(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """monthly_sessions with HyperLogLog++ estimates of the distinct sessions."""
    lines = item_lines(of_type(events, VIEW))
    return lines.groupBy(F.month("day").cast("int").alias("month"), "category").agg(
        F.approx_count_distinct("session_key", rsd).alias("sessions")
    )


def segment_lines(events: DataFrame, rules: Rules) -> DataFrame:
    """Funnel lines that fall into a focus segment."""
    return funnel_lines(events, rules).where(F.col("segment").isNotNull())


DAILY_SEGMENT_MEASURES = ("sessions", "transactions", "units", "revenue")


def daily_segment(events: DataFrame, rules: Rules) -> DataFrame:
    """Daily funnel per focus segment; lines matching no rule are dropped."""
    lines = segment_lines(events, rules).withColumn("day", iso(F.col("day")))
    return funnel(lines, ["day", "segment"], DAILY_SEGMENT_MEASURES)


# --- items ---------------------------------------------------------------------------------

ITEM_ATTRIBUTES = ("item_id", "category", "subcategory", "brand", "segment")
ITEM_COLUMNS = [
    "item_name",
    "item_id",
    "category",
    "subcategory",
    "brand",
    "segment",
    "sessions",
    "transactions",
    "units",
    "revenue",
    "sessions_prev",
    "transactions_prev",
    "units_prev",
    "revenue_prev",
]


def named_item_lines(events: DataFrame, rules: Rules) -> DataFrame:
    """Funnel lines whose stripped item name is non-empty, keyed by that stripped name."""
    return funnel_lines(events, rules).where(F.col("item_name") != F.lit(""))


def item_attributes(lines: DataFrame, approximate: bool = False) -> DataFrame:
    """Per stripped item name, each attribute's most frequent value over the given lines."""
    if approximate:
        return lines.groupBy("item_name").agg(*[approx_modal(a).alias(a) for a in ITEM_ATTRIBUTES])
    return modal_attributes(lines, "item_name", ITEM_ATTRIBUTES)


def first_nonempty(lines: DataFrame, cur_start: dt.date) -> DataFrame:
    """Per item name, each attribute's most frequent value since ``cur_start``, or before it.

    The earlier value stands in where the current one is null or empty and it is neither. If
    both fail, the current value stays as it is; an item without current lines keeps its
    earlier values.
    """
    current = item_attributes(lines.where(F.col("day") >= F.lit(cur_start))).withColumn("_current", F.lit(True))
    earlier = item_attributes(lines.where(F.col("day") < F.lit(cur_start)))
    both = current.alias("c").join(earlier.alias("e"), "item_name", "full")

    def filled(name: str) -> Column:
        now, before = F.col(f"c.{name}"), F.col(f"e.{name}")
        return F.when(now != "", now).when(before != "", before).when(F.col("_current"), now).otherwise(before).alias(name)

    return both.select("item_name", *map(filled, ITEM_ATTRIBUTES))


def items_two_periods(events: DataFrame, rules: Rules, cur_start: dt.date, n: int = 1500) -> DataFrame:
    """Per item name: current period against the prior one, with modal attributes.

    ``events`` holds both periods; a line is current when dated on or after ``cur_start``.
    Everything comes from one scan: each line is stacked into entries -- one per attribute
    value, one for its session key (views) or order id (purchases) tagged with the period,
    and one carrying its units and revenue -- and three aggregations follow: per
    (item, entry, value) with map-side combine, per (item, entry) giving the attribute
    modes, the distinct member counts and the sums, and per item pivoting the entries into
    columns. Active items are kept and the first ``n`` by sessions, revenue and name returned.
    """
    lines = named_item_lines(events, rules)
    is_view = F.col("event_name") == F.lit(VIEW)
    part = F.when(is_current(cur_start), F.lit("")).otherwise(F.lit("_prev"))
    no_units = F.lit(None).cast("bigint")
    no_money = F.lit(None).cast(MONEY)

    def entry(kind: str, tag, value, units_col, revenue_col):
        return F.struct(
            F.lit(kind).alias("kind"), tag.alias("tag"), value.alias("value"), units_col.alias("u"), revenue_col.alias("r")
        )

    entries = [entry("a", F.lit(a), F.col(a).cast("string"), no_units, no_money) for a in ITEM_ATTRIBUTES]
    entries.append(
        entry(
            "m",
            F.concat(F.when(is_view, F.lit("sessions")).otherwise(F.lit("transactions")), part),
            F.when(is_view, F.col("session_key")).otherwise(F.col("transaction_id")),
            no_units,
            no_money,
        )
    )
    entries.append(
        entry(
            "u",
            F.concat(F.lit("sum"), part),
            F.lit(None).cast("string"),
            F.when(~is_view, F.col("units")),
            F.when(~is_view, to_money("revenue")),
        )
    )
    stacked = lines.select("item_name", F.inline(F.array(*entries)))
    stacked = stacked.where(~((F.col("kind") == F.lit("m")) & F.col("value").isNull()))
    per_value = stacked.groupBy("item_name", "kind", "tag", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("u").alias("u"), F.sum("r").alias("r")
    )
    rank = F.struct((-F.col("n")).alias("neg_count"), F.col("value").isNotNull().alias("not_null"), F.col("value").alias("v"))
    per_tag = per_value.groupBy("item_name", "kind", "tag").agg(
        F.min(rank)["v"].alias("mode"), F.count(F.lit(1)).alias("members"), F.sum("u").alias("u"), F.sum("r").alias("r")
    )

    def tagged(tag: str, col: str):
        return F.max(F.when(F.col("tag") == F.lit(tag), F.col(col)))

    zero = F.lit(0).cast("bigint")
    aggs = [tagged(a, "mode").alias(a) for a in ITEM_ATTRIBUTES]
    for sfx in ("", "_prev"):
        aggs.append(F.coalesce(tagged("sessions" + sfx, "members"), zero).alias("sessions" + sfx))
        aggs.append(F.coalesce(tagged("transactions" + sfx, "members"), zero).alias("transactions" + sfx))
        aggs.append(F.coalesce(tagged("sum" + sfx, "u"), zero).alias("units" + sfx))
        aggs.append(F.coalesce(F.round(tagged("sum" + sfx, "r"), 2).cast("double"), F.lit(0.0)).alias("revenue" + sfx))
    per_item = per_tag.groupBy("item_name").agg(*aggs)
    return top_items(per_item, n).select(*ITEM_COLUMNS)


# --- breakdown, channels ---------------------------------------------------------------------


def segment_breakdown(events: DataFrame, rules: Rules) -> DataFrame:
    """Daily purchase revenue per focus segment, product range and sub-category; groups whose
    rounded net revenue is above 0 only (refunds net off first)."""
    lines = item_lines(of_type(events, PURCHASE), rules).where(F.col("segment").isNotNull())
    product_range = F.coalesce(F.col("brand"), first_word(F.col("item_name_raw")))
    grouped = lines.groupBy(
        iso(F.col("day")).alias("day"), F.col("segment"), product_range.alias("product_range"), F.col("subcategory")
    ).agg(money_sum("revenue").alias("revenue"))
    return grouped.where(F.col("revenue") > 0)


def daily_channel(events: DataFrame) -> DataFrame:
    """Daily sessions (session_start), orders and order revenue per last-click channel."""
    facts = event_facts(events).withColumn("day", iso(F.col("day")))
    return channel_funnel(facts, ["day", "channel"])


def daily_channel_approx(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """daily_channel with HyperLogLog++ estimates of distinct sessions and orders."""
    facts = of_type(event_facts(events), "session_start", PURCHASE).withColumn("day", iso(F.col("day")))
    is_start = F.col("event_name") == F.lit("session_start")
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    return facts.groupBy("day", "channel").agg(
        F.approx_count_distinct(F.when(is_start, F.col("session_key")), rsd).alias("sessions"),
        F.approx_count_distinct(F.when(is_purchase, F.col("transaction_id")), rsd).alias("transactions"),
        money_sum(F.when(is_purchase, F.col("order_revenue"))).alias("revenue"),
    )


def weekly_category_approx(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """weekly_category with HyperLogLog++ estimates of sessions and viewed items.

    Views need one sketch per group and task. Purchases are few and counted exactly, apart from
    the views: an exact distinct count beside the sketches would ship them once per order.
    """
    lines = funnel_lines(events).withColumn("week", iso(week_of(F.col("day"))))
    views = lines.where(F.col("event_name") == VIEW).groupBy("week", "category").agg(
        F.approx_count_distinct("session_key", rsd).alias("sessions"),
        F.approx_count_distinct("item_name_raw", rsd).alias("items_viewed"),
    )
    sales = funnel(lines.where(F.col("event_name") == PURCHASE), ["week", "category"], ["transactions", "units", "revenue"])
    return merge_metrics(views, sales, ["week", "category"])


# --- checkout steps ---------------------------------------------------------------------------

STEPS = (("view_item", "view_sessions"), ("add_to_cart", "cart_sessions"), ("begin_checkout", "checkout_sessions"), (PURCHASE, "purchase_sessions"))
STEP_FIELDS = ["event_date", "event_name", "user_pseudo_id", "event_params.key", "event_params.value.int_value", "items.item_category"]


def weekly_step_funnel(events: DataFrame) -> DataFrame:
    """Per (week, cleaned category): distinct sessions whose product lines reach each
    checkout step -- viewed, added to cart, checkout begun, purchased -- and the step
    conversion rates view-to-cart, cart-to-checkout and view-to-purchase (null when the
    earlier step has no session). Each step is a conditional distinct count in one pass.
    """
    lines = item_lines(of_type(events, *[s for s, _ in STEPS])).withColumn("week", iso(week_of(F.col("day"))))
    counts = lines.groupBy("week", "category").agg(
        *[F.count_distinct(F.when(F.col("event_name") == F.lit(s), F.col("session_key"))).alias(n) for s, n in STEPS]
    )

    def rate(num: str, den: str):
        return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))

    return counts.select(
        "week",
        "category",
        *[n for _, n in STEPS],
        rate("cart_sessions", "view_sessions").alias("view_to_cart"),
        rate("checkout_sessions", "cart_sessions").alias("cart_to_checkout"),
        rate("purchase_sessions", "view_sessions").alias("view_to_purchase"),
    )


# --- other dimensions ---------------------------------------------------------------------------

COUNTRY_FIELDS = [*LINE_EVENT_FIELDS, "geo.country", "items.quantity", "items.item_revenue"]
DEVICE_CHANNEL_FIELDS = [*CHANNEL_FIELDS, "device.category"]


def weekly_country(events: DataFrame) -> DataFrame:
    """Weekly funnel per country (stripped, '(not set)' when null or empty): sessions of view
    lines; orders, units and revenue of purchase lines."""
    from ..functions.text import clean_label

    tagged = of_type(events, VIEW, PURCHASE).withColumn("country", clean_label(F.col("geo.country"))).drop("geo")
    lines = item_lines(tagged, carry=["country"]).withColumn("week", iso(week_of(F.col("day"))))
    return funnel(lines, ["week", "country"], DAILY_SEGMENT_MEASURES).select("week", "country", *DAILY_SEGMENT_MEASURES)


def weekly_device_channel(events: DataFrame) -> DataFrame:
    """Weekly sessions (session_start), orders and order revenue per device category
    ('(not set)' when missing) and last-click channel."""
    from ..functions.text import clean_label
    from ..operators.funnel import channel_funnel

    facts = event_facts(events.withColumn("_device", clean_label(F.col("device.category"))), carry=["_device"])
    facts = facts.withColumn("week", iso(F.col("week"))).withColumnRenamed("_device", "device")
    return channel_funnel(facts, ["week", "device", "channel"]).select(
        "week", "device", "channel", "sessions", "transactions", "revenue"
    )


# --- repeat purchases ---------------------------------------------------------------------------

COHORT_FIELDS = ["event_date", "event_name", "user_pseudo_id", "ecommerce.transaction_id"]
REPEAT_WINDOWS = (28, 56, 84)


def repeat_purchase_cohorts(events: DataFrame, first_week: str | None = None, windows=REPEAT_WINDOWS, not_set: str = "(not set)") -> DataFrame:
    """Per week of a browser's first order: buyers, and how many placed another order within
    4, 8 and 12 weeks of the first order's day (a second order the same day counts).

    Orders are distinct order ids of purchases with a browser id (null and '(not set)' ids
    left out), each dated by its earliest purchase event, so repeated copies of one order are
    one order. ``events`` must reach back to the first order of every browser; cohorts before
    ``first_week`` (yyyy-MM-dd) are left out of the result only. Per browser the first order day is joined back to its orders (adaptive
    execution splits a browser with very many orders), and orders are counted per window.
    Cohorts close to the end of the data are not yet complete.
    """
    tid = F.col("ecommerce.transaction_id")
    purchases = of_type(events, PURCHASE).where(F.col("user_pseudo_id").isNotNull() & tid.isNotNull() & (tid != F.lit(not_set)))
    orders = purchases.groupBy("user_pseudo_id", tid.alias("transaction_id")).agg(
        F.min(F.to_date("event_date", "yyyyMMdd")).alias("day")
    )
    firsts = orders.groupBy("user_pseudo_id").agg(F.min("day").alias("first_day"))
    counted = orders.join(firsts, "user_pseudo_id").groupBy("user_pseudo_id", "first_day").agg(
        *[F.count(F.when(F.col("day") < F.date_add("first_day", n), 1)).alias(f"_within_{n}") for n in windows]
    )
    cohorts = counted.groupBy(iso(week_of(F.col("first_day"))).alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("buyers"),
        *[F.count(F.when(F.col(f"_within_{n}") >= 2, 1)).alias(f"repeat_{n // 7}w") for n in windows],
    )
    shown = cohorts if first_week is None else cohorts.where(F.col("cohort_week") >= first_week)
    return shown.select(
        "cohort_week",
        "buyers",
        *[f"repeat_{n // 7}w" for n in windows],
        *[F.try_divide(F.col(f"repeat_{n // 7}w").cast("double"), F.col("buyers").cast("double")).alias(f"repeat_{n // 7}w_share") for n in windows],
    )
