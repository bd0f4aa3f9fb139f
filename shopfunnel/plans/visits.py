"""Visits: one row per session, and the channels of the visits that led to each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.events import UNASSIGNED, channel, first_param, order_revenue, session_key, to_money, transaction_id
from ..operators.lines import EVENT_FACT_FIELDS, PURCHASE, SESSION_START, VIEW, of_type
from ..session import dealt, written

VISIT_FIELDS = [*EVENT_FACT_FIELDS, "event_timestamp", "event_params.value.string_value", "items.item_name"]
TOUCH_FIELDS = [*EVENT_FACT_FIELDS, "event_timestamp"]


def earliest(value: Column) -> Column:
    """The value of the earliest event that has one; at equal times the smallest."""
    return F.min(F.when(value.isNotNull(), F.struct(F.col("event_timestamp").alias("at"), value.alias("value"))))


def session_facts(events: DataFrame) -> DataFrame:
    """One row per session key: its span, events, channel, landing page, viewed items and orders.

    Each event gives one entry with its figures, one per product viewed and one per order. They
    are counted per (session, entry) before they are added up per session, so distinct items and
    orders cost one pass. The events of each hour are an entry of their own, so a long session is
    spread over tasks. Entries are dealt out before they are sorted, in parts that fit a task's memory.
    """
    purchase = F.col("event_name") == PURCHASE
    page = F.regexp_extract(first_param("page_location")["value"]["string_value"], "^[^?#]*", 0)
    names = F.when(F.col("event_name") == VIEW, F.filter("items.item_name", lambda n: n.isNotNull()))
    orders = F.when(purchase & transaction_id().isNotNull(), F.array(transaction_id()))

    hour = F.floor(F.unix_micros("event_timestamp") / 3_600_000_000).cast("string")

    def entries(kind: str, values: Column) -> Column:
        made = F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("member")))
        return F.coalesce(made, F.array().cast("array<struct<kind:string,member:string>>"))

    rows = events.select(
        session_key().alias("session_key"),
        "event_timestamp",
        F.col("session_traffic_source_last_click.cross_channel_campaign.default_channel_group").alias("channel"),
        page.alias("page"),
        F.when(purchase, to_money(order_revenue())).alias("revenue"),
        F.concat(entries("event", F.array(hour)), entries("item", F.array_distinct(names)), entries("order", orders)).alias("entries"),
    ).where("session_key is not null")
    rows = dealt(rows.select("*", F.inline("entries")).drop("entries"), events.count(), "session_key", "kind", "member")
    event = F.col("kind") == "event"
    per_entry = (
        rows.groupBy("session_key", "kind", "member")
        .agg(
            F.min("event_timestamp").alias("started"),
            F.max("event_timestamp").alias("ended"),
            F.count("*").alias("events"),
            earliest(F.when(event, F.col("channel"))).alias("channel"),
            earliest(F.when(event, F.col("page"))).alias("page"),
            F.sum(F.when(event, F.col("revenue"))).alias("revenue"),
        )
    )
    return per_entry.groupBy("session_key").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum(F.when(event, F.col("events"))).alias("events"),
        F.coalesce(F.min("channel")["value"], F.lit(UNASSIGNED)).alias("channel"),
        F.min("page")["value"].alias("landing_page"),
        F.count(F.when(F.col("kind") == "item", 1)).alias("items_viewed"),
        F.count(F.when(F.col("kind") == "order", 1)).alias("transactions"),
        F.coalesce(F.round(F.sum("revenue"), 2).cast("double"), F.lit(0.0)).alias("revenue"),
    )


def channel_attribution(events: DataFrame, days: int = 90, not_set: str = "(not set)") -> DataFrame:
    """Order revenue per month and channel, credited to the first visit, the last, and evenly to all.

    An order takes its facts from its earliest purchase event (at equal times the one with most
    revenue). The visits that led to it are the browser's sessions that started in the ``days``
    before it; without any, the order's own channel counts as one. Orders and visits are joined
    by browser and stretch of ``days``, so a browser with a long history meets each of its
    orders with two stretches only.
    """
    stretch = days * 86_400_000_000
    at = F.unix_micros("event_timestamp")
    facts = of_type(events, PURCHASE, SESSION_START).select(
        "event_name", "event_date", "user_pseudo_id", at.alias("at"), session_key().alias("session_key"),
        transaction_id().alias("order_id"), channel().alias("channel"), order_revenue().alias("revenue"),
    )
    first = F.min(F.struct("at", (-F.col("revenue")).alias("less"), "user_pseudo_id", "event_date", "channel")).alias("o")
    bought = facts.where((F.col("event_name") == PURCHASE) & (F.col("order_id") != not_set)).groupBy("order_id").agg(first)
    month = F.concat_ws("-", F.substring("o.event_date", 1, 4), F.substring("o.event_date", 5, 2))
    orders = written(
        bought.select("order_id", "o.user_pseudo_id", "o.at", "o.channel", month.alias("month"), (-F.col("o.less")).alias("revenue")), "orders"
    )
    visits = (
        facts.where((F.col("event_name") == SESSION_START) & F.col("session_key").isNotNull())
        .groupBy("user_pseudo_id", "session_key")
        .agg(F.min(F.struct("at", "channel")).alias("v"))
        .select("user_pseudo_id", "session_key", F.col("v.at").alias("began"), F.col("v.channel").alias("touch"), F.floor(F.col("v.at") / stretch).alias("part"))
    )
    part = F.floor(F.col("at") / stretch)
    near = orders.select("order_id", "user_pseudo_id", "at", F.explode(F.array(part - 1, part)).alias("part"))
    touches = near.join(visits, ["user_pseudo_id", "part"]).where(F.col("began").between(F.col("at") - stretch, F.col("at")))
    place = F.struct("began", "session_key")
    per_channel = touches.groupBy("order_id", "touch").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.max(place).alias("last"))
    # An order has at most one entry per channel.
    per_order = per_channel.groupBy("order_id").agg(
        F.collect_list(F.struct("touch", "n")).alias("shares"), F.sum("n").alias("all"), F.min_by("touch", "first").alias("first"), F.max_by("touch", "last").alias("last")
    )
    own = F.array(F.struct(F.col("channel").alias("touch"), F.lit(1).cast("bigint").alias("n")))
    credited = orders.join(per_order, "order_id", "left").select(
        "month", "revenue", F.coalesce("all", F.lit(1)).alias("all"), F.coalesce("first", "channel").alias("first"), F.coalesce("last", "channel").alias("last"), F.inline(F.coalesce("shares", own))
    )

    def credit(name: str) -> Column:
        return F.sum(F.when(F.col(name) == F.col("touch"), F.col("revenue")).otherwise(0.0)).alias(f"{name}_touch")

    return credited.groupBy("month", F.col("touch").alias("channel")).agg(
        credit("first"), credit("last"), F.sum(F.col("revenue") * F.col("n") / F.col("all")).alias("linear")
    )
