"""What buyers do between orders: how long they wait, what they buy next, and which prices they saw."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.events import transaction_id
from ..functions.text import canonical, clean_label
from ..operators.lines import PURCHASE, VIEW, of_type
from ..session import written

NO_ORDER = "(not set)"
DAY = 86_400_000_000
WAIT_FIELDS = ["event_timestamp", "event_name", "user_pseudo_id", "ecommerce.transaction_id", "items.item_category"]
NEXT_FIELDS = [*WAIT_FIELDS[:-1], "items.item_category2"]
PRICE_FIELDS = [*WAIT_FIELDS[:-1], "items.item_id", "items.price"]


def buyer_orders(events: DataFrame, label: Column) -> DataFrame:
    """``user_pseudo_id``, time (``at``, microseconds) and distinct ``labels`` of each order.

    An order is a pair of browser and order id, and its time that of its earliest event.
    ``label`` is an expression on the events that gives an array; nulls in it are left out.
    """
    bought = of_type(events, PURCHASE).where(F.col("user_pseudo_id").isNotNull() & (transaction_id() != NO_ORDER))
    sets = F.array_distinct(F.flatten(F.collect_set(F.array_compact(label))))
    return bought.groupBy("user_pseudo_id", transaction_id().alias("order_id")).agg(F.min(F.unix_micros("event_timestamp")).alias("at"), sets.alias("labels"))


def time_to_next_order(events: DataFrame) -> DataFrame:
    """Per category and day of waiting: orders still open, those followed by another, and the share still waiting.

    Each order waits for the same browser's next order at a later time. One that has none yet
    counts as waiting up to the last event, so buyers who may still return are neither lost nor
    taken for returned. The share is the product of what each day leaves (Kaplan and Meier).
    """
    last = events.agg(F.max(F.unix_micros("event_timestamp"))).first()[0]
    orders = buyer_orders(events, F.transform("items.item_category", lambda c: clean_label(c)))
    # Orders of one moment share their next one.
    moments = orders.groupBy("user_pseudo_id", "at").agg(F.collect_list("labels").alias("orders"))
    following = F.lead("at").over(Window.partitionBy("user_pseudo_id").orderBy("at"))
    waits = moments.select("at", following.alias("next"), F.explode("orders").alias("labels"))
    days = F.floor((F.coalesce("next", F.lit(last)) - F.col("at")) / DAY).cast("int")
    counted = waits.select(F.explode("labels").alias("category"), days.alias("days"), "next").groupBy("category", "days").agg(F.count("*").alias("orders"), F.count("next").alias("reordered"))
    # A category has at most one row per day of the calendar.
    later = Window.partitionBy("category").orderBy(F.desc("days"))
    at_risk = counted.withColumn("at_risk", F.sum("orders").over(later)).where("reordered > 0")
    left = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.partitionBy("category").orderBy("days"))
    return at_risk.select("category", "days", "at_risk", "reordered", left.alias("still_waiting"))


def next_purchases(events: DataFrame, least_browsers: int = 2, least_share: float = 0.01) -> DataFrame:
    """Sequences of sub-categories that buyers order one after the other.

    A browser follows a pattern if it bought the pattern's labels in this order, each at a later
    time than the one before; other orders may lie between. Returned are patterns of two or more
    labels that at least ``least_browsers`` browsers follow, and at least ``least_share`` of those with
    two or more orders. ``confidence`` is the share of browsers that went on to the last label.
    """
    orders = buyer_orders(events, F.filter(F.transform("items.item_category2", canonical), lambda x: x != ""))
    moments = orders.groupBy("user_pseudo_id", "at").agg(F.array_distinct(F.flatten(F.collect_list("labels"))).alias("labels"), F.count("*").alias("orders"))
    step = F.when(F.size("labels") > 0, F.struct("at", "labels"))
    histories = written(
        moments.groupBy("user_pseudo_id").agg(F.array_sort(F.collect_list(step))["labels"].alias("sequence"), F.sum("orders").alias("orders")), "histories"
    )
    browsers, repeated = histories.agg(F.count("*"), F.count(F.when(F.col("orders") > 1, 1))).first()
    empty = histories.select(F.col("sequence")[0].alias("pattern"), F.col("orders").alias("browsers"), F.lit(0.0).alias("confidence")).limit(0)
    if not browsers:
        return empty
    least = max(least_browsers, ceil(round(least_share * repeated, 6)))
    longest = histories.agg(F.max(F.size("sequence"))).first()[0]
    # Half a browser less keeps the share from being rounded up past the count.
    search = PrefixSpan(minSupport=min(1.0, (least - 0.5) / browsers), maxPatternLength=max(longest, 1))
    found = search.findFrequentSequentialPatterns(histories.select("sequence"))
    single = found.where(F.forall("sequence", lambda s: F.size(s) == 1)).select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("browsers"))
    single = written(single, "patterns")
    start = single.select(F.col("pattern").alias("start"), F.col("browsers").alias("began"))
    longer = single.where("size(pattern) > 1")
    return longer.join(start, F.slice("pattern", 1, F.size("pattern") - 1) == F.col("start")).select("pattern", "browsers", (F.col("browsers") / F.col("began")).alias("confidence"))


def price_at_order(events: DataFrame) -> DataFrame:
    """Each ordered product with the price paid and the last one that the browser was shown before.

    Views and orders of one browser and product are put in one line of time, where an order looks
    back to the latest view strictly before it. A product held by many views is read once, in
    order, and never paired with all of them.
    """
    known = events.where("user_pseudo_id is not null")
    rows = of_type(known, VIEW, PURCHASE).select("user_pseudo_id", "event_name", transaction_id().alias("transaction_id"), "event_timestamp", F.inline("items"))
    rows = rows.where("item_id != ''")
    key = ["user_pseudo_id", "item_id"]
    bought = rows.where((F.col("event_name") == PURCHASE) & (F.col("transaction_id") != NO_ORDER))
    orders = bought.groupBy(*key, "transaction_id").agg(F.min("event_timestamp").alias("at"), F.min("price").alias("price"))
    views = rows.where((F.col("event_name") == VIEW) & F.col("price").isNotNull()).groupBy(*key, F.col("event_timestamp").alias("at")).agg(F.min("price").alias("price"))
    line = orders.withColumn("seen", F.lit(False)).unionByName(views.withColumns({"seen": F.lit(True), "transaction_id": F.lit(None).cast("string")}))
    # At equal times an order comes before a view, which it cannot have followed.
    order = Window.partitionBy(*key).orderBy("at", "seen").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.last(F.when(F.col("seen"), F.struct("at", "price")), ignorenulls=True).over(order)
    return line.withColumn("view", seen).where("not seen").select(
        "user_pseudo_id", "transaction_id", "item_id", F.col("at").alias("ordered_at"), F.col("price").alias("price_paid"),
        F.col("view.at").alias("seen_at"), F.col("view.price").alias("price_seen"), (F.col("price") - F.col("view.price")).alias("change"),
    )
