"""Products across orders and across names: what is bought together, and which are the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from ..operators.lines import PURCHASE, of_type
from ..operators.links import components
from ..session import written

BASKET_FIELDS = ["event_name", "ecommerce.transaction_id", "items.item_name"]
IDENTITY_FIELDS = ["items.item_id", "items.item_name"]


def bought_together(events: DataFrame, not_set: str = "(not set)") -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    An order is one order id, its products the distinct stripped item names of all its events,
    so repeated events change nothing. ``lift`` is 1 when two products meet as often as chance
    would have it.
    """
    tid = F.col("ecommerce.transaction_id")
    names = of_type(events, PURCHASE).where(tid.isNotNull() & (tid != not_set)).select(tid.alias("order_id"), F.explode("items.item_name").alias("item"))
    baskets = written(names.select("order_id", blank_to_null("item").alias("item")).where("item is not null").distinct(), "baskets")
    orders = baskets.select(F.count_distinct("order_id")).first()[0]
    a, b = (baskets.select("order_id", F.col("item").alias(f"item_{k}")) for k in "ab")
    both = a.join(b, "order_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("orders_both"))
    for k in "ab":
        both = both.join(baskets.groupBy(F.col("item").alias(f"item_{k}")).agg(F.count("*").alias(f"orders_{k}")), f"item_{k}")
    lift = F.col("orders_both").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("item_a", "item_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def product_identity(events: DataFrame) -> DataFrame:
    """Every (item id, stripped item name) pair with the product it belongs to.

    Pairs that share an id or a name are the same product, over chains of any length; the
    product is named by its smallest id. Lines without an id or a name are left out.
    """
    items = events.select(F.inline("items")).select("item_id", blank_to_null("item_name").alias("item_name"))
    pairs = written(items.where("item_id != '' and item_name is not null").groupBy("item_id", "item_name").agg(F.count("*").alias("lines")), "product-pairs")
    least = pairs.groupBy("item_name").agg(F.min("item_id").alias("b"))
    links = pairs.join(least, "item_name").where("item_id != b").select(F.col("item_id").alias("a"), "b").distinct()
    found = components(links).withColumnRenamed("id", "item_id")
    return pairs.join(found, "item_id", "left").select("item_id", "item_name", F.coalesce("component", "item_id").alias("product_id"), "lines")
