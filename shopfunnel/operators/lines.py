"""The two shared bases of every report: event facts and item lines.

Both are narrow projections computed row by row (no shuffle). Event-level values such as the
session key are computed *before* the items array is exploded, so the parameter lookup runs
once per event rather than once per product line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_day, week_of
from ..functions.events import channel, line_revenue, order_revenue, session_key, transaction_id, units
from ..functions.segments import Rules, with_segment
from ..functions.text import blank_to_null, clean_label, strip

VIEW = "view_item"
PURCHASE = "purchase"
SESSION_START = "session_start"
FUNNEL_EVENTS = (VIEW, PURCHASE)

# Event fields each base needs; readers narrow the declared schema to these.
SESSION_FIELDS = ["user_pseudo_id", "event_params.key", "event_params.value.int_value"]
EVENT_FACT_FIELDS = [
    "event_date",
    "event_name",
    *SESSION_FIELDS,
    "ecommerce.transaction_id",
    "ecommerce.purchase_revenue",
    "session_traffic_source_last_click.cross_channel_campaign.default_channel_group",
]
LINE_EVENT_FIELDS = ["event_date", "event_name", *SESSION_FIELDS, "ecommerce.transaction_id"]
ITEM_FIELDS = [
    "items.item_id",
    "items.item_name",
    "items.item_brand",
    "items.item_category",
    "items.item_category2",
    "items.quantity",
    "items.item_revenue",
]


def of_type(df: DataFrame, *names: str) -> DataFrame:
    """Keeps events of the given names (pushed down to the scan)."""
    return df.where(F.col("event_name").isin(*names))


def event_facts(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per event: shard, day, week, name, session key, order id, channel, order revenue
    (and the event columns named in ``carry``)."""
    day = parse_day("event_date")
    return events.select(
        *[F.col(c) for c in carry],
        F.col("table_suffix"),
        day.alias("day"),
        week_of(day).alias("week"),
        F.col("event_name"),
        session_key().alias("session_key"),
        transaction_id().alias("transaction_id"),
        channel().alias("channel"),
        order_revenue().alias("order_revenue"),
    )


def _has(schema: T.StructType, path: str) -> bool:
    dtype: T.DataType = schema
    for part in path.split("."):
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return False
        dtype = dtype[part].dataType
    return True


def item_lines(events: DataFrame, rules: Rules | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """One cleaned row per items element of every event (events without items give none).

    Columns appear only when their source fields were read, so a report that reads a narrow
    schema gets a narrow line table: table_suffix, event_date, day, event_name, session_key,
    transaction_id, item_id, item_name_raw, item_name (stripped), category and subcategory
    (stripped, '(not set)' for null or empty), brand (stripped, empty as null), units (null
    as 1), revenue (null as 0) and segment (first matching rule, else null). Event columns
    named in ``carry`` are kept beside each line.
    """
    s = events.schema
    event_cols: list[Column] = [F.col("table_suffix"), *[F.col(c) for c in carry]]
    if _has(s, "event_date"):
        event_cols.append(F.col("event_date"))
    if _has(s, "event_name"):
        event_cols.append(F.col("event_name"))
    if _has(s, "user_pseudo_id") and _has(s, "event_params.value.int_value"):
        event_cols.append(session_key().alias("session_key"))
    if _has(s, "ecommerce.transaction_id"):
        event_cols.append(transaction_id().alias("transaction_id"))
    exploded = events.select(*event_cols, F.inline("items"))
    if rules is not None:
        exploded = with_segment(exploded, rules)

    out: list[Column] = [F.col("table_suffix"), *[F.col(c) for c in carry]]
    if _has(s, "event_date"):
        out += [F.col("event_date"), parse_day("event_date").alias("day")]
    if _has(s, "event_name"):
        out.append(F.col("event_name"))
    for c in ("session_key", "transaction_id"):
        if c in exploded.columns:
            out.append(F.col(c))
    if "item_id" in exploded.columns:
        out.append(F.col("item_id"))
    if "item_name" in exploded.columns:
        out += [F.col("item_name").alias("item_name_raw"), strip("item_name").alias("item_name")]
    if "item_category" in exploded.columns:
        out.append(clean_label("item_category").alias("category"))
    if "item_category2" in exploded.columns:
        out.append(clean_label("item_category2").alias("subcategory"))
    if "item_brand" in exploded.columns:
        out.append(blank_to_null("item_brand").alias("brand"))
    if "quantity" in exploded.columns:
        out.append(units("quantity").alias("units"))
    if "item_revenue" in exploded.columns:
        out.append(line_revenue("item_revenue").alias("revenue"))
    if rules is not None:
        out.append(F.col("segment"))
    return exploded.select(*out)


def funnel_lines(events: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Item lines of view_item and purchase events only: the input of every funnel report."""
    return item_lines(of_type(events, *FUNNEL_EVENTS), rules)


def segment_fields(rules: Rules) -> list[str]:
    """Item fields the rules test, as read-schema paths."""
    return [f"items.{field}" for field in rules.fields]
