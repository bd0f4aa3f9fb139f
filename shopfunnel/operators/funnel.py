"""The view-to-purchase funnel: exact distinct counts and exact money per group.

Views and purchases are aggregated in ONE pass over the lines with conditional aggregates,
instead of aggregating each side and full-outer-joining them: one scan of the nested export
instead of two, and a group present on either side appears once with the other side's
measures at 0, exactly as the outer join would give. Spark plans the distinct counts as an
``Expand`` followed by a partial aggregation on (group, value) and a shuffle on that pair, so
a hot group (one category holding a third of all lines) is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.events import money_sum
from .lines import PURCHASE, SESSION_START, VIEW

FUNNEL_MEASURES = ("sessions", "items_viewed", "transactions", "units", "revenue")


def _measure(name: str, is_view: Column, is_purchase: Column) -> Column:
    if name == "sessions":
        return F.count_distinct(F.when(is_view, F.col("session_key")))
    if name == "items_viewed":
        return F.count_distinct(F.when(is_view, F.col("item_name_raw")))
    if name == "transactions":
        return F.count_distinct(F.when(is_purchase, F.col("transaction_id")))
    if name == "units":
        return F.coalesce(F.sum(F.when(is_purchase, F.col("units"))), F.lit(0).cast("bigint"))
    if name == "revenue":
        return money_sum(F.when(is_purchase, F.col("revenue")))
    raise ValueError(f"unknown funnel measure {name}")


def funnel_measures(
    measures: Sequence[str] = FUNNEL_MEASURES, where: Column | None = None, suffix: str = ""
) -> list[Column]:
    """Aggregate expressions of the funnel, optionally restricted to lines matching ``where``.

    sessions: distinct non-null session keys of view lines; items_viewed: distinct non-null
    raw item names of view lines; transactions: distinct non-null order ids of purchase lines;
    units: sum of units of purchase lines; revenue: exact sum of purchase line revenue,
    rounded half away from zero to cents. Empty sides give 0.
    """
    is_view = F.col("event_name") == F.lit(VIEW)
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    if where is not None:
        is_view = is_view & where
        is_purchase = is_purchase & where
    return [_measure(m, is_view, is_purchase).alias(m + suffix) for m in measures]


def funnel(lines: DataFrame, keys: Sequence[str | Column], measures: Sequence[str] = FUNNEL_MEASURES) -> DataFrame:
    """One row per group of ``keys`` with any view or purchase line, with the funnel measures."""
    return lines.groupBy(*keys).agg(*funnel_measures(measures))


def channel_measures(where: Column | None = None, suffix: str = "") -> list[Column]:
    """Channel report measures over event facts: sessions from session_start events, orders
    and order-level revenue (null as 0, repeated events counted again) from purchases."""
    is_start = F.col("event_name") == F.lit(SESSION_START)
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    if where is not None:
        is_start = is_start & where
        is_purchase = is_purchase & where
    return [
        F.count_distinct(F.when(is_start, F.col("session_key"))).alias("sessions" + suffix),
        F.count_distinct(F.when(is_purchase, F.col("transaction_id"))).alias("transactions" + suffix),
        money_sum(F.when(is_purchase, F.col("order_revenue"))).alias("revenue" + suffix),
    ]


def channel_funnel(facts: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """One row per group with any session_start or purchase event."""
    return facts.where(F.col("event_name").isin(SESSION_START, PURCHASE)).groupBy(*keys).agg(*channel_measures())


def ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by the report keys, binary collation (for written reports)."""
    return df.orderBy(*keys)


def merge_metrics(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join of two aggregates on ``keys``; measures missing on one side are 0.

    For aggregates computed apart (e.g. by different jobs). Both inputs are small aggregated
    tables; the join shuffles them on the keys (a full outer join is never broadcast).
    """
    merged = left.join(right, list(keys), "full")
    measures = [c for c in merged.columns if c not in keys]
    zeros = {}
    for c in measures:
        dtype = merged.schema[c].dataType.simpleString()
        zeros[c] = 0.0 if dtype in ("double", "float") else 0
    return merged.fillna(zeros)
