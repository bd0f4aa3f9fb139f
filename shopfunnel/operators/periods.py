"""Periods: tagging lines current or prior, pivoting two periods side by side, year-over-year.

Two periods are computed in ONE aggregation: each measure is aggregated twice with a
condition on the period tag. There is no join between the periods and no second scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .funnel import channel_measures, funnel_measures

PREV = "_prev"


def is_current(cur_start: dt.date, day: str = "day") -> Column:
    """True for lines dated on or after ``cur_start`` (late rows dated earlier are prior)."""
    return F.col(day) >= F.lit(cur_start)


def tag_period(df: DataFrame, cur_start: dt.date, day: str = "day") -> DataFrame:
    """Adds ``period``: 'cur' on or after ``cur_start``, else 'prev'."""
    return df.withColumn("period", F.when(is_current(cur_start, day), F.lit("cur")).otherwise(F.lit("prev")))


def two_period_funnel(
    lines: DataFrame, keys: Sequence[str], cur_start: dt.date, measures: Sequence[str], day: str = "day"
) -> DataFrame:
    """Funnel measures for the current period and, suffixed ``_prev``, the prior period."""
    cur = is_current(cur_start, day)
    return lines.groupBy(*keys).agg(
        *funnel_measures(measures, where=cur), *funnel_measures(measures, where=~cur, suffix=PREV)
    )


def two_period_channels(facts: DataFrame, keys: Sequence[str], cur_start: dt.date, day: str = "day") -> DataFrame:
    cur = is_current(cur_start, day)
    return (
        facts.where(F.col("event_name").isin("session_start", "purchase"))
        .groupBy(*keys)
        .agg(*channel_measures(where=cur), *channel_measures(where=~cur, suffix=PREV))
    )


def relative_change(cur: str, prev: str) -> Column:
    """(cur - prev) / prev as a double; null when prev is 0."""
    return F.try_divide(F.col(cur).cast("double") - F.col(prev).cast("double"), F.col(prev).cast("double"))


def year_over_year(
    rows: DataFrame,
    keys: Sequence[str],
    time_key: str,
    measures: Sequence[str],
    lag_days: int = 364,
    suffix: str = "_ly",
) -> DataFrame:
    """Each row beside the row of the same keys ``lag_days`` earlier (null when absent).

    ``time_key`` is a date column. Instead of a self-join, each row is emitted twice -- at
    its own date and shifted forward by ``lag_days`` -- and one aggregation per key pivots
    the two copies together. The input is computed once, and rows present only a year
    earlier are dropped.
    """
    copies = F.array(
        F.struct(F.col(time_key).alias("_t"), F.lit(False).alias("_ly")),
        F.struct(F.date_add(F.col(time_key), lag_days).alias("_t"), F.lit(True).alias("_ly")),
    )
    exploded = rows.select(*keys, *measures, F.inline(copies))
    aggs = []
    for m in measures:
        aggs.append(F.max(F.when(~F.col("_ly"), F.col(m))).alias(m))
        aggs.append(F.max(F.when(F.col("_ly"), F.col(m))).alias(m + suffix))
    out = exploded.groupBy(F.col("_t").alias(time_key), *keys).agg(
        F.max((~F.col("_ly")).cast("int")).alias("_has_cur"), *aggs
    )
    return out.where(F.col("_has_cur") == 1).drop("_has_cur")
