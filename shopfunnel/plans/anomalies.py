"""Days on which a category breaks with its usual level for that weekday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso
from ..operators.funnel import funnel
from ..operators.lines import funnel_lines

#: Scales the median distance so that it equals the standard deviation of a normal distribution.
NORMAL = 1.4826


def median(values: Column, size: int) -> Column:
    """The mean of the middle two of an even number of values."""
    ordered = F.array_sort(values)
    return (ordered[size // 2 - 1] + ordered[size // 2]) / 2


def daily_anomalies(events: DataFrame, first: dt.date, last: dt.date, weeks: int = 8, limit: float = 4.0) -> DataFrame:
    """Days from ``first`` to ``last`` on which a category's sessions or orders leave their usual range.

    What is usual is the median of the same weekday in the ``weeks`` (an even number) before,
    and how far figures stray from it their median distance, so that one odd week does not
    hide the next. A day counts if it lies more than ``limit`` such distances away. Days without
    any line count as 0.

    Each figure is handed on to the days that it is compared with. Days that get none have only
    zeros before them and cannot stand out unless they have a figure themselves.
    """
    daily = funnel(funnel_lines(events), ["day", "category"], ["sessions", "transactions"])
    measures = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("sessions", "transactions")))
    figures = daily.select("day", "category", F.inline(measures)).where("value > 0")
    later = F.array(*(F.struct(F.date_add("day", 7 * k).alias("judged"), F.lit(k).alias("ago")) for k in range(weeks + 1)))
    judged = figures.select("category", "measure", "value", F.inline(later)).where(F.col("judged").between(F.lit(first), F.lit(last)))
    per_day = judged.groupBy("judged", "category", "measure").agg(
        F.coalesce(F.max(F.when(F.col("ago") == 0, F.col("value"))), F.lit(0).cast("bigint")).alias("value"),
        F.collect_list(F.when(F.col("ago") > 0, F.col("value").cast("double"))).alias("before"),
    )
    before = F.concat("before", F.array_repeat(F.lit(0.0), F.lit(weeks) - F.size("before")))
    usual = per_day.withColumn("before", before).withColumn("expected", median(F.col("before"), weeks))
    strays = median(F.transform("before", lambda x: F.abs(x - F.col("expected"))), weeks)
    spread = F.greatest(F.lit(1.0), F.sqrt("expected"), NORMAL * strays)
    score = (F.col("value") - F.col("expected")) / F.col("spread")
    return (
        usual.withColumn("spread", spread)
        .where(F.abs(F.col("value") - F.col("expected")) > limit * F.col("spread"))
        .select(iso(F.col("judged")).alias("day"), "category", "measure", "value", "expected", score.alias("score"))
    )
