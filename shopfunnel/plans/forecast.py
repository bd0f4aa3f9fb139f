"""Forecast weekly viewing sessions per focus segment, with a backtest beside it.

Demand for outdoor gear follows the season, so the estimate of a week starts from the weeks
around the same week a year earlier (364 days, which keeps the weekday). It is scaled by how
the segment's last weeks compare with the same weeks of the year before. Segments with few
sessions lean on the growth of all segments together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import iso, week_of
from ..functions.segments import Rules
from ..operators.lines import VIEW, item_lines, of_type

YEAR = 364
#: Weeks that the growth is measured on.
RECENT_WEEKS = 8
#: Sessions a year ago with which the growth of all segments counts in each segment's own.
SHARED_SESSIONS = 100.0
#: Share of each week around the same week a year earlier.
SEASON = {-7: 0.25, 0: 0.5, 7: 0.25}


def weekly_segment_sessions(events: DataFrame, rules: Rules) -> DataFrame:
    """Distinct viewing sessions per ``week`` (a date) and ``segment``, 0 where no view has a session."""
    lines = item_lines(of_type(events, VIEW), rules).where("segment is not null")
    return lines.groupBy(week_of(F.col("day")).alias("week"), "segment").agg(F.count_distinct("session_key").alias("sessions"))


def predict_weeks(weekly: DataFrame, first: dt.date, weeks: int) -> DataFrame:
    """``week``, ``segment`` and ``predicted`` for ``weeks`` weeks from ``first``, a Monday.

    Only weeks before ``first`` are learned from; each segment seen in them gets its rows. A
    week without figures a year earlier is estimated by the segment's recent average.
    """
    if weeks * 7 >= YEAR:
        raise ValueError("weeks must end within a year")
    start = F.lit(first)
    known = weekly.where(F.col("week") < start)

    def recent(days_before: int):
        end = F.date_sub(start, days_before)
        inside = (F.col("week") >= F.date_sub(end, 7 * RECENT_WEEKS)) & (F.col("week") < end)
        return F.coalesce(F.sum(F.when(inside, F.col("sessions"))), F.lit(0)).cast("double")

    everywhere = Window.partitionBy(F.lit(0))
    segments = known.groupBy("segment").agg(recent(0).alias("now"), recent(YEAR).alias("before"))
    total = F.try_divide(F.sum("now").over(everywhere), F.sum("before").over(everywhere))
    growth = (F.col("now") + SHARED_SESSIONS * F.coalesce(total, F.lit(1.0))) / (F.col("before") + SHARED_SESSIONS)
    segments = segments.select("segment", (F.col("now") / RECENT_WEEKS).alias("average"), growth.alias("growth"))

    near = F.array(*(F.struct(F.date_add("week", YEAR - shift).alias("week"), F.lit(share).alias("share")) for shift, share in SEASON.items()))
    season = (
        known.select("segment", "sessions", F.explode(near).alias("to"))
        .groupBy("segment", F.col("to.week").alias("week"))
        .agg(F.sum(F.col("sessions") * F.col("to.share")).alias("season"))
    )
    ahead = segments.withColumn("week", F.explode(F.array(*(F.date_add(start, 7 * k) for k in range(weeks)))))
    return ahead.join(season, ["segment", "week"], "left").select("week", "segment", F.coalesce(F.col("season") * F.col("growth"), "average").alias("predicted"))


def segment_forecast(weekly: DataFrame, first: dt.date, weeks: int = 8) -> DataFrame:
    """The ``weeks`` weeks from ``first`` forecast, and those before it predicted as a backtest.

    ``weekly`` comes from ``weekly_segment_sessions``. Backtest rows learn only from weeks before
    the backtest and carry the true ``sessions``; forecast rows have null there. Segments first
    seen during the backtest are left out of both.
    """
    tested = first - dt.timedelta(days=7 * weeks)
    backtest = predict_weeks(weekly, tested, weeks).join(weekly, ["week", "segment"], "left")
    backtest = backtest.select("week", "segment", F.lit("backtest").alias("kind"), F.coalesce("sessions", F.lit(0)).alias("sessions"), "predicted")
    known = weekly.where(F.col("week") < F.lit(tested)).select("segment").distinct()
    forecast = predict_weeks(weekly, first, weeks).join(known, "segment", "left_semi")
    forecast = forecast.select("week", "segment", F.lit("forecast").alias("kind"), F.lit(None).cast("bigint").alias("sessions"), "predicted")
    return backtest.union(forecast).withColumn("week", iso(F.col("week")))
