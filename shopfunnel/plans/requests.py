"""Answering the periods chosen on the dashboard.

Each request names a period -- a preset of full weeks before the week it was made, or a
custom range -- and a tab; a focus-segment tab limits the lines to that segment. The answer
is the funnel totals of the period and of the prior period of equal length.

Exact distinct counts over arbitrary ranges cannot be added up from daily counts, so the
plan works on distinct *members*:

1. Requests are resolved to windows (scope, prior_start, period_start, period_end) and
   de-duplicated: thousands of requests share a few distinct windows.
2. Lines are reduced, in one pass, to cells (scope, shard day, event day); a line counts in
   scope 'ALL' and, when it has one, in its segment's scope. Members (session keys or order
   ids) count once per window, in one of their cells there. Which one it is follows from the
   shard days of the nearest other cells, so members that are alike in these are only
   numbers. Units and revenue add up over cells.
3. Each window is expanded to its shard days and equi-joined to the cells on (scope, shard
   day): the join input follows the calendar, not the number of sessions. One aggregation
   adds the cells up to one row per window before anything is shuffled.
4. The window totals are joined back to the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import SUFFIX_FORMAT
from ..functions.events import to_money
from ..functions.segments import Rules
from ..functions.text import strip
from ..operators.lines import PURCHASE, VIEW, funnel_lines

ALL = "ALL"
PRESET_WEEKS = {"last_week": 1, "last_4_weeks": 4, "last_13_weeks": 13, "last_26_weeks": 26}
CUSTOM = "custom"
OUTPUT = [
    "request_id",
    "period_start",
    "period_end",
    "prior_start",
    "prior_end",
    "sessions",
    "transactions",
    "units",
    "revenue",
    "sessions_prev",
    "transactions_prev",
    "units_prev",
    "revenue_prev",
]


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def resolve_periods(requests: DataFrame, rules: Rules | None = None) -> DataFrame:
    """One row per distinct request with its period, prior period and scope (all lines without ``rules``).

    preset: stripped, case ignored, null as last_week. Presets are N full Monday-to-Sunday
    weeks ending the Sunday before the week of the request's UTC date; custom ranges are used
    as given, swapped if reversed. Requests with an unknown preset or a custom range missing
    an end are dropped.
    """
    reqs = requests.dropDuplicates(["request_id"])
    preset = F.coalesce(F.lower(strip("preset")), F.lit("last_week"))
    weeks = None
    for name, n in PRESET_WEEKS.items():
        cond = preset == F.lit(name)
        weeks = F.when(cond, F.lit(n)) if weeks is None else weeks.when(cond, F.lit(n))
    monday = F.trunc(utc_date(F.col("requested_at")), "week")
    preset_start = F.date_sub(monday, weeks * 7)
    preset_end = F.date_sub(monday, 1)
    is_custom = preset == F.lit(CUSTOM)
    start = F.when(is_custom, F.least("range_from", "range_to")).otherwise(preset_start)
    end = F.when(is_custom, F.greatest("range_from", "range_to")).otherwise(preset_end)
    valid = F.when(is_custom, F.col("range_from").isNotNull() & F.col("range_to").isNotNull()).otherwise(weeks.isNotNull())
    if rules is None:
        scoped = reqs.where(valid).withColumn("rule_key", F.lit(None).cast("string"))
    else:
        keys = rules.table.select("rule_key").distinct()
        scoped = reqs.where(valid).join(keys, F.col("tab") == F.col("rule_key"), "left")
    resolved = scoped.select(
        "request_id",
        F.coalesce("rule_key", F.lit(ALL)).alias("scope"),
        start.alias("period_start"),
        end.alias("period_end"),
    )
    length = F.datediff("period_end", "period_start") + 1
    return resolved.withColumn("prior_start", F.date_sub("period_start", length)).withColumn(
        "prior_end", F.date_sub("period_start", 1)
    )


#: Shard days of the nearest other cells of a member, by which it is counted once per window part.
NEAREST = ["later_before", "later_after", "earlier_before", "earlier_after"]


def nearest_cells(cells: str) -> list[Column]:
    """``NEAREST`` for the cell of this row among all ``cells`` of its member; null where there is none.

    ``later`` are cells with a later event day, ``earlier`` those with an earlier one; at equal
    event days the shard day decides. ``before`` and ``after`` are the nearest of their shard
    days on either side of this cell's.
    """
    own = F.struct("day", "shard_day")
    later = F.filter(cells, lambda c: F.struct(c["day"], c["shard_day"]) > own)
    earlier = F.filter(cells, lambda c: F.struct(c["day"], c["shard_day"]) < own)
    found = []
    for others in (later, earlier):
        shards = F.transform(others, lambda c: c["shard_day"])
        found.append(F.array_max(F.filter(shards, lambda d: d <= F.col("shard_day"))))
        found.append(F.array_min(F.filter(shards, lambda d: d >= F.col("shard_day"))))
    return [F.when(F.size(cells) > 1, c).alias(name) for c, name in zip(found, NEAREST, strict=True)]


def member_cells(events: DataFrame, rules: Rules) -> DataFrame:
    """The lines of ``events`` reduced to cells, in one pass.

    A cell is (scope, shard_day, day). Per cell, kind ('s' sessions of view lines, 't' orders
    of purchase lines) and ``NEAREST`` other cells, one row gives the number of ``members``,
    and their units and revenue in this cell. Most members lie in one cell; sessions across
    midnight, late and repeated copies in several.
    """
    lines = funnel_lines(events, rules)
    scopes = F.array_compact(F.array(F.lit(ALL), F.col("segment")))
    is_view = F.col("event_name") == F.lit(VIEW)
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    scoped = lines.select(
        F.explode(scopes).alias("scope"),
        F.to_date("table_suffix", SUFFIX_FORMAT).alias("shard_day"),
        "day",
        F.when(is_view, F.lit("s")).otherwise(F.lit("t")).alias("kind"),
        F.when(is_view, F.col("session_key")).otherwise(F.col("transaction_id")).alias("member"),
        F.when(is_purchase, F.col("units")).alias("units"),
        F.when(is_purchase, to_money("revenue")).alias("revenue"),
    )
    cell = ["scope", "shard_day", "day", "kind"]
    per_member = scoped.groupBy(*cell, "member").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    # Cells per member are bounded by the calendar (shard days x event days), never by the data.
    cells = F.array_sort(F.collect_list(F.struct("shard_day", "day")).over(Window.partitionBy("scope", "kind", "member")))
    none = [F.lit(None).cast("date").alias(c) for c in NEAREST]
    known = per_member.where(F.col("member").isNotNull()).withColumn("cells", cells).select(*per_member.columns, *nearest_cells("cells"))
    unknown = per_member.where(F.col("member").isNull()).select(*per_member.columns, *none)
    return known.unionByName(unknown).groupBy(*cell, *NEAREST).agg(
        F.count("member").alias("members"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def answer_requests(events: DataFrame, requests: DataFrame, rules: Rules) -> DataFrame:
    """Funnel totals of every resolved request's period and prior period.

    ``events`` must hold the shards of every request's window (the span of all of them).
    """
    periods = resolve_periods(requests, rules)
    wkeys = ["scope", "prior_start", "period_start", "period_end"]
    windows = periods.select(*wkeys).distinct()
    window_days = windows.select(*wkeys, F.explode(F.sequence("prior_start", "period_end")).alias("shard_day"))
    joined = member_cells(events, rules).join(window_days, ["scope", "shard_day"])
    current = F.col("day") >= F.col("period_start")

    def alone(before: str, after: str) -> Column:
        return (F.col(before).isNull() | (F.col(before) < F.col("prior_start"))) & (F.col(after).isNull() | (F.col(after) > F.col("period_end")))

    # A member counts in the period in its latest cell there, and in the prior period in its earliest.
    counts = {"": current & alone(*NEAREST[:2]), "_prev": ~current & alone(*NEAREST[2:])}
    aggs = []
    for sfx in ("", "_prev"):
        in_part = ~current if sfx else current
        for k, m in (("s", "sessions"), ("t", "transactions")):
            aggs.append(F.sum(F.when(counts[sfx] & (F.col("kind") == F.lit(k)), F.col("members"))).alias(m + sfx))
        is_t = in_part & (F.col("kind") == F.lit("t"))
        aggs.append(F.sum(F.when(is_t, F.col("units"))).alias("units" + sfx))
        aggs.append(F.round(F.sum(F.when(is_t, F.col("revenue"))), 2).cast("double").alias("revenue" + sfx))
    totals = joined.groupBy(*wkeys).agg(*aggs)
    answered = periods.join(totals, wkeys, "left")
    zero = F.lit(0).cast("bigint")
    out = [F.col(c) for c in ("request_id", "period_start", "period_end", "prior_start", "prior_end")]
    for sfx in ("", "_prev"):
        for m in ("sessions", "transactions", "units"):
            out.append(F.coalesce(F.col(m + sfx), zero).alias(m + sfx))
        out.append(F.coalesce(F.col("revenue" + sfx), F.lit(0.0)).alias("revenue" + sfx))
    return answered.select(*out).select(*OUTPUT)
