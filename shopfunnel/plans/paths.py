"""Credit for orders by how many would be lost without each channel."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.events import channel, order_revenue, session_key, transaction_id
from ..operators.lines import PURCHASE, SESSION_START, of_type
from ..session import written

#: Where paths begin and end. Channels are told apart from these by their place in a pair.
START, CHANNEL, WON, LOST = 0, 1, 2, 3
NO_ORDER = "(not set)"


def path_steps(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often each step between places occurs in the browsers' paths, and all orders.

    A browser's visits and orders in order of time make its paths: each order ends one that was
    won, and visits after the last order make one that was lost. An order without a visit since
    the one before counts its own channel as one.

    The row before each is looked up within a month, and only for a month's first row among the
    months, so that a browser with very many visits is spread over tasks.
    """
    at = F.unix_micros("event_timestamp")
    facts = of_type(events, PURCHASE, SESSION_START).select(
        "event_name", "user_pseudo_id", at.alias("at"), session_key().alias("session_key"), transaction_id().alias("order_id"), channel().alias("channel"), order_revenue().alias("revenue")
    )
    first = F.min(F.struct("at", (-F.col("revenue")).alias("less"), "user_pseudo_id", "channel")).alias("o")
    orders = facts.where((F.col("event_name") == PURCHASE) & (F.col("order_id") != NO_ORDER)).groupBy(F.col("order_id").alias("key")).agg(first)
    orders = written(orders.select("o.user_pseudo_id", "o.at", F.lit(1).alias("bought"), "key", "o.channel", (-F.col("o.less")).alias("revenue")), "orders")
    visits = facts.where((F.col("event_name") == SESSION_START) & F.col("session_key").isNotNull()).groupBy("user_pseudo_id", F.col("session_key").alias("key")).agg(F.min(F.struct("at", "channel")).alias("v"))
    points = visits.select("user_pseudo_id", "v.at", F.lit(0).alias("bought"), "key", "v.channel").union(orders.select("user_pseudo_id", "at", "bought", "key", "channel").where("user_pseudo_id is not null"))
    points = written(points.withColumn("month", F.floor(F.col("at") / (30 * 86_400_000_000))), "points")

    place, here = F.struct("at", "bought", "key"), F.struct("bought", "channel")
    months = points.groupBy("user_pseudo_id", "month").agg(F.max_by(here, place).alias("last"))
    months = months.select("user_pseudo_id", "month", F.lag("last").over(Window.partitionBy("user_pseudo_id").orderBy("month")).alias("earlier"))
    within = F.lag(here).over(Window.partitionBy("user_pseudo_id", "month").orderBy("at", "bought", "key"))
    known = points.withColumn("within", within).join(months, ["user_pseudo_id", "month"]).select("bought", "channel", F.coalesce("within", "earlier").alias("before"))

    def spot(kind: int, name=None):
        return F.struct(F.lit(kind).alias("kind"), (F.lit(None) if name is None else name).cast("string").alias("channel"))

    def step(a, b):
        return F.struct(a.alias("a"), b.alias("b"))

    own, begin, won = spot(CHANNEL, F.col("channel")), spot(START), spot(WON)
    after_visit = F.col("before.bought") == 0
    came_from = F.when(after_visit, spot(CHANNEL, F.col("before.channel"))).otherwise(begin)
    alone = F.array(step(begin, own), step(own, won))
    steps = known.select(F.explode(F.when(F.col("bought") == 0, F.array(step(came_from, own))).when(after_visit, F.array(step(came_from, won))).otherwise(alone)).alias("s"))
    unknown = orders.where("user_pseudo_id is null").select(F.explode(alone).alias("s"))
    ends = points.groupBy("user_pseudo_id").agg(F.max_by(here, place).alias("e")).where("e.bought = 0").select("e.channel").select(step(own, spot(LOST)).alias("s"))
    return steps.union(unknown).union(ends).groupBy("s").agg(F.count("*").alias("n")), orders


def path_attribution(events: DataFrame) -> DataFrame:
    """Per channel: the share of orders lost if every path that reaches it were lost, and revenue by that share.

    Steps follow each other with the frequencies seen, whatever came before (a Markov chain).
    Only the steps between channel groups are brought together here, a few hundred numbers
    however many visits there are.
    """
    spark = events.sparkSession
    steps, orders = path_steps(events)
    counted = steps.select("s.a", "s.b", "n").collect()
    revenue = orders.agg(F.coalesce(F.sum("revenue"), F.lit(0.0))).first()[0]
    channels = sorted({r.b.channel for r in counted if r.b.kind == CHANNEL})
    number = {c: k + 1 for k, c in enumerate(channels)}
    moves, wins = np.zeros((len(channels) + 1,) * 2), np.zeros(len(channels) + 1)
    total = np.zeros(len(channels) + 1)
    for r in counted:
        a = number.get(r.a.channel, 0)
        total[a] += r.n
        if r.b.kind == CHANNEL:
            moves[a, number[r.b.channel]] += r.n
        elif r.b.kind == WON:
            wins[a] += r.n
    schema = "channel string, effect double, share double, revenue double"
    if not wins.any():
        return spark.createDataFrame([], schema)
    moves, wins = moves / total[:, None], wins / total

    def won(without: int = 0) -> float:
        """The chance to get from the start to an order, with all lost that come to one channel."""
        kept = np.ones(len(total))
        kept[without] = without == 0
        return float(np.linalg.solve(np.eye(len(total)) - moves * kept[:, None], wins * kept)[0])

    everything = won()
    effects = [1 - won(k + 1) / everything for k in range(len(channels))]
    whole = sum(effects)
    return spark.createDataFrame([(c, e, e / whole, e / whole * revenue) for c, e in zip(channels, effects, strict=True)], schema)
