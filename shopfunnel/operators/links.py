"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` but the components' own.

    ``links`` has ``a`` and ``b``, ids of any type that can be ordered, ``a`` > ``b``. Each round
    hangs the larger neighbours of every id on its smallest neighbour, then does the same among
    the smaller ones, until nothing changes. The number of rounds grows with the logarithm of
    the longest chain. Each round is written to the shared folder.
    """
    size = F.struct(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)))
    links = written(links, "links")
    before = None
    while (now := links.select(size).first()[0]) != before:
        before = now
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("l")).select("l.a", F.col("l.low").alias("b"))
        links = written(small.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
