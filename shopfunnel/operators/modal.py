"""Most frequent attribute values per key.

Exact: values are counted per (key, attribute, value) -- a partial aggregation, so each task
ships one row per distinct value it saw, and a hot key costs a handful of rows per task --
and then the winner per (key, attribute) is the minimum of (-count, value is not null,
value): the most frequent value, null counting as a value, ties to the smallest value with
null first. Both steps are plain aggregates that spill to disk under memory pressure.
(Spark's ``mode`` aggregate is not used: its hash map, once it falls back to sort-based
aggregation above a per-task number of groups, returned minority values for some keys.)

Approximate: ``approx_top_k`` (a frequent-items sketch, which also counts null), for an
answer within the sketch's error bound at a fixed memory per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def modal_attributes(lines: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per ``key`` with the most frequent value of each attribute (all strings)."""
    pairs = F.array(*[F.struct(F.lit(a).alias("_attr"), F.col(a).cast("string").alias("_value")) for a in attributes])
    stacked = lines.select(F.col(key), F.inline(pairs))
    counts = stacked.groupBy(key, "_attr", "_value").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.struct(
        (-F.col("_n")).alias("neg_count"), F.col("_value").isNotNull().alias("not_null"), F.col("_value").alias("v")
    )
    best = counts.groupBy(key, "_attr").agg(F.min(rank)["v"].alias("_value"))
    return best.groupBy(key).agg(*[F.max(F.when(F.col("_attr") == F.lit(a), F.col("_value"))).alias(a) for a in attributes])


def approx_modal(c: Column | str, max_items_tracked: int = 10000) -> Column:
    """Approximately most frequent value of ``c`` (null counts), from a top-count sketch."""
    c = F.col(c) if isinstance(c, str) else c
    sketch = F.call_function("approx_top_k", c, F.lit(1), F.lit(max_items_tracked))
    return F.get(sketch, 0)["item"]

