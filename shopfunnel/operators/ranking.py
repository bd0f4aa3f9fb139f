"""Top-N roll-ups: ranked labels, folding the tail into 'Other', and the top item list.

Every ranking here works on already aggregated rows (one per label or item), and takes the
top N with ``orderBy().limit()``, which Spark runs as a per-partition top-N followed by a
merge of N rows per partition (``TakeOrderedAndProject``): no global sort, no single-task
window over the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.events import to_money

OTHER = "Other"


def top_labels(weekly: DataFrame, label: str, n: int = 40, time_key: str = "week") -> DataFrame:
    """Labels ranked by the sum of their (already rounded) revenue over all rows.

    Ties go to the label whose first ``time_key`` is earlier, then to the smaller label in
    binary order. Returns rank (1..n), label, revenue (re-rounded to cents), first_<time_key>.
    """
    first = f"first_{time_key}"
    totals = weekly.groupBy(label).agg(
        F.round(F.sum(to_money("revenue")), 2).alias("_rev"),
        F.min(time_key).alias(first),
    )
    top = totals.orderBy(F.desc("_rev"), F.asc(first), F.asc(label)).limit(n)
    # At most n rows reach this window, so a single ordered partition is cheap.
    w = Window.orderBy(F.desc("_rev"), F.asc(first), F.asc(label))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(label),
        F.col("_rev").cast("double").alias("revenue"),
        F.col(first),
    )


def fold_other(
    weekly: DataFrame,
    label: str,
    keep: DataFrame,
    keys: Sequence[str] = ("week",),
    sum_measures: Sequence[str] = ("sessions", "items_viewed", "transactions", "units"),
    other: str = OTHER,
) -> DataFrame:
    """Relabels every label not in ``keep`` (and a real label equal to ``other``) as ``other``
    and re-sums per (keys, label): counts are added as they are, revenue re-rounded.

    ``keep`` holds at most the top-N labels, a size set by the caller's N rather than by
    the data, so it is broadcast to every task and the relabelling needs no shuffle.
    """
    kept = F.broadcast(keep.select(F.col(label).alias("_kept")).distinct())
    tagged = weekly.join(kept, weekly[label] == kept["_kept"], "left")
    relabelled = tagged.withColumn(
        label,
        F.when(F.col("_kept").isNotNull() & (F.col(label) != F.lit(other)), F.col(label)).otherwise(F.lit(other)),
    )
    return relabelled.groupBy(*keys, label).agg(
        *[F.sum(m).alias(m) for m in sum_measures],
        F.round(F.sum(to_money("revenue")), 2).cast("double").alias("revenue"),
    )


def top_n_with_other(weekly: DataFrame, label: str, n: int = 40, **kw) -> DataFrame:
    """Keeps the top ``n`` labels by revenue and folds all others into 'Other'."""
    keep = top_labels(weekly, label, n)
    return fold_other(weekly, label, keep, **kw)


def top_items(items: DataFrame, n: int = 1500) -> DataFrame:
    """Active items (current sessions, current revenue or previous revenue above 0), then the
    first ``n`` by sessions desc, revenue desc, item_name."""
    active = items.where((F.col("sessions") > 0) | (F.col("revenue") > 0) | (F.col("revenue_prev") > 0))
    return active.orderBy(F.desc("sessions"), F.desc("revenue"), F.asc("item_name")).limit(n)
