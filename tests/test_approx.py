"""Approximate queries stay within their stated error against the exact ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopfunnel import jobs


def within(est: int, exact: int) -> bool:
    if exact == 0:
        return est == 0
    if exact < 40:
        return abs(est - exact) <= 2
    return abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize(
    "name,keys,measures",
    [
        ("weekly_category", ["week", "category"], ["sessions", "items_viewed"]),
        ("monthly_sessions", ["month", "category"], ["sessions"]),
        ("daily_channel", ["day", "channel"], ["sessions", "transactions"]),
    ],
)
def test_estimates_within_tolerance(spark, data_root, name, keys, measures):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {tuple(r[k] for k in keys): r for r in getattr(jobs, name)(spark, data_dir).collect()}
    approx = {tuple(r[k] for k in keys): r for r in getattr(jobs, name + "_approx")(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for m in measures:
        ok = sum(within(approx[k][m], exact[k][m]) for k in exact)
        assert ok >= 0.99 * len(exact), m
    exact_cols = getattr(jobs, name)(spark, data_dir).columns
    assert getattr(jobs, name + "_approx")(spark, data_dir).columns == exact_cols


def test_approximate_attributes_are_near_the_top_count(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    lines = jobs._all_named_lines(spark, data_dir)
    approx = jobs.item_attributes_approx(spark, data_dir)
    for attr in ("item_id", "category", "subcategory", "brand", "segment"):
        counts = lines.groupBy("item_name", F.col(attr).alias("v")).count()
        per_item = counts.groupBy("item_name").agg(F.max("count").alias("top"), F.sum("count").alias("n"))
        chosen = approx.select("item_name", F.col(attr).alias("chosen"))
        joined = chosen.join(counts, "item_name").where(F.col("chosen").eqNullSafe(F.col("v")))
        checked = per_item.join(joined.select("item_name", "count"), "item_name", "left")
        bad = checked.where(F.coalesce("count", F.lit(0)) < F.col("top") - F.ceil(F.col("n") * 0.01))
        assert bad.count() == 0, attr
