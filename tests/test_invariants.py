"""Invariants: unique report keys, totals kept by the 'Other' fold, and results independent
of how the input is partitioned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopfunnel import jobs
from shopfunnel.plans import reports as R

KEYS = {
    "weekly_category": ["week", "category"],
    "weekly_subcategory": ["week", "subcategory"],
    "monthly_sessions": ["month", "category"],
    "daily_segment": ["day", "segment"],
    "items_week_over_week": ["item_name"],
    "segment_breakdown": ["day", "segment", "product_range", "subcategory"],
    "daily_channel": ["day", "channel"],
    "period_request_answers": ["request_id"],
    "label_variants": ["field", "canonical"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_report_keys_are_unique(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "odd"))
    assert df.count() == df.select(*KEYS[name]).distinct().count()


def test_other_fold_keeps_weekly_totals(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    measures = ["sessions", "items_viewed", "transactions", "units"]

    def totals(df):
        return {r.week: tuple(r[m] for m in measures) for r in df.groupBy("week").agg(*[F.sum(m).alias(m) for m in measures]).collect()}

    assert totals(jobs.weekly_subcategory(spark, data_dir)) == totals(jobs.weekly_subcategory_all(spark, data_dir))


def test_partitioning_of_the_input_changes_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rules = jobs.rules_of(spark, data_dir)
    events = jobs._history(spark, data_dir, R.segment_report_fields(rules))
    shuffled = events.repartition(13, F.rand(7))
    assert sorted(R.daily_segment(events, rules).collect()) == sorted(R.daily_segment(shuffled, rules).collect())
    wc = jobs._history(spark, data_dir, R.WEEKLY_CATEGORY_FIELDS)
    assert sorted(R.weekly_category(wc).collect()) == sorted(R.weekly_category(wc.repartition(5)).collect())
