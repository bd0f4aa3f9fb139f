"""Sorted outputs: the sorted report and the item cut keep their documented order."""

from __future__ import annotations

import os

from shopfunnel import jobs


def test_sort_report_is_in_key_order(spark, data_root):
    rows = [(r.week, r.category) for r in jobs.sort_report(spark, os.path.join(data_root, "sf0.01")).collect()]
    assert rows == sorted(rows)


def test_items_are_cut_in_ranking_order(spark, data_root):
    rows = jobs.items_week_over_week(spark, os.path.join(data_root, "sf0.01")).collect()
    keys = [(-r.sessions, -r.revenue, r.item_name) for r in rows]
    assert keys == sorted(keys) and len(rows) <= 1500
    assert all(r.sessions > 0 or r.revenue > 0 or r.revenue_prev > 0 for r in rows)


def test_top_labels_are_ranked(spark, data_root):
    rows = jobs.top_labels(spark, os.path.join(data_root, "sf0.01")).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.revenue, r.first_week, r.subcategory) for r in rows]
    assert keys == sorted(keys)
