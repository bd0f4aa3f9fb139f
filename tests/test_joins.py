"""Joins of the reports on small made-up rows, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from shopfunnel import jobs
from shopfunnel.functions.segments import load_rules
from shopfunnel.plans import blocks as B
from shopfunnel.plans import reports as R

from . import fixtures


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_groups_with_views_or_purchases_alone_get_zeros(spark):
    root = tempfile.mkdtemp(prefix="shopfunnel-test-")
    fixtures.events(spark).write.parquet(os.path.join(root, "site_events.parquet"))
    assert rows(jobs.funnel_outer_join(spark, root)) == [
        ("2024-01-01", "(not set)", 0, 0, 1, 1, 50.0),
        ("2024-01-01", "CAMPING", 1, 1, 0, 0, 0.0),
        ("2024-01-08", "(not set)", 0, 0, 0, 1, 0.0),
        ("2024-01-08", "BOATS", 0, 2, 0, 0, 0.0),
        ("2024-01-08", "CAMPING", 2, 1, 1, 4, 400.0),
        ("2024-01-08", "climbing", 1, 1, 1, 2, 200.0),
        ("2024-01-15", "CAMPING", 1, 1, 0, 0, 0.0),
    ]


def test_labels_outside_the_kept_ones_report_as_other(spark):
    weekly = spark.createDataFrame(
        [("2024-01-08", "Tents", 10.0), ("2024-01-01", "Ropes", 4.0), ("2024-01-08", "Ropes", 3.0), ("2024-01-08", "Other", 8.0), ("2024-01-01", "tents", 7.0), ("2024-01-01", "(not set)", 0.0)],
        "week string, subcategory string, revenue double",
    )
    # 'Ropes' and 'tents' both sold for 7 and began in one week, so the label decides.
    assert rows(B.keep_set_lookup(weekly, 3)) == [("(not set)", "Other"), ("Other", "Other"), ("Ropes", "Ropes"), ("Tents", "Tents"), ("tents", "Other")]


def test_items_get_their_attributes_by_name(spark):
    window = fixtures.events(spark).where("table_suffix between '20240101' and '20240114'")
    found = B.items_with_attributes(window, load_rules(fixtures.rules(spark)), dt.date(2024, 1, 8))
    got = {r.item_name: r for r in found.collect()}
    assert set(got) == {"Alto Tent", "Reed Rope", "Lumo Raft", "Nod Kayak"}

    def of(name, *columns):
        return tuple(got[name][c] for c in columns)

    attributes, measures = R.ITEM_ATTRIBUTES, ["sessions", "transactions", "units", "revenue"]
    assert of("Alto Tent", *attributes) == ("A1", "CAMPING", "Tents", None, "tents")
    assert of("Nod Kayak", *attributes) == ("M1", "(not set)", "Kayaks", "Dozy", "kayaks")
    assert of("Lumo Raft", *attributes) == ("L1", "BOATS", "(not set)", None, None)
    assert of("Alto Tent", *measures) == (2, 1, 4, 400.0) and of("Alto Tent", *(f"{m}_prev" for m in measures)) == (1, 0, 0, 0.0)
    assert of("Nod Kayak", *measures) == (0, 0, 1, 0.0) and of("Nod Kayak", *(f"{m}_prev" for m in measures)) == (0, 1, 1, 50.0)
    assert of("Lumo Raft", *measures) == (0, 0, 0, 0.0)


def test_attributes_missing_this_week_come_from_the_week_before(spark):
    now, before = dt.date(2024, 1, 8), dt.date(2024, 1, 7)
    lines = [
        (now, "null now", None, "Camping", "Tents", None, None), (before, "null now", "7", "Boats", "Rafts", "Acme", "tents"),
        (now, "empty now", "", "Camping", "(not set)", "Acme", None), (before, "empty now", "7", "Boats", "Tents", "Dozy", ""),
        (before, "only before", "8", "Boats", "", None, None),
        (now, "empty both", "", "Camping", "Tents", None, None), (before, "empty both", None, "Boats", "Tents", "", None),
    ]
    table = spark.createDataFrame(lines, "day date, item_name string, item_id string, category string, subcategory string, brand string, segment string")
    assert rows(R.first_nonempty(table, now)) == [
        ("empty both", "", "Camping", "Tents", None, None),
        ("empty now", "7", "Camping", "(not set)", "Acme", None),
        ("null now", "7", "Camping", "Tents", "Acme", "tents"),
        ("only before", "8", "Boats", "", None, None),
    ]


def test_focus_series_covers_56_weeks(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    for name in ("trailing_weeks", "segment_weekly_yoy"):
        weeks = {r.week for r in getattr(jobs, name)(spark, data_dir).select("week").collect()}
        assert (min(weeks), max(weeks), len(weeks)) == ("2024-12-02", "2025-12-22", 56)
