"""The reports on a hand-built event log, against rows worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopfunnel.functions.dates import calendar, suffix
from shopfunnel.functions.segments import load_rules
from shopfunnel.plans import reports as R

from . import fixtures


@pytest.fixture(scope="module")
def fx(spark):
    ev = fixtures.events(spark)
    cal = calendar(fixtures.AS_OF, fixtures.HIST_START)

    def window(lo, hi):
        return ev.where(F.col("table_suffix").between(suffix(lo), suffix(hi)))

    return {"events": ev, "cal": cal, "rules": load_rules(fixtures.rules(spark)), "window": window}


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly_category(fx):
    cal = fx["cal"]
    got = R.weekly_category(fx["window"](cal.hist_start, cal.cur_end))
    assert rows(got, *got.columns) == [
        ("2023-01-09", "CAMPING", 1, 1, 0, 0, 0.0),
        ("2024-01-01", "(not set)", 0, 0, 1, 1, 50.0),
        ("2024-01-01", "CAMPING", 1, 1, 0, 0, 0.0),
        ("2024-01-08", "(not set)", 0, 0, 0, 1, 0.0),
        ("2024-01-08", "BOATS", 0, 2, 0, 0, 0.0),
        ("2024-01-08", "CAMPING", 2, 1, 1, 4, 400.0),
        ("2024-01-08", "climbing", 1, 1, 1, 2, 200.0),
    ]


def test_weekly_subcategory_folds_all_but_the_top_label(fx):
    cal = fx["cal"]
    got = R.weekly_subcategory(fx["window"](cal.hist_start, cal.cur_end), n=1)
    assert rows(got, *got.columns) == [
        ("2023-01-09", "Tents", 1, 1, 0, 0, 0.0),
        ("2024-01-01", "Other", 0, 0, 1, 1, 50.0),
        ("2024-01-01", "Tents", 1, 1, 0, 0, 0.0),
        ("2024-01-08", "Other", 0, 2, 0, 1, 0.0),
        ("2024-01-08", "Tents", 2, 2, 1, 6, 600.0),
    ]


def test_monthly_sessions_keeps_groups_without_sessions(fx):
    cal = fx["cal"]
    got = R.monthly_sessions(fx["window"](cal.hist_start, cal.cur_end))
    assert rows(got, "month", "category", "sessions") == [(1, "BOATS", 0), (1, "CAMPING", 3), (1, "climbing", 1)]


def test_daily_segment_uses_rule_order(fx):
    cal = fx["cal"]
    got = R.daily_segment(fx["window"](cal.hist_start, cal.cur_end), fx["rules"])
    assert rows(got, *got.columns) == [
        ("2023-01-10", "tents", 1, 0, 0, 0.0),
        ("2024-01-03", "kayaks", 0, 1, 1, 50.0),
        ("2024-01-07", "tents", 1, 0, 0, 0.0),
        ("2024-01-08", "climbing", 1, 1, 2, 200.0),
        ("2024-01-08", "tents", 2, 1, 4, 400.0),
        ("2024-01-10", "kayaks", 0, 0, 1, 0.0),
    ]


def test_items_week_over_week_null_brand_wins_and_idle_items_drop(fx):
    cal = fx["cal"]
    got = R.items_two_periods(fx["window"](cal.prev_start, cal.cur_end), fx["rules"], cal.cur_start, 1500)
    assert rows(got, *got.columns) == [
        ("Alto Tent", "A1", "CAMPING", "Tents", None, "tents", 2, 1, 4, 400.0, 1, 0, 0, 0.0),
        ("Nod Kayak", "M1", "(not set)", "Kayaks", "Dozy", "kayaks", 0, 0, 1, 0.0, 0, 1, 1, 50.0),
        ("Reed Rope", "G1", "climbing", "Tents", None, "climbing", 1, 1, 2, 200.0, 0, 0, 0, 0.0),
    ]


def test_items_cut_keeps_the_viewed_item_first(fx):
    cal = fx["cal"]
    got = R.items_two_periods(fx["window"](cal.prev_start, cal.cur_end), fx["rules"], cal.cur_start, 1)
    assert [r.item_name for r in got.collect()] == ["Alto Tent"]


def test_segment_breakdown(fx):
    cal = fx["cal"]
    got = R.segment_breakdown(fx["window"](cal.breakdown_start, cal.cur_end), fx["rules"])
    assert rows(got, *got.columns) == [
        ("2024-01-03", "kayaks", "Dozy", "Kayaks", 50.0),
        ("2024-01-08", "climbing", "Reed", "Tents", 200.0),
        ("2024-01-08", "tents", "Alto", "Tents", 400.0),
    ]


def test_daily_channel(fx):
    cal = fx["cal"]
    got = R.daily_channel(fx["window"](cal.channel_start, cal.cur_end))
    assert rows(got, *got.columns) == [
        ("2024-01-03", "Email", 0, 1, 55.0),
        ("2024-01-08", "Email", 1, 1, 660.0),
        ("2024-01-08", "Unassigned", 1, 0, 0.0),
        ("2024-01-10", "", 0, 0, 0.0),
    ]


def test_no_events_give_no_rows_and_the_same_columns(fx):
    cal = fx["cal"]
    empty = fx["events"].where(F.lit(False))
    full = R.weekly_category(fx["window"](cal.hist_start, cal.cur_end))
    got = R.weekly_category(empty)
    assert got.count() == 0 and got.schema == full.schema
