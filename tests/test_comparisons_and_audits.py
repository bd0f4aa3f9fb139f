"""Period comparisons, audits and the forecast on the hand-built event log, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfunnel.functions.segments import load_rules
from shopfunnel.plans import audits as A
from shopfunnel.plans import forecast as FC

from . import fixtures

START, END = dt.date(2024, 1, 8), dt.date(2024, 1, 14)


@pytest.fixture(scope="module")
def log(spark):
    return fixtures.events(spark)


@pytest.fixture(scope="module")
def rules(spark):
    return load_rules(fixtures.rules(spark))


@pytest.fixture(scope="module")
def two_weeks(log):
    return log.where("table_suffix between '20240101' and '20240114'")


@pytest.fixture(scope="module")
def late(log):
    """The order of January 3rd, delivered two days late."""
    return log.where("ecommerce.transaction_id = 'T1'").withColumn("table_suffix", F.lit("20240105"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_late_deliveries(log, late):
    both = log.union(late)
    assert rows(A.late_rows_audit(both)) == [("20240105", "20240103", 2, 1, 1)]
    assert rows(A.shard_profile(both).where("table_suffix in ('20240105', '20240108')")) == [
        ("20240105", "purchase", 1, 1, "20240103", "20240103", 1),
        ("20240108", "purchase", 2, 0, "20240108", "20240108", 1),
        ("20240108", "session_start", 2, 0, "20240108", "20240108", 2),
        ("20240108", "view_item", 2, 0, "20240108", "20240108", 2),
    ]


def test_copies_count_across_shards(log, late):
    assert rows(A.repeated_rows_audit(log.union(late))) == [("20240103", 2, 1, 1), ("20240108", 6, 5, 1)]


def test_restatement_by_a_late_order(log, late, rules):
    moved = log.where("not (event_name = 'purchase' and table_suffix = '20240103')").union(late)
    assert rows(A.late_restatement(moved, rules)) == [("2024-01-03", "kayaks", 0, 0, 0, 1, 0.0, 50.0)]


def test_missing_session_keys(log):
    assert rows(A.session_key_gaps(log)) == [("20240109", "no_session_param", 1), ("20240109", "no_user", 1)]


def test_label_variants(log):
    other = log.where("table_suffix = '20240115'").withColumn("items", F.transform("items", lambda i: i.withField("item_category", F.lit("camping "))))
    assert A.label_variants(log).count() == 0
    assert rows(A.label_variants(log.union(other))) == [("item_category", "CAMPING", ["CAMPING", "camping "], 8)]


def test_refunds_and_orders(log, late):
    refund = late.withColumn("items", F.transform("items", lambda i: i.withField("item_revenue", F.lit(-12.5))))
    assert A.refund_lines(log).count() == 0
    assert rows(A.refund_lines(refund.union(refund))) == [("2024-01-03", "Kayaks", 2, -25.0)]
    assert rows(A.order_line_reconciliation(log)) == [("T1", 1, 55.0, 50.0, 5.0), ("T2", 2, 660.0, 600.0, 60.0)]
    assert rows(A.duplicate_purchases(log)) == [("T2", 2, 1, "20240108", "20240108", 660.0, 330.0)]


def test_forecast_follows_last_year_and_growth(spark):
    monday = dt.date(2024, 1, 1)
    weeks = [monday + dt.timedelta(7 * k) for k in range(104)]
    data = [(w, "tents", 100 if w.year == 2024 else 200) for w in weeks] + [(dt.date(2025, 12, 1), "new", 5)]
    weekly = spark.createDataFrame(data, "week date, segment string, sessions long")
    got = FC.segment_forecast(weekly, dt.date(2025, 12, 29)).collect()
    tested, ahead = ([r for r in got if r.kind == kind] for kind in ("backtest", "forecast"))
    assert {r.segment for r in got} == {"tents"}
    assert [r.week for r in sorted(tested)] == [d.isoformat() for d in weeks[-8:]]
    assert all(r.sessions == 200 and r.predicted == pytest.approx(200) for r in tested)
    assert (min(r.week for r in ahead), max(r.week for r in ahead), len(ahead)) == ("2025-12-29", "2026-02-16", 8)
    assert all(r.sessions is None and r.predicted > 0 for r in ahead)


def test_forecast_of_nothing_is_empty_and_of_no_year_is_the_average(spark, log, rules):
    weekly = FC.weekly_segment_sessions(log.where("table_suffix <= '20240114'"), rules)
    assert rows(weekly) == [
        (dt.date(2023, 1, 9), "tents", 1),
        (dt.date(2024, 1, 1), "tents", 1),
        (START, "climbing", 1),
        (START, "tents", 2),
    ]
    assert FC.segment_forecast(weekly.limit(0), START).count() == 0
    got = FC.predict_weeks(weekly, dt.date(2024, 1, 15), 1)
    assert [r.predicted for r in got.where("segment = 'climbing'").collect()] == [0.125]
