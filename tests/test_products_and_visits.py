"""Products, visits, the event store and dated refreshes on small made-up events, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shopfunnel.functions.segments import load_rules
from shopfunnel.operators.links import components
from shopfunnel.plans.audits import late_share_by_report
from shopfunnel.plans.products import bought_together, product_identity
from shopfunnel.plans.refresh import backfill, read_manifest, version_dir
from shopfunnel.plans.requests import answer_requests
from shopfunnel.plans.visits import channel_attribution, session_facts
from shopfunnel.sources.schema import PERIOD_REQUESTS_SCHEMA

from . import fixtures


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_pairs_of_one_order_count_once_however_often_it_is_sent(spark):
    # The order T2 is sent twice and holds two products; the other orders hold one each.
    assert rows(bought_together(fixtures.events(spark))) == [("Alto Tent", "Reed Rope", 1, 1, 1, 2.0)]


def test_products_are_joined_over_ids_and_names(spark):
    pairs = [("3", "a"), ("3", "b"), ("2", " b "), ("2", "c"), ("1", "c"), ("9", "z"), ("9", "z"), ("", "a"), (None, "z"), ("8", " "), ("7", None)]
    one = fixtures.events(spark).limit(1).select(F.explode("items").alias("i"))
    items = spark.createDataFrame(pairs, "id string, name string").crossJoin(F.broadcast(one))
    events = items.select(F.array(F.col("i").withField("item_id", F.col("id")).withField("item_name", F.col("name"))).alias("items"))
    assert rows(product_identity(events)) == [
        ("1", "c", "1", 1), ("2", "b", "1", 1), ("2", "c", "1", 1), ("3", "a", "1", 1), ("3", "b", "1", 1), ("9", "z", "9", 2),
    ]


def test_components_of_a_chain_and_of_no_links(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components(chain)
    assert found.count() == 299 and found.where("component != 0").count() == 0
    assert components(chain.limit(0)).count() == 0


def test_visits(spark):
    got = {r.session_key: r for r in session_facts(fixtures.events(spark)).collect()}
    assert set(got) == {"u1-1", "u1-7", "u1-9", "u2-7", "u2-8", "u3-3", "u4-4"}
    noon = dt.datetime(2024, 1, 7, 12), dt.datetime(2024, 1, 8, 12)
    # Two spellings of one name are two raw names; the order was sent twice.
    assert tuple(got["u1-7"])[3:] == (5, "Email", "/p", 3, 1, 660.0)
    assert (got["u1-7"].ended - got["u1-7"].started) == noon[1] - noon[0]
    assert tuple(got["u3-3"])[3:] == (1, "Unassigned", "/p", 0, 0, 0.0)


def test_orders_without_a_visit_keep_their_own_channel(spark):
    assert rows(channel_attribution(fixtures.events(spark))) == [("2024-01", "Email", 385.0, 385.0, 385.0)]


def test_order_is_shared_by_the_visits_of_ninety_days(spark):
    ev = fixtures.events(spark)
    order = ev.where("ecommerce.transaction_id = 'T1'")
    start = ev.where("event_name = 'session_start' and user_pseudo_id = 'u1'").withColumn("user_pseudo_id", F.lit("u4"))

    def visit(number, days, channel):
        params = F.transform("event_params", lambda p: p.withField("value.int_value", F.lit(number).cast("bigint")))
        click = F.col("session_traffic_source_last_click").withField("cross_channel_campaign.default_channel_group", F.lit(channel))
        at = order.first().event_timestamp - dt.timedelta(days=days)
        return start.withColumns({"event_params": params, "session_traffic_source_last_click": click, "event_timestamp": F.lit(at)})

    visits = visit(1, 91, "Old").union(visit(2, 90, "Search")).union(visit(3, 50, "Email")).union(visit(4, 2, "Email")).union(visit(5, -1, "Later")).union(visit(6, 0, "Direct"))
    assert rows(channel_attribution(order.union(visits))) == [
        ("2024-01", "Direct", 0.0, 55.0, 13.75), ("2024-01", "Email", 0.0, 0.0, 27.5), ("2024-01", "Search", 55.0, 0.0, 13.75),
    ]


def test_late_share(spark):
    ev = fixtures.events(spark).where("event_date between '20240108' and '20240114'")
    late = ev.where("event_name = 'purchase' and event_date = '20240108'").limit(1).withColumns(
        {"table_suffix": F.lit("20240110"), "ecommerce": F.col("ecommerce").withField("transaction_id", F.lit("T8"))}
    )
    got = {(r.report, r.measure): tuple(r)[2:] for r in late_share_by_report(ev.union(late), load_rules(fixtures.rules(spark)), dt.date(2024, 1, 8)).collect()}
    assert len(got) == 23
    assert got["daily_channel", "revenue"] == (990.0, 660.0, 330 / 990)
    assert got["daily_channel", "transactions"] == (2.0, 1.0, 0.5)
    assert got["monthly_sessions", "sessions"][2] == 0


def test_backfill_skips_complete_dates_and_keeps_versions_apart(spark):
    root = tempfile.mkdtemp(prefix="shopfunnel-test-")
    path, out = os.path.join(root, "events"), os.path.join(root, "out")
    fixtures.events(spark).write.parquet(path)
    rules, dates = load_rules(fixtures.rules(spark)), [dt.date(2024, 1, 10), dt.date(2024, 1, 17)]
    got = backfill(spark, path, rules, dates[:1], fixtures.HIST_START, out)
    stamp = read_manifest(spark, version_dir(out, dates[0])).first().generated
    first = rows(got)
    both = backfill(spark, path, rules, dates, fixtures.HIST_START, out)
    assert read_manifest(spark, version_dir(out, dates[0])).first().generated == stamp
    assert [r for r in rows(both) if r[0] == "2024-01-10"] == first
    assert ("2024-01-17", "weekly_category", 7, 5, 650.0) in rows(both) and ("2024-01-17", "segment_breakdown", 3, None, 650.0) in rows(both)
    assert ("2024-01-10", "weekly_category", 3, 2, 50.0) in first


def test_requests_count_a_session_of_two_days_once(spark):
    ask = [
        (1, dt.datetime(2024, 1, 17), "category", None, None, None),
        (2, dt.datetime(2024, 1, 17), "category", " CUSTOM", dt.date(2024, 1, 8), dt.date(2024, 1, 7)),
        (3, dt.datetime(2024, 1, 17), "climbing", "custom", dt.date(2024, 1, 8), dt.date(2024, 1, 8)),
        (4, dt.datetime(2024, 1, 17), "category", "custom", None, dt.date(2024, 1, 8)),
    ]
    asked = spark.createDataFrame([*ask, ask[0]], PERIOD_REQUESTS_SCHEMA)
    # The session u1-7 is seen on the 7th and the 8th.
    got = {r.request_id: tuple(r)[5:] for r in answer_requests(fixtures.events(spark), asked, load_rules(fixtures.rules(spark))).collect()}
    assert got == {
        1: (2, 1, 7, 600.0, 1, 1, 1, 50.0),
        2: (2, 1, 6, 600.0, 0, 0, 0, 0.0),
        3: (1, 1, 2, 200.0, 0, 0, 0, 0.0),
    }
