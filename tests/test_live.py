"""Live reports stopped half-way and started again, against the same reports over all events."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopfunnel.functions.segments import load_rules
from shopfunnel.plans import reports as R
from shopfunnel.session import STATE_STORE
from shopfunnel.streaming import live
from shopfunnel.streaming.feed import read_event_feed

from . import fixtures

REPORTS = {
    "daily_channel": (lambda feed, rules: live.live_daily_channel(feed), lambda events, rules: R.daily_channel(events)),
    "daily_segment": (live.live_daily_segment, R.daily_segment),
    "weekly_category": (lambda feed, rules: live.live_weekly_category(feed), lambda events, rules: R.weekly_category(events)),
}


@pytest.mark.parametrize("name", REPORTS)
def test_restarted_report_counts_every_event_once(spark, name):
    build, expected = REPORTS[name]
    events, rules = fixtures.events(spark), load_rules(fixtures.rules(spark))
    root = tempfile.mkdtemp(prefix="shopfunnel-live-")
    landing, out, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "checkpoint"))
    spark.conf.set(*STATE_STORE)
    try:
        # A session and an order of January 8th are in both halves.
        for part in ("table_suffix <= '20240108'", "table_suffix >= '20240108'"):
            events.where(part).write.mode("append").partitionBy("table_suffix").parquet(landing)
            live.run_available(build(read_event_feed(spark, landing), rules), checkpoint, live.replace_result_each_batch(out))
    finally:
        spark.conf.unset(STATE_STORE[0])
    got, all_rows = live.read_result(spark, out), expected(events.union(events.where("table_suffix = '20240108'")), rules)
    assert sorted(map(str, got.select(all_rows.columns).collect())) == sorted(map(str, all_rows.collect()))
