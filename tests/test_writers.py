"""Ingest, JSON sink, full refresh and incremental refresh: what they write and how they rerun."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopfunnel import jobs
from shopfunnel.functions.dates import calendar
from shopfunnel.functions.segments import load_rules, with_segment
from shopfunnel.plans import refresh
from shopfunnel.plans import reports as R
from shopfunnel.plans.incremental import append_state, apply_batch, incremental_refresh, stored_report
from shopfunnel.plans.refresh import backfill, read_manifest, read_published, refresh_all
from shopfunnel.sources import versions
from shopfunnel.sources.events import read_events
from shopfunnel.sources.ingest import ingest_event_shards
from shopfunnel.sources.sink import read_report, round_trip, write_report

from . import fixtures


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="shopfunnel-test-")


def test_ingest_quarantines_bad_rows_and_replaces_reloaded_shards(spark):
    ev = fixtures.events(spark)
    # Made-up bad rows, one defect each: an impossible date, a blank and a null event name,
    # and a shard name that is too short.
    one = ev.limit(1)
    bad = (
        one.withColumn("event_date", F.lit("20240230"))
        .unionByName(one.withColumn("event_name", F.lit(" \t")))
        .unionByName(one.withColumn("event_name", F.lit(None).cast("string")))
        .unionByName(one.withColumn("table_suffix", F.lit("2024011")))
    )
    src = os.path.join(_scratch(), "src")
    ev.unionByName(bad).write.parquet(src)
    root = _scratch()
    store, quarantine = os.path.join(root, "store"), os.path.join(root, "q")
    counts = {r.table_suffix: r for r in ingest_event_shards(spark, src, store, quarantine).collect()}
    assert counts["2024011"].rows_quarantined == 1
    assert sum(r.rows_read for r in counts.values()) == ev.count() + 4
    assert sum(r.rows_quarantined for r in counts.values()) == 4
    reasons = {r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {"invalid_event_date", "blank_event_name", "invalid_table_suffix"}
    before = spark.read.parquet(store).count()
    again = ingest_event_shards(spark, src, store, quarantine, lo="20240108", hi="20240108")
    assert again.where(F.col("table_suffix") == "20240108").first().rows_kept == 6
    assert spark.read.parquet(store).count() == before


def test_json_sink_keeps_nulls_and_text_and_replaces_the_folder(spark):
    df = spark.createDataFrame([("Søndervik", None, 1.5), ("Î", "x", None)], "a string, b string, c double")
    path = os.path.join(_scratch(), "out")
    write_report(spark.createDataFrame([("old", "old", 0.0)] * 3, df.schema), path)
    back = round_trip(df, path)
    assert sorted(back.collect()) == sorted(df.collect())
    lines = [line for f in os.listdir(path) if f.endswith(".json") for line in open(os.path.join(path, f), encoding="utf-8")]
    assert len(lines) == 2
    assert json.loads(lines[0]).keys() == {"a", "b", "c"}
    assert any("Søndervik" in line for line in lines)
    empty = os.path.join(_scratch(), "empty")
    write_report(df.where("a = 'none'"), empty)
    back = read_report(spark, empty)
    assert back.count() == 0 and back.schema == df.schema


def test_refresh_writes_reports_then_manifest_and_a_failed_run_keeps_it(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = _scratch()
    rules = jobs.rules_of(spark, data_dir)
    meta = refresh_all(spark, jobs.events_path(data_dir), rules, jobs.default_calendar(), out).first()
    assert (meta.hist_start, meta.cur_start, meta.cur_end, meta.prev_start) == (
        "2023-04-03",
        "2025-12-22",
        "2025-12-28",
        "2025-12-15",
    )
    assert set(meta.focus) == {r.rule_key for r in rules.table.collect()}
    folder = versions.current(spark, out)
    written = sorted(d for d in os.listdir(folder) if not d.startswith((".", "_")))
    assert "manifest" in written and len(written) == 8
    daily = read_published(spark, out, "daily_segment")
    assert daily.count() == jobs.daily_segment(spark, data_dir).count()
    broken = load_rules(fixtures.rules(spark).withColumn("field", F.lit("no_such_field")))
    with pytest.raises(Exception):
        refresh_all(spark, jobs.events_path(data_dir), broken, jobs.default_calendar(), out)
    assert versions.current(spark, out) == folder and read_manifest(spark, out).first() == meta


@pytest.mark.parametrize("done", [3, 7])
def test_run_stopped_at_any_report_leaves_the_old_version_and_is_repeated(spark, monkeypatch, done):
    root = _scratch()
    path, out, date = os.path.join(root, "events"), os.path.join(root, "out"), dt.date(2024, 1, 17)
    fixtures.events(spark).write.parquet(path)
    rules = load_rules(fixtures.rules(spark))
    first = backfill(spark, path, rules, [date], fixtures.HIST_START, out).collect()
    stamp = read_manifest(spark, refresh.version_dir(out, date)).first()
    count = 0

    def stops(*args, **kwargs):
        nonlocal count
        if count == done:
            raise RuntimeError("stopped")
        count += 1
        return write_report(*args, **kwargs)

    monkeypatch.setattr(refresh, "write_report", stops)
    if done == len(refresh.REPORT_KEYS):
        monkeypatch.setattr(refresh, "manifest", None)
    with pytest.raises((RuntimeError, TypeError)):
        backfill(spark, path, rules, [date], fixtures.HIST_START, out, again=True)
    assert read_manifest(spark, refresh.version_dir(out, date)).first() == stamp
    for r in first:
        assert read_published(spark, refresh.version_dir(out, date), r.report).count() == r.rows
    monkeypatch.undo()
    assert sorted(backfill(spark, path, rules, [date], fixtures.HIST_START, out).collect()) == sorted(first)
    assert read_manifest(spark, refresh.version_dir(out, date)).first().generated > stamp.generated


def test_month_is_emptied_when_its_only_shard_loses_its_lines(spark):
    rules, ev, root = load_rules(fixtures.rules(spark)), fixtures.events(spark), _scratch()
    path, out = os.path.join(root, "events"), os.path.join(root, "out")
    ev.write.parquet(path)
    before = {r.day for r in incremental_refresh(spark, path, rules, out, "20230101").collect()}
    assert "2023-01-10" in before
    apply_batch(spark, ev.where("table_suffix = '20230110'").limit(0), rules, out, ["20230110"])
    assert {r.day for r in stored_report(spark, out).collect()} == before - {"2023-01-10"}


def test_incremental_refresh_resumes_and_ignores_replayed_shards(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rules = jobs.rules_of(spark, data_dir)
    root = _scratch()
    path = jobs.events_path(data_dir)
    partial = incremental_refresh(spark, path, rules, root, "20230403", batch_shards=200, max_batches=2)
    assert partial.count() > 0
    final = incremental_refresh(spark, path, rules, root, "20230403", batch_shards=200)
    # A replay of already committed shards must change nothing.
    shards = ["20240102", "20240103"]
    apply_batch(spark, read_events(spark, path, shards[0], shards[-1], R.segment_report_fields(rules)), rules, root, shards)
    expected = R.daily_segment(read_events(spark, path, "20230403", None, R.segment_report_fields(rules)), rules)
    cols = ["day", "segment", "sessions", "transactions", "units", "revenue"]
    assert sorted(final.select(*cols).collect()) == sorted(expected.select(*cols).collect())
    again = incremental_refresh(spark, path, rules, root, "20230403", batch_shards=200)
    assert sorted(again.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_reloaded_shard_replaces_both_sides(spark):
    good = fixtures.events(spark).where("table_suffix = '20240108'")
    bad = good.withColumn("event_name", F.lit(" "))  # made-up bad rows
    root, n = _scratch(), good.count()
    for k, (rows, kept, quarantined) in enumerate(((good.union(bad.limit(1)), n, 1), (good, n, 0), (bad, 0, n))):
        rows.write.parquet(os.path.join(root, f"src{k}"))
        out = ingest_event_shards(spark, os.path.join(root, f"src{k}"), os.path.join(root, "store"), os.path.join(root, "q"), mixed=True)
        assert [tuple(r) for r in out.collect()] == [("20240108", kept + quarantined, kept, quarantined)]


def test_incremental_refresh_after_a_stop_and_a_corrected_shard(spark):
    cols = ["day", "segment", "sessions", "transactions", "units", "revenue"]
    rules, ev, root = load_rules(fixtures.rules(spark)), fixtures.events(spark), _scratch()
    path = os.path.join(root, "events")
    ev.write.parquet(path)

    def expected(rows):
        return sorted(map(str, R.daily_segment(rows, rules).select(*cols).collect()))

    # A batch that stopped after its state was written.
    append_state(ev, rules, os.path.join(root, "out"), "stopped")
    for done in sorted(r[0] for r in ev.select("table_suffix").distinct().collect()):
        got = incremental_refresh(spark, path, rules, os.path.join(root, "out"), "20230101", batch_shards=1, max_batches=1)
        assert sorted(map(str, got.select(*cols).collect())) == expected(ev.where(F.col("table_suffix") <= done))
    # The same shard delivered again without its purchases.
    fixed = ev.where("table_suffix = '20240108' and event_name != 'purchase'")
    apply_batch(spark, fixed, rules, os.path.join(root, "out"), ["20240108"])
    got = incremental_refresh(spark, path, rules, os.path.join(root, "out"), "20230101")
    assert sorted(map(str, got.select(*cols).collect())) == expected(ev.where("table_suffix != '20240108'").unionByName(fixed))


def test_cohorts_date_first_orders_before_the_shown_weeks(spark):
    ev = fixtures.events(spark).where("event_name = 'purchase' and ecommerce.transaction_id = 'T1'")
    later = ev.withColumns({"event_date": F.lit("20240115"), "ecommerce": F.col("ecommerce").withField("transaction_id", F.lit("T9"))})
    assert R.repeat_purchase_cohorts(ev.union(later), "2024-01-08").count() == 0
    assert [r.buyers for r in R.repeat_purchase_cohorts(ev.union(later)).collect()] == [1]


def test_more_than_a_thousand_rules(spark):
    first = fixtures.rules(spark).limit(1)
    many = spark.range(1500).select(*(F.concat(F.lit(f"{c}-"), "id").alias(c) if c in ("rule_key", "match_value") else F.lit("item_category").alias(c) if c == "field" else F.col("id").cast("int").alias(c) if c == "position" else F.lit("x").alias(c) for c in first.columns))
    lines = spark.createDataFrame([("MATCH_VALUE-1400 ",), ("none",), (None,)], "item_category string")
    assert {r.item_category: r.segment for r in with_segment(lines, load_rules(many)).collect()} == {"MATCH_VALUE-1400 ": "rule_key-1400", "none": None, None: None}


def test_calendar_of_the_manifest_follows_an_unsnapped_history_start():
    cal = calendar(dt.date(2025, 12, 31), dt.date(2024, 1, 3))
    assert cal.hist_start == dt.date(2024, 1, 3)

