"""Column helpers: white space, labels, session keys, money, calendar, rules."""

from __future__ import annotations

import datetime as dt


from shopfunnel.functions import dates
from shopfunnel.functions.events import money_sum, session_key
from shopfunnel.functions.segments import load_rules, with_segment
from shopfunnel.functions.text import canonical, clean_label, first_word, strip
from shopfunnel.sources.schema import EVENT_SCHEMA, narrow_schema

from . import fixtures


def test_strip_removes_unicode_white_space_and_keeps_inner_text(spark):
    df = spark.createDataFrame([("\t Camping 　",), ("  ",), (None,), ("Road  Bikes",)], "s string")
    got = [r[0] for r in df.select(strip("s")).collect()]
    assert got == ["Camping", "", None, "Road  Bikes"]


def test_clean_label_and_canonical(spark):
    df = spark.createDataFrame([(" TENTS ",), ("",), (None,), ("straße",)], "s string")
    out = df.select(clean_label("s").alias("c"), canonical("s").alias("u")).collect()
    assert [r.c for r in out] == ["TENTS", "(not set)", "(not set)", "straße"]
    assert out[3].u == "STRASSE"


def test_first_word(spark):
    df = spark.createDataFrame([(" Alto Tent ",), ("  ",), (None,)], "s string")
    assert [r[0] for r in df.select(first_word("s")).collect()] == ["Alto", "", None]


def test_session_key_takes_the_first_integer_parameter(spark):
    params = [("k", (None, 5, None, None)), ("ga_session_id", (None, 11, None, None)), ("ga_session_id", (None, 12, None, None))]
    no_int = [("ga_session_id", ("11", None, None, None)), ("ga_session_id", (None, 12, None, None))]
    schema = narrow_schema(["user_pseudo_id", "event_params"])
    df = spark.createDataFrame([(params, "u"), (params, None), (no_int, "u"), ([], "u")], schema)
    assert [r[0] for r in df.select(session_key()).collect()] == ["u-11", None, None, None]


def test_money_rounds_half_away_from_zero_on_exact_sums(spark):
    df = spark.createDataFrame([(1, 1.005), (2, -1.005), (3, 0.1), (3, 0.2), (4, None)], "g int, x double")
    got = dict(df.groupBy("g").agg(money_sum("x").alias("m")).collect())
    assert got == {1: 1.01, 2: -1.01, 3: 0.3, 4: 0.0}


def test_calendar_windows():
    cal = dates.calendar("2026-07-14", "2023-04-03")
    assert (cal.cur_start, cal.cur_end, cal.prev_start) == (dt.date(2026, 7, 6), dt.date(2026, 7, 12), dt.date(2026, 6, 29))
    assert cal.breakdown_start == dt.date(2026, 6, 15)
    assert dates.calendar("2024-01-14").cur_start == dt.date(2024, 1, 1)
    assert dates.calendar("2024-01-15").cur_start == dt.date(2024, 1, 8)
    assert dates.calendar("2025-12-31").full_weeks(104) == (dt.date(2024, 1, 1), dt.date(2025, 12, 28))
    assert dates.prior_period(dt.date(2025, 12, 1), dt.date(2025, 12, 28)) == (dt.date(2025, 11, 3), dt.date(2025, 11, 30))
    assert dates.snap_to_weeks(dt.date(2025, 12, 3), dt.date(2025, 12, 24)) == (dt.date(2025, 12, 1), dt.date(2025, 12, 28))


def test_rules_are_ordered_by_position_and_compared_stripped_and_upper_cased(spark):
    rules = load_rules(fixtures.rules(spark))
    assert rules.fields == ("item_category", "item_category2")
    df = spark.createDataFrame(
        [(0, " Climbing ", "Tents"), (1, "x", "\ttents "), (2, "x", "KAYAKS"), (3, None, None), (4, "x", "Tent")],
        "id int, item_category string, item_category2 string",
    )
    assert [r.segment for r in with_segment(df, rules).orderBy("id").collect()] == ["climbing", "tents", "kayaks", None, None]


def test_narrow_schema_keeps_only_named_leaves():
    s = narrow_schema(["items.item_name", "ecommerce.transaction_id", "event_date"])
    assert s.simpleString() == (
        "struct<event_date:string,items:array<struct<item_name:string>>,ecommerce:struct<transaction_id:string>>"
    )
    assert narrow_schema([f.name for f in EVENT_SCHEMA.fields]) == EVENT_SCHEMA
