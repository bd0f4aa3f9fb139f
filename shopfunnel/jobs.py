"""Entry points: one function per report, taking ``(spark, data_dir)``.

``data_dir`` holds the export as ``site_events.parquet`` (a file, or a folder partitioned by
``table_suffix``), the ``focus_rules.parquet`` table and the ``period_requests.parquet``
table. Each job applies the dashboard's standard parameters: reports as of 2025-12-31 with
history from 2023-04-03. Call the functions in ``plans`` directly for other parameters.
Jobs that write (ingest, sink, refreshes, streams) write into a new folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import Calendar, calendar, iso, snap_to_weeks, suffix, week_of
from .functions.segments import Rules, load_rules
from .operators import lines as L
from .operators.funnel import funnel, merge_metrics, ordered
from .plans import anomalies as AN
from .plans import audits as A
from .plans import blocks as B
from .plans import buyers as BUY
from .plans import comparisons as C
from .plans import forecast as FC
from .plans import incremental as INC
from .plans import paths as PATH
from .plans import period_store as PS
from .plans import products as P
from .plans import refresh as REF
from .plans import reports as R
from .plans import requests as Q
from .plans import visits as V
from .session import new_work_dir, written
from .sources import ingest as ING
from .sources import sink as SINK
from .sources import store as STORE
from .sources.events import read_events, read_focus_rules, read_period_requests
from .sources.events import scan_date_range as scan_shards

AS_OF = dt.date(2025, 12, 31)
HIST_START = dt.date(2023, 4, 3)
#: Full weeks in the focus tabs' weekly series.
FOCUS_WEEKS = 56


def events_path(data_dir: str) -> str:
    return os.path.join(data_dir, "site_events.parquet")


def rules_path(data_dir: str) -> str:
    return os.path.join(data_dir, "focus_rules.parquet")


def requests_path(data_dir: str) -> str:
    return os.path.join(data_dir, "period_requests.parquet")


def default_calendar() -> Calendar:
    return calendar(AS_OF, HIST_START)


def rules_of(spark: SparkSession, data_dir: str) -> Rules:
    return load_rules(read_focus_rules(spark, rules_path(data_dir)))


def _history(spark: SparkSession, data_dir: str, fields) -> DataFrame:
    cal = default_calendar()
    return read_events(spark, events_path(data_dir), cal.hist_start, cal.cur_end, fields)


# --- the seven dashboard reports ------------------------------------------------------------


def weekly_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_category(_history(spark, data_dir, R.WEEKLY_CATEGORY_FIELDS))


def weekly_subcategory_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_subcategory_all(_history(spark, data_dir, R.WEEKLY_SUBCATEGORY_FIELDS))


def weekly_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_subcategory(_history(spark, data_dir, R.WEEKLY_SUBCATEGORY_FIELDS), 40)


def top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_subcategories(_history(spark, data_dir, R.WEEKLY_SUBCATEGORY_FIELDS), 40)


def monthly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_sessions(_history(spark, data_dir, R.MONTHLY_FIELDS))


def daily_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_of(spark, data_dir)
    return R.daily_segment(_history(spark, data_dir, R.segment_report_fields(rules)), rules)


def items_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_of(spark, data_dir)
    cal = default_calendar()
    events = read_events(spark, events_path(data_dir), cal.prev_start, cal.cur_end, R.items_fields(rules))
    return R.items_two_periods(events, rules, cal.cur_start, 1500)


def segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_of(spark, data_dir)
    cal = default_calendar()
    events = read_events(spark, events_path(data_dir), cal.breakdown_start, cal.cur_end, R.breakdown_fields(rules))
    return R.segment_breakdown(events, rules)


def daily_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = default_calendar()
    events = read_events(spark, events_path(data_dir), cal.channel_start, cal.cur_end, R.CHANNEL_FIELDS)
    return R.daily_channel(events)


# --- approximate variants ---------------------------------------------------------------------


def weekly_category_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_category_approx(_history(spark, data_dir, R.WEEKLY_CATEGORY_FIELDS))


def monthly_sessions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_sessions_approx(_history(spark, data_dir, R.MONTHLY_FIELDS))


def daily_channel_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = default_calendar()
    events = read_events(spark, events_path(data_dir), cal.channel_start, cal.cur_end, R.CHANNEL_FIELDS)
    return R.daily_channel_approx(events)


# --- shared bases -------------------------------------------------------------------------------


def scan_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_shards(spark, events_path(data_dir), "20251201", "20251228")


def event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.event_facts(read_events(spark, events_path(data_dir), fields=L.EVENT_FACT_FIELDS))


def item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_of(spark, data_dir)
    fields = sorted({*L.LINE_EVENT_FIELDS, *L.ITEM_FIELDS, *R.segment_report_fields(rules)})
    out = L.item_lines(read_events(spark, events_path(data_dir), fields=fields), rules)
    return out.select(
        "table_suffix", "day", "event_name", "session_key", "transaction_id", "item_id", "item_name_raw",
        "item_name", "category", "subcategory", "brand", "units", "revenue", "segment",
    )


def _all_named_lines(spark: SparkSession, data_dir: str):
    rules = rules_of(spark, data_dir)
    events = read_events(spark, events_path(data_dir), fields=R.items_fields(rules))
    return R.named_item_lines(events, rules)


def item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.item_attributes(_all_named_lines(spark, data_dir)).select("item_name", *R.ITEM_ATTRIBUTES)


def item_attributes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.item_attributes(_all_named_lines(spark, data_dir), approximate=True).select(
        "item_name", *R.ITEM_ATTRIBUTES
    )


# --- audits ---------------------------------------------------------------------------------------


def _all_events(spark: SparkSession, data_dir: str, fields=None) -> DataFrame:
    return read_events(spark, events_path(data_dir), fields=fields)


def shard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.shard_profile(_all_events(spark, data_dir, ["event_date", "event_name", "user_pseudo_id"]))


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_rows_audit(_all_events(spark, data_dir, ["event_date", "event_name"]))


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.repeated_rows_audit(_all_events(spark, data_dir))


def session_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.session_key_gaps(_all_events(spark, data_dir, ["event_date", "user_pseudo_id", "event_params.key", "event_params.value.int_value"]))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.label_variants(_all_events(spark, data_dir, ["items.item_category", "items.item_category2", "items.item_brand"]))


def segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.segment_map(_all_events(spark, data_dir, ["items.item_category", "items.item_category2"]), rules_of(spark, data_dir))


def refund_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.refund_lines(_all_events(spark, data_dir, ["event_date", "event_name", "items.item_category2", "items.item_revenue"]))


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_name", "ecommerce.transaction_id", "ecommerce.purchase_revenue", "items.item_revenue"]
    return A.order_line_reconciliation(_all_events(spark, data_dir, fields))


def duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_date", "event_timestamp", "event_name", "ecommerce.transaction_id", "ecommerce.purchase_revenue"]
    return A.duplicate_purchases(_all_events(spark, data_dir, fields))


def late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_of(spark, data_dir)
    return A.late_restatement(_history(spark, data_dir, R.segment_report_fields(rules)), rules)


def late_share_by_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each report's last full week that late shards delivered."""
    rules, cal = rules_of(spark, data_dir), default_calendar()
    fields = sorted({*R.items_fields(rules), *R.CHANNEL_FIELDS})
    week = _all_events(spark, data_dir, fields).where(F.col("event_date").between(suffix(cal.cur_start), suffix(cal.cur_end)))
    return A.late_share_by_report(week, rules, cal.cur_start)


# --- visits and products ------------------------------------------------------------------------


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.session_facts(_all_events(spark, data_dir, V.VISIT_FIELDS))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.channel_attribution(_all_events(spark, data_dir, V.TOUCH_FIELDS))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.bought_together(_all_events(spark, data_dir, P.BASKET_FIELDS))


def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_identity(_all_events(spark, data_dir, P.IDENTITY_FIELDS))


# --- buyers -------------------------------------------------------------------------------------


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long buyers of each category wait before they order again."""
    return BUY.time_to_next_order(_all_events(spark, data_dir, BUY.WAIT_FIELDS))


def next_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sub-categories buyers go on to buy in later orders."""
    return BUY.next_purchases(_all_events(spark, data_dir, BUY.NEXT_FIELDS))


def price_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices paid beside the prices last shown before the order."""
    return BUY.price_at_order(_all_events(spark, data_dir, BUY.PRICE_FIELDS))


def path_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue by how many orders would be lost without each channel."""
    return PATH.path_attribution(_all_events(spark, data_dir, V.TOUCH_FIELDS))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category's sessions or orders break with their usual level."""
    cal = default_calendar()
    return AN.daily_anomalies(_history(spark, data_dir, R.WEEKLY_CATEGORY_FIELDS), cal.hist_start + dt.timedelta(days=56), cal.cur_end)


# --- periods and comparisons ------------------------------------------------------------------

PERIOD_START = dt.date(2025, 12, 1)
PERIOD_END = dt.date(2025, 12, 28)


def _between(spark: SparkSession, data_dir: str, lo: dt.date, hi: dt.date, fields) -> DataFrame:
    return read_events(spark, events_path(data_dir), lo, hi, fields)


def period_select(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = C.period_bounds(default_calendar(), weeks=4)
    return R.weekly_category(_between(spark, data_dir, start, end, R.WEEKLY_CATEGORY_FIELDS))


def channel_period_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily channel report for the last 13 full weeks."""
    start, end = C.period_bounds(default_calendar(), weeks=13)
    return R.daily_channel(_between(spark, data_dir, start, end, R.CHANNEL_FIELDS))


def breakdown_period_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily segment breakdown for the last 13 full weeks."""
    rules = rules_of(spark, data_dir)
    start, end = C.period_bounds(default_calendar(), weeks=13)
    return R.segment_breakdown(_between(spark, data_dir, start, end, R.breakdown_fields(rules)), rules)


def first_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product attributes of the last full week, filled from the week before."""
    cal = default_calendar()
    lines = _all_named_lines(spark, data_dir).where(F.col("table_suffix").between(f"{cal.prev_start:%Y%m%d}", f"{cal.cur_end:%Y%m%d}"))
    return R.first_nonempty(lines, cal.cur_start)


def _category_vs_prior(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    lo, start, end = C.comparison_window(start, end)
    fields = [*R.LINE_EVENT_FIELDS, "items.item_category", "items.quantity", "items.item_revenue"]
    return C.category_vs_prior(_between(spark, data_dir, lo, end, fields), start)


def period_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return _category_vs_prior(spark, data_dir, PERIOD_START, PERIOD_END)


def period_week_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = snap_to_weeks(dt.date(2025, 12, 3), dt.date(2025, 12, 24))
    return _category_vs_prior(spark, data_dir, start, end)


def segment_period_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_of(spark, data_dir)
    lo, start, end = C.comparison_window(PERIOD_START, PERIOD_END)
    return C.segment_vs_prior(_between(spark, data_dir, lo, end, R.segment_report_fields(rules)), rules, start)


def channel_period_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, start, end = C.comparison_window(PERIOD_START, PERIOD_END)
    return C.channel_vs_prior(_between(spark, data_dir, lo, end, R.CHANNEL_FIELDS), start)


def items_period_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_of(spark, data_dir)
    lo, start, end = C.comparison_window(PERIOD_START, PERIOD_END)
    return R.items_two_periods(_between(spark, data_dir, lo, end, R.items_fields(rules)), rules, start, 1500)


def seasonal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = default_calendar().full_weeks(104)
    return C.seasonal_mix(_between(spark, data_dir, start, end, R.MONTHLY_FIELDS))


def yoy_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_yoy(daily_segment(spark, data_dir))


def trailing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    first, last = default_calendar().full_weeks(FOCUS_WEEKS)
    return C.trailing_weeks(_daily_segment_between(spark, data_dir, first, last), first, last)


def segment_weekly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    first, last = default_calendar().full_weeks(FOCUS_WEEKS)
    daily = _daily_segment_between(spark, data_dir, first - dt.timedelta(days=364), last)
    return C.weekly_yoy(daily, first, last - dt.timedelta(days=6))


def _daily_segment_between(spark: SparkSession, data_dir: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """daily_segment over the history window, limited to rows dated in [first_day, last_day].

    The day limit is applied to the raw ``event_date`` text, so it reaches the Parquet reader
    as a row-group filter; the shard window stays the full history, since a row's shard may
    be later than its day.
    """
    rules = rules_of(spark, data_dir)
    events = _history(spark, data_dir, R.segment_report_fields(rules)).where(
        F.col("event_date").between(suffix(first_day), suffix(last_day))
    )
    return R.daily_segment(events, rules)


# --- writing jobs ---------------------------------------------------------------------------------


def ingest_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every shard into a new store under the checkpoint folder; returns shard counts."""
    root = new_work_dir(spark, "ingest")
    return ING.ingest_event_shards(
        spark, events_path(data_dir), os.path.join(root, "store"), os.path.join(root, "quarantine"), mixed=True
    )


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes weekly_category as JSON Lines and returns the files read back."""
    return SINK.round_trip(weekly_category(spark, data_dir), os.path.join(new_work_dir(spark, "sink"), "weekly_category"))


def refresh_all(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, hist_start: dt.date = HIST_START, out_dir: str | None = None
) -> DataFrame:
    """Writes the seven reports and the manifest into ``out_dir`` (by default a new folder); returns the manifest."""
    out_dir = out_dir or new_work_dir(spark, "refresh")
    return REF.refresh_all(spark, events_path(data_dir), rules_of(spark, data_dir), calendar(as_of, hist_start), out_dir)


BACKFILL_DATES = (dt.date(2025, 12, 10), dt.date(2025, 12, 17), dt.date(2025, 12, 24), dt.date(2025, 12, 31))


def refresh_backfill(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[dt.date] = BACKFILL_DATES,
    hist_start: dt.date = dt.date(2024, 1, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Refreshes the dashboard for several run dates, one dated version each; returns their totals."""
    out_dir = out_dir or new_work_dir(spark, "backfill")
    return REF.backfill(spark, events_path(data_dir), rules_of(spark, data_dir), dates, hist_start, out_dir)


def event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files every event once, by the day it happened, in a new store; returns the events' keys."""
    root = new_work_dir(spark, "event-store")
    STORE.add_shards(_all_events(spark, data_dir), root)
    return STORE.read_store(spark, root).select(
        "event_key", "event_date", "event_timestamp", "event_name", "user_pseudo_id", "first_shard", "copies"
    )


def period_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers every dashboard request; reads the shards of the whole request span once."""
    rules = rules_of(spark, data_dir)
    events = read_events(spark, events_path(data_dir), fields=R.segment_report_fields(rules))
    return Q.answer_requests(events, read_period_requests(spark, requests_path(data_dir)), rules)


def period_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the category funnel in daily pieces and answers every period chosen on the dashboard from them."""
    store = os.path.join(new_work_dir(spark, "period-store"), "pieces")
    PS.add_pieces(_all_events(spark, data_dir, R.WEEKLY_CATEGORY_FIELDS), store)
    return PS.answer_periods(spark, store, Q.resolve_periods(read_period_requests(spark, requests_path(data_dir))))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the daily segment report shard batch by shard batch in a new folder."""
    root = new_work_dir(spark, "incremental")
    return INC.incremental_refresh(
        spark, events_path(data_dir), rules_of(spark, data_dir), root, suffix(HIST_START), batch_shards=365
    )


# --- building blocks ------------------------------------------------------------------------------


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_date", "event_name", *[f"items.{f}" for f in (
        "item_id", "item_name", "item_brand", "item_category", "item_category2", "quantity", "item_revenue")]]
    return B.explode_items(_all_events(spark, data_dir, fields))


def event_param(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.event_param(_all_events(spark, data_dir, ["event_date", "event_name", "event_params.key", "event_params.value.int_value"]))


def session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_date", "event_name", "user_pseudo_id", "event_params.key", "event_params.value.int_value"]
    return B.session_keys(_all_events(spark, data_dir, fields))


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.filter_event_type(_all_events(spark, data_dir))


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalize_label(_all_events(spark, data_dir, ["items.item_category"]))


def measure_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_name", "ecommerce.transaction_id", "items.item_name", "items.quantity", "items.item_revenue"]
    return B.measure_defaults(_all_events(spark, data_dir, fields))


def filter_named_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.filter_named_items(_all_events(spark, data_dir, ["event_name", "items.item_name"]))


def product_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.product_range(_all_events(spark, data_dir, ["event_name", "items.item_name", "items.item_brand"]))


def period_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = default_calendar()
    events = read_events(spark, events_path(data_dir), cal.prev_start, cal.cur_end, ["event_date", "event_name", "items.item_name"])
    return B.period_tag(events, cal.cur_start)


def report_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.report_windows(_all_events(spark, data_dir, []), default_calendar())


def scalar_string(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.scalar_string(_all_events(spark, data_dir, ["items.item_name", "items.item_brand"]))


def scalar_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.scalar_date(_all_events(spark, data_dir, ["event_date"]))


def scalar_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_name", "ecommerce.transaction_id", "ecommerce.purchase_revenue"]
    return B.scalar_conditional(_all_events(spark, data_dir, fields))


def scalar_array(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_name", "items.item_id", "items.item_name", "event_params.key"]
    return B.scalar_array(_all_events(spark, data_dir, fields))


def nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_name", "ecommerce.transaction_id", "ecommerce.purchase_revenue",
              "session_traffic_source_last_click.cross_channel_campaign.default_channel_group"]
    return B.nested_fields(_all_events(spark, data_dir, fields))


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_of(spark, data_dir)
    fields = sorted({"event_name", "items.item_category", "items.item_category2", *R.segment_fields(rules)})
    return B.segment_rules(_all_events(spark, data_dir, fields), rules)


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.weekly_distinct_counts(_all_events(spark, data_dir, [*R.LINE_EVENT_FIELDS, "items.item_name"]))


def sum_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_date", "event_name", "items.quantity", "items.item_revenue"]
    return B.weekly_rounded_sums(_all_events(spark, data_dir, fields))


def period_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = default_calendar()
    fields = [*R.LINE_EVENT_FIELDS, "items.item_name", "items.quantity", "items.item_revenue"]
    events = read_events(spark, events_path(data_dir), cal.prev_start, cal.cur_end, fields)
    return B.period_pivot(events, cal.cur_start)


def keep_set_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.keep_set_lookup(written(weekly_subcategory_all(spark, data_dir), "weekly-subcategory"), 40)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered(weekly_category(spark, data_dir), ["week", "category"])


def funnel_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """weekly_category built the two-sided way: views and purchases aggregated apart, then
    merged with a full outer join (same rows as the single-pass plan)."""
    lines = L.funnel_lines(_history(spark, data_dir, R.WEEKLY_CATEGORY_FIELDS)).withColumn("week", iso(week_of(F.col("day"))))
    views = funnel(lines.where(F.col("event_name") == L.VIEW), ["week", "category"], ["sessions", "items_viewed"])
    sales = funnel(lines.where(F.col("event_name") == L.PURCHASE), ["week", "category"], ["transactions", "units", "revenue"])
    return merge_metrics(views, sales, ["week", "category"]).select(
        "week", "category", "sessions", "items_viewed", "transactions", "units", "revenue"
    )


def weekly_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each checkout step per week and category, over the history."""
    return R.weekly_step_funnel(_history(spark, data_dir, R.STEP_FIELDS))


def weekly_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly funnel per country over the history."""
    return R.weekly_country(_history(spark, data_dir, R.COUNTRY_FIELDS))


def weekly_device_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sessions, orders and order revenue per device category and channel over the history."""
    return R.weekly_device_channel(_history(spark, data_dir, R.DEVICE_CHANNEL_FIELDS))


def _items_window(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    cal = default_calendar()
    return read_events(spark, events_path(data_dir), cal.prev_start, cal.cur_end, R.items_fields(rules))


def filter_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active items of the last two full weeks (the item report before its cut)."""
    rules = rules_of(spark, data_dir)
    return B.active_items(_items_window(spark, data_dir, rules), default_calendar().cur_start)


def modal_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal attributes of every named item over the last two full weeks."""
    rules = rules_of(spark, data_dir)
    return B.window_attributes(_items_window(spark, data_dir, rules), rules)


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named item of the last two full weeks with measures and attributes, uncut."""
    rules = rules_of(spark, data_dir)
    return B.items_with_attributes(_items_window(spark, data_dir, rules), rules, default_calendar().cur_start)


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat-purchase cohorts of the history, by week of the first order in any shard."""
    cal = default_calendar()
    return R.repeat_purchase_cohorts(read_events(spark, events_path(data_dir), None, cal.cur_end, R.COHORT_FIELDS), cal.hist_start.isoformat())


def segment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly viewing sessions per focus segment, eight weeks ahead and eight weeks in hindsight."""
    rules = rules_of(spark, data_dir)
    fields = [*R.MONTHLY_FIELDS[:-1], *L.segment_fields(rules)]
    weekly = written(FC.weekly_segment_sessions(_all_events(spark, data_dir, fields), rules), "weekly-sessions")
    return FC.segment_forecast(weekly, default_calendar().this_monday)
