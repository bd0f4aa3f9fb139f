"""Plan checks: the shard window reaches the scan, unused nested fields are not read, and no
plan evaluates Python per row or pairs rows without a key."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from shopfunnel import jobs

WINDOWED = [
    "weekly_category",
    "weekly_subcategory_all",
    "monthly_sessions",
    "daily_segment",
    "items_week_over_week",
    "segment_breakdown",
    "daily_channel",
    "period_vs_prior",
    "segment_period_vs_prior",
    "channel_period_vs_prior",
    "seasonal_mix",
    "late_restatement",
    "weekly_step_funnel",
]
WHOLE_TABLE = [
    "item_attributes",
    "label_variants",
    "segment_map",
    "repeated_rows_audit",
    "period_request_answers",
    "yoy_overlay",
    "trailing_weeks",
    "order_line_reconciliation",
]
UNUSED_ITEM_FIELDS = ("item_variant", "item_category3", "price")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", WINDOWED)
def test_window_is_pushed_and_items_are_pruned(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThanOrEqual(table_suffix," in plan and "LessThanOrEqual(table_suffix," in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert read and all(f not in line for line in read for f in UNUSED_ITEM_FIELDS)
    assert not any(f in plan for f in FORBIDDEN)


@pytest.mark.parametrize("name", WHOLE_TABLE)
def test_no_python_and_no_keyless_join(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert not any(f in plan for f in FORBIDDEN)
