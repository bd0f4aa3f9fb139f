"""What keeps the work of one task, and the bytes sent between tasks, in step with the input.

The events are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from shopfunnel.functions.segments import load_rules
from shopfunnel.plans.audits import repeated_rows_audit
from shopfunnel.plans.period_store import TASK_SHARDS
from shopfunnel.plans.requests import member_cells
from shopfunnel.plans.visits import session_facts
from shopfunnel.session import dealt

from . import fixtures


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_counted_from_one_scan_and_minus_zero_is_zero(spark):
    log = fixtures.events(spark).where("event_date = '20240103'")
    paid = [log.withColumn("ecommerce", F.col("ecommerce").withField("purchase_revenue", F.lit(x))) for x in (0.0, -0.0, -0.05)]
    got = repeated_rows_audit(paid[0].union(paid[1]).union(paid[2]))
    assert [tuple(r) for r in got.collect()] == [("20240103", 3, 2, 1)]
    assert plan_of(repeated_rows_audit(fixtures.events(spark))).count("Scan ExistingRDD") == 1


def test_members_alike_in_their_nearest_cells_are_only_a_number(spark):
    view = fixtures.events(spark).where("event_date = '20240107'")
    days = {"a": ["20240107", "20240108", "20240109"], "b": ["20240106", "20240107", "20240108", "20240109", "20240110"]}
    rows = [view.withColumns({"user_pseudo_id": F.lit(u), "event_date": F.lit(d), "table_suffix": F.lit(d)}) for u in days for d in days[u]]
    log = rows[0]
    for r in rows[1:]:
        log = log.union(r)
    cells = member_cells(log, load_rules(fixtures.rules(spark))).where("scope = 'ALL' and shard_day = '2024-01-08'")
    assert [r.members for r in cells.collect()] == [2]


def test_tasks_grow_with_the_rows(spark):
    rows = spark.range(10)
    assert dealt(rows, 1_000_000, "id").rdd.getNumPartitions() == 20
    assert dealt(rows, 1095, "id", task_rows=TASK_SHARDS).rdd.getNumPartitions() == 137


def test_visits_are_dealt_out_before_they_are_sorted(spark):
    plan = plan_of(session_facts(fixtures.events(spark)))
    assert "REPARTITION_BY_NUM" in plan.split("SortAggregate")[-1]
