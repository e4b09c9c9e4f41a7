"""Plan shape: built-in expressions only, no cartesian products, pruned scans."""

import os
import re

import pytest

from metricseal.operators.metrics import active_users_view
from metricseal.plans import queries as q

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

JOBS = [
    q.governed_values,
    q.golden_values,
    q.variance_pct,
    q.reconciliation_gate,
    q.month_alignment,
    q.prior_period,
    q.check_relationships,
    q.unmatched_refunds,
    q.check_expected_rows,
    q.metric_view_active_users,
    q.approx_mau,
    q.usage_calendar,
    q.governance_gate,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_operators(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(q.dau(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("event_type" not in s and "event_id" not in s for s in schemas)


def test_calendar_filter_reaches_the_event_scan(spark, sf001):
    plan = _plan(q.usage_calendar(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("event_ts" in p for p in pushed)


def test_clustered_fact_prunes_days(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    one = q.clustered_write(spark, sf001).where(F.col("date_day") == dt.date(2026, 1, 15))
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(date_day" in plan and "2026-01-15" in plan
    files = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert files and all("date_day=2026-01-15" in f for f in files)



def test_certificates_read_stored_tables_only(spark, sf001):
    import tempfile

    from metricseal.plans import certify as cert
    from metricseal.sources import raw as rw

    run = cert.certify_metrics(
        spark,
        rw.read_raw_tables(spark, sf001),
        q._registry(spark, sf001),
        q._definitions(spark, sf001),
        q.WORKLOAD,
        tempfile.mkdtemp(prefix="metricseal-lineage-"),
    )
    plan = _plan(run.certificates)
    # The stored certificate table is a plain scan: no recomputation from raw input.
    assert "Exchange" not in plan and "usage_events" not in plan
    gold_plan = _plan(run.golden_values)
    assert "usage_events.parquet" not in gold_plan


def _plan_of_large_tables(spark, job, data_dir) -> str:
    """The plan as it is where no table is small enough to be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return _plan(job(spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_relationship_check_never_gathers_the_rows_of_a_key(spark, sf001):
    plan = _plan_of_large_tables(spark, q.check_relationships, sf001)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_usage_view_groups_by_user_only_to_build_the_fact(spark, sf001):
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", _plan(q.metric_view_active_users(spark, sf001)))
    assert len([k for k in keys if "user_id" in k]) == 2  # before and after the shuffle


def test_usage_view_counts_users_of_repeated_rows_once(spark):
    rows = spark.sql("select id % 3 as user_id, date'2026-01-01' as date_day, 1L as storage_bytes_day from range(7)")
    assert [r.active_users for r in active_users_view(rows).collect()] == [3]


@pytest.mark.parametrize("job", [q.late_arrival_profile, q.usage_restatements], ids=lambda j: j.__name__)
def test_events_meet_their_arrivals_without_sorting(spark, sf001, job):
    plan = _plan_of_large_tables(spark, job, sf001)
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan


def test_sessions_are_read_off_ordered_slots(spark, sf001):
    above_order = _plan(q.usage_sessions(spark, sf001)).split("Window")[0]
    assert "Aggregate" not in above_order
