"""End to end on a small, clean, made-up dataset.

On clean data every metric certifies, every data check passes, the planted
definition bug fails only net revenue and names its cause, and the daily run
gets through all four steps. Metric definitions and the registry are the
shipped ones, read from the test tables.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from metricseal.plans import certify as cert
from metricseal.plans.daily_run import daily_certification_run
from metricseal.plans.proof import planted_bug_proof
from metricseal.plans.queries import WORKLOAD
from metricseal.sources import raw as rw

N_USERS = 30
N_PAYERS = 12


@pytest.fixture(scope="module")
def clean_dir(spark, data_root):
    folder = tempfile.mkdtemp(prefix="metricseal-clean-")
    users = spark.range(N_USERS).select(
        (F.col("id") + 5000).alias("user_id"),
        F.lit(dt.date(2025, 1, 1)).alias("signup_date"),
        F.lit("DE").alias("country"),
        F.lit("organic").alias("acquisition_channel"),
    )
    days = WORKLOAD.calendar_days
    # Each user is active every third day, shifted by user, so every day of the
    # calendar has activity, including the as-of date.
    events = (
        spark.range(N_USERS * days)
        .select((F.col("id") % N_USERS).alias("u"), (F.col("id") / N_USERS).cast("int").alias("d"))
        .where(((F.col("d") + F.col("u")) % 3) == 0)
        .select(
            F.monotonically_increasing_id().alias("event_id"),
            (F.col("u") + 5000).alias("user_id"),
            (F.date_add(F.lit(WORKLOAD.calendar_start), F.col("d")).cast("timestamp_ntz") + F.expr("interval 9 hours")).alias("event_ts"),
            F.lit("open").alias("event_type"),
            ((F.col("u") + 1) * 1_000_000).cast("bigint").alias("storage_bytes"),
        )
    )
    months = 9
    subs = spark.range(N_PAYERS * months).select(
        (F.col("id") + 90000).alias("subscription_id"),
        ((F.col("id") % N_PAYERS) + 5000).alias("user_id"),
        F.element_at(F.array(F.lit("plus"), F.lit("pro"), F.lit("team")), ((F.col("id") % 3) + 1).cast("int")).alias("plan_id"),
        F.add_months(F.lit(WORKLOAD.calendar_start), (F.col("id") / N_PAYERS).cast("int")).alias("period_month"),
        F.element_at(F.array(F.lit(12.0), F.lit(24.0), F.lit(60.0)), ((F.col("id") % 3) + 1).cast("int")).alias("mrr_amount"),
    )
    refunds = subs.where(F.col("subscription_id") % 5 == 0).select(
        (F.col("subscription_id") + 1_000_000).alias("refund_id"),
        "subscription_id",
        "period_month",
        F.lit(2.5).alias("refund_amount"),
    )
    for name, df in [("users", users), ("usage_events", events), ("subscriptions", subs), ("refunds", refunds)]:
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    src = os.path.join(data_root, "sf0.001")
    for name in ("metric_registry", "metric_definitions"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _inputs(spark, folder):
    return (
        rw.read_raw_tables(spark, folder),
        rw.read_metric_registry(spark, rw.table_path(folder, "metric_registry")),
        rw.read_metric_definitions(spark, rw.table_path(folder, "metric_definitions")),
    )


def test_clean_data_certifies_everything(spark, clean_dir):
    raw, registry, definitions = _inputs(spark, clean_dir)
    run = cert.certify_metrics(spark, raw, registry, definitions, WORKLOAD, tempfile.mkdtemp(prefix="metricseal-run-"))
    certs = {r.metric: r for r in run.certificates.collect()}
    assert len(certs) == 8
    assert all(r.certified for r in certs.values()), {m: [g.status for g in r.gates] for m, r in certs.items()}
    report = run.quality_report().collect()
    assert len(report) == 29 and all(r.status == "PASS" for r in report), [r for r in report if r.status != "PASS"]
    card = run.scorecard().collect()
    assert all(r.certified_count == 8 and r.total_count == 8 for r in card)


def test_planted_bug_caught_only_by_reconciliation(spark, clean_dir):
    raw, registry, definitions = _inputs(spark, clean_dir)
    rows = planted_bug_proof(spark, raw, registry, definitions, WORKLOAD, tempfile.mkdtemp(prefix="metricseal-proof-")).collect()
    by = {(r.run, r.metric): r for r in rows}
    assert len(rows) == 24
    assert all(r.certified for (run, _), r in by.items() if run == "clean")
    assert {r.quality_failures for r in rows} == {0}
    planted = by[("planted", "net_mrr")]
    assert not planted.certified and planted.reconciled_status == "FAIL"
    assert planted.cause == "refunds_not_subtracted"
    for (run, metric), r in by.items():
        if run == "restored" or metric not in ("net_mrr", "net_revenue_mom"):
            assert (r.certified, r.reconciled_status) == (by[("clean", metric)].certified, by[("clean", metric)].reconciled_status)


def test_daily_run_all_steps_and_resume(spark, clean_dir):
    raw, registry, definitions = _inputs(spark, clean_dir)
    run_dir = tempfile.mkdtemp(prefix="metricseal-daily-")
    first = daily_certification_run(spark, raw, registry, definitions, WORKLOAD, run_dir).collect()
    assert [(r.step, r.status) for r in first] == [("build", "succeeded"), ("test", "succeeded"), ("certify", "succeeded"), ("pack", "succeeded")]
    again = daily_certification_run(spark, raw, registry, definitions, WORKLOAD, run_dir).collect()
    assert again == first
    manifest = spark.read.text(os.path.join(run_dir, "certify", "evidence", "MANIFEST.sha256")).collect()
    assert len(manifest) >= 9


def test_daily_run_stops_after_failed_checks(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw, registry, definitions = _inputs(spark, folder)
    rows = daily_certification_run(spark, raw, registry, definitions, WORKLOAD, tempfile.mkdtemp(prefix="metricseal-daily-")).collect()
    assert [(r.step, r.status) for r in rows] == [("build", "succeeded"), ("test", "failed"), ("certify", "skipped"), ("pack", "skipped")]


def test_checksums_do_not_depend_on_partitioning(spark, sf001):
    from metricseal.plans import queries as q

    first = {r.metric: r.checksum for r in q.certify_metrics(spark, sf001).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {r.metric: r.checksum for r in q.certificate_checksum(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second and len(first) == 8


def test_stray_definition_fails_governance_everywhere(spark, clean_dir):
    raw, registry, definitions = _inputs(spark, clean_dir)
    stray = definitions.where(F.col("metric") == "dau").withColumn("metric", F.lit("rogue_metric"))
    run = cert.certify_metrics(
        spark, raw, registry, definitions.unionByName(stray), WORKLOAD, tempfile.mkdtemp(prefix="metricseal-run-")
    )
    rows = run.certificates.collect()
    assert len(rows) == 8
    assert all(not r.certified and r.gates[0].status == "FAIL" and "rogue_metric" in r.gates[0].detail for r in rows)


def test_command_line_exit_status(spark, clean_dir, data_root):
    from metricseal.__main__ import main

    assert main(["certify", clean_dir]) == 0
    assert main(["certify", os.path.join(data_root, "sf0.001")]) == 1
