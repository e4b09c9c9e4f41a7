"""Analyses, quarantine and stored evidence against plain statements of their rules."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from metricseal.operators import certification as c
from metricseal.operators import quality
from metricseal.operators.modeling import build_usage_fact
from metricseal.operators.quarantine import judge_raw_rows
from metricseal.plans import expected_analytics_sql as x
from metricseal.plans import incremental
from metricseal.plans import queries as q
from metricseal.sources.raw import RawTables, read_raw_tables
from metricseal.sources.storage import write_text

PAIRS = [
    (q.mrr_movements, x.MRR_MOVEMENTS_SQL),
    (q.metrics_by_segment, x.METRICS_BY_SEGMENT_SQL),
    (q.cohort_retention, x.COHORT_RETENTION_SQL),
    (q.late_arrival_profile, x.LATE_ARRIVAL_PROFILE_SQL),
    (q.usage_restatements, x.USAGE_RESTATEMENTS_SQL),
    (q.quarantine_raw_rows, x.QUARANTINE_RAW_ROWS_SQL),
    (q.active_users_exact, x.ACTIVE_USERS_EXACT_SQL),
    (q.usage_sessions, x.USAGE_SESSIONS_SQL),
    (q.active_user_movements, x.ACTIVE_USER_MOVEMENTS_SQL),
    (q.usage_by_plan, x.USAGE_BY_PLAN_SQL),
    (q.check_daily_volume, x.CHECK_DAILY_VOLUME_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_analysis_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(duck(data_dir), sql))


def test_sketches_stay_within_three_percent(spark, sf001):
    exact = {r[:2]: r[2] for r in rows_of_duck(duck(sf001), x.ACTIVE_USERS_EXACT_SQL)}
    got = {r[:2]: r[2] for r in rows_of_spark(q.daily_active_sketches(spark, sf001))}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.03 * n for k, n in exact.items())


def test_accepted_rows_are_accepted_again(spark, sf001):
    span = q.WORKLOAD.calendar_start, q.WORKLOAD.calendar_end
    judged = judge_raw_rows(read_raw_tables(spark, sf001), *span)
    accepted = RawTables(**{name: df.where("outcome = 'accepted'").drop("outcome") for name, df in judged.items()})
    for df in judge_raw_rows(accepted, *span).values():
        assert [r.outcome for r in df.select("outcome").distinct().collect()] == ["accepted"]


def test_diagnosis_of_stored_evidence(spark, sf001):
    rows = {r.metric: r for r in q.diagnose_stored_evidence(spark, sf001).collect()}
    assert rows["net_mrr"].cause == "refunds_not_subtracted" and rows["net_mrr"].failed_gates == ["reconciled"]
    assert all(r.intact for r in rows.values())
    with pytest.raises(Exception):
        q.diagnose_evidence(spark, sf001)


def test_results_stay_readable_after_another_run(spark, sf001):
    first = q.certify_metrics(spark, sf001)
    second = q.certify_metrics(spark, sf001)
    assert sorted(first.collect()) == sorted(second.collect())


def test_unfinished_replacement_of_days_is_completed(spark, sf001, tmp_path):
    events = read_raw_tables(spark, sf001).usage_events
    fact, merged = str(tmp_path / "fact"), str(tmp_path / "merged")
    incremental.write_fact(build_usage_fact(events), fact)
    want = sorted(incremental.read_fact(spark, fact).collect(), key=str)
    day = "date_day=2026-01-15"
    incremental.read_fact(spark, fact).where("date_day = date '2026-01-15'").write.parquet(merged)
    # A stop between removing a day and putting its merged rows in place.
    shutil.rmtree(os.path.join(fact, day))
    write_text(spark, incremental._journal(fact), [merged])
    incremental.merge_usage_events(spark, fact, events.where(F.to_date("event_ts") == dt.date(2026, 2, 1)))
    assert sorted(incremental.read_fact(spark, fact).collect(), key=str) == want


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    read_raw_tables(spark, sf001).usage_events.repartition(3).write.parquet(str(tmp_path / "usage_events.parquet"))
    got = sorted(q.streaming_usage_daily(spark, str(tmp_path)).collect(), key=str)
    assert got == sorted(q.fct_usage_daily(spark, sf001).collect(), key=str)


def test_stale_fact_and_differing_rows_are_reported(spark):
    stats = spark.createDataFrame(
        [("fct_usage_daily", dt.date(2026, 3, 28), 5), ("fct_subscription_revenue", dt.date(2026, 3, 1), 5)],
        "source_name string, max_event_date date, row_count long",
    )
    stale = c.check_freshness(c.source_freshness(stats, dt.date(2026, 3, 31), 2)).collect()
    assert [r.source_name for r in stale] == ["fct_usage_daily"]
    schema = "subscription_id long, net_amount double"
    actual = spark.createDataFrame([(1, 5.0), (2, 7.0), (4, 1.0), (4, 1.0)], schema)
    expected = spark.createDataFrame([(1, 5.0), (2, 8.0), (3, 2.0), (4, 1.0)], schema)
    got = {tuple(r) for r in quality.check_expected_rows(actual, expected, ["net_amount"]).collect()}
    assert got == {(2, 8.0, "missing"), (3, 2.0, "missing"), (2, 7.0, "unexpected"), (4, 1.0, "unexpected")}
