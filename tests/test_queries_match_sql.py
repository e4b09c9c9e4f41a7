"""Every named job against an independent DuckDB statement of its result."""

import os

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from metricseal.plans import expected_sql as x
from metricseal.plans import queries as q

PAIRS = [
    (q.load_raw_tables, x.LOAD_RAW_TABLES_SQL),
    (q.metric_registry, x.METRIC_REGISTRY_SQL),
    (q.metric_catalog, x.METRIC_CATALOG_SQL),
    (q.stg_users, x.STG_USERS_SQL),
    (q.stg_usage_events, x.STG_USAGE_EVENTS_SQL),
    (q.stg_subscriptions, x.STG_SUBSCRIPTIONS_SQL),
    (q.stg_refunds, x.STG_REFUNDS_SQL),
    (q.dim_user, x.DIM_USER_SQL),
    (q.user_daily_activity, x.USER_DAILY_ACTIVITY_SQL),
    (q.fct_usage_daily, x.FCT_USAGE_DAILY_SQL),
    (q.refunds_by_period, x.REFUNDS_BY_PERIOD_SQL),
    (q.subscription_months, x.SUBSCRIPTION_MONTHS_SQL),
    (q.fct_subscription_revenue, x.FCT_SUBSCRIPTION_REVENUE_SQL),
    (q.entity_keys, x.ENTITY_KEYS_SQL),
    (q.active_usage, x.ACTIVE_USAGE_SQL),
    (q.usage_calendar, x.USAGE_CALENDAR_SQL),
    (q.month_alignment, x.MONTH_ALIGNMENT_SQL),
    (q.prior_period, x.PRIOR_PERIOD_SQL),
    (q.build_star_schema, x.BUILD_STAR_SCHEMA_SQL),
    (q.dau, x.DAU_SQL),
    (q.wau, x.WAU_SQL),
    (q.mau, x.MAU_SQL),
    (q.storage_gb_active, x.STORAGE_GB_ACTIVE_SQL),
    (q.paying_users_monthly, x.PAYING_USERS_MONTHLY_SQL),
    (q.paid_conversion, x.PAID_CONVERSION_SQL),
    (q.net_mrr, x.NET_MRR_SQL),
    (q.net_revenue_mom, x.NET_REVENUE_MOM_SQL),
    (q.net_mrr_gross_variant, x.NET_MRR_GROSS_VARIANT_SQL),
    (q.governed_values, x.GOVERNED_VALUES_SQL),
    (q.governed_totals, x.GOVERNED_TOTALS_SQL),
    (q.metric_view_active_users, x.METRIC_VIEW_ACTIVE_USERS_SQL),
    (q.metric_view_net_mrr, x.METRIC_VIEW_NET_MRR_SQL),
    (q.golden_dau, x.GOLDEN_DAU_SQL),
    (q.golden_wau, x.GOLDEN_WAU_SQL),
    (q.golden_mau, x.GOLDEN_MAU_SQL),
    (q.golden_net_mrr, x.GOLDEN_NET_MRR_SQL),
    (q.golden_paying_users, x.GOLDEN_PAYING_USERS_SQL),
    (q.golden_paid_conversion, x.GOLDEN_PAID_CONVERSION_SQL),
    (q.golden_net_revenue_mom, x.GOLDEN_NET_REVENUE_MOM_SQL),
    (q.golden_storage_gb, x.GOLDEN_STORAGE_GB_SQL),
    (q.golden_values, x.GOLDEN_VALUES_SQL),
    (q.golden_totals, x.GOLDEN_TOTALS_SQL),
    (q.refund_total, x.REFUND_TOTAL_SQL),
    (q.check_not_null, x.CHECK_NOT_NULL_SQL),
    (q.check_unique, x.CHECK_UNIQUE_SQL),
    (q.check_relationships, x.CHECK_RELATIONSHIPS_SQL),
    (q.check_freshness, x.CHECK_FRESHNESS_SQL),
    (q.check_expected_rows, x.CHECK_EXPECTED_ROWS_SQL),
    (q.check_usage_dates_in_calendar, x.CHECK_USAGE_DATES_IN_CALENDAR_SQL),
    (q.unmatched_refunds, x.UNMATCHED_REFUNDS_SQL),
    (q.quality_report, x.QUALITY_REPORT_SQL),
    (q.source_stats, x.SOURCE_STATS_SQL),
    (q.source_freshness, x.SOURCE_FRESHNESS_SQL),
    (q.governance_gate, x.GOVERNANCE_GATE_SQL),
    (q.freshness_gate, x.FRESHNESS_GATE_SQL),
    (q.variance_pct, x.VARIANCE_PCT_SQL),
    (q.certified_status, x.CERTIFIED_STATUS_SQL),
    (q.uncertified_metrics, x.UNCERTIFIED_METRICS_SQL),
    (q.metric_parity_by_period, x.METRIC_PARITY_BY_PERIOD_SQL),
    (q.materialize, x.MATERIALIZE_SQL),
    (q.clustered_write, x.CLUSTERED_WRITE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def test_series_come_sorted(spark, sf001):
    rows = q.dau(spark, sf001).collect()
    days = [r.metric_time for r in rows]
    assert days == sorted(days)
