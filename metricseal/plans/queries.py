"""Named jobs over one input folder holding the raw and governance tables.

Each function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns a DataFrame. Jobs that publish tables write them below the
session's shared output folder, each run in a folder of its own, so earlier
results stay readable. Jobs that go on after a stop find their folder again by
the input's files.

The shipped workload certifies the activity span up to 2026-03-31 over a
calendar from 2025-07-01 up to but excluding 2026-04-01.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.operators import active_sets as sets
from metricseal.operators import analytics as an
from metricseal.operators import certification as c
from metricseal.operators import golden as g
from metricseal.operators import metrics as mx
from metricseal.operators import modeling as m
from metricseal.operators import quality as q
from metricseal.operators import usage_history as hist
from metricseal.operators import volume
from metricseal.operators.quarantine import judge_raw_rows
from metricseal.params import CertifyParams
from metricseal.plans import certify as cert
from metricseal.plans.star_schema import StarSchema, star_schema, store_star_schema
from metricseal.plans.star_schema import build_star_schema as _build_star
from metricseal.sources import evidence as ev
from metricseal.sources import raw as rw
from metricseal.sources.layout import clustered_write as _clustered_write, read_clustered
from metricseal.sources.storage import materialize as _materialize
from metricseal.sources.storage import input_version, is_folder, run_dir, store, store_many, workspace_for

WORKLOAD = CertifyParams(
    as_of=dt.date(2026, 3, 31),
    calendar_start=dt.date(2025, 7, 1),
    calendar_end=dt.date(2026, 4, 1),
    daily_lag_days=2,
    monthly_lag_days=31,
    tolerance=1e-4,
)

USAGE_SOURCE = "fct_usage_daily"
REVENUE_SOURCE = "fct_subscription_revenue"


def _raw(spark: SparkSession, data_dir: str) -> rw.RawTables:
    return rw.read_raw_tables(spark, data_dir)


def _schema(spark: SparkSession, data_dir: str) -> StarSchema:
    return star_schema(spark, _raw(spark, data_dir), WORKLOAD)


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.read_metric_registry(spark, rw.table_path(data_dir, "metric_registry"))


def _definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.read_metric_definitions(spark, rw.table_path(data_dir, "metric_definitions"))


def _facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    s = _schema(spark, data_dir)
    return s.fct_usage_daily, s.fct_subscription_revenue


def _stored_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both facts, built once and stored, for jobs that evaluate many series over them."""
    out = run_dir(spark, data_dir, "facts")
    facts = dict(zip((USAGE_SOURCE, REVENUE_SOURCE), _facts(spark, data_dir)))
    stored = store_many(spark, {name: (df, os.path.join(out, name)) for name, df in facts.items()})
    return stored[USAGE_SOURCE], stored[REVENUE_SOURCE]


def _stored_golden_inputs(spark: SparkSession, data_dir: str):
    return *_stored_facts(spark, data_dir), _schema(spark, data_dir).dim_date


def _evaluator(spark: SparkSession, data_dir: str, overrides=None) -> mx.MetricEvaluator:
    usage, revenue = _facts(spark, data_dir)
    defs = mx.load_definitions(_definitions(spark, data_dir))
    if overrides:
        defs = mx.with_measure_override(defs, overrides)
    return mx.MetricEvaluator(defs, {USAGE_SOURCE: usage, REVENUE_SOURCE: revenue})


def _certification(
    spark: SparkSession,
    data_dir: str,
    job: str = "certify",
    overrides=None,
    by_period: bool = False,
    evidence: bool = True,
) -> cert.Certification:
    return cert.certify_metrics(
        spark,
        _raw(spark, data_dir),
        _registry(spark, data_dir),
        _definitions(spark, data_dir),
        WORKLOAD,
        run_dir(spark, data_dir, job),
        overrides,
        by_period,
        evidence=evidence,
    )


# --- sources -----------------------------------------------------------------


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table read with its declared schema."""
    return rw.load_raw_tables(_raw(spark, data_dir))


def metric_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The governance registry as stored: owner, grain, comparison kind and definition file per metric."""
    return _registry(spark, data_dir)


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct metric names that have a definition: the governed set compared with the registry."""
    return rw.metric_catalog(_definitions(spark, data_dir))


# --- modelling ----------------------------------------------------------------


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw users with a typed sign-up date and nothing else changed."""
    return _schema(spark, data_dir).stg_users


def stg_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage events with typed event time and its calendar date; events outside the calendar stay."""
    return _schema(spark, data_dir).stg_usage_events


def stg_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charges with typed period and amount; the period is not truncated."""
    return _schema(spark, data_dir).stg_subscriptions


def stg_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds with typed period and amount, unmatched ones included."""
    return _schema(spark, data_dir).stg_refunds


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension, written as a table and read back."""
    path = os.path.join(run_dir(spark, data_dir, "tables"), "dim_user")
    return store(spark, _schema(spark, data_dir).dim_user, path)


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and day: active, with the day's peak stored bytes."""
    return m.user_daily_activity(_schema(spark, data_dir).stg_usage_events)


def fct_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage fact, written as a table and read back."""
    path = os.path.join(run_dir(spark, data_dir, "tables"), "fct_usage_daily")
    return store(spark, _schema(spark, data_dir).fct_usage_daily, path)


def refunds_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds summed per charge and month, ready to join without multiplying charges."""
    return m.refunds_by_period(_schema(spark, data_dir).stg_refunds)


def subscription_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charge netted by the refunds of the same charge and month."""
    s = _schema(spark, data_dir)
    return m.subscription_months(s.stg_subscriptions, m.refunds_by_period(s.stg_refunds))


def fct_subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue fact, written as a table and read back."""
    path = os.path.join(run_dir(spark, data_dir, "tables"), "fct_subscription_revenue")
    return store(spark, _schema(spark, data_dir).fct_subscription_revenue, path)


def entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage fact with its composite key: user id, a dash and the day."""
    return m.usage_row_key(_facts(spark, data_dir)[0])


def active_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage fact's active user-days, as the golden side reads them."""
    return m.active_usage(_facts(spark, data_dir)[0])


def usage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows inside the calendar with their week and month start."""
    s = _schema(spark, data_dir)
    return m.usage_calendar(s.fct_usage_daily, s.dim_date, WORKLOAD.calendar_start, WORKLOAD.calendar_end)


def month_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and paying users for every calendar month, zero where absent."""
    s = _schema(spark, data_dir)
    return m.month_alignment(s.dim_date, s.fct_usage_daily, s.fct_subscription_revenue)


def prior_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored revenue month paired with the month one calendar month earlier."""
    return m.prior_period(_facts(spark, data_dir)[1])


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five star-schema tables; one row per table with its row count."""
    return _build_star(spark, _raw(spark, data_dir), WORKLOAD, run_dir(spark, data_dir, "star"))


# --- governed metrics -------------------------------------------------------------


def _one(spark: SparkSession, data_dir: str, metric: str, grain: str, overrides=None) -> DataFrame:
    return mx.metric_series(_evaluator(spark, data_dir, overrides), metric, grain)


def dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed daily active users, evaluated from the metric definitions."""
    return _one(spark, data_dir, "dau", "day")


def wau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed weekly active users per Monday-based calendar week."""
    return _one(spark, data_dir, "wau", "week")


def mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed monthly active users."""
    return _one(spark, data_dir, "mau", "month")


def storage_gb_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed active storage per day in units of 1e9 bytes."""
    return _one(spark, data_dir, "storage_gb_active", "day")


def paying_users_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed paying users per calendar month, fully refunded charges included."""
    return _one(spark, data_dir, "paying_users_monthly", "month")


def paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed paid conversion: paying users over monthly active users."""
    return _one(spark, data_dir, "paid_conversion", "month")


def net_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed net monthly recurring revenue: charges minus matched refunds."""
    return _one(spark, data_dir, "net_mrr", "month")


def net_revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed month-over-month ratio of net revenue, by calendar offset."""
    return _one(spark, data_dir, "net_revenue_mom", "month")


def net_mrr_gross_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """net_mrr with the net revenue measure swapped for gross charges."""
    return _one(spark, data_dir, "net_mrr", "month", cert.PLANTED_BUG)


def governed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defined metric's governed series at its registry grain, in one long table."""
    usage, revenue = _stored_facts(spark, data_dir)
    values, _ = cert.governed_series(usage, revenue, _registry(spark, data_dir), _definitions(spark, data_dir))
    return values


def governed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One governed total per defined metric, the governed side of reconciliation."""
    usage, revenue = _stored_facts(spark, data_dir)
    values, catalog = cert.governed_series(
        usage, revenue, _registry(spark, data_dir), _definitions(spark, data_dir)
    )
    return mx.governed_totals(values, catalog)


def metric_view_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage metric view: active users and active storage per day in one pass."""
    return mx.active_users_view(_facts(spark, data_dir)[0])


def metric_view_net_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue metric view: net MRR per stored revenue month."""
    return mx.net_mrr_view(_facts(spark, data_dir)[1])


def approx_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active users estimated by an HLL sketch within 2% relative error.

    Distinct users of a month are the same over the events as over the user-day
    fact, so the estimate reads the events directly: one scan, sketches merged
    map-side, and no shuffle of user-days.
    """
    events = _schema(spark, data_dir).stg_usage_events
    estimate = m.approx_distinct_by_period(events, "event_date", "user_id", "month", "month_start", APPROX_LG_K)
    return estimate.withColumnRenamed("approx_distinct", "approx_active_users")


# Sketch size of the estimate: 2^16 buckets, a relative standard error of
# about 0.41%, so the promised bound of 2% lies nearly five standard errors out.
APPROX_LG_K = 16


# --- golden values ---------------------------------------------------------------


def _golden_inputs(spark: SparkSession, data_dir: str):
    s = _schema(spark, data_dir)
    return s.fct_usage_daily, s.fct_subscription_revenue, s.dim_date


def golden_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden daily active users, derived without the metric definitions."""
    return g.golden_dau(_facts(spark, data_dir)[0])


def golden_wau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden weekly active users, counting only days inside the calendar."""
    u, _, cal = _golden_inputs(spark, data_dir)
    return g.golden_wau(u, cal, WORKLOAD.calendar_start, WORKLOAD.calendar_end)


def golden_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden monthly active users, counting only days inside the calendar."""
    u, _, cal = _golden_inputs(spark, data_dir)
    return g.golden_mau(u, cal, WORKLOAD.calendar_start, WORKLOAD.calendar_end)


def golden_net_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden net MRR per stored revenue month."""
    return g.golden_net_mrr(_facts(spark, data_dir)[1])


def golden_paying_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden paying users per stored revenue month."""
    return g.golden_paying_users(_facts(spark, data_dir)[1])


def golden_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden paid conversion for every calendar month."""
    u, r, cal = _golden_inputs(spark, data_dir)
    return g.golden_paid_conversion(cal, u, r)


def golden_net_revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden month-over-month net revenue ratio; no row without a predecessor month."""
    return g.golden_net_revenue_mom(_facts(spark, data_dir)[1])


def golden_storage_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden active storage per day in units of 1e9 bytes."""
    return g.golden_storage_gb(_facts(spark, data_dir)[0])


def golden_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All golden series, written as a table and read back."""
    u, r, cal = _stored_golden_inputs(spark, data_dir)
    values = g.golden_values(u, r, cal, WORKLOAD.calendar_start, WORKLOAD.calendar_end)
    return store(spark, values, os.path.join(run_dir(spark, data_dir, "tables"), "golden_values"))


def golden_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One golden total per metric, the golden side of reconciliation."""
    u, r, cal = _stored_golden_inputs(spark, data_dir)
    return g.golden_totals(g.golden_values(u, r, cal, WORKLOAD.calendar_start, WORKLOAD.calendar_end))


def refund_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds carried by the revenue fact, used to recognise unsubtracted refunds."""
    return g.refund_total(_facts(spark, data_dir)[1])


# --- data checks -----------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged usage rows with a missing user id; the check passes when there are none."""
    return q.check_not_null(_schema(spark, data_dir).stg_usage_events, "user_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids held by more than one row, with their row counts."""
    return q.check_unique(_schema(spark, data_dir).stg_usage_events, "event_id")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged usage rows whose user id has no user."""
    s = _schema(spark, data_dir)
    return q.check_relationships(s.stg_usage_events, "user_id", s.stg_users, "user_id")


def _freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    usage, revenue = _facts(spark, data_dir)
    return c.source_freshness(c.source_stats(usage, revenue), WORKLOAD.as_of, WORKLOAD.daily_lag_days)


def source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date and row count of both facts."""
    return c.source_stats(*_facts(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of both facts, written as a table and read back."""
    path = os.path.join(run_dir(spark, data_dir, "tables"), "source_freshness")
    return store(spark, _freshness(spark, data_dir), path)


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage fact's freshness row when it is stale."""
    return c.check_freshness(_freshness(spark, data_dir))


def check_expected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where the revenue fact's refund netting differs from a recomputation from raw rows."""
    s = _schema(spark, data_dir)
    actual = s.fct_subscription_revenue.select("subscription_id", "month_start", "refund_amount", "net_amount")
    expected = q.expected_revenue_rows(s.stg_subscriptions, s.stg_refunds)
    return q.check_expected_rows(actual, expected, ["refund_amount", "net_amount"])


def check_usage_dates_in_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage fact rows outside the calendar, which golden weekly and monthly counts drop."""
    return q.check_usage_dates_in_calendar(_facts(spark, data_dir)[0], WORKLOAD.calendar_start, WORKLOAD.calendar_end)


def check_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with too few, too many or future-dated usage events, by what is usual for the weekday."""
    return volume.check_daily_volume(_raw(spark, data_dir).usage_events, WORKLOAD.as_of, WORKLOAD.calendar_start, WORKLOAD.calendar_end)


def unmatched_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds that count nowhere because no charge has their subscription and month."""
    s = _schema(spark, data_dir)
    return q.unmatched_refunds(s.stg_refunds, s.stg_subscriptions)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared checks over the stored star schema, written as a table."""
    out = run_dir(spark, data_dir, "quality")
    schema = store_star_schema(spark, _schema(spark, data_dir), os.path.join(out, "star"))
    usage, revenue = schema.fct_usage_daily, schema.fct_subscription_revenue
    golden = g.golden_values(usage, revenue, schema.dim_date, WORKLOAD.calendar_start, WORKLOAD.calendar_end)
    fresh = c.source_freshness(c.source_stats(usage, revenue), WORKLOAD.as_of, WORKLOAD.daily_lag_days)
    stored = store_many(
        spark,
        {
            "golden_values": (golden, os.path.join(out, "golden_values")),
            "source_freshness": (fresh, os.path.join(out, "source_freshness")),
        },
    )
    report = q.quality_report(cert.quality_tables(schema, stored["golden_values"], stored["source_freshness"]))
    return store(spark, report, os.path.join(out, "quality_report"))


# --- gates and certificates --------------------------------------------------------


def _variance(spark: SparkSession, data_dir: str) -> DataFrame:
    usage, revenue, cal = _stored_golden_inputs(spark, data_dir)
    registry = _registry(spark, data_dir)
    values, catalog = cert.governed_series(usage, revenue, registry, _definitions(spark, data_dir))
    gold = g.golden_values(usage, revenue, cal, WORKLOAD.calendar_start, WORKLOAD.calendar_end)
    return c.metric_variance(registry, mx.governed_totals(values, catalog), g.golden_totals(gold))


def governance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate 'governed': registered and defined metric names must be the same set."""
    return c.governance_gate(_registry(spark, data_dir), rw.metric_catalog(_definitions(spark, data_dir)))


def freshness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate 'fresh' per registered metric."""
    return c.freshness_gate(_registry(spark, data_dir), _freshness(spark, data_dir), WORKLOAD.monthly_lag_days)


def variance_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed and golden totals with their percent variance, per registered metric."""
    return _variance(spark, data_dir)


def reconciliation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate 'reconciled' per registered metric, on totals."""
    return c.reconciliation_gate(_registry(spark, data_dir), _variance(spark, data_dir), WORKLOAD.tolerance)


def certify_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end certification; the stored certificates with checksum and certified."""
    return _certification(spark, data_dir, "certify_metrics").certificates


def certify_metrics_planted_bug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certification with net revenue summing gross charges on the governed side."""
    return _certification(spark, data_dir, "certify_planted", cert.PLANTED_BUG).certificates


def certify_metrics_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certification whose reconciliation compares every period, not only totals."""
    return _certification(spark, data_dir, "certify_by_period", by_period=True).certificates


def certify_metrics_by_period_planted_bug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-period certification with the planted net revenue bug on the governed side."""
    return _certification(spark, data_dir, "certify_by_period_planted", cert.PLANTED_BUG, by_period=True).certificates


def certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One certificate per registered metric: gates, values and as-of date."""
    return _certification(spark, data_dir, "certificates", evidence=False).certificates.select(*c.CERTIFICATE_COLUMNS)


def certificate_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tamper-evident SHA-256 checksum of each certificate."""
    return _certification(spark, data_dir, "certificate_checksum", evidence=False).certificates.select("metric", "checksum")


def certified_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each metric is certified: all three gates PASS."""
    return _certification(spark, data_dir, "certified_status", evidence=False).certificates.select("metric", "certified")


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The certification scorecard: status, variance and short checksum per metric."""
    return _certification(spark, data_dir, "scorecard").scorecard()


def uncertified_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics that fail certification, published as the owners' alert table."""
    run = _certification(spark, data_dir, "uncertified_metrics", evidence=False)
    alerts = store(spark, c.uncertified_metrics(run.certificates), os.path.join(run.out_dir, "alerts"))
    c.owner_alerts(alerts).coalesce(1).write.mode("overwrite").json(os.path.join(run.out_dir, "owner_alerts"))
    return alerts


def explain_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely cause of each metric's mismatch."""
    return _certification(spark, data_dir, "explain_variance", evidence=False).explain()


def metric_parity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-period parity of governed and golden values, written as a table."""
    run = _certification(spark, data_dir, "metric_parity_by_period", evidence=False)
    parity = c.metric_parity_by_period(run.registry, run.governed_values, run.golden_values, WORKLOAD.tolerance)
    return store(spark, parity, os.path.join(run.out_dir, "metric_parity_by_period"))


# --- analyses ---------------------------------------------------------------------


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue bridge from opening to closing net MRR by customer movement."""
    return an.mrr_movements(_facts(spark, data_dir)[1])


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, paying users, conversion and net MRR per month, country and channel."""
    return an.metrics_by_segment(*_facts(spark, data_dir), _schema(spark, data_dir).dim_user)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each sign-up month still active in every later month of the calendar."""
    s = _schema(spark, data_dir)
    return an.cohort_retention(s.dim_user, s.fct_usage_daily, WORKLOAD.calendar_start, WORKLOAD.calendar_end)


def _arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.arrived_events(_raw(spark, data_dir).usage_events, rw.read_usage_arrivals(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's events that arrived after later days had begun, to size the merge window."""
    return an.late_arrival_profile(_arrived(spark, data_dir))


def usage_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's active users and storage after every load that brought events of it."""
    return an.usage_restatements(_arrived(spark, data_dir))


def daily_active_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users per day, week, month and rolling 28 days from one stored sketch per day."""
    path = os.path.join(run_dir(spark, data_dir, "sketches"), "daily_active_sketches")
    return an.active_users_from_sketches(store(spark, an.daily_sketches(_facts(spark, data_dir)[0]), path, ["date_day"]))


def active_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact active users per day, week, month and rolling 28 days from one stored set of users per day."""
    out = run_dir(spark, data_dir, "active_sets")
    usage = store(spark, _facts(spark, data_dir)[0], os.path.join(out, "fct_usage_daily"))
    numbers = store(spark, sets.number_users(usage), os.path.join(out, "user_numbers"))
    return sets.active_users_by_period(store(spark, sets.daily_active_sets(usage, numbers), os.path.join(out, "active_sets"), ["date_day"]))


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every user: events that follow each other within 30 minutes."""
    return hist.usage_sessions(_raw(spark, data_dir).usage_events)


def active_user_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, returning and lapsed users between one day's 28-day audience and the next."""
    return hist.active_user_movements(_facts(spark, data_dir)[0])


def usage_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, active days and storage per month and the plan billed at the time of use."""
    return hist.usage_by_plan(_facts(spark, data_dir)[0], _raw(spark, data_dir).subscriptions)


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw table split by outcome (accepted or the reason against it) and count the rows."""
    out = run_dir(spark, data_dir, "quarantine")
    judged = judge_raw_rows(_raw(spark, data_dir), WORKLOAD.calendar_start, WORKLOAD.calendar_end)
    stored = {name: store(spark, df, os.path.join(out, name), ["outcome"]) for name, df in judged.items()}
    counts = [
        df.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "outcome", "row_count")
        for name, df in stored.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def diagnose_evidence(spark: SparkSession, certification_dir: str) -> DataFrame:
    """Diagnose the failed metrics of a stored certification from its own files, and write its manifest.

    Reads the certificates and the revenue fact that the run left; nothing is certified again.
    """
    evidence = os.path.join(certification_dir, "evidence")
    certs = ev.read_certificate_json(spark, os.path.join(evidence, "certificates"))
    if certs.isEmpty():
        raise ValueError(f"no certificates in {evidence}")
    ev.pack_evidence(spark, evidence, os.path.join(run_dir(spark, certification_dir, "pack"), "manifest_rows"))
    revenue = spark.read.parquet(os.path.join(certification_dir, "star", REVENUE_SOURCE))
    return c.diagnose_certificates(certs, g.subtracted_refunds(revenue))


def diagnose_stored_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certify with the planted revenue bug, then diagnose the failures from what that run stored."""
    return diagnose_evidence(spark, _certification(spark, data_dir, "diagnosed", cert.PLANTED_BUG).out_dir)


# --- sinks ------------------------------------------------------------------------


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the revenue fact as the named table fct_subscription_revenue and read it back."""
    location = os.path.join(run_dir(spark, data_dir, "published"), "fct_subscription_revenue")
    return _materialize(spark, _facts(spark, data_dir)[1], "fct_subscription_revenue", location)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both facts clustered for file skipping; return the usage fact read back."""
    out = run_dir(spark, data_dir, "clustered")
    usage, revenue = _facts(spark, data_dir)
    _clustered_write(usage, os.path.join(out, "fct_usage_daily"), ["date_day", "user_id"], "date_day")
    _clustered_write(revenue, os.path.join(out, "fct_subscription_revenue"), ["month_start", "subscription_id"], "month_start")
    return read_clustered(spark, os.path.join(out, "fct_usage_daily"), usage)


def certificate_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificates read back from their JSON documents."""
    run = _certification(spark, data_dir, "certificate_json")
    return ev.read_certificate_json(spark, os.path.join(run.evidence_dir, "certificates"))


def evidence_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every evidence file of a certification run and write MANIFEST.sha256."""
    run = _certification(spark, data_dir, "evidence_manifest")
    return ev.pack_evidence(spark, run.evidence_dir, os.path.join(run.out_dir, "manifest_rows"))


# --- scenarios, schedule and streaming ----------------------------------------------


def planted_bug_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, planted-bug and restored certification runs side by side."""
    from metricseal.plans.proof import planted_bug_proof as proof

    return proof(
        spark,
        _raw(spark, data_dir),
        _registry(spark, data_dir),
        _definitions(spark, data_dir),
        WORKLOAD,
        run_dir(spark, data_dir, "proof"),
    )


def daily_certification_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled build, test, certify and pack steps with their outcomes."""
    from metricseal.plans.daily_run import daily_certification_run as run

    raw = _raw(spark, data_dir)
    version = input_version(*raw.as_dict().values(), _registry(spark, data_dir), _definitions(spark, data_dir))
    return run(
        spark,
        raw,
        _registry(spark, data_dir),
        _definitions(spark, data_dir),
        WORKLOAD,
        os.path.join(workspace_for(spark, data_dir, "daily"), WORKLOAD.as_of_text, version),
    )


def streaming_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage fact maintained by a stream over the usage events table; only files that are new since the last call are read."""
    from metricseal.streaming.usage_daily import resumable_run, run_usage_daily_stream

    table = rw.table_path(data_dir, "usage_events")
    events = rw.read_table(spark, table, rw.RAW_SCHEMAS["usage_events"])
    out = resumable_run(spark, events, workspace_for(spark, data_dir, "streaming"))
    folder = is_folder(spark, table)
    return run_usage_daily_stream(
        spark,
        table if folder else data_dir,
        os.path.join(out, "fct_usage_daily"),
        os.path.join(out, "progress"),
        file_pattern=None if folder else os.path.basename(table),
    )
