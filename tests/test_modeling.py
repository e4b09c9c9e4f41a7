"""Modelling operators on small hand-built rows, among them the worked examples of refund netting and the daily rollup."""

import datetime as dt

from pyspark.sql import functions as F

from metricseal.operators import modeling as m
from metricseal.sources.raw import RAW_SCHEMAS

D = dt.date
TS = dt.datetime


def _subs(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["subscriptions"])


def _refunds(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["refunds"])


def test_refund_netting_fixture(spark):
    subs = _subs(spark, [(1, 10, "pro", D(2026, 1, 1), 24.0), (2, 11, "plus", D(2026, 1, 1), 12.0)])
    refunds = _refunds(spark, [(100, 1, D(2026, 1, 1), 10.0)])
    out = m.build_revenue_fact(subs, refunds)
    got = {r.subscription_id: (r.refund_amount, r.net_amount) for r in out.collect()}
    assert got == {1: (10.0, 14.0), 2: (0.0, 12.0)}


def test_refunds_summed_before_join_and_unmatched_ignored(spark):
    subs = _subs(
        spark,
        [
            (1, 10, "pro", D(2026, 1, 1), 24.0),
            (1, 10, "pro", D(2026, 1, 1), 24.0),  # an exact copy keeps its own row
            (2, 11, "plus", D(2026, 2, 1), 12.0),
            (3, None, None, D(2026, 2, 1), None),
        ],
    )
    refunds = _refunds(
        spark,
        [
            (100, 1, D(2026, 1, 1), 5.0),
            (101, 1, D(2026, 1, 1), 6.0),
            (102, 2, D(2026, 1, 1), 3.0),  # another month than the charge
            (103, 2, D(2026, 2, 1), 20.0),  # above the charge
            (104, None, D(2026, 2, 1), 1.0),
            (105, 3, D(2026, 2, 1), None),
        ],
    )
    out = m.build_revenue_fact(subs, refunds).orderBy("subscription_id").collect()
    assert len(out) == 4
    assert [(r.refund_amount, r.net_amount) for r in out[:2]] == [(11.0, 13.0), (11.0, 13.0)]
    assert (out[2].refund_amount, out[2].net_amount) == (20.0, -8.0)
    assert (out[3].refund_amount, out[3].net_amount) == (0.0, None)


def test_daily_rollup_fixture(spark):
    events = spark.createDataFrame(
        [
            (1, 1, TS(2026, 1, 5, 1), "open", 100),
            (2, 1, TS(2026, 1, 5, 2), "upload", 300),
            (3, 1, TS(2026, 1, 6, 1), "share", 50),
            (4, None, TS(2026, 1, 6, 2), None, None),
            (5, None, TS(2026, 1, 6, 3), "délétion", None),
            (5, None, TS(2026, 1, 6, 3), "délétion", None),
        ],
        RAW_SCHEMAS["usage_events"],
    )
    out = {(r.user_id, r.date_day): (r.is_active, r.storage_bytes_day) for r in m.build_usage_fact(events).collect()}
    assert out == {(1, D(2026, 1, 5)): (1, 300), (1, D(2026, 1, 6)): (1, 50), (None, D(2026, 1, 6)): (1, None)}


def test_usage_row_key_keeps_null_visible(spark):
    fact = spark.createDataFrame(
        [(900000000007, D(2025, 7, 1), 1, 5), (None, D(2025, 7, 1), 1, 5)],
        "user_id bigint, date_day date, is_active int, storage_bytes_day bigint",
    )
    keys = [r.usage_row_key for r in m.usage_row_key(fact).orderBy(F.col("user_id").asc_nulls_last()).collect()]
    assert keys == ["900000000007-2025-07-01", None]


def test_calendar_weeks_start_monday(spark):
    cal = m.dim_date(spark, D(2026, 1, 1), D(2026, 4, 1))
    rows = cal.orderBy("date_day").collect()
    assert len(rows) == 90
    assert rows[0].week_start == D(2025, 12, 29)
    assert rows[-1].date_day == D(2026, 3, 31)
    assert all(r.week_start.weekday() == 0 and r.month_start.day == 1 for r in rows)


def test_prior_period_by_calendar_offset(spark):
    fact = spark.createDataFrame(
        [
            (1, 1, "pro", D(2026, 1, 1), 10.0, 0.0, 10.0),
            (2, 1, "pro", D(2026, 3, 1), 30.0, 0.0, 30.0),
            (3, 1, "pro", D(2026, 3, 31), 5.0, 0.0, 5.0),
            (4, 1, "pro", D(2026, 2, 28), 7.0, 0.0, 7.0),
        ],
        "subscription_id bigint, user_id bigint, plan_id string, month_start date, mrr_amount double, "
        "refund_amount double, net_amount double",
    )
    got = {r.month_start: (r.current_net, r.prior_net) for r in m.prior_period(fact).collect()}
    # 2026-03-01 has no 2026-02-01; 2026-03-31 pairs with 2026-02-28 (day clamped).
    assert got == {D(2026, 3, 31): (5.0, 7.0)}


def test_month_alignment_keeps_empty_months(spark):
    cal = m.dim_date(spark, D(2026, 1, 1), D(2026, 4, 1))
    usage = spark.createDataFrame(
        [(1, D(2026, 1, 3), 1, 5), (2, D(2026, 1, 4), 1, 5), (None, D(2026, 2, 1), 1, 5), (3, D(2025, 5, 1), 1, 1)],
        "user_id bigint, date_day date, is_active int, storage_bytes_day bigint",
    )
    revenue = spark.createDataFrame(
        [(1, 7, "pro", D(2026, 2, 1), 1.0, 0.0, 1.0), (2, 8, "pro", D(2026, 3, 15), 1.0, 0.0, 1.0)],
        "subscription_id bigint, user_id bigint, plan_id string, month_start date, mrr_amount double, "
        "refund_amount double, net_amount double",
    )
    got = {r.month_start: (r.active_users, r.paying_users) for r in m.month_alignment(cal, usage, revenue).collect()}
    assert got == {D(2026, 1, 1): (2, 0), D(2026, 2, 1): (0, 1), D(2026, 3, 1): (0, 0)}
