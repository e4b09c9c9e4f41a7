"""Golden values: every metric derived a second time, by hand-written logic.

This module deliberately shares no code with the governed metric evaluator. A
mistake in a definition therefore cannot appear on both sides, and only a true
disagreement between the two shows up in reconciliation.

Each series is ``(metric, grain_date, reference_value)``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricseal.functions.columns import exact_sum
from metricseal.operators.modeling import (
    active_usage,
    month_alignment,
    monthly_net_revenue,
    prior_period,
    usage_calendar,
)

GOLDEN_METRICS = (
    "dau",
    "wau",
    "mau",
    "net_mrr",
    "paying_users_monthly",
    "paid_conversion",
    "net_revenue_mom",
    "storage_gb_active",
)


def _series(df: DataFrame, metric: str, period: str, value) -> DataFrame:
    return df.select(
        F.lit(metric).alias("metric"),
        F.col(period).alias("grain_date"),
        value.cast("double").alias("reference_value"),
    )


def _distinct_users(df: DataFrame, period: str) -> DataFrame:
    return df.groupBy(period).agg(F.count_distinct("user_id").alias("n"))


def _active_days(usage_fact: DataFrame) -> DataFrame:
    """Per active day: distinct users and stored bytes summed as integers."""
    return active_usage(usage_fact).groupBy("date_day").agg(
        F.count_distinct("user_id").alias("n"), F.sum("storage_bytes_day").alias("b")
    )


def golden_dau(usage_fact: DataFrame) -> DataFrame:
    """Distinct active users per day, with no calendar filter."""
    return _series(_active_days(usage_fact), "dau", "date_day", F.col("n"))


def golden_wau(usage_fact: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct active users per calendar week; days outside the calendar are dropped."""
    rows = usage_calendar(active_usage(usage_fact), calendar, start, end)
    return _series(_distinct_users(rows, "week_start"), "wau", "week_start", F.col("n"))


def golden_mau(usage_fact: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct active users per calendar month; days outside the calendar are dropped."""
    rows = usage_calendar(active_usage(usage_fact), calendar, start, end)
    return _series(_distinct_users(rows, "month_start"), "mau", "month_start", F.col("n"))


def golden_net_mrr(revenue_fact: DataFrame) -> DataFrame:
    """Net amount summed per stored month_start value (mid-month values stay apart)."""
    return _series(monthly_net_revenue(revenue_fact), "net_mrr", "month_start", F.col("net"))


def golden_paying_users(revenue_fact: DataFrame) -> DataFrame:
    """Distinct subscribers per stored month_start value."""
    return _series(
        _distinct_users(revenue_fact, "month_start"), "paying_users_monthly", "month_start", F.col("n")
    )


def golden_paid_conversion(calendar: DataFrame, usage_fact: DataFrame, revenue_fact: DataFrame) -> DataFrame:
    """Payers over active users for every calendar month.

    Zero when there are no payers, null when there are no active users.
    """
    aligned = month_alignment(calendar, usage_fact, revenue_fact)
    value = (
        F.when(F.col("active_users") == 0, F.lit(None).cast("double"))
        .when(F.col("paying_users") == 0, F.lit(0.0))
        .otherwise(F.col("paying_users") / F.col("active_users"))
    )
    return _series(aligned, "paid_conversion", "month_start", value)


def golden_net_revenue_mom(revenue_fact: DataFrame) -> DataFrame:
    """This month's net revenue over last calendar month's; no row without a predecessor."""
    pairs = prior_period(revenue_fact)
    return _series(
        pairs, "net_revenue_mom", "month_start", F.try_divide(F.col("current_net"), F.col("prior_net"))
    )


def golden_storage_gb(usage_fact: DataFrame) -> DataFrame:
    """Active stored bytes per day, summed as integers, in units of 1e9 bytes."""
    return _series(_active_days(usage_fact), "storage_gb_active", "date_day", F.col("b") / F.lit(1e9))


def golden_values(
    usage_fact: DataFrame, revenue_fact: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """All eight golden series in one long table."""
    parts = [
        golden_dau(usage_fact),
        golden_wau(usage_fact, calendar, start, end),
        golden_mau(usage_fact, calendar, start, end),
        golden_net_mrr(revenue_fact),
        golden_paying_users(revenue_fact),
        golden_paid_conversion(calendar, usage_fact, revenue_fact),
        golden_net_revenue_mom(revenue_fact),
        golden_storage_gb(usage_fact),
    ]
    return reduce(DataFrame.unionByName, parts)


def golden_totals(values: DataFrame) -> DataFrame:
    """One total per metric present: its values summed exactly over all periods."""
    return values.groupBy("metric").agg(
        exact_sum("reference_value").alias("reference_value")
    )


def subtracted_refunds(revenue_fact: DataFrame) -> DataFrame:
    """Total refunds that net revenue subtracts: those of charges with an amount."""
    return refund_total(revenue_fact.where(F.col("mrr_amount").isNotNull()))


def refund_total(revenue_fact: DataFrame) -> DataFrame:
    """Total refunds carried by the revenue fact; null when it is empty."""
    return revenue_fact.agg(
        exact_sum("refund_amount").alias("refund_total")
    )
