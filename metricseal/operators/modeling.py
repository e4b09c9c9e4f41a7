"""Star-schema modelling: staging, the user-day rollup, refund netting, dims and facts.

Nothing here cleans data. Repeated rows, nulls, odd text and unknown codes pass
through unchanged, so the data checks and the reconciliation see the data as
delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.functions.columns import exact_sum, period_start


def stg_users(users: DataFrame) -> DataFrame:
    """Raw users with a typed sign-up date and no other change."""
    return users.select(
        "user_id",
        F.col("signup_date").cast("date").alias("signup_date"),
        "country",
        "acquisition_channel",
    )


def stg_usage_events(usage_events: DataFrame) -> DataFrame:
    """Usage events with typed event time and the event's calendar date."""
    ts = F.col("event_ts").cast("timestamp_ntz")
    return usage_events.select(
        "event_id",
        "user_id",
        ts.alias("event_ts"),
        F.to_date(ts).alias("event_date"),
        "event_type",
        "storage_bytes",
    )


def stg_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Monthly charges with typed period and amount; the period is not truncated."""
    return subscriptions.select(
        "subscription_id",
        "user_id",
        "plan_id",
        F.col("period_month").cast("date").alias("period_month"),
        F.col("mrr_amount").cast("double").alias("mrr_amount"),
    )


def stg_refunds(refunds: DataFrame) -> DataFrame:
    """Refunds with typed period and amount, unmatched ones kept."""
    return refunds.select(
        "refund_id",
        "subscription_id",
        F.col("period_month").cast("date").alias("period_month"),
        F.col("refund_amount").cast("double").alias("refund_amount"),
    )


def dim_user(staged_users: DataFrame) -> DataFrame:
    """User dimension: staged users, without history and without deduplication."""
    return staged_users.select("user_id", "signup_date", "country", "acquisition_channel")


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``.

    Columns: date_day, day, week_start (Monday on or before) and month_start.
    Built with ``spark.range`` so that even a long calendar is generated in
    parallel.
    """
    n_days = (end - start).days
    if n_days < 0:
        raise ValueError("calendar end lies before its start")
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(n_days).select(day.alias("date_day")).select(
        "date_day",
        F.col("date_day").alias("day"),
        F.trunc("date_day", "week").alias("week_start"),
        F.trunc("date_day", "month").alias("month_start"),
    )


# The plan dimension: plan id, display name, list price per month, paid flag.
PLAN_ROWS = [
    ("free", "Free", 0.0, False),
    ("plus", "Plus", 12.0, True),
    ("pro", "Pro", 24.0, True),
    ("team", "Team", 60.0, True),
]


def dim_plan(spark: SparkSession) -> DataFrame:
    """The four plans and their list prices."""
    return spark.createDataFrame(
        PLAN_ROWS, "plan_id string, plan_name string, list_mrr double, is_paid boolean"
    )


def user_daily_activity(staged_events: DataFrame) -> DataFrame:
    """Collapse events to one row per (user_id, event_date).

    Any event makes the user active that day. Storage is the day's peak, the
    largest non-null ``storage_bytes``. Null user ids of a day form one row.
    The max is combined map-side, so a user with a huge share of events adds at
    most one row per day and task to the shuffle.
    """
    return staged_events.groupBy("user_id", "event_date").agg(
        F.lit(1).cast("int").alias("is_active"),
        F.max("storage_bytes").alias("storage_bytes_day"),
    )


def refunds_by_period(staged_refunds: DataFrame) -> DataFrame:
    """Refunds summed per (subscription_id, period_month) before any join.

    Summing first keeps a charge with several refunds to one joined row. The sum
    is exact (fixed-point), so it does not depend on row order.
    """
    return staged_refunds.groupBy("subscription_id", "period_month").agg(
        exact_sum("refund_amount").alias("refund_amount")
    )


def subscription_months(staged_subscriptions: DataFrame, refund_sums: DataFrame) -> DataFrame:
    """Net each charge by the refunds with the same subscription and month.

    A left join keeps every charge row, copies included; each copy receives the
    full refund. Null ids never match. A refund for another month or a missing
    charge counts nowhere, and net may be negative.
    """
    r = refund_sums.select(
        "subscription_id", "period_month", F.col("refund_amount").alias("matched_refund")
    )
    joined = staged_subscriptions.join(r, ["subscription_id", "period_month"], "left")
    refund = F.coalesce(F.col("matched_refund"), F.lit(0.0))
    return joined.select(
        "subscription_id",
        "user_id",
        "plan_id",
        "period_month",
        "mrr_amount",
        refund.alias("refund_amount"),
        (F.col("mrr_amount") - refund).alias("net_amount"),
    )


def fct_usage_daily(activity: DataFrame) -> DataFrame:
    """Usage fact: the user-day rollup with event_date named date_day."""
    return activity.select(
        "user_id", F.col("event_date").alias("date_day"), "is_active", "storage_bytes_day"
    )


def fct_subscription_revenue(months: DataFrame) -> DataFrame:
    """Revenue fact: netted charges with period_month named month_start (untruncated)."""
    return months.select(
        "subscription_id",
        "user_id",
        "plan_id",
        F.col("period_month").alias("month_start"),
        "mrr_amount",
        "refund_amount",
        "net_amount",
    )


def build_usage_fact(usage_events: DataFrame) -> DataFrame:
    """fct_usage_daily straight from raw usage events."""
    return fct_usage_daily(user_daily_activity(stg_usage_events(usage_events)))


def build_revenue_fact(subscriptions: DataFrame, refunds: DataFrame) -> DataFrame:
    """fct_subscription_revenue straight from raw charges and refunds."""
    return fct_subscription_revenue(
        subscription_months(stg_subscriptions(subscriptions), refunds_by_period(stg_refunds(refunds)))
    )


def usage_row_key(fact: DataFrame) -> DataFrame:
    """Add usage_row_key: user id, a dash and the day; null when the user id is null.

    ``concat`` keeps a null user visible as a null key, where ``concat_ws`` would
    turn it into a key that looks valid.
    """
    key = F.concat(F.col("user_id").cast("string"), F.lit("-"), F.col("date_day").cast("string"))
    return fact.withColumn("usage_row_key", key)


def active_usage(fact: DataFrame) -> DataFrame:
    """Only the user-days flagged active."""
    return fact.where(F.col("is_active") == 1)


def usage_calendar(fact: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Attach week_start and month_start from the calendar, dropping days outside it.

    The calendar's bounds are also applied as a range filter so that the scan
    of a stored fact prunes by date before the join.
    """
    cal = calendar.select("date_day", "week_start", "month_start")
    in_range = (F.col("date_day") >= F.lit(start)) & (F.col("date_day") < F.lit(end))
    return fact.where(in_range).join(cal, "date_day", "inner").select(
        "user_id", "date_day", "is_active", "storage_bytes_day", "week_start", "month_start"
    )


def month_alignment(calendar: DataFrame, usage_fact: DataFrame, revenue_fact: DataFrame) -> DataFrame:
    """Active and paying users for every calendar month, zero where absent.

    Each fact is aggregated to one row per month before the join, so the
    monthly rows never multiply against each other.
    """
    months = calendar.select("month_start").distinct()
    active = (
        active_usage(usage_fact)
        .where(F.col("user_id").isNotNull())
        .groupBy(F.trunc("date_day", "month").alias("month_start"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    paying = (
        revenue_fact.where(F.col("user_id").isNotNull())
        .groupBy("month_start")
        .agg(F.count_distinct("user_id").alias("paying_users"))
    )
    return (
        months.join(active, "month_start", "left")
        .join(paying, "month_start", "left")
        .select(
            "month_start",
            F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
            F.coalesce("paying_users", F.lit(0)).cast("bigint").alias("paying_users"),
        )
    )


def approx_distinct_by_period(
    df: DataFrame, time_column: str, key: str, grain: str, period_name: str, lg_k: int = 16
) -> DataFrame:
    """Estimated distinct non-null ``key`` values per period, from HLL sketches.

    Sketches are built per task and merged, so the shuffle carries one small
    sketch per period and task however many rows or repeated keys there are.
    A period whose keys are all null estimates exactly 0.
    """
    return df.groupBy(period_start(time_column, grain).alias(period_name)).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("double").alias("approx_distinct")
    )


def monthly_net_revenue(revenue_fact: DataFrame) -> DataFrame:
    """Exact sum of net_amount per stored month_start value."""
    return revenue_fact.groupBy("month_start").agg(
        exact_sum("net_amount").alias("net")
    )


def prior_period(revenue_fact: DataFrame) -> DataFrame:
    """Pair each month's net revenue with the month one calendar month earlier.

    The pair is found by a join on ``add_months(month_start, -1)``, never by row
    order, so a gap month breaks the pair instead of pairing distant months.
    """
    monthly = monthly_net_revenue(revenue_fact)
    cur = monthly.select(F.col("month_start"), F.col("net").alias("current_net"))
    prev = monthly.select(F.col("month_start").alias("prior_month"), F.col("net").alias("prior_net"))
    return cur.join(
        prev, F.add_months(cur["month_start"], -1) == prev["prior_month"], "inner"
    ).select("month_start", "current_net", "prior_net")
