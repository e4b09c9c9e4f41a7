"""Data checks. A check returns its offending rows and passes when there are none.

``quality_report`` runs every declared check in one step and reports a failure
count per check. Counts are computed from aggregates (null counts in one pass
per table, key counts combined map-side), so even a key that holds a third of
all rows reaches the shuffle as a handful of partial counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricseal.functions.columns import exact_sum
from metricseal.operators.certification import check_freshness

# Declared checks: (table, column) for not_null and unique, and
# (child table, child column, parent table, parent column) for relationships.
NOT_NULL_CHECKS = [
    ("stg_users", "user_id"),
    ("stg_usage_events", "event_id"),
    ("stg_usage_events", "user_id"),
    ("stg_subscriptions", "subscription_id"),
    ("stg_refunds", "refund_id"),
    ("user_daily_activity", "user_id"),
    ("subscription_months", "net_amount"),
    ("dim_date", "date_day"),
    ("dim_user", "user_id"),
    ("dim_plan", "plan_id"),
    ("fct_usage_daily", "user_id"),
    ("fct_usage_daily", "date_day"),
    ("fct_subscription_revenue", "net_amount"),
    ("golden_values", "metric"),
    ("golden_values", "reference_value"),
    ("source_freshness", "source_name"),
]
UNIQUE_CHECKS = [
    ("stg_users", "user_id"),
    ("stg_usage_events", "event_id"),
    ("stg_subscriptions", "subscription_id"),
    ("stg_refunds", "refund_id"),
    ("dim_date", "date_day"),
    ("dim_user", "user_id"),
    ("dim_plan", "plan_id"),
    ("source_freshness", "source_name"),
]
RELATIONSHIP_CHECKS = [
    ("stg_usage_events", "user_id", "stg_users", "user_id"),
    ("fct_usage_daily", "user_id", "dim_user", "user_id"),
    ("fct_usage_daily", "date_day", "dim_date", "date_day"),
    ("fct_subscription_revenue", "plan_id", "dim_plan", "plan_id"),
]
FRESHNESS_CHECK = ("source_freshness", "is_fresh")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, repeats kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value held by more than one row, with its row count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows with a non-null key that no parent row holds, repeats kept.

    Only the parent's keys are held in memory. Child rows stream past them unsorted, and
    adaptive execution can deal the rows of a very frequent key to several tasks.
    """
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    rows = child.where(F.col(column).isNotNull())
    return rows.join(keys.hint("shuffle_hash"), column, "left_anti").select(*child.columns)


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Number of orphan child rows, counted per key before the anti-join."""
    per_key = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return per_key.join(keys, column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))


def check_usage_dates_in_calendar(usage_fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Usage fact rows whose non-null day lies outside the calendar [start, end)."""
    d = F.col("date_day")
    return usage_fact.where(d.isNotNull() & ((d < F.lit(start)) | (d >= F.lit(end))))


def unmatched_refunds(staged_refunds: DataFrame, staged_subscriptions: DataFrame) -> DataFrame:
    """Refunds that no charge shares both subscription and month with.

    reason is 'other_month' when the subscription has charges, but none in
    that month, and 'no_charge' otherwise (a null subscription id included).
    """
    charge_keys = staged_subscriptions.select("subscription_id", "period_month").distinct()
    charge_ids = (
        staged_subscriptions.select("subscription_id")
        .where(F.col("subscription_id").isNotNull())
        .distinct()
        .withColumn("has_charge", F.lit(True))
    )
    cols = ["refund_id", "subscription_id", "period_month", "refund_amount"]
    # A refund without a subscription id matches nothing; it bypasses the
    # joins, so that many null ids never pile up in one shuffle partition.
    no_id = staged_refunds.where(F.col("subscription_id").isNull()).select(*cols, F.lit("no_charge").alias("reason"))
    with_id = staged_refunds.where(F.col("subscription_id").isNotNull())
    unmatched = with_id.join(charge_keys, ["subscription_id", "period_month"], "left_anti")
    reasoned = unmatched.join(charge_ids, "subscription_id", "left").select(
        *cols, F.when(F.col("has_charge"), "other_month").otherwise("no_charge").alias("reason")
    )
    return reasoned.unionByName(no_id)


def expected_revenue_rows(staged_subscriptions: DataFrame, staged_refunds: DataFrame) -> DataFrame:
    """Refund netting recomputed from raw charges and refunds, for comparison."""
    sums = staged_refunds.groupBy("subscription_id", "period_month").agg(
        exact_sum("refund_amount").alias("refunded")
    )
    rows = staged_subscriptions.join(sums, ["subscription_id", "period_month"], "left")
    refund = F.coalesce(F.col("refunded"), F.lit(0.0))
    return rows.select(
        "subscription_id",
        F.col("period_month").alias("month_start"),
        refund.alias("refund_amount"),
        (F.col("mrr_amount") - refund).alias("net_amount"),
    )


def check_expected_rows(actual: DataFrame, expected: DataFrame, round_columns: list[str], digits: int = 2) -> DataFrame:
    """Multiset difference of two tables, both ways, amounts rounded.

    Each surplus copy is one row, with side 'missing' (only in expected) or
    'unexpected' (only in actual). Nulls compare equal.
    """
    cols = expected.columns

    def rounded(df: DataFrame) -> DataFrame:
        return df.select(*[F.round(c, digits).alias(c) if c in round_columns else F.col(c) for c in cols])

    a, e = rounded(actual.select(*cols)), rounded(expected)
    return e.exceptAll(a).withColumn("side", F.lit("missing")).unionByName(
        a.exceptAll(e).withColumn("side", F.lit("unexpected"))
    )


def _report_row(table: str, check: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failure count and status of every declared check.

    Not-null counts of one table come from a single aggregate over it.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for table, column in NOT_NULL_CHECKS:
        by_table.setdefault(table, []).append(column)
    null_counts = {
        table: tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        for table, columns in by_table.items()
    }
    for table, columns in by_table.items():
        pairs = [x for c in columns for x in (F.lit(c), F.col(c))]
        rows = null_counts[table].select(F.stack(F.lit(len(columns)), *pairs).alias("column_name", "failures"))
        parts.append(rows.select(F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"), "column_name", "failures"))
    for table, column in UNIQUE_CHECKS:
        repeated = check_unique(tables[table], column).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(_report_row(table, "unique", column, repeated))
    for child, column, parent, parent_column in RELATIONSHIP_CHECKS:
        orphans = relationship_failures(tables[child], column, tables[parent], parent_column)
        parts.append(_report_row(child, "relationships", column, orphans))
    stale = check_freshness(tables["source_freshness"]).agg(F.count(F.lit(1)).alias("failures"))
    parts.append(_report_row(FRESHNESS_CHECK[0], "freshness", FRESHNESS_CHECK[1], stale))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL"))


def total_failures(report: DataFrame) -> DataFrame:
    """Sum of failures over every check of a report."""
    return report.agg(F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("quality_failures"))
