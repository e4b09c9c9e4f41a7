"""Splitting raw tables into rows fit for certification and rows set aside, with the reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricseal.operators.modeling import PLAN_ROWS
from metricseal.sources.raw import RawTables

ACCEPTED = "accepted"


def _judged(table: DataFrame, reason: Column) -> DataFrame:
    """``table`` with an ``outcome``: 'duplicate' for all but one row per key, else ``reason``, else 'accepted'.

    The key is the first column. Equal rows are counted before they are told
    apart, so a row delivered very often does not gather in one task.
    """
    key, columns = table.columns[0], table.columns
    variants = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    order = Window.partitionBy(key).orderBy(*columns[1:])
    copies = variants.withColumn("_variant", F.row_number().over(order)).select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy")
    )
    judged = (F.col("_variant") == 1) & (F.col("_copy") == 1)
    outcome = F.when(~judged, "duplicate").otherwise(F.coalesce(reason, F.lit(ACCEPTED)))
    return copies.withColumn("outcome", outcome)


def judge_raw_rows(raw: RawTables, start: dt.date, end: dt.date) -> dict[str, DataFrame]:
    """Every row of the four raw tables with its ``outcome``; the first reason that applies wins.

    Usage needs a known user and a day in [start, end); charges need an amount and,
    where they name a plan, one of the plan dimension. Users and refunds are only
    checked for repeats.
    """
    nothing = F.lit(None).cast("string")
    known = raw.users.select("user_id", F.lit(True).alias("_known")).where("user_id is not null").distinct()
    day = F.to_date("event_ts")
    usage_reason = (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("_known").isNull(), "unknown_user")
        .when((day < F.lit(start)) | (day >= F.lit(end)), "outside_calendar")
    )
    # Judged for repeats first: the user is looked up beside the outcome so far.
    usage = _judged(raw.usage_events, nothing).join(known, "user_id", "left")
    usage = usage.withColumn("outcome", F.when(F.col("outcome") == ACCEPTED, F.coalesce(usage_reason, F.lit(ACCEPTED))).otherwise(F.col("outcome")))
    plan_ids = [row[0] for row in PLAN_ROWS]
    charge_reason = F.when(F.col("mrr_amount").isNull(), "missing_amount").when(~F.col("plan_id").isin(plan_ids), "unknown_plan")
    judged = {
        "users": _judged(raw.users, nothing),
        "usage_events": usage,
        "subscriptions": _judged(raw.subscriptions, charge_reason),
        "refunds": _judged(raw.refunds, nothing),
    }
    return {name: df.select(*raw.as_dict()[name].columns, "outcome") for name, df in judged.items()}
