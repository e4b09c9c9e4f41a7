"""Exact active users of any period from one stored set of users per day.

Users get numbers from a stored dictionary. A day's active users are kept as bitmaps of
32,768 numbers each, so a period's users are the bits set in any of its days: weeks,
months and rolling windows, also ones asked for later, are counted without reading usage
again, and exactly. New users take the next free numbers; bitmaps written earlier stay valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricseal.functions.columns import period_start

ROLLING_DAYS = 28
#: Numbers that one Spark task may hand out.
_TASK_RANGE = 1 << 33


def number_users(usage_fact: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(user_id, number) of every user of the fact that ``known`` (user_id, number) does not hold yet.

    Store the result before it is used: numbers are final once written. Those of one
    task follow each other, so that bitmaps are well filled.
    """
    users = usage_fact.where("user_id is not null").select("user_id").distinct()
    first_free = 0
    if known is not None:
        users = users.join(known, "user_id", "left_anti")
        last = known.agg(F.max("number")).first()[0]
        first_free = 0 if last is None else (last // _TASK_RANGE + 1) * _TASK_RANGE
    return users.select("user_id", (F.monotonically_increasing_id() + F.lit(first_free)).alias("number"))


def daily_active_sets(usage_fact: DataFrame, numbers: DataFrame) -> DataFrame:
    """(bucket, users, date_day): the active users of every day as bitmaps, one row per range of numbers.

    A day that only null users were active on keeps an empty set.
    """
    return (
        usage_fact.join(numbers, "user_id", "left")
        .groupBy("date_day", F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users"))
        .select("bucket", "users", "date_day")
    )


def _count(sets: DataFrame, *period: str) -> DataFrame:
    merged = sets.groupBy(*period, "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    return merged.groupBy(*period).agg(F.sum(F.bitmap_count("users")).alias("active_users"))


def active_users_between(sets: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: the distinct users of [start, end). Of a table stored by day, only those days are read."""
    days = sets.where((F.col("date_day") >= F.lit(start)) & (F.col("date_day") < F.lit(end)))
    merged = days.groupBy("bucket").agg(F.bitmap_or_agg("users").alias("users"))
    return merged.agg(F.coalesce(F.sum(F.bitmap_count("users")), F.lit(0)).alias("active_users"))


def active_users_by_period(sets: DataFrame) -> DataFrame:
    """(grain, metric_time, active_users) for every day, week, month and rolling 28 days that holds a set."""
    day = F.col("date_day")
    periods = [F.struct(F.lit(g).alias("grain"), period_start(day, g).alias("metric_time")) for g in ("day", "week", "month")]
    calendar = sets.select("bucket", "users", F.explode(F.array(*periods)).alias("p")).select("p.*", "bucket", "users")
    ends = sets.select(day.alias("metric_time")).distinct()
    windows = F.explode(F.sequence(day, F.date_add(day, ROLLING_DAYS - 1), F.expr("interval 1 day")))
    rolling = (
        sets.select("bucket", "users", windows.alias("metric_time"))
        .join(ends, "metric_time", "left_semi")
        .select(F.lit(f"rolling_{ROLLING_DAYS}_days").alias("grain"), "metric_time", "bucket", "users")
    )
    return _count(calendar.unionByName(rolling), "grain", "metric_time")
