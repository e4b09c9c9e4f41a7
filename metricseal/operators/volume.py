"""Daily event volume against what is usual for the weekday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASELINE_WEEKS = 8
LEAST_WEEKS = 4


def _median(sorted_values: Column) -> Column:
    """Median of a sorted array; null for an empty one."""
    n = F.size(sorted_values)
    middle = lambda at: F.get(sorted_values, at.cast("int"))
    return (middle(F.floor((n - 1) / 2)) + middle(F.floor(n / 2))) / F.lit(2.0)


def check_daily_volume(usage_events: DataFrame, as_of: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """Every calendar day's distinct events, judged by the same weekday in the eight weeks before.

    The baseline is the median of these days, as far as they lie in [start, end), and the
    spread their median distance from it, so one odd day does not spoil it. A day is 'low'
    or 'high' when it is off by more than five spreads and a quarter of the baseline.
    After events are counted per day, all steps work on one row a day.
    """
    counts = usage_events.groupBy(F.to_date("event_ts").alias("event_date")).agg(F.count_distinct("event_id").alias("events"))
    span = counts.agg(F.min("event_date").alias("a"), F.greatest(F.max("event_date"), F.lit(as_of)).alias("b")).where("a is not null")
    calendar = span.select(F.explode(F.expr("sequence(a, greatest(a, b), interval 1 day)")).alias("event_date"))
    days = calendar.join(counts, "event_date", "left").select("event_date", F.coalesce("events", F.lit(0)).alias("events"))
    usual = days.where((F.col("event_date") >= F.lit(start)) & (F.col("event_date") < F.lit(end)))
    later = usual.select("events", F.explode(F.sequence(F.lit(1), F.lit(BASELINE_WEEKS))).alias("weeks"), "event_date").select(
        F.date_add("event_date", F.col("weeks") * 7).alias("event_date"), "events"
    )
    before = later.groupBy("event_date").agg(F.array_sort(F.collect_list("events")).alias("before")).where(F.size("before") >= LEAST_WEEKS)
    judged = days.join(before, "event_date", "left").withColumn("expected_events", _median(F.col("before")))
    distances = F.array_sort(F.transform("before", lambda n: F.abs(n - F.col("expected_events"))))
    events, expected = F.col("events"), F.col("expected_events")
    margin = F.greatest(5 * F.col("spread"), expected / 4)
    status = (
        F.when(F.col("event_date") > F.lit(as_of), "future")
        .when(expected.isNull(), "no_baseline")
        .when(events < expected - margin, "low")
        .when(events > expected + margin, "high")
        .otherwise("ok")
    )
    return judged.withColumn("spread", _median(distances)).select("event_date", "events", "expected_events", "spread", status.alias("status"))
