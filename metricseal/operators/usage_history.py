"""What users did over time: sessions, the 28-day audience, and use by billed plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP = dt.timedelta(minutes=30)
AUDIENCE_DAYS = 28


def usage_sessions(usage_events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """One row per session: a user's events that follow each other within ``gap``.

    Events of one time slot as long as the gap always share a session. So each user's
    events are first folded into slots, partly before the shuffle, and only slots are put
    in order. A user with any number of events has at most one row per slot there. Sessions
    are read off that order, from their first and last slots, without grouping slots again.
    Events that share an event_id count once; those without a user belong to no session.
    """
    slot = F.window("event_ts", f"{gap // dt.timedelta(microseconds=1)} microseconds").start
    slots = usage_events.where("user_id is not null").groupBy("user_id", slot.alias("slot")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count_distinct("event_id").alias("events")
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.col("first") - F.lag("last").over(in_order) > F.lit(gap)
    ends = F.lead("first").over(in_order) - F.col("last") > F.lit(gap)
    so_far = F.sum("events").over(in_order)
    edges = slots.select(
        "user_id",
        "slot",
        "first",
        "last",
        F.coalesce(starts, F.lit(True)).alias("starts"),
        F.coalesce(ends, F.lit(True)).alias("ends"),
        (so_far - F.col("events")).alias("before"),
        so_far.alias("so_far"),
    ).where("starts or ends")

    def at_start(column: str) -> Column:
        """The value in the session's first slot: the row's own, or that of the edge before it."""
        return F.when(F.col("starts"), F.col(column)).otherwise(F.lag(column).over(in_order))

    sessions = edges.select(
        "user_id",
        at_start("first").alias("session_start"),
        F.col("last").alias("session_end"),
        (F.col("so_far") - at_start("before")).alias("events"),
        "ends",
    )
    return sessions.where("ends").drop("ends")


def active_user_movements(usage_fact: DataFrame, days: int = AUDIENCE_DAYS) -> DataFrame:
    """Daily bridge of the audience: the users active on a day or the ``days`` - 1 days before.

    A user enters the audience on an active day that no other precedes closely enough,
    and leaves it ``days`` days after one that none follows closely enough. The audience
    is the running total of entries less exits, so no window of days is counted again.
    """
    active = usage_fact.where("user_id is not null").select("user_id", "date_day").distinct()
    in_order = Window.partitionBy("user_id").orderBy("date_day")
    before, after = F.lag("date_day").over(in_order), F.lead("date_day").over(in_order)
    turns = active.select(
        "date_day",
        before.isNull().alias("new"),
        (F.date_diff("date_day", before) > days).alias("returning"),
        (after.isNull() | (F.date_diff(after, "date_day") > days)).alias("lapses"),
    )
    moves = F.array(
        F.struct(F.col("date_day").alias("day"), F.when(F.col("new"), "new").when(F.col("returning"), "returning").alias("move")),
        F.struct(F.date_add("date_day", days).alias("day"), F.when(F.col("lapses"), "lapsed").alias("move")),
    )
    counts = (
        turns.select(F.explode(moves).alias("m"))
        .where("m.move is not null")
        .groupBy(F.col("m.day").alias("date_day"))
        .agg(*[F.count_if(F.col("m.move") == kind).alias(kind) for kind in ("new", "returning", "lapsed")])
    )
    span = usage_fact.agg(F.min("date_day").alias("a"), F.max("date_day").alias("b")).where("a is not null")
    calendar = span.select(F.explode(F.expr("sequence(a, b, interval 1 day)")).alias("date_day"))
    new, returning, lapsed = (F.coalesce(kind, F.lit(0)) for kind in ("new", "returning", "lapsed"))
    # One row per calendar day.
    closing = F.sum(new + returning - lapsed).over(Window.orderBy("date_day"))
    return calendar.join(counts, "date_day", "left").select(
        "date_day",
        (closing - new - returning + lapsed).alias("opening_users"),
        new.alias("new_users"),
        returning.alias("returning_users"),
        lapsed.alias("lapsed_users"),
        closing.alias("closing_users"),
    )


def plan_at_use(usage_fact: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The usage fact with ``plan``: the user's last charge on or before the day, or 'free' without one.

    Charges and active days of a user are merged in order of time, and each day takes over
    the plan of the charge before it. Of several charges of one date, the largest
    subscription_id holds.
    """
    plan = F.coalesce(F.nullif(F.lower(F.trim("plan_id")), F.lit("")), F.lit("unknown"))
    nothing = F.lit(None)
    charges = subscriptions.where("user_id is not null").select(
        "user_id",
        F.col("period_month").alias("date_day"),
        F.lit(0).alias("used"),
        "subscription_id",
        plan.alias("billed"),
        nothing.cast("long").alias("storage_bytes_day"),
    )
    days = usage_fact.select(
        "user_id", "date_day", F.lit(1).alias("used"), nothing.cast("long").alias("subscription_id"), nothing.cast("string").alias("billed"), "storage_bytes_day"
    )
    in_order = Window.partitionBy("user_id").orderBy("date_day", "used", "subscription_id")
    last = F.last("billed", ignorenulls=True).over(in_order)
    merged = charges.unionByName(days).withColumn("plan", F.coalesce(last, F.lit("free")))
    return merged.where("used = 1").select("user_id", "date_day", "storage_bytes_day", "plan")


def usage_by_plan(usage_fact: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Active users, active days and storage per month and plan in force on each day of use."""
    per_user = (
        plan_at_use(usage_fact, subscriptions)
        .groupBy("user_id", F.trunc("date_day", "month").alias("month_start"), "plan")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("storage_bytes_day").alias("bytes"))
    )
    return per_user.groupBy("month_start", "plan").agg(
        F.count("user_id").alias("active_users"),
        F.sum("days").alias("active_days"),
        (F.coalesce(F.sum("bytes"), F.lit(0)) / F.lit(1e9)).alias("storage_gb"),
    )
