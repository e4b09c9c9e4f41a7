"""Analyses on top of the facts: revenue movements, segments, cohorts, late arrivals and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricseal.functions.columns import exact_sum, period_start

# Sketch size for stored daily sketches: 2^15 buckets, a standard error of about 0.6% after merging.
DAILY_LG_K = 15
ROLLING_DAYS = 28


def mrr_movements(revenue_fact: DataFrame) -> DataFrame:
    """Carry net MRR from each calendar month to the next by kind of customer movement.

    A user's row exists only for months where this month's or the previous month's
    charges exist, so the work follows the charges, not users times months. Months
    without any charge still get a row. A null user id counts as one user.
    """
    month = F.trunc("month_start", "month")
    net = F.coalesce(F.round(exact_sum("net_amount"), 2), F.lit(0.0))
    monthly = revenue_fact.groupBy("user_id", month.alias("month")).agg(net.alias("net"))
    sides = monthly.select("user_id", "month", "net", F.lit(0.0).alias("before")).unionByName(
        monthly.select("user_id", F.add_months("month", 1).alias("month"), F.lit(0.0).alias("net"), F.col("net").alias("before"))
    )
    pairs = sides.groupBy("user_id", "month").agg(F.sum("net").alias("n"), F.sum("before").alias("p"))
    n, p = F.col("n"), F.col("p")
    # At most one row per user and month, so a window over a user stays small.
    first = F.min(F.when(n > 0, F.col("month"))).over(Window.partitionBy("user_id"))
    kind = (
        F.when((n > 0) & (p <= 0), F.when(F.col("month") == F.col("first"), "new").otherwise("reactivated"))
        .when((n > p) & (p > 0), "expansion")
        .when((p > n) & (n > 0), "contraction")
        .when((p > 0) & (n <= 0), "churned")
        .when((n <= 0) & (p <= 0), "adjustment")
    )
    kinds = ("new", "reactivated", "expansion", "contraction", "churned", "adjustment")
    sums = (
        pairs.withColumn("first", first)
        .withColumn("kind", kind)
        .groupBy("month")
        .agg(
            exact_sum("p").alias("opening_mrr"),
            *[exact_sum(F.when(F.col("kind") == k, n - p)).alias(f"{k}_mrr") for k in kinds],
            exact_sum("n").alias("closing_mrr"),
        )
    )
    names = ["opening_mrr", *[f"{k}_mrr" for k in kinds], "closing_mrr"]
    span = monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    return months.join(sums, "month", "left").select(
        F.col("month").alias("month_start"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in names]
    )


def user_segments(users: DataFrame) -> DataFrame:
    """One row per user with cleaned country and acquisition channel; repeated rows count once."""

    def named(text: Column) -> Column:
        return F.coalesce(F.nullif(text, F.lit("")), F.lit("unknown"))

    country = F.upper(F.trim("country"))
    channel = F.lower(F.trim(F.substring_index("acquisition_channel", "?", 1)))
    return users.groupBy("user_id").agg(
        F.min(named(country)).alias("country"), F.min(named(channel)).alias("acquisition_channel")
    )


def metrics_by_segment(usage_fact: DataFrame, revenue_fact: DataFrame, users: DataFrame) -> DataFrame:
    """Active users, paying users, conversion and net MRR per month, country and channel.

    Both facts are reduced to one row per user and month before they meet the
    users, so a user with many rows adds a few. Segments add up to the totals.
    """
    active = usage_fact.select("user_id", period_start("date_day", "month").alias("metric_time")).distinct()
    paying = revenue_fact.groupBy("user_id", period_start("month_start", "month").alias("metric_time")).agg(
        exact_sum("net_amount").alias("net")
    )
    rows = active.select("*", F.lit(True).alias("active"), F.lit(None).cast("double").alias("net")).unionByName(
        paying.select("user_id", "metric_time", F.lit(False).alias("active"), "net")
    )
    known = F.col("user_id").isNotNull()
    return (
        rows.join(user_segments(users), "user_id", "left")
        .groupBy(
            "metric_time",
            F.coalesce("country", F.lit("unknown")).alias("country"),
            F.coalesce("acquisition_channel", F.lit("unknown")).alias("acquisition_channel"),
        )
        .agg(
            F.count_if(known & F.col("active")).alias("active_users"),
            F.count_if(known & ~F.col("active")).alias("paying_users"),
            F.coalesce(exact_sum("net"), F.lit(0.0)).alias("net_mrr"),
        )
        .select(
            "metric_time",
            "country",
            "acquisition_channel",
            "active_users",
            "paying_users",
            F.try_divide(F.col("paying_users").cast("double"), F.col("active_users").cast("double")).alias("paid_conversion"),
            "net_mrr",
        )
    )


def cohort_retention(users: DataFrame, usage_fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """How many users of each sign-up month are active in every later month of [start, end)."""
    last = F.trunc(F.lit(end - dt.timedelta(days=1)), "month")
    cohorts = users.where(F.col("signup_date").isNotNull()).select(
        "user_id", F.trunc("signup_date", "month").alias("cohort_month")
    ).distinct()
    day = F.col("date_day")
    active = (
        usage_fact.where((day >= F.lit(start)) & (day < F.lit(end)) & F.col("user_id").isNotNull())
        .select("user_id", F.trunc(day, "month").alias("activity_month"))
        .distinct()
    )
    counts = cohorts.join(active, "user_id").groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    first = F.greatest("cohort_month", F.trunc(F.lit(start), "month"))
    grid = sizes.where(F.col("cohort_month") <= last).select(
        "*", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("activity_month")
    )
    users_active = F.coalesce("active_users", F.lit(0))
    return grid.join(counts, ["cohort_month", "activity_month"], "left").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        users_active.alias("active_users"),
        (users_active / F.col("cohort_size")).alias("retention"),
    )


def arrived_events(usage_events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each event once, with its day and its earliest arrival; events never logged are left out.

    Events and deliveries meet in one grouping by event id, so neither is sorted for a join.
    Rows that share an event id are copies, so the smallest value of a column is the event's.
    """
    both = usage_events.select("event_id", "event_ts", "user_id", "storage_bytes").unionByName(
        arrivals.select("event_id", "arrived_at"), allowMissingColumns=True
    )
    columns = ("event_ts", "user_id", "storage_bytes", "arrived_at")
    once = both.where("event_id is not null").groupBy("event_id").agg(*[F.min(c).alias(c) for c in columns])
    return once.where("event_ts is not null and arrived_at is not null").select(
        "event_id", F.to_date("event_ts").alias("event_date"), "user_id", "storage_bytes", "arrived_at"
    )


def late_arrival_profile(arrived: DataFrame) -> DataFrame:
    """Share of each day's events that arrived after an event of a later day, and how far behind.

    Which days had begun to arrive at a moment is a step function with one step
    per day. Its steps are cut by calendar date and joined on the date of arrival,
    so no event is compared with another event.
    """
    begun = arrived.groupBy("event_date").agg(F.min("arrived_at").alias("since"), F.max("arrived_at").alias("last"))
    # One row per day: a table bounded by dates, ordered in one place.
    by_time = Window.orderBy("since", "event_date")
    end = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    steps = begun.select(
        "since", F.coalesce(F.lead("since").over(by_time), end).alias("until"), F.max("event_date").over(by_time).alias("latest")
    ).select("*", F.explode(F.sequence(F.to_date("since"), F.to_date("until"), F.expr("interval 1 day"))).alias("arrival_date"))
    # An event stays in the left join once: the steps do not overlap.
    moment = F.col("arrived_at")
    seen = arrived.withColumn("arrival_date", F.to_date("arrived_at")).alias("a").join(
        F.broadcast(steps).alias("s"),
        (F.col("a.arrival_date") == F.col("s.arrival_date")) & (moment > F.col("since")) & (moment <= F.col("until")),
        "left",
    )
    behind = F.greatest(F.coalesce(F.date_diff("latest", "event_date"), F.lit(0)), F.lit(0))
    return (
        seen.select("event_date", behind.alias("behind"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("behind") > 0).alias("late_events"),
            F.max("behind").alias("max_days_behind"),
        )
        .select("event_date", "events", "late_events", (F.col("late_events") / F.col("events")).alias("late_share"), "max_days_behind")
    )


def usage_restatements(arrived: DataFrame) -> DataFrame:
    """Each day's active users and storage as they stood after every load that brought events of it.

    A load changes a day only through users it adds and peaks it raises. Those
    changes are found per user and summed up over loads, so nothing is counted again.
    """
    loads = arrived.groupBy(F.col("event_date").alias("date_day"), "user_id", F.to_date("arrived_at").alias("load_date")).agg(
        F.max("storage_bytes").alias("peak")
    )
    per_user = Window.partitionBy("date_day", "user_id").orderBy("load_date")
    so_far = F.max("peak").over(per_user)
    changes = loads.select(
        "date_day",
        "load_date",
        (F.col("user_id").isNotNull() & (F.row_number().over(per_user) == 1)).cast("long").alias("users"),
        so_far.alias("now"),
        F.max("peak").over(per_user.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    daily = changes.groupBy("date_day", "load_date").agg(
        F.sum("users").alias("users"),
        F.sum(F.col("now") - F.coalesce("before", F.lit(0))).alias("bytes"),
    )
    per_day = Window.partitionBy("date_day").orderBy("load_date")
    return daily.select(
        "date_day",
        "load_date",
        F.sum("users").over(per_day).alias("active_users"),
        (F.sum("bytes").over(per_day) / F.lit(1e9)).alias("storage_gb"),
        F.lead("load_date").over(per_day).isNull().alias("is_final"),
    )


def daily_sketches(usage_fact: DataFrame) -> DataFrame:
    """(sketch, date_day): one mergeable sketch of the active users of every day."""
    return usage_fact.groupBy("date_day").agg(F.hll_sketch_agg("user_id", DAILY_LG_K).alias("sketch")).select("sketch", "date_day")


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimated active users per day, week, month and rolling 28 days, from daily sketches alone."""
    day = F.col("date_day")
    calendar = [F.struct(F.lit(g).alias("grain"), period_start(day, g).alias("metric_time")) for g in ("day", "week", "month")]
    periods = sketches.select("sketch", F.explode(F.array(*calendar)).alias("p")).select("p.*", "sketch")
    ends = sketches.select(day.alias("metric_time"))
    rolling = (
        sketches.select("sketch", F.explode(F.sequence(day, F.date_add(day, ROLLING_DAYS - 1), F.expr("interval 1 day"))).alias("metric_time"))
        .join(ends, "metric_time", "left_semi")
        .select(F.lit(f"rolling_{ROLLING_DAYS}_days").alias("grain"), "metric_time", "sketch")
    )
    merged = periods.unionByName(rolling).groupBy("grain", "metric_time").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("grain", "metric_time", F.hll_sketch_estimate("sketch").cast("double").alias("active_users"))
