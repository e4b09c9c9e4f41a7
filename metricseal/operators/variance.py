"""Where a metric's variance comes from: the segments behind it, or values in the wrong period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricseal.functions.columns import exact_sum, period_start

LONGEST_SHIFT = 3


def variance_by_segment(rows: DataFrame, dimensions: Sequence[str], semantic: Column, reference: Column) -> DataFrame:
    """Both values of every combination of ``dimensions``, of any subset of them, and each one's part in the difference.

    A dimension that a row does not use is null, so ``dimensions`` must not hold nulls.
    ``excess`` is the segment's share of the whole difference less its share of the whole
    reference: the segment where it is largest differs most for its size. Amounts are
    rounded to cents. Rows are summed by segment before they are combined in every way.
    """
    sums = {"semantic_value": semantic, "reference_value": reference}
    finest = rows.groupBy(*dimensions).agg(*[exact_sum(value).alias(name) for name, value in sums.items()])
    cents = [F.round(F.coalesce(exact_sum(name), F.lit(0.0)), 2).alias(name) for name in sums]
    segments = finest.cube(*dimensions).agg(F.grouping_id().alias("unused"), *cents)
    segments = segments.withColumn("difference", F.round(F.col("semantic_value") - F.col("reference_value"), 2)).withColumn("one", F.lit(1))
    whole = segments.where(F.col("unused") == 2 ** len(dimensions) - 1).select(
        "one", F.nullif("difference", F.lit(0.0)).alias("all_difference"), F.nullif("reference_value", F.lit(0.0)).alias("all_reference")
    )
    share = F.col("difference") / F.col("all_difference") - F.col("reference_value") / F.col("all_reference")
    return segments.join(F.broadcast(whole), "one").select(*dimensions, *sums, "difference", share.alias("excess"))


def period_shifts(registry: DataFrame, governed: DataFrame, golden: DataFrame, longest: int = LONGEST_SHIFT) -> DataFrame:
    """(metric, shift_periods): by how many periods each metric's governed values lag behind the golden ones.

    For every shift up to ``longest`` periods either way, the mean distance of governed
    values from golden values so many periods earlier is its misfit. The shift with the
    smallest misfit counts if that is at most half of the misfit without a shift, else 0.
    Null where no period has both values. Ratios are left out.
    """
    grains = registry.where("kind <> 'ratio'").select("metric", "grain")
    day = F.col("grain_date")
    start = F.coalesce(*[F.when(F.col("grain") == g, period_start(day, g)) for g in ("day", "week", "month")])
    periods = golden.where("reference_value is not null").join(grains, "metric")
    periods = periods.groupBy("metric", "grain", start.alias("period")).agg(exact_sum("reference_value").alias("reference"))
    moved = periods.withColumn("shift", F.explode(F.sequence(F.lit(-longest), F.lit(longest))))
    later = (
        F.when(F.col("grain") == "day", F.date_add("period", F.col("shift")))
        .when(F.col("grain") == "week", F.date_add("period", F.col("shift") * 7))
        .otherwise(F.add_months("period", F.col("shift")))
    )
    pairs = moved.withColumn("metric_time", later).join(governed.where("value is not null"), ["metric", "metric_time"])
    misfits = pairs.groupBy("metric", "shift").agg((exact_sum(F.abs(F.col("value") - F.col("reference"))) / F.count(F.lit(1))).alias("misfit"))
    best = misfits.groupBy("metric").agg(
        F.min(F.struct("misfit", F.abs("shift").alias("size"), (-F.col("shift")).alias("back"))).alias("best"),
        F.max(F.when(F.col("shift") == 0, F.col("misfit"))).alias("unshifted"),
    )
    shift = F.when(F.col("best.misfit") > F.col("unshifted") / 2, 0).otherwise(-F.col("best.back"))
    return grains.select("metric").join(best.select("metric", shift.cast("int").alias("shift_periods")), "metric", "left")
