"""Incremental upkeep of the daily usage fact.

The stored fact is laid out in one folder per day. New events (late ones
included) are rolled up to user-days, merged with the stored rows of only the
days they touch, and those days are replaced in place with Spark's dynamic
partition overwrite. Untouched days are never read or rewritten.

The merge is idempotent: a user-day's row is the union of its events, and
``max`` of a value with itself is the value, so merging the same arrival again,
or again after a stop midway, changes nothing.

Before days are replaced, a journal file beside the fact names the folder that
holds their merged rows. A merge that finds an unfinished replacement completes
it first, so no day is lost when a run stops in the middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.operators.modeling import build_usage_fact
from metricseal.sources.layout import clustered_write
from metricseal.sources.storage import delete_own, path_exists, read_written, scratch_dir, store, write_text

FACT_SCHEMA = "user_id bigint, date_day date, is_active int, storage_bytes_day bigint"
FACT_COLUMNS = ["user_id", "date_day", "is_active", "storage_bytes_day"]
CLUSTER = ["date_day", "user_id"]


def _combine(rows: DataFrame) -> DataFrame:
    """Fold user-day rows into one per (user_id, date_day); null user ids group together."""
    return rows.groupBy("user_id", "date_day").agg(
        F.max("is_active").cast("int").alias("is_active"),
        F.max("storage_bytes_day").alias("storage_bytes_day"),
    )


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path, FACT_SCHEMA).select(*FACT_COLUMNS)


def write_fact(fact: DataFrame, path: str) -> None:
    """Write a complete fact, one folder per day, replacing the old one and any merge into it that was not finished."""
    if path_exists(fact.sparkSession, _journal(path)):
        write_text(fact.sparkSession, _journal(path), ["done"])
    clustered_write(fact.select(*FACT_COLUMNS), path, CLUSTER, "date_day")


def _journal(fact_path: str) -> str:
    return fact_path.rstrip("/") + ".merge"


def _replace_days(spark: SparkSession, fact_path: str, merged_path: str) -> None:
    """Replace the days held by ``merged_path``, laid out by day and user."""
    (
        read_fact(spark, merged_path)
        .repartitionByRange(*CLUSTER)
        .sortWithinPartitions(*CLUSTER)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_day")
        .parquet(fact_path)
    )
    write_text(spark, _journal(fact_path), ["done"])


def finish_merge(spark: SparkSession, fact_path: str) -> None:
    """Complete a replacement of days that an earlier run began and did not finish."""
    if path_exists(spark, _journal(fact_path)):
        pending = spark.read.text(_journal(fact_path)).first()
        if pending is not None and pending.value != "done":
            _replace_days(spark, fact_path, pending.value)


def merge_usage_events(spark: SparkSession, fact_path: str, events: DataFrame) -> DataFrame:
    """Upsert the user-days of ``events`` into the stored fact at ``fact_path``.

    Keys match null-safely (a null user id is one group per day). A late event
    raises a stored day's storage only when it is larger. Returns the stored fact.
    """
    finish_merge(spark, fact_path)
    if not path_exists(spark, fact_path):
        write_fact(build_usage_fact(events), fact_path)
        return read_fact(spark, fact_path)
    arrival = scratch_dir(spark, "usage-arrival")
    delta = store(spark, build_usage_fact(events), arrival)
    # The touched days prune the stored fact by folder; their number is bounded by dates, not by rows.
    days = [r.date_day for r in delta.select("date_day").distinct().collect()]
    touched = read_fact(spark, fact_path).where(F.col("date_day").isin(days))
    merged = _combine(touched.select(*FACT_COLUMNS).unionByName(delta.select(*FACT_COLUMNS)))
    staging = scratch_dir(spark, "usage-merge")
    merged.write.parquet(staging)
    write_text(spark, _journal(fact_path), [staging])
    _replace_days(spark, fact_path, staging)
    delete_own(spark, staging)
    delete_own(spark, arrival)
    return read_fact(spark, fact_path)
