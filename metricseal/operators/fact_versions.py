"""Differences between two stored versions of the usage fact, found through a tree of digests.

A stored version comes with digests of its rows: one per day and branch, a branch being one
of 1,024 parts by hash of the user. They are summed up to a digest per day. Two versions are
compared from the top: days with equal digests are done; in the others only the branches
that differ are read. Files lie in one folder per day, sorted by branch, so a scan skips all
other days and row groups. Comparing a large restored table with its source costs little
more than reading where they differ.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.sources.layout import clustered_write
from metricseal.sources.storage import read_written, write_table

BRANCHES = 1024
_ROWS = "user_id bigint, storage_bytes_day bigint, branch int, date_day date"
_DIGESTS = "date_day date, branch int, rows bigint, digest decimal(38,0)"


def write_version(usage_fact: DataFrame, path: str) -> None:
    """Store a version of the usage fact with its digests in the folder ``path``."""
    branch = F.pmod(F.xxhash64("user_id"), F.lit(BRANCHES)).cast("int")
    rows = usage_fact.select("user_id", "storage_bytes_day", branch.alias("branch"), "date_day")
    clustered_write(rows, os.path.join(path, "rows"), ["date_day", "branch", "user_id"], "date_day")
    # A null storage must not look like any number, nor a null user like another one.
    row = F.xxhash64("user_id", F.col("user_id").isNull(), "storage_bytes_day", F.col("storage_bytes_day").isNull())
    digests = read_version(usage_fact.sparkSession, path).groupBy("date_day", "branch").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest")
    )
    write_table(digests, os.path.join(path, "digests"))


def read_version(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, os.path.join(path, "rows"), _ROWS)


def _differing(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """The ``keys`` whose digests differ or exist on one side only."""
    both = old.select(*keys, "rows", "digest").unionByName(new.select(*keys, (-F.col("rows")).alias("rows"), (-F.col("digest")).alias("digest")))
    sums = both.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))
    return sums.where("rows <> 0 or digest <> 0").select(*keys)


def differing_branches(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """(date_day, branch) in which the two versions differ; branches are compared only on days that do."""
    old, new = (read_written(spark, os.path.join(p, "digests"), _DIGESTS) for p in (old_path, new_path))
    days = [r.date_day for r in _differing(old, new, "date_day").collect()]
    on_days = F.col("date_day").isin(days)
    return _differing(old.where(on_days), new.where(on_days), "date_day", "branch")


def _branch_rows(version: DataFrame, branches: DataFrame, days: list, numbers: list) -> DataFrame:
    """The rows of ``branches``. The lists let the scan skip folders and row groups."""
    near = version.where(F.col("date_day").isin(days) & F.col("branch").isin(numbers))
    return near.join(branches, ["date_day", "branch"], "left_semi")


def compare_versions(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """One row per (user_id, date_day) that differs: 'added', 'removed' or 'changed', with both storages.

    Null keys match each other, and a null storage differs from any number.
    """
    branches = differing_branches(spark, old_path, new_path)
    # Bounded by the calendar and by BRANCHES, not by rows.
    found = branches.agg(F.collect_set("date_day").alias("days"), F.collect_set("branch").alias("numbers")).first()
    old, new = (_branch_rows(read_version(spark, p), branches, found.days, found.numbers) for p in (old_path, new_path))
    is_old = F.col("version") == "old"
    rows = old.withColumn("version", F.lit("old")).unionByName(new.withColumn("version", F.lit("new")))
    sides = rows.groupBy("user_id", "date_day").agg(
        F.bool_or(is_old).alias("in_old"),
        F.bool_or(~is_old).alias("in_new"),
        F.max(F.when(is_old, F.col("storage_bytes_day"))).alias("old_storage_bytes"),
        F.max(F.when(~is_old, F.col("storage_bytes_day"))).alias("new_storage_bytes"),
    )
    change = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(~F.col("old_storage_bytes").eqNullSafe(F.col("new_storage_bytes")), "changed")
    )
    return (
        sides.withColumn("change", change)
        .where("change is not null")
        .select("user_id", "date_day", "change", "old_storage_bytes", "new_storage_bytes")
    )
