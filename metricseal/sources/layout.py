"""Clustered fact layouts, so that filtered scans skip files.

The usage fact is range-partitioned by (date_day, user_id), written in one
folder per day and sorted by user inside each file: a one-day filter reads only
that day's folder, and a user filter inside it skips row groups by their
min/max statistics. The revenue fact is laid out the same way by month_start.
Range partitioning before the write keeps each day's rows in a few tasks, so the
number of files grows with the data, not with days times tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricseal.sources.storage import read_written


def clustered_write(df: DataFrame, path: str, cluster_by: list[str], folder_by: str | None = None) -> None:
    """Write ``df`` ordered by ``cluster_by``, one folder per ``folder_by`` value."""
    writer = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by).write.mode("overwrite")
    if folder_by:
        writer = writer.partitionBy(folder_by)
    writer.parquet(path)


def read_clustered(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Scan a clustered table back with the schema and column order of ``like``."""
    return read_written(spark, path, like.schema).select(*like.columns)
