"""The daily usage fact maintained from usage events read as a stream.

Each micro-batch is upserted into the stored, day-partitioned fact with the
same idempotent merge as the batch job. No watermark is set because events of
any lateness must count: the stored fact, not streaming state, holds every
user-day, so state does not grow in memory with the number of days. Progress is
saved in the checkpoint folder; Spark replays an unfinished micro-batch after a
restart, and replaying it is harmless because the merge is idempotent.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metricseal.plans.incremental import merge_usage_events, read_fact
from metricseal.sources.raw import RAW_SCHEMAS
from metricseal.sources.storage import input_files, path_exists, write_table, write_text


def start_usage_daily_stream(
    spark: SparkSession,
    source_dir: str,
    fact_path: str,
    checkpoint_path: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start streaming Parquet usage events from the folder ``source_dir`` into the fact.

    ``file_pattern`` (a glob on file names) limits the stream to matching files.
    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["usage_events"])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_usage_events(batch.sparkSession, fact_path, batch)

    writer = events.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def resumable_run(spark: SparkSession, table: DataFrame, folder: str) -> str:
    """The folder below ``folder`` where a stream over ``table`` goes on, or a new one.

    A stream goes on as long as every file it was started with is still there unchanged;
    new files only add to it. Otherwise its fact may hold rows that the table no longer
    has, so it starts afresh. A small text file names the current run and its list of files.
    """
    files, current = input_files(table), os.path.join(folder, "current")
    listed = os.path.join(folder, f"files-{uuid.uuid4().hex}")
    run = os.path.join(folder, f"run-{uuid.uuid4().hex}")
    if path_exists(spark, current):
        lines = sorted(row.value for row in spark.read.text(current).collect())
        # A stop while the text file was written leaves it short.
        if len(lines) == 2 and spark.read.parquet(lines[0]).join(files, ["path", "size", "changed"], "left_anti").isEmpty():
            run = lines[1]
    write_table(files, listed)
    write_text(spark, current, [listed, run])
    return run


def run_usage_daily_stream(
    spark: SparkSession,
    source_dir: str,
    fact_path: str,
    checkpoint_path: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every available event file, then return the stored fact."""
    query = start_usage_daily_stream(
        spark, source_dir, fact_path, checkpoint_path, file_pattern, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_fact(spark, fact_path)
