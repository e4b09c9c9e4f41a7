"""Incremental merge and the streaming usage fact on small made-up event files."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from metricseal.operators.modeling import build_usage_fact
from metricseal.plans import incremental, queries
from metricseal.plans.incremental import merge_usage_events, read_fact, write_fact
from metricseal.sources.raw import RAW_SCHEMAS
from metricseal.sources.storage import write_text
from metricseal.streaming.usage_daily import run_usage_daily_stream

TS = dt.datetime

ARRIVALS = [
    [(1, 1, TS(2026, 1, 5, 1), "open", 100), (2, 2, TS(2026, 1, 5, 2), "share", None)],
    # A late event for an earlier day with more bytes, a repeat, and a null user.
    [(3, 1, TS(2026, 1, 5, 9), "upload", 900), (1, 1, TS(2026, 1, 5, 1), "open", 100), (4, None, TS(2026, 1, 6, 1), None, 7)],
    [(5, 2, TS(2026, 1, 5, 3), "OPEN ", 40), (6, 1, TS(2026, 1, 7, 1), "preview", None)],
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["usage_events"])


def _expected(spark):
    return sorted(build_usage_fact(_frame(spark, [r for a in ARRIVALS for r in a])).collect(), key=str)


def test_merge_equals_rebuild_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="metricseal-merge-"), "fact")
    write_fact(build_usage_fact(_frame(spark, ARRIVALS[0])), path)
    for arrival in ARRIVALS[1:]:
        merge_usage_events(spark, path, _frame(spark, arrival))
    assert sorted(read_fact(spark, path).collect(), key=str) == _expected(spark)
    merge_usage_events(spark, path, _frame(spark, ARRIVALS[1]))
    assert sorted(read_fact(spark, path).collect(), key=str) == _expected(spark)


def _write_arrival(folder, index, rows):
    names = ["event_id", "user_id", "event_ts", "event_type", "storage_bytes"]
    table = pa.table(
        {n: [r[i] for r in rows] for i, n in enumerate(names)},
        schema=pa.schema(
            [("event_id", pa.int64()), ("user_id", pa.int64()), ("event_ts", pa.timestamp("us")),
             ("event_type", pa.string()), ("storage_bytes", pa.int64())]
        ),
    )
    pq.write_table(table, os.path.join(folder, f"arrival-{index}.parquet"))


def test_stream_restart_counts_each_event_once(spark):
    root = tempfile.mkdtemp(prefix="metricseal-stream-")
    source, fact, progress = (os.path.join(root, n) for n in ("events", "fact", "progress"))
    os.makedirs(source)
    _write_arrival(source, 0, ARRIVALS[0])
    run_usage_daily_stream(spark, source, fact, progress)
    first = sorted(read_fact(spark, fact).collect(), key=str)
    assert len(first) == 2
    for i, arrival in enumerate(ARRIVALS[1:], start=1):
        _write_arrival(source, i, arrival)
    # A restart from saved progress: the first file is not read again.
    run_usage_daily_stream(spark, source, fact, progress, max_files_per_trigger=1)
    run_usage_daily_stream(spark, source, fact, progress)
    assert sorted(read_fact(spark, fact).collect(), key=str) == _expected(spark)


def test_new_fact_ignores_an_unfinished_merge_into_the_old_one(spark, tmp_path):
    fact, merged = str(tmp_path / "fact"), str(tmp_path / "merged")
    write_fact(build_usage_fact(_frame(spark, ARRIVALS[0])), fact)
    write_fact(build_usage_fact(_frame(spark, [(9, 99, TS(2026, 1, 5, 1), "open", 1)])), merged)
    write_text(spark, incremental._journal(fact), [merged])
    write_fact(build_usage_fact(_frame(spark, ARRIVALS[0])), fact)
    merge_usage_events(spark, fact, _frame(spark, ARRIVALS[2]))
    assert 99 not in {r.user_id for r in read_fact(spark, fact).collect()}


def test_stream_over_a_table_reads_only_new_files(spark, tmp_path):
    table = tmp_path / "usage_events.parquet"
    table.mkdir()
    _write_arrival(table, 0, ARRIVALS[0])
    queries.streaming_usage_daily(spark, str(tmp_path))
    _write_arrival(table, 1, ARRIVALS[1])
    second = queries.streaming_usage_daily(spark, str(tmp_path))
    _write_arrival(table, 2, ARRIVALS[2])
    third = queries.streaming_usage_daily(spark, str(tmp_path))
    # Later files went into the fact that the first call began.
    assert set(second.inputFiles()) & set(third.inputFiles())
    assert sorted(third.collect(), key=str) == _expected(spark)
    # A file that was replaced makes the stream start afresh.
    _write_arrival(table, 1, ARRIVALS[0])
    fresh = queries.streaming_usage_daily(spark, str(tmp_path))
    want = build_usage_fact(_frame(spark, ARRIVALS[0] + ARRIVALS[2]))
    assert sorted(fresh.collect(), key=str) == sorted(want.collect(), key=str)
