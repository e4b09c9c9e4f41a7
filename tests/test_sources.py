"""Raw reads with declared schemas fail on values that do not fit."""

import os
import tempfile

import pytest

from metricseal.sources.raw import RAW_SCHEMAS, load_raw_tables, read_raw_tables, read_table


def test_parquet_type_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="metricseal-raw-")
    path = os.path.join(folder, "users.parquet")
    # A made-up users table whose user_id column is text.
    spark.createDataFrame([("u-1", None, "DE", "ads")], "user_id string, signup_date date, country string, acquisition_channel string").write.parquet(path)
    with pytest.raises(Exception):
        read_table(spark, path, RAW_SCHEMAS["users"]).collect()


def test_csv_failfast(spark):
    folder = tempfile.mkdtemp(prefix="metricseal-raw-")
    path = os.path.join(folder, "refunds.csv")
    with open(path, "w") as fh:
        fh.write("refund_id,subscription_id,period_month,refund_amount\n1,2,2026-01-01,3.5\n2,3,not-a-date,1.0\n")
    with pytest.raises(Exception):
        read_table(spark, path, RAW_SCHEMAS["refunds"], "csv").collect()


def test_counts_keep_repeats(spark, data_root):
    raw = read_raw_tables(spark, os.path.join(data_root, "odd"))
    counts = {r.table_name: r.row_count for r in load_raw_tables(raw).collect()}
    assert counts["usage_events"] == raw.usage_events.count()
    assert set(counts) == {"users", "usage_events", "subscriptions", "refunds"}
