"""Corrupt amounts and badly typed columns stay visible. All values are made up for the tests."""

import math
import os

import pytest

from metricseal.functions.columns import exact_sum
from metricseal.sources import evidence as ev
from metricseal.sources.raw import RAW_SCHEMAS, RawTables, load_raw_tables, read_table


def test_sum_keeps_nan_and_infinity(spark):
    rows = [("a", 1.0), ("a", float("nan")), ("b", 1.0), ("b", float("inf")), ("c", 0.1), ("c", 0.2), ("c", None), ("d", None)]
    got = {r.k: r.s for r in spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert math.isnan(got["a"]) and got["b"] == math.inf
    assert got["c"] == pytest.approx(0.3) and got["d"] is None


def test_load_refuses_badly_typed_column(spark, sf001, tmp_path):
    good = {n: read_table(spark, os.path.join(sf001, f"{n}.parquet"), RAW_SCHEMAS[n]) for n in RAW_SCHEMAS}
    bad = str(tmp_path / "users.parquet")
    good["users"].selectExpr("'x' as user_id", "signup_date", "country", "acquisition_channel").write.parquet(bad)
    assert load_raw_tables(RawTables(**good)).count() == len(good)
    tables = RawTables(**(good | {"users": read_table(spark, bad, RAW_SCHEMAS["users"])}))
    with pytest.raises(Exception):
        load_raw_tables(tables).collect()


def test_manifest_is_one_file_and_lists_similar_names(spark, tmp_path):
    (tmp_path / "MANIFEST.sha256.old").write_text("earlier")
    (tmp_path / "card.json").write_text("{}")
    ev.write_manifest(ev.evidence_manifest(spark, str(tmp_path)), str(tmp_path))
    lines = (tmp_path / "MANIFEST.sha256").read_text().splitlines()
    assert [line.split("  ")[1] for line in lines] == ["MANIFEST.sha256.old", "card.json"]
