"""Sinks: published tables, clustered layout, certificate documents and the manifest."""

import os
import subprocess
import tempfile

from pyspark.sql import functions as F

from metricseal.sources import evidence as ev
from metricseal.sources.layout import clustered_write, read_clustered
from metricseal.sources.storage import materialize


def _scratch():
    return tempfile.mkdtemp(prefix="metricseal-test-")


def test_materialize_replaces(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k bigint, v string")
    loc = os.path.join(_scratch(), "t")
    materialize(spark, df, "published_test_table", loc)
    back = materialize(spark, df, "published_test_table", loc)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert back.schema == df.schema


def test_clustered_one_day_filter_reads_one_folder(spark):
    import datetime as dt

    rows = [(u, dt.date(2026, 1, 1 + d), 1, u * d) for u in range(20) for d in range(5)]
    df = spark.createDataFrame(rows, "user_id bigint, date_day date, is_active int, storage_bytes_day bigint")
    path = os.path.join(_scratch(), "usage")
    clustered_write(df, path, ["date_day", "user_id"], "date_day")
    back = read_clustered(spark, path, df)
    assert sorted(back.collect()) == sorted(df.collect())
    one = back.where(F.col("date_day") == dt.date(2026, 1, 3))
    files = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert files and all("date_day=2026-01-03" in f for f in files)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-01-03" in plan


def test_certificate_json_round_trip(spark):
    certs = spark.createDataFrame(
        [
            ("dau", "team", "usage.yml", [("governed", "PASS", "same"), ("fresh", "SKIP", None)], 0.1 + 0.2, None, -1e-12, "2026-03-31", "ab" * 32),
            ("wau", None, "usage.yml", [], 1.7976931348623157e308, 5e-324, None, "2026-03-31", "cd" * 32),
        ],
        ev.CERTIFICATE_SCHEMA,
    )
    folder = os.path.join(_scratch(), "certificates")
    ev.write_certificate_json(certs, folder)
    back = ev.read_certificate_json(spark, folder)
    assert sorted(back.collect()) == sorted(certs.collect())
    metric_dirs = [d for d in os.listdir(folder) if d.startswith("metric_key=")]
    assert len(metric_dirs) == 2
    for d in metric_dirs:
        docs = [f for f in os.listdir(os.path.join(folder, d)) if not f.startswith((".", "_"))]
        assert len(docs) == 1


def test_manifest_changes_with_a_byte(spark):
    folder = _scratch()
    for name, text in [("b.txt", "beta"), ("a.txt", "alpha"), ("sub/c.txt", "gamma")]:
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    first = ev.pack_evidence(spark, folder, os.path.join(_scratch(), "rows")).collect()
    assert [r.file for r in first] == ["a.txt", "b.txt", "sub/c.txt"]
    import hashlib

    assert first[0].sha256 == hashlib.sha256(b"alpha").hexdigest()
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("betA")
    second = ev.pack_evidence(spark, folder, os.path.join(_scratch(), "rows")).collect()
    assert [r.file for r in second] == ["a.txt", "b.txt", "sub/c.txt"]
    assert first[1].sha256 != second[1].sha256 and first[0].sha256 == second[0].sha256
    lines = spark.read.text(os.path.join(folder, ev.MANIFEST_NAME)).collect()
    assert sorted(r.value for r in lines) == sorted(f"{r.sha256}  {r.file}" for r in second)


def test_manifest_lists_hidden_files_and_can_be_checked(spark):
    folder = _scratch()
    texts = {"_x": "one", ".x": "two", "sub/_y/z": "three", "a b.txt": "four", "empty": "", "_e": ""}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    for _ in range(2):
        rows = ev.pack_evidence(spark, folder, os.path.join(_scratch(), "rows")).collect()
        assert [r.file for r in rows] == [".x", "_x", "a b.txt", "sub/_y/z"]
        subprocess.run(["sha256sum", "-c", ev.MANIFEST_NAME], cwd=folder, check=True, capture_output=True)


def test_publish_view_replaces(spark):
    from metricseal.sources.storage import publish_view

    publish_view(spark.createDataFrame([(1,)], "k int"), "published_test_view")
    back = publish_view(spark.createDataFrame([(2,), (3,)], "k int"), "published_test_view")
    assert sorted(r.k for r in back.collect()) == [2, 3]
