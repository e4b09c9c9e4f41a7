"""The scheduled daily run: build, test, certify and pack, in order.

A step runs only when the one before succeeded. Each finished step records its
outcome in the run folder, so a restart after a stop resumes at the first step
that has not succeeded, and reuses what earlier steps wrote. A step that raises
is retried up to twice. Owners of uncertified metrics are alerted by writing an
alert table next to the evidence.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.operators.certification import owner_alerts, uncertified_metrics
from metricseal.params import CertifyParams
from metricseal.plans.certify import certify_facts, quality_tables, write_evidence
from metricseal.plans.star_schema import star_schema, store_star_schema
from metricseal.operators import certification as c
from metricseal.operators import golden as g
from metricseal.operators.quality import quality_report
from metricseal.sources.evidence import pack_evidence
from metricseal.sources.raw import RawTables
from metricseal.sources.storage import path_exists, read_written, store, store_many

STEPS = ("build", "test", "certify", "pack")
STEP_SCHEMA = "step string, status string, failed_metrics array<string>"
MAX_ATTEMPTS = 3
LOG = logging.getLogger(__name__)


def _attempt(fn: Callable[[], tuple[str, list[str]]]) -> tuple[str, list[str]]:
    last: Exception | None = None
    for _ in range(MAX_ATTEMPTS):
        try:
            return fn()
        except Exception as exc:
            last = exc
    LOG.error("step failed after %d attempts", MAX_ATTEMPTS, exc_info=last)
    return "failed", []


def daily_certification_run(
    spark: SparkSession,
    raw: RawTables,
    registry: DataFrame,
    definitions: DataFrame,
    params: CertifyParams,
    run_dir: str,
) -> DataFrame:
    """Run the four steps and return one row per step: step, status, failed_metrics."""
    star_dir = os.path.join(run_dir, "star")
    cert_dir = os.path.join(run_dir, "certify")

    def stored_schema():
        lazy = star_schema(spark, raw, params)
        tables = {
            name: read_written(spark, os.path.join(star_dir, name), df.schema).select(*df.columns)
            for name, df in lazy.tables().items()
        }
        return replace(lazy, **tables)

    def build():
        store_star_schema(spark, star_schema(spark, raw, params), star_dir)
        return "succeeded", []

    def test():
        schema = stored_schema()
        usage, revenue = schema.fct_usage_daily, schema.fct_subscription_revenue
        golden = g.golden_values(usage, revenue, schema.dim_date, params.calendar_start, params.calendar_end)
        fresh = c.source_freshness(c.source_stats(usage, revenue), params.as_of, params.daily_lag_days)
        stored = store_many(
            spark,
            {
                "golden_values": (golden, os.path.join(run_dir, "test", "golden_values")),
                "source_freshness": (fresh, os.path.join(run_dir, "test", "source_freshness")),
            },
        )
        report = quality_report(quality_tables(schema, stored["golden_values"], stored["source_freshness"]))
        report = store(spark, report, os.path.join(run_dir, "test", "quality_report"))
        failing = report.where(F.col("failures") > 0).count()
        return ("failed" if failing else "succeeded"), []

    def certify():
        run = certify_facts(spark, stored_schema(), registry, definitions, params, cert_dir)
        write_evidence(run)
        alerts = store(spark, uncertified_metrics(run.certificates), os.path.join(run_dir, "alerts"))
        owner_alerts(alerts).coalesce(1).write.mode("overwrite").json(os.path.join(run_dir, "owner_alerts"))
        # One row per registered metric at most; the registry's size was checked
        # when its grains were read.
        failed = sorted(r.metric for r in alerts.select("metric").collect())
        return ("failed" if failed else "succeeded"), failed

    def pack():
        pack_evidence(spark, os.path.join(cert_dir, "evidence"), os.path.join(run_dir, "pack", "manifest_rows"))
        return "succeeded", []

    actions = {"build": build, "test": test, "certify": certify, "pack": pack}
    results: list[tuple[str, str, list[str]]] = []
    blocked = False
    for step in STEPS:
        marker = os.path.join(run_dir, "steps", step)
        if blocked:
            results.append((step, "skipped", []))
            continue
        previous = spark.read.schema(STEP_SCHEMA).parquet(marker).collect() if path_exists(spark, marker) else []
        if previous and previous[0].status == "succeeded":
            status, failed = "succeeded", list(previous[0].failed_metrics or [])
        else:
            status, failed = _attempt(actions[step])
            outcome = spark.createDataFrame([(step, status, failed)], STEP_SCHEMA)
            outcome.coalesce(1).write.mode("overwrite").parquet(marker)
        results.append((step, status, failed))
        blocked = status != "succeeded"
    return spark.createDataFrame(results, STEP_SCHEMA)
