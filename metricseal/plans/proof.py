"""The planted-bug proof: clean, planted and restored certification on the same data.

Only reconciliation should react to a wrong definition: the data checks see the
same tables in all three runs, while governed net revenue changes.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.operators.quality import total_failures
from metricseal.params import CertifyParams
from metricseal.plans.certify import PLANTED_BUG, certify_metrics
from metricseal.sources.raw import RawTables
from metricseal.sources.storage import store

RUNS = (("clean", None), ("planted", PLANTED_BUG), ("restored", None))


def planted_bug_proof(
    spark: SparkSession,
    raw: RawTables,
    registry: DataFrame,
    definitions: DataFrame,
    params: CertifyParams,
    out_dir: str,
) -> DataFrame:
    """One row per run and registered metric: certified, reconciled status,
    total data-check failures of that run and the diagnosed cause.

    The restored run passes no override, so it certifies with the definitions
    exactly as stored. The runs follow one another: clean, planted, restored.
    """

    def one(run_name: str, overrides) -> DataFrame:
        run = certify_metrics(spark, raw, registry, definitions, params, os.path.join(out_dir, run_name), overrides)
        report = store(spark, run.quality_report(), os.path.join(run.out_dir, "quality_report"))
        failures = F.broadcast(total_failures(report).withColumn("_one", F.lit(1)))
        reconciled = F.filter("gates", lambda g: g["name"] == "reconciled")[0]["status"]
        return (
            run.certificates.select("metric", "certified", reconciled.alias("reconciled_status"))
            .join(run.explain().select("metric", "cause"), "metric", "left")
            .withColumn("_one", F.lit(1))
            .join(failures, "_one", "left")
            .select(
                F.lit(run_name).alias("run"),
                "metric",
                "certified",
                "reconciled_status",
                "quality_failures",
                "cause",
            )
        )

    frames = [one(name, overrides) for name, overrides in RUNS]
    return store(spark, reduce(DataFrame.unionByName, frames), os.path.join(out_dir, "proof"))
