"""Command line: ``python -m metricseal <command> <data_dir>``.

Commands: build, test, certify, certify-by-period, certify-planted, explain,
pack, proof, daily, and diagnose, which takes the folder of an earlier
certification and certifies nothing again. The job runs on the Spark session of the current
environment (for example under ``spark-submit``); the certify commands and
``daily`` exit with status 1 when a registered metric is not certified, so a
scheduler can alert on it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from metricseal.plans import queries as q

COMMANDS = {
    "build": q.build_star_schema,
    "test": q.quality_report,
    "certify": q.certify_metrics,
    "certify-by-period": q.certify_metrics_by_period,
    "certify-planted": q.certify_metrics_planted_bug,
    "diagnose": q.diagnose_evidence,
    "explain": q.explain_variance,
    "pack": q.evidence_manifest,
    "daily": q.daily_certification_run,
    "proof": q.planted_bug_proof,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="metricseal")
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs, or a stored certification to diagnose")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"metricseal-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = COMMANDS[args.command](spark, args.data_dir)
    result.show(result.count(), truncate=False)
    if args.command in ("certify", "certify-by-period", "certify-planted"):
        return 0 if result.where("not certified").limit(1).count() == 0 else 1
    if args.command == "daily":
        return 0 if result.where("status <> 'succeeded'").limit(1).count() == 0 else 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
