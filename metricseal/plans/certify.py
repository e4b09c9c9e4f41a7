"""Certification: evaluate every registered metric both ways and apply the three gates.

The job first stores the two facts, then stores the governed and golden series
computed from them, and only then derives totals, gates and certificates from
those small stored tables. Each stored table cuts the lineage, so a lost
executor re-reads stored files instead of recomputing from the raw inputs, and
the plan of the final certificate join stays small.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from metricseal.operators import certification as c
from metricseal.operators import golden as g
from metricseal.operators import metrics as mx
from metricseal.operators.quality import quality_report
from metricseal.params import CertifyParams
from metricseal.plans.star_schema import StarSchema, star_schema, store_star_schema
from metricseal.sources.evidence import write_certificate_json, write_scorecard
from metricseal.sources.raw import RawTables, metric_catalog
from metricseal.sources.storage import store, store_many

# The planted definition bug: net revenue sums gross charges, ignoring refunds.
PLANTED_BUG = {"net_revenue": "mrr_amount"}


@dataclass(frozen=True)
class Certification:
    """Stored outputs of one certification run."""

    schema: StarSchema
    governed_values: DataFrame
    golden_values: DataFrame
    freshness: DataFrame
    certificates: DataFrame
    refund_total: DataFrame
    registry: DataFrame
    out_dir: str

    @property
    def evidence_dir(self) -> str:
        return os.path.join(self.out_dir, "evidence")

    def quality_report(self) -> DataFrame:
        return quality_report(quality_tables(self.schema, self.golden_values, self.freshness))

    def scorecard(self) -> DataFrame:
        return c.scorecard(self.certificates)

    def explain(self) -> DataFrame:
        return c.explain_variance(self.certificates, self.refund_total)


def quality_tables(schema: StarSchema, golden_values: DataFrame, freshness: DataFrame) -> dict[str, DataFrame]:
    """The named tables the declared data checks run against.

    The user-day rollup and the netted charges are the facts before renaming,
    so the checks read the stored facts under their intermediate names.
    """
    usage, revenue = schema.fct_usage_daily, schema.fct_subscription_revenue
    return {
        "stg_users": schema.stg_users,
        "stg_usage_events": schema.stg_usage_events,
        "stg_subscriptions": schema.stg_subscriptions,
        "stg_refunds": schema.stg_refunds,
        "user_daily_activity": usage.withColumnRenamed("date_day", "event_date"),
        "subscription_months": revenue.withColumnRenamed("month_start", "period_month"),
        "dim_date": schema.dim_date,
        "dim_user": schema.dim_user,
        "dim_plan": schema.dim_plan,
        "fct_usage_daily": usage,
        "fct_subscription_revenue": revenue,
        "golden_values": golden_values,
        "source_freshness": freshness,
    }


def governed_series(
    usage_fact: DataFrame,
    revenue_fact: DataFrame,
    registry: DataFrame,
    definitions: DataFrame,
    overrides: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(governed_values, catalog) for every defined metric at its registry grain."""
    defs = mx.load_definitions(definitions)
    if overrides:
        defs = mx.with_measure_override(defs, overrides)
    evaluator = mx.MetricEvaluator(
        defs, {"fct_usage_daily": usage_fact, "fct_subscription_revenue": revenue_fact}
    )
    names = list(dict.fromkeys(d.metric for d in defs if d.metric is not None))
    values = mx.governed_values(evaluator, names, mx.load_grains(registry))
    return values, metric_catalog(definitions)


def certify_facts(
    spark: SparkSession,
    schema: StarSchema,
    registry: DataFrame,
    definitions: DataFrame,
    params: CertifyParams,
    out_dir: str,
    overrides: Mapping[str, str] | None = None,
    by_period: bool = False,
    freshness_sources: Mapping[str, str] | None = None,
) -> Certification:
    """Certify every registered metric over already stored facts.

    With ``by_period`` the reconciliation gate compares every period instead
    of one total per metric, so errors that cancel across periods fail.
    ``freshness_sources`` names, per metric, the fact whose freshness decides
    its gate instead of the one its grain implies.
    """
    usage, revenue = schema.fct_usage_daily, schema.fct_subscription_revenue
    gov_lazy, catalog = governed_series(usage, revenue, registry, definitions, overrides)
    golden = g.golden_values(usage, revenue, schema.dim_date, params.calendar_start, params.calendar_end)
    fresh = c.source_freshness(c.source_stats(usage, revenue), params.as_of, params.daily_lag_days)
    stored = store_many(
        spark,
        {
            "governed_values": (gov_lazy, os.path.join(out_dir, "governed_values")),
            "golden_values": (golden, os.path.join(out_dir, "golden_values")),
            "source_freshness": (fresh, os.path.join(out_dir, "source_freshness")),
        },
    )
    gov, gold, freshness = stored["governed_values"], stored["golden_values"], stored["source_freshness"]
    certificates = store(
        spark,
        judge_series(registry, catalog, gov, gold, freshness, params, by_period, freshness_sources),
        os.path.join(out_dir, "certificates"),
    )
    return Certification(
        schema=schema,
        governed_values=gov,
        golden_values=gold,
        freshness=freshness,
        certificates=certificates,
        refund_total=g.subtracted_refunds(revenue),
        registry=registry,
        out_dir=out_dir,
    )


def judge_series(
    registry: DataFrame,
    catalog: DataFrame,
    gov: DataFrame,
    gold: DataFrame,
    freshness: DataFrame,
    params: CertifyParams,
    by_period: bool = False,
    freshness_sources: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply the three gates to evaluated series: one certificate per metric, with checksum and certified."""
    variance = c.metric_variance(registry, mx.governed_totals(gov, catalog), g.golden_totals(gold))
    if by_period:
        parity = c.metric_parity_by_period(registry, gov, gold, params.tolerance)
        reconciled = c.period_reconciliation_gate(registry, parity)
    else:
        reconciled = c.reconciliation_gate(registry, variance, params.tolerance)
    certs = c.certificates(
        registry,
        c.governance_gate(registry, catalog),
        c.freshness_gate(registry, freshness, params.monthly_lag_days, freshness_sources),
        reconciled,
        variance,
        params.as_of,
    )
    return c.with_certified(c.with_checksum(certs))


def certify_metrics(
    spark: SparkSession,
    raw: RawTables,
    registry: DataFrame,
    definitions: DataFrame,
    params: CertifyParams,
    out_dir: str,
    overrides: Mapping[str, str] | None = None,
    by_period: bool = False,
    freshness_sources: Mapping[str, str] | None = None,
    evidence: bool = True,
) -> Certification:
    """Build and store the star schema, certify every metric and write the evidence.

    The evidence folder receives one JSON document per certificate and the
    scorecard, unless ``evidence`` is false. ``overrides`` swaps measure
    expressions on the governed side only (see ``PLANTED_BUG``).
    """
    schema = store_star_schema(spark, star_schema(spark, raw, params), os.path.join(out_dir, "star"))
    run = certify_facts(
        spark, schema, registry, definitions, params, out_dir, overrides, by_period, freshness_sources
    )
    if evidence:
        write_evidence(run)
    return run


def write_evidence(run: Certification) -> None:
    """Write the certificate documents and the scorecard as two concurrent jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [
            pool.submit(
                write_certificate_json,
                run.certificates.drop("certified"),
                os.path.join(run.evidence_dir, "certificates"),
            ),
            pool.submit(write_scorecard, run.scorecard(), os.path.join(run.evidence_dir, "scorecard")),
        ]
        for job in jobs:
            job.result()
