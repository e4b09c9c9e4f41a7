"""Governed metrics: evaluate declared metric definitions as DataFrame plans.

A definition row says *what* a metric is (a measure aggregated over a fact by
period, a ratio of two metrics, or a formula over time-shifted metrics). This
module turns each row into a ``groupBy().agg()`` plan at a requested grain.

Simple metrics that read the same fact at the same grain are declared as one
aggregation; Catalyst then prunes it to the measures each series uses, and
identical series (net revenue under both net MRR and its month-over-month
ratio) are computed once and reused. Metric series are long tables
``(metric_time, value)``.
"""

from __future__ import annotations

import dataclasses
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricseal.functions.columns import (
    distinct_count,
    exact_sum,
    formula_column,
    period_start,
)

# Grain used for a metric that has a definition but no registry row.
DEFAULT_GRAIN = "month"


@dataclass(frozen=True)
class MetricInput:
    metric: str
    alias: str
    offset_months: int | None = None


@dataclass(frozen=True)
class MetricDefinition:
    """One declared metric: simple, ratio or derived."""

    metric: str
    metric_type: str
    measure: str | None = None
    agg: str | None = None
    measure_expr: str | None = None
    source_model: str | None = None
    time_column: str | None = None
    numerator: str | None = None
    denominator: str | None = None
    derived_expr: str | None = None
    inputs: tuple[MetricInput, ...] = ()


def load_definitions(definitions: DataFrame) -> list[MetricDefinition]:
    """Read definition rows into frozen dataclasses, in stored order."""
    out = []
    for r in definitions.collect():
        d = r.asDict(recursive=True)
        inputs = tuple(
            MetricInput(i["metric"], i["alias"], i.get("offset_months")) for i in (d.pop("inputs") or [])
        )
        out.append(MetricDefinition(inputs=inputs, **d))
    return out


def load_grains(registry: DataFrame) -> dict[str, str]:
    """Registry grain of each registered metric."""
    return {r["metric"]: r["grain"] for r in registry.select("metric", "grain").collect()}


def with_measure_override(
    definitions: list[MetricDefinition], overrides: Mapping[str, str]
) -> list[MetricDefinition]:
    """Swap the expression of named measures, leaving every other field alone.

    ``{"net_revenue": "mrr_amount"}`` makes net revenue sum gross charges: the
    definition bug that reconciliation is meant to catch. Metrics derived from
    the changed measure change with it. A measure that no definition has is an error.
    """
    unknown = set(overrides) - {d.measure for d in definitions}
    if unknown:
        raise KeyError(f"no metric uses the measures {sorted(unknown)}")
    return [
        dataclasses.replace(d, measure_expr=overrides[d.measure]) if d.measure in overrides else d
        for d in definitions
    ]


def _aggregate(agg: str, expr: Column) -> Column:
    if agg == "sum":
        return exact_sum(expr)
    if agg == "count_distinct":
        return distinct_count(expr)
    if agg == "count":
        return F.count(expr).cast("double")
    raise ValueError(f"unsupported aggregation {agg!r}")


class MetricEvaluator:
    """Builds metric series from definitions over named source tables."""

    def __init__(self, definitions: list[MetricDefinition], sources: Mapping[str, DataFrame]):
        self.definitions = {d.metric: d for d in definitions if d.metric is not None}
        self.sources = dict(sources)
        self._buckets: dict[tuple[str, str, str], DataFrame] = {}
        self._series: dict[tuple[str, str], DataFrame] = {}

    def _bucket(self, source: str, time_column: str, grain: str) -> DataFrame:
        """One aggregate declaring every simple measure of a source at a grain.

        Each series selects its own measure, and Catalyst prunes the rest, so
        a series costs only what its measure needs.
        """
        key = (source, time_column, grain)
        if key not in self._buckets:
            members = [
                d
                for d in self.definitions.values()
                if d.metric_type == "simple" and (d.source_model, d.time_column) == (source, time_column)
            ]
            aggs = [_aggregate(d.agg, F.expr(d.measure_expr)).alias(_slot(d.metric)) for d in members]
            df = self.sources[source]
            self._buckets[key] = df.groupBy(period_start(time_column, grain).alias("metric_time")).agg(*aggs)
        return self._buckets[key]

    def series(self, metric: str, grain: str) -> DataFrame:
        """``(metric_time, value)`` of one metric at ``grain``, unordered."""
        key = (metric, grain)
        if key in self._series:
            return self._series[key]
        if metric not in self.definitions:
            raise KeyError(f"metric {metric!r} has no definition")
        d = self.definitions[metric]
        if d.metric_type == "simple":
            if d.source_model not in self.sources:
                raise KeyError(f"metric {metric!r} reads unknown source {d.source_model!r}")
            out = self._bucket(d.source_model, d.time_column, grain).select(
                "metric_time", F.col(_slot(metric)).alias("value")
            )
        elif d.metric_type == "ratio":
            num = self.series(d.numerator, grain).withColumnRenamed("value", "num")
            den = self.series(d.denominator, grain).withColumnRenamed("value", "den")
            out = num.join(den, "metric_time", "full").select(
                "metric_time", F.try_divide(F.col("num"), F.col("den")).alias("value")
            )
        elif d.metric_type == "derived":
            out = self._derived(d, grain)
        else:
            raise ValueError(f"metric {metric!r} has unknown type {d.metric_type!r}")
        self._series[key] = out
        return out

    def _derived(self, d: MetricDefinition, grain: str) -> DataFrame:
        """Formula over inputs; an input with offset k reads k calendar months back."""
        if not d.inputs:
            raise ValueError(f"derived metric {d.metric!r} has no inputs")
        if all(i.offset_months for i in d.inputs):
            raise ValueError(f"derived metric {d.metric!r} needs one input without offset")
        frames = []
        for inp in d.inputs:
            s = self.series(inp.metric, grain)
            shift = inp.offset_months or 0
            t = F.add_months("metric_time", shift) if shift else F.col("metric_time")
            frames.append((inp, s.select(t.alias("metric_time"), F.col("value").alias(inp.alias))))
        # Every period of an input without offset counts; shifted inputs only add to those.
        joined = reduce(lambda a, b: a.join(b, "metric_time", "full"), [f for i, f in frames if not i.offset_months])
        for inp, f in frames:
            if inp.offset_months:
                joined = joined.join(f, "metric_time", "left")
        value = formula_column(d.derived_expr, {i.alias: F.col(i.alias) for i in d.inputs})
        return joined.select("metric_time", value.alias("value"))


def _slot(metric: str) -> str:
    """Column name holding one metric inside a shared aggregate."""
    return "m_" + "".join(ch if ch.isalnum() else "_" for ch in metric) + f"_{zlib.crc32(metric.encode()):08x}"


def metric_series(evaluator: MetricEvaluator, metric: str, grain: str) -> DataFrame:
    """One governed series sorted by period, as published for a single metric."""
    return evaluator.series(metric, grain).orderBy("metric_time")


def governed_values(
    evaluator: MetricEvaluator, metrics: list[str], grains: Mapping[str, str]
) -> DataFrame:
    """Long table ``(metric, metric_time, value)`` of every listed metric at its grain."""
    parts = [
        evaluator.series(m, grains.get(m, DEFAULT_GRAIN)).select(
            F.lit(m).alias("metric"), "metric_time", "value"
        )
        for m in metrics
    ]
    return reduce(DataFrame.unionByName, parts)


def governed_totals(values: DataFrame, catalog: DataFrame) -> DataFrame:
    """One total per defined metric: its series summed over periods, nulls skipped.

    Sums are exact, so a total does not depend on how the periods were
    partitioned. A metric whose series is empty gets a null total.
    """
    totals = values.groupBy("metric").agg(exact_sum("value").alias("semantic_value"))
    return catalog.join(totals, "metric", "left").select("metric", "semantic_value")


def metric_view(fact: DataFrame, dimensions: Mapping[str, Column], measures: Mapping[str, Column]) -> DataFrame:
    """Several named measures by named dimensions in one pass over one fact."""
    return fact.groupBy(*[c.alias(n) for n, c in dimensions.items()]).agg(
        *[c.alias(n) for n, c in measures.items()]
    )


def active_users_view(usage_fact: DataFrame) -> DataFrame:
    """Active users and active storage (1e9 bytes) by activity day.

    Users are counted as distinct pairs with their day. Where the fact is known to hold each
    pair once, Spark drops that comparison and keeps no further table of users in memory.
    """
    return metric_view(
        usage_fact,
        {"activity_day": F.col("date_day")},
        {
            "active_users": F.count_distinct("user_id", "date_day").cast("bigint"),
            "storage_gb_active": F.sum("storage_bytes_day") / F.lit(1e9),
        },
    )


def net_mrr_view(revenue_fact: DataFrame) -> DataFrame:
    """Net MRR by stored revenue month."""
    return metric_view(
        revenue_fact,
        {"revenue_month": F.col("month_start")},
        {"net_mrr": exact_sum("net_amount")},
    )
