"""Certification kept current: only periods that new usage events touch are evaluated again.

A folder holds the facts, the usage fact in one folder per day, and the governed and
golden values per period of the last certification. New events are merged into the days
they belong to. The series of those days' periods are evaluated from these periods' folders
alone; all other values are taken from the last certification. Totals, gates and
certificates then follow from the small value tables, as in a full run.

Taking in the same events again changes nothing. A run that stopped must be repeated with
the same events before others are taken in.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.functions.columns import period_start
from metricseal.operators import certification as c
from metricseal.operators import golden as g
from metricseal.operators import metrics as mx
from metricseal.operators.modeling import build_revenue_fact, build_usage_fact, dim_date
from metricseal.params import CertifyParams
from metricseal.plans.certify import governed_series, judge_series
from metricseal.plans.incremental import merge_usage_events, read_fact, write_fact
from metricseal.sources.raw import RawTables, metric_catalog
from metricseal.sources.storage import store, write_text

_VALUES = "metric string, period date, value double"
_COUNTS = "date_day date, row_count long"


@dataclass(frozen=True)
class Recertification:
    """Certificates after new events, and per metric how many governed periods were evaluated again or taken over."""

    certificates: DataFrame
    periods: DataFrame


def usage_metrics(definitions: list[mx.MetricDefinition]) -> dict[str, bool]:
    """Metrics that read the usage fact, each with whether it does so only for its own period."""
    by_name = {d.metric: d for d in definitions}

    def reads(name: str) -> tuple[bool, bool]:
        d = by_name[name]
        if d.metric_type == "simple":
            return d.source_model == c.USAGE_SOURCE, True
        inputs = [(d.numerator, 0), (d.denominator, 0)] if d.metric_type == "ratio" else [(i.metric, i.offset_months or 0) for i in d.inputs]
        found = [(reads(metric), offset) for metric, offset in inputs]
        return any(uses for (uses, _), _ in found), all(own and not offset for (uses, own), offset in found if uses)

    return {name: reads(name)[1] for name in by_name if reads(name)[0]}


def _governed(usage: DataFrame, revenue: DataFrame, registry: DataFrame, definitions: DataFrame) -> DataFrame:
    values, _ = governed_series(usage, revenue, registry, definitions)
    return values.select("metric", F.col("metric_time").alias("period"), "value")


def _golden(spark: SparkSession, usage: DataFrame, revenue: DataFrame, params: CertifyParams) -> DataFrame:
    calendar = dim_date(spark, params.calendar_start, params.calendar_end)
    values = g.golden_values(usage, revenue, calendar, params.calendar_start, params.calendar_end)
    return values.select("metric", F.col("grain_date").alias("period"), F.col("reference_value").alias("value"))


class StoredCertification:
    """A certification kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame, definitions: DataFrame, params: CertifyParams):
        self.spark, self.folder, self.registry, self.definitions, self.params = spark, folder, registry, definitions, params
        self.usage_path = os.path.join(folder, c.USAGE_SOURCE)

    def _revenue(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, c.REVENUE_SOURCE))

    def _last(self) -> dict[str, DataFrame]:
        """The value tables of the last certification."""
        run = self.spark.read.text(os.path.join(self.folder, "current")).first().value
        schemas = {"governed": _VALUES, "golden": _VALUES, "day_counts": _COUNTS}
        return {name: self.spark.read.schema(schema).parquet(os.path.join(run, name)) for name, schema in schemas.items()}

    def begin(self, raw: RawTables) -> DataFrame:
        """Store the facts of ``raw``, certify them in full, and return the certificates."""
        write_fact(build_usage_fact(raw.usage_events), self.usage_path)
        revenue = store(self.spark, build_revenue_fact(raw.subscriptions, raw.refunds), os.path.join(self.folder, c.REVENUE_SOURCE))
        usage = read_fact(self.spark, self.usage_path)
        return self._conclude(
            _governed(usage, revenue, self.registry, self.definitions),
            _golden(self.spark, usage, revenue, self.params),
            self._day_counts(usage),
        )

    def take_in(self, events: DataFrame) -> Recertification:
        """Merge new usage events and certify again, evaluating only the periods that hold one of them."""
        last, grains = self._last(), mx.load_grains(self.registry)
        # Bounded by the calendar, not by rows.
        day = F.to_date("event_ts")
        touched_days = events.select(*[period_start(day, grain).alias(grain) for grain in ("day", "week", "month")]).distinct().collect()
        days = [r.day for r in touched_days]
        usage, revenue = merge_usage_events(self.spark, self.usage_path, events), self._revenue()
        in_own_period = usage_metrics(mx.load_definitions(self.definitions))
        groups: dict[tuple[str, bool], list[str]] = {}
        for metric, own in in_own_period.items():
            groups.setdefault((grains.get(metric, mx.DEFAULT_GRAIN), own), []).append(metric)

        fresh = {"governed": [], "golden": []}
        stale = F.lit(False)
        for (grain, own), metrics in groups.items():
            # Metrics that read usage of other periods are evaluated for all periods.
            starts = sorted({r[grain] for r in touched_days})
            touched = lambda day: period_start(day, grain).isin(starts) if own else F.lit(True)
            read = usage.where(touched("date_day"))
            wanted = F.col("metric").isin(metrics) & touched("period")
            fresh["governed"].append(_governed(read, revenue, self.registry, self.definitions).where(wanted))
            fresh["golden"].append(_golden(self.spark, read, revenue, self.params).where(wanted))
            stale = stale | F.coalesce(wanted, F.lit(False))
        merged = {name: reduce(DataFrame.unionByName, [last[name].where(~stale), *parts]) for name, parts in fresh.items()}
        on_days = F.col("date_day").isin(days)
        counts = last["day_counts"].where(~on_days).unionByName(self._day_counts(usage.where(on_days)))
        certificates = self._conclude(merged["governed"], merged["golden"], counts)
        periods = self._last()["governed"].groupBy("metric").agg(
            F.count_if(stale).alias("recomputed_periods"), F.count_if(~stale).alias("reused_periods")
        )
        return Recertification(certificates, periods)

    @staticmethod
    def _day_counts(usage: DataFrame) -> DataFrame:
        return usage.groupBy("date_day").agg(F.count(F.lit(1)).alias("row_count"))

    def _conclude(self, governed: DataFrame, golden: DataFrame, day_counts: DataFrame) -> DataFrame:
        """Store the values as the latest, and certify them."""
        run = os.path.join(self.folder, f"values-{uuid.uuid4().hex}")
        governed, golden, day_counts = (
            store(self.spark, df, os.path.join(run, name)) for name, df in (("governed", governed), ("golden", golden), ("day_counts", day_counts))
        )
        usage_stats = c.stats_of(day_counts, "date_day", c.USAGE_SOURCE, F.col("row_count"))
        stats = usage_stats.unionByName(c.stats_of(self._revenue(), "month_start", c.REVENUE_SOURCE))
        certificates = judge_series(
            self.registry,
            metric_catalog(self.definitions),
            governed.withColumnRenamed("period", "metric_time"),
            golden.select("metric", F.col("period").alias("grain_date"), F.col("value").alias("reference_value")),
            c.source_freshness(stats, self.params.as_of, self.params.daily_lag_days),
            self.params,
        )
        certificates = store(self.spark, certificates, os.path.join(run, "certificates"))
        write_text(self.spark, os.path.join(self.folder, "current"), [run])
        return certificates
