"""Gates, certificates and diagnosis, as DataFrames with one row per metric.

Every gate is a column expression over small joined tables (one row per
registered metric), fed by distributed aggregates over the facts. Nothing is
collected to the driver on the way to a certificate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricseal.functions.columns import (
    agreement_status,
    number_text,
    signed_percent,
    variance_pct,
)

USAGE_SOURCE = "fct_usage_daily"
REVENUE_SOURCE = "fct_subscription_revenue"

GATE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("detail", T.StringType()),
        ]
    )
)

CERTIFICATE_COLUMNS = [
    "metric",
    "owner",
    "definition_source",
    "gates",
    "semantic_value",
    "reference_value",
    "variance_pct",
    "as_of",
]


def source_stats(usage_fact: DataFrame, revenue_fact: DataFrame) -> DataFrame:
    """Latest date and row count of each fact: exactly two rows."""
    return stats_of(usage_fact, "date_day", USAGE_SOURCE).unionByName(stats_of(revenue_fact, "month_start", REVENUE_SOURCE))


def stats_of(fact: DataFrame, date_column: str, name: str, rows: Column | None = None) -> DataFrame:
    """One row with the latest date and row count of a fact; ``rows`` sums up counts already taken."""
    count = F.count(F.lit(1)) if rows is None else F.coalesce(F.sum(rows), F.lit(0))
    latest = fact.agg(F.max(date_column).alias("max_event_date"), count.alias("row_count"))
    return latest.select(F.lit(name).alias("source_name"), "max_event_date", "row_count")


def source_freshness(stats: DataFrame, as_of: dt.date, max_lag_days: int) -> DataFrame:
    """Lag in days from each fact's latest date to the as-of date, and freshness.

    A latest date after the as-of date gives a negative lag, which is fresh. An
    empty fact has null lag and null freshness.
    """
    lag = F.datediff(F.lit(as_of), F.col("max_event_date")).cast("int")
    return stats.select(
        "source_name",
        "max_event_date",
        "row_count",
        lag.alias("lag_days"),
        (lag <= F.lit(max_lag_days)).alias("is_fresh"),
    )


def governance_gate(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row 'governed': PASS only when registered and defined names are the same set.

    On FAIL the detail names every registered metric without a definition and
    every defined metric that is not registered, each group sorted.
    """
    reg = registry.select("metric").where(F.col("metric").isNotNull()).distinct().withColumn(
        "registered", F.lit(True)
    )
    cat = catalog.select("metric").distinct().withColumn("defined", F.lit(True))
    both = reg.join(cat, "metric", "full")
    diff = both.agg(
        F.array_sort(F.collect_set(F.when(F.col("defined").isNull(), F.col("metric")))).alias("undefined"),
        F.array_sort(F.collect_set(F.when(F.col("registered").isNull(), F.col("metric")))).alias(
            "unregistered"
        ),
        F.count(F.lit(1)).alias("n"),
    )
    ok = (F.size("undefined") == 0) & (F.size("unregistered") == 0)
    fail_detail = F.concat_ws(
        "; ",
        F.when(
            F.size("undefined") > 0,
            F.concat(F.lit("registered without definition: "), F.array_join("undefined", ", ")),
        ),
        F.when(
            F.size("unregistered") > 0,
            F.concat(F.lit("defined but not registered: "), F.array_join("unregistered", ", ")),
        ),
    )
    return diff.select(
        F.lit("governed").alias("name"),
        F.when(ok, "PASS").otherwise("FAIL").alias("status"),
        F.when(ok, F.format_string("registry and definitions name the same %d metrics", F.col("n")))
        .otherwise(fail_detail)
        .alias("detail"),
    )


def freshness_gate(
    registry: DataFrame,
    freshness: DataFrame,
    monthly_lag_days: int,
    source_override: Mapping[str, str] | None = None,
) -> DataFrame:
    """Gate 'fresh' per registered metric.

    By default day-grain metrics are judged on the usage fact and every other
    grain on the revenue fact. ``source_override`` maps a metric to the fact
    that should decide instead (for example weekly actives on the usage fact).
    The usage fact passes on its ``is_fresh``; the revenue fact passes when its
    lag is within ``monthly_lag_days``. A missing freshness row gives SKIP; a
    null lag fails.
    """
    src = F.when(F.col("grain") == "day", F.lit(USAGE_SOURCE)).otherwise(F.lit(REVENUE_SOURCE))
    for metric, source in (source_override or {}).items():
        src = F.when(F.col("metric") == metric, F.lit(source)).otherwise(src)
    fr = F.broadcast(freshness.withColumn("has_row", F.lit(True)))
    rows = registry.select("metric", "grain", src.alias("source_name")).join(fr, "source_name", "left")
    daily = F.col("source_name") == USAGE_SOURCE
    status = (
        F.when(F.col("has_row").isNull(), F.lit("SKIP"))
        .when(daily, F.when(F.coalesce(F.col("is_fresh"), F.lit(False)), "PASS").otherwise("FAIL"))
        .when(F.col("lag_days") <= F.lit(monthly_lag_days), F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )
    lag_text = F.coalesce(F.col("lag_days").cast("string"), F.lit("unknown"))
    detail = (
        F.when(F.col("has_row").isNull(), F.concat(F.lit("no freshness row for "), F.col("source_name")))
        .when(
            daily,
            F.format_string(
                "%s lag %s days, fresh=%s", F.col("source_name"), lag_text,
                F.coalesce(F.col("is_fresh").cast("string"), F.lit("unknown")),
            ),
        )
        .otherwise(
            F.format_string("%s lag %s days (limit %d)", F.col("source_name"), lag_text, F.lit(monthly_lag_days))
        )
    )
    return rows.select("metric", F.lit("fresh").alias("name"), status.alias("status"), detail.alias("detail"))


def metric_variance(registry: DataFrame, governed_totals: DataFrame, golden_totals: DataFrame) -> DataFrame:
    """Governed and golden totals side by side with their percent variance."""
    return (
        registry.select("metric")
        .join(governed_totals, "metric", "left")
        .join(golden_totals, "metric", "left")
        .select(
            "metric",
            "semantic_value",
            "reference_value",
            variance_pct(F.col("semantic_value"), F.col("reference_value")).alias("variance_pct"),
        )
    )


def reconciliation_gate(registry: DataFrame, variance: DataFrame, tolerance: float) -> DataFrame:
    """Gate 'reconciled' per registered metric: totals equal (counts) or within tolerance."""
    rows = registry.select("metric", "kind").join(variance, "metric", "left")
    s, r = F.col("semantic_value"), F.col("reference_value")
    status = agreement_status(s, r, F.col("kind"), tolerance)
    detail = F.format_string(
        "semantic %s vs reference %s (variance %s, kind %s)",
        number_text(s),
        number_text(r),
        signed_percent(F.col("variance_pct")),
        F.col("kind"),
    )
    return rows.select("metric", F.lit("reconciled").alias("name"), status.alias("status"), detail.alias("detail"))


def _gate(prefix: str):
    return F.struct(
        F.col(f"{prefix}_name").alias("name"),
        F.col(f"{prefix}_status").alias("status"),
        F.col(f"{prefix}_detail").alias("detail"),
    )


def certificates(
    registry: DataFrame,
    governance: DataFrame,
    freshness: DataFrame,
    reconciliation: DataFrame,
    variance: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """One certificate per registered metric; gates in the order governed, fresh, reconciled.

    The one-row governance result is attached by an equality join on a constant
    key (a broadcast hash join), not by a cartesian product.
    """

    def renamed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *[F.col(c).alias(f"{prefix}_{c}") if c != "metric" else F.col(c) for c in df.columns]
        )

    gov = F.broadcast(renamed(governance, "g").withColumn("_one", F.lit(1)))
    return (
        registry.select("metric", "owner", F.col("definition_file").alias("definition_source"))
        .withColumn("_one", F.lit(1))
        .join(gov, "_one", "left")
        .join(renamed(freshness, "f"), "metric", "left")
        .join(renamed(reconciliation, "r"), "metric", "left")
        .join(variance, "metric", "left")
        .select(
            "metric",
            "owner",
            "definition_source",
            F.array(_gate("g"), _gate("f"), _gate("r")).alias("gates"),
            "semantic_value",
            "reference_value",
            "variance_pct",
            F.lit(as_of.isoformat()).alias("as_of"),
        )
    )


def canonical_text(cert: DataFrame):
    """Canonical JSON text of a certificate: sorted field names, explicit nulls.

    Numbers are rendered as their exact shortest decimal text, so the same
    values always give the same bytes however the data was partitioned.
    """
    gates = F.transform(
        "gates",
        lambda g: F.struct(g["detail"].alias("detail"), g["name"].alias("name"), g["status"].alias("status")),
    )
    body = F.struct(
        F.col("as_of").alias("as_of"),
        F.col("definition_source").alias("definition_source"),
        gates.alias("gates"),
        F.col("metric").alias("metric"),
        F.col("owner").alias("owner"),
        F.col("reference_value").cast("string").alias("reference_value"),
        F.col("semantic_value").cast("string").alias("semantic_value"),
        F.col("variance_pct").cast("string").alias("variance_pct"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def with_checksum(cert: DataFrame) -> DataFrame:
    """Add the SHA-256 checksum over every field except the checksum itself."""
    return cert.withColumn("checksum", F.sha2(canonical_text(cert), 256))


def with_certified(cert: DataFrame) -> DataFrame:
    """Add 'certified': true only when every gate is PASS; SKIP does not pass."""
    return cert.withColumn("certified", F.forall("gates", lambda g: g["status"] == "PASS"))


def scorecard(certs: DataFrame) -> DataFrame:
    """One line per certificate, sorted by metric, plus the certified-of-total count."""
    counts = F.broadcast(
        certs.agg(
            F.count_if(F.col("certified")).alias("certified_count"),
            F.count(F.lit(1)).alias("total_count"),
        ).withColumn("_one", F.lit(1))
    )
    return (
        certs.withColumn("_one", F.lit(1))
        .join(counts, "_one", "left")
        .select(
            "metric",
            "owner",
            F.when(F.col("certified"), "CERTIFIED").otherwise("FAILED").alias("status"),
            signed_percent(F.col("variance_pct")).alias("variance"),
            F.substring("checksum", 1, 12).alias("checksum_prefix"),
            F.col("certified_count").cast("bigint").alias("certified_count"),
            F.col("total_count").cast("bigint").alias("total_count"),
        )
        .orderBy("metric")
    )


def uncertified_metrics(certs: DataFrame) -> DataFrame:
    """Metrics that fail the run, with the owner to alert."""
    return certs.where(~F.col("certified")).select("metric", "owner")


def owner_alerts(uncertified: DataFrame) -> DataFrame:
    """One alert per owner: the sorted names of that owner's uncertified metrics."""
    return uncertified.groupBy("owner").agg(F.array_sort(F.collect_list("metric")).alias("metrics"))


def explain_variance(certs: DataFrame, refunds: DataFrame) -> DataFrame:
    """Name the likely cause of each metric's mismatch; first matching rule wins.

    1. The excess equals the refund total (net_mrr only): refunds_not_subtracted.
    2. The ratio is within 0.02 of an integer of at least 2:
       wrong_grain_or_missing_distinct.
    3. Anything else, or a missing value: unclassified.
    """
    t_row = F.broadcast(refunds.select(F.col("refund_total").alias("t")).withColumn("metric", F.lit("net_mrr")))
    rows = certs.select("metric", "semantic_value", "reference_value").join(t_row, "metric", "left")
    s, r, t = F.col("semantic_value"), F.col("reference_value"), F.col("t")
    d = s - r
    q = F.try_divide(s, r)
    k = F.bround(q, 0)
    rule1 = t.isNotNull() & (r != 0) & (F.abs(d - t) <= F.greatest(F.lit(1e-6), F.lit(1e-4) * F.abs(t)))
    rule2 = (r != 0) & (k >= 2) & (F.abs(q - k) <= 0.02)
    cause = (
        F.when(rule1, "refunds_not_subtracted")
        .when(rule2, "wrong_grain_or_missing_distinct")
        .otherwise("unclassified")
    )
    confidence = F.when(rule1, "high").when(rule2, "medium").otherwise("low")
    explanation = (
        F.when(
            rule1,
            F.format_string(
                "governed exceeds golden by %s, matching the refund total %s: refunds were not subtracted",
                F.format_number(d, 2),
                F.format_number(t, 2),
            ),
        )
        .when(
            rule2,
            F.format_string(
                "governed is %s times golden: a coarser grain or a missing distinct is likely",
                F.format_number(q, 4),
            ),
        )
        .when(s.isNull() | r.isNull(), F.lit("a value is missing, so no cause can be named"))
        .otherwise(F.format_string("difference %s matches no known pattern", number_text(d)))
    )
    return rows.select(
        "metric", cause.alias("cause"), confidence.alias("confidence"), explanation.alias("explanation")
    )


def diagnose_certificates(certs: DataFrame, refunds: DataFrame) -> DataFrame:
    """Likely cause of every certificate with a gate that is not PASS, and whether it is unaltered.

    ``certs`` holds stored certificates with their checksum; ``intact`` says whether
    their fields still give it.
    """
    failed = F.transform(F.filter("gates", lambda g: ~g["status"].eqNullSafe("PASS")), lambda g: g["name"])
    rows = certs.withColumn("failed_gates", failed).where(F.size("failed_gates") > 0)
    causes = explain_variance(rows, refunds).select("metric", "cause", "confidence")
    intact = F.sha2(canonical_text(rows), 256).eqNullSafe(F.col("checksum"))
    return rows.withColumn("intact", intact).join(causes, "metric").select(
        "metric", "owner", "as_of", "failed_gates", "semantic_value", "reference_value", "cause", "confidence", "intact"
    )


def metric_parity_by_period(
    registry: DataFrame, governed: DataFrame, golden: DataFrame, tolerance: float
) -> DataFrame:
    """Governed against golden per metric and period, so errors that cancel in totals show."""
    reg = registry.select("metric", "kind")
    gov = governed.select("metric", F.col("metric_time").alias("grain_date"), F.col("value").alias("semantic_value"))
    gold = golden.select("metric", "grain_date", "reference_value")
    both = gov.join(gold, ["metric", "grain_date"], "full").join(reg, "metric", "inner")
    s, r = F.col("semantic_value"), F.col("reference_value")
    return both.select(
        "metric",
        "grain_date",
        "semantic_value",
        "reference_value",
        variance_pct(s, r).alias("variance_pct"),
        agreement_status(s, r, F.col("kind"), tolerance).alias("status"),
    )


def period_reconciliation_gate(registry: DataFrame, parity: DataFrame) -> DataFrame:
    """Gate 'reconciled' judged period by period instead of on totals.

    PASS when every period with both values agrees and no period has a value
    on one side only; SKIP when no period has both values; FAIL otherwise.
    Periods where both sides are null are ignored.
    """
    s_null, r_null = F.col("semantic_value").isNull(), F.col("reference_value").isNull()
    per_metric = parity.groupBy("metric").agg(
        F.count_if(~s_null & ~r_null).alias("compared"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.count_if(s_null != r_null).alias("one_sided"),
    )
    rows = registry.select("metric").join(per_metric, "metric", "left")
    compared = F.coalesce(F.col("compared"), F.lit(0))
    failed = F.coalesce(F.col("failed"), F.lit(0))
    one_sided = F.coalesce(F.col("one_sided"), F.lit(0))
    status = (
        F.when(compared == 0, F.lit("SKIP"))
        .when((failed == 0) & (one_sided == 0), F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )
    detail = F.format_string(
        "%d of %d compared periods disagree; %d periods on one side only", failed, compared, one_sided
    )
    return rows.select("metric", F.lit("reconciled").alias("name"), status.alias("status"), detail.alias("detail"))


def check_freshness(freshness: DataFrame, source: str = USAGE_SOURCE) -> DataFrame:
    """The source's freshness row when it is stale; nothing when fresh or unknown."""
    return freshness.where((F.col("source_name") == source) & ~F.col("is_fresh"))

