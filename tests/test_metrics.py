"""Governed metric evaluation and the golden side, on small made-up facts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricseal.functions.columns import formula_column
from metricseal.operators import golden as g
from metricseal.operators import metrics as mx

D = dt.date
REVENUE = (
    "subscription_id bigint, user_id bigint, plan_id string, month_start date, mrr_amount double, "
    "refund_amount double, net_amount double"
)
USAGE = "user_id bigint, date_day date, is_active int, storage_bytes_day bigint"

DEFS = [
    mx.MetricDefinition("mau", "simple", "active_users", "count_distinct", "user_id", "usage", "date_day"),
    mx.MetricDefinition("storage", "simple", "gb", "sum", "storage_bytes_day / 1e9", "usage", "date_day"),
    mx.MetricDefinition("payers", "simple", "paying", "count_distinct", "user_id", "revenue", "month_start"),
    mx.MetricDefinition("net", "simple", "net_revenue", "sum", "net_amount", "revenue", "month_start"),
    mx.MetricDefinition("conv", "ratio", numerator="payers", denominator="mau"),
    mx.MetricDefinition(
        "mom",
        "derived",
        derived_expr="cur / prev",
        inputs=(mx.MetricInput("net", "cur", None), mx.MetricInput("net", "prev", 1)),
    ),
]


@pytest.fixture()
def facts(spark):
    usage = spark.createDataFrame(
        [(1, D(2026, 1, 5), 1, 10**9), (2, D(2026, 1, 6), 1, 5 * 10**8), (1, D(2026, 3, 2), 1, None)], USAGE
    )
    revenue = spark.createDataFrame(
        [
            (1, 1, "pro", D(2026, 1, 1), 24.0, 0.0, 24.0),
            (2, 3, "pro", D(2026, 1, 1), 12.0, 2.0, 10.0),
            (3, 1, "pro", D(2026, 3, 1), 24.0, 0.0, 24.0),
            (4, 1, "pro", D(2026, 4, 1), 24.0, 24.0, 0.0),
            (5, 1, "pro", D(2026, 5, 1), 24.0, 0.0, 24.0),
        ],
        REVENUE,
    )
    return usage, revenue


def _series(ev, metric, grain):
    return {r.metric_time: r.value for r in ev.series(metric, grain).collect()}


def test_simple_ratio_and_derived(facts):
    usage, revenue = facts
    ev = mx.MetricEvaluator(DEFS, {"usage": usage, "revenue": revenue})
    assert _series(ev, "mau", "month") == {D(2026, 1, 1): 2.0, D(2026, 3, 1): 1.0}
    assert _series(ev, "storage", "day") == {D(2026, 1, 5): 1.0, D(2026, 1, 6): 0.5, D(2026, 3, 2): None}
    conv = _series(ev, "conv", "month")
    assert conv[D(2026, 1, 1)] == 1.0 and conv[D(2026, 3, 1)] == 1.0
    assert conv[D(2026, 4, 1)] is None and conv[D(2026, 5, 1)] is None
    mom = _series(ev, "mom", "month")
    # February is missing, so March has no predecessor; April's predecessor is March;
    # May divides by April's zero.
    assert mom == {D(2026, 1, 1): None, D(2026, 3, 1): None, D(2026, 4, 1): 0.0, D(2026, 5, 1): None}


def test_measure_override_changes_dependents(facts):
    usage, revenue = facts
    ev = mx.MetricEvaluator(
        mx.with_measure_override(DEFS, {"net_revenue": "mrr_amount"}), {"usage": usage, "revenue": revenue}
    )
    assert _series(ev, "net", "month")[D(2026, 1, 1)] == 36.0
    assert _series(ev, "mom", "month")[D(2026, 5, 1)] == 1.0


def test_week_grain_counts_distinct_per_week(spark):
    usage = spark.createDataFrame(
        [(1, D(2026, 1, 5), 1, 1), (1, D(2026, 1, 6), 1, 1), (2, D(2026, 1, 11), 1, 1), (2, D(2026, 1, 12), 1, 1)],
        USAGE,
    )
    ev = mx.MetricEvaluator(DEFS, {"usage": usage})
    assert _series(ev, "mau", "week") == {D(2026, 1, 5): 2.0, D(2026, 1, 12): 1.0}


def test_unknown_definition_fails_loudly(facts):
    usage, revenue = facts
    ev = mx.MetricEvaluator(DEFS, {"usage": usage, "revenue": revenue})
    with pytest.raises(KeyError):
        ev.series("nope", "month")


def test_formula_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (3.0, 2.0), (None, 2.0)], "a double, b double")
    f = formula_column("(a - b) / b * 100 + -1", {"a": F.col("a"), "b": F.col("b")})
    assert [r[0] for r in df.select(f).collect()] == [None, 49.0, None]
    with pytest.raises(ValueError):
        formula_column("a ** b", {"a": F.col("a"), "b": F.col("b")})


def test_golden_conversion_zero_and_null(spark):
    from metricseal.operators.modeling import dim_date

    cal = dim_date(spark, D(2026, 1, 1), D(2026, 3, 1))
    usage = spark.createDataFrame([(1, D(2026, 1, 5), 1, 1)], USAGE)
    revenue = spark.createDataFrame([(1, 9, "pro", D(2026, 2, 1), 1.0, 0.0, 1.0)], REVENUE)
    got = {r.grain_date: r.reference_value for r in g.golden_paid_conversion(cal, usage, revenue).collect()}
    assert got == {D(2026, 1, 1): 0.0, D(2026, 2, 1): None}


def test_golden_weekly_drops_days_outside_calendar(spark):
    from metricseal.operators.modeling import dim_date

    start, end = D(2026, 1, 1), D(2026, 2, 1)
    cal = dim_date(spark, start, end)
    usage = spark.createDataFrame([(1, D(2025, 12, 30), 1, 1), (2, D(2026, 1, 1), 1, 1), (3, D(2026, 2, 1), 1, 1)], USAGE)
    got = {r.grain_date: r.reference_value for r in g.golden_wau(usage, cal, start, end).collect()}
    assert got == {D(2025, 12, 29): 1.0}


def test_totals_skip_nulls_and_empty_series_is_null(spark):
    values = spark.createDataFrame(
        [("a", D(2026, 1, 1), 0.1), ("a", D(2026, 2, 1), 0.2), ("a", D(2026, 3, 1), None), ("b", D(2026, 1, 1), None)],
        "metric string, metric_time date, value double",
    )
    catalog = spark.createDataFrame([("a",), ("b",), ("c",)], "metric string")
    got = {r.metric: r.semantic_value for r in mx.governed_totals(values, catalog).collect()}
    assert got == {"a": 0.3, "b": None, "c": None}


def test_approx_distinct_within_bound_and_zero_for_null_only(spark):
    from metricseal.operators.modeling import approx_distinct_by_period

    rows = [(u, D(2026, 1, 1 + u % 28)) for u in range(20000)] + [(u % 50, D(2026, 2, 3)) for u in range(500)]
    rows += [(None, D(2026, 3, 4)), (None, D(2026, 3, 5))]
    df = spark.createDataFrame(rows, "user_id bigint, d date")
    got = {r.month_start: r.approx_distinct for r in approx_distinct_by_period(df, "d", "user_id", "month", "month_start").collect()}
    assert abs(got[D(2026, 1, 1)] - 20000) / 20000 <= 0.02
    assert abs(got[D(2026, 2, 1)] - 50) / 50 <= 0.02
    assert got[D(2026, 3, 1)] == 0.0
