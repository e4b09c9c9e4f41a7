"""Totals do not depend on partitioning or row order."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricseal.functions.columns import exact_sum

cents = st.integers(min_value=-10_000_000, max_value=10_000_000).map(lambda c: c / 100)


@settings(max_examples=15, deadline=None)
@given(st.lists(cents, min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_exact_sum_is_partition_independent(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    a = df.agg(exact_sum("x")).collect()[0][0]
    b = df.repartition(parts).orderBy(F.rand(parts)).agg(exact_sum("x")).collect()[0][0]
    expected = sum(round(v * 100) for v in values) / 100
    assert a == b
    assert abs(a - expected) <= 1e-9 * max(1.0, abs(expected))
