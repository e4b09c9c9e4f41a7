"""Raw input tables with declared schemas.

Each raw table is read with an explicit schema so that a value which does not
fit its declared type fails the job instead of silently becoming null.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "users": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("signup_date", T.DateType()),
            T.StructField("country", T.StringType()),
            T.StructField("acquisition_channel", T.StringType()),
        ]
    ),
    "usage_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("event_ts", T.TimestampNTZType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("storage_bytes", T.LongType()),
        ]
    ),
    "subscriptions": T.StructType(
        [
            T.StructField("subscription_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("plan_id", T.StringType()),
            T.StructField("period_month", T.DateType()),
            T.StructField("mrr_amount", T.DoubleType()),
        ]
    ),
    "refunds": T.StructType(
        [
            T.StructField("refund_id", T.LongType()),
            T.StructField("subscription_id", T.LongType()),
            T.StructField("period_month", T.DateType()),
            T.StructField("refund_amount", T.DoubleType()),
        ]
    ),
}

ARRIVALS_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType())]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("grain", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("definition_file", T.StringType()),
    ]
)

DEFINITIONS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("metric_type", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("agg", T.StringType()),
        T.StructField("measure_expr", T.StringType()),
        T.StructField("source_model", T.StringType()),
        T.StructField("time_column", T.StringType()),
        T.StructField("numerator", T.StringType()),
        T.StructField("denominator", T.StringType()),
        T.StructField("derived_expr", T.StringType()),
        T.StructField(
            "inputs",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("metric", T.StringType()),
                        T.StructField("alias", T.StringType()),
                        T.StructField("offset_months", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)

RAW_TABLES = ("users", "usage_events", "subscriptions", "refunds")


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema.

    Parquet columns whose stored type cannot be read as the declared type fail
    the scan. CSV input (with a header row) is read in FAILFAST mode, so a value
    that does not parse fails the job rather than turning null.
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").csv(path)
    raise ValueError(f"unsupported raw format {fmt!r}")


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of a certification run."""

    users: DataFrame
    usage_events: DataFrame
    subscriptions: DataFrame
    refunds: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RawTables:
    """Read users, usage_events, subscriptions and refunds from ``data_dir``."""
    ext = "parquet" if fmt == "parquet" else fmt
    tables = {
        name: read_table(spark, os.path.join(data_dir, f"{name}.{ext}"), RAW_SCHEMAS[name], fmt)
        for name in RAW_TABLES
    }
    return RawTables(**tables)


def read_usage_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receiving log: one row per delivery of a usage event."""
    return read_table(spark, table_path(data_dir, "usage_arrivals"), ARRIVALS_SCHEMA)


def load_raw_tables(raw: RawTables) -> DataFrame:
    """One row per raw table: table_name and row_count, repeats and nulls included.

    The count depends on every column, so each value is read as its declared type and
    a value that does not fit fails the job.
    """
    counts = [
        df.agg(F.greatest(F.count(F.lit(1)), *[F.count(c) for c in df.columns]).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in raw.as_dict().items()
    ]
    return reduce(DataFrame.unionByName, counts)


def read_metric_registry(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The governance registry: metric, owner, grain, kind and definition file, unchanged."""
    return read_table(spark, path, REGISTRY_SCHEMA, fmt).select(*REGISTRY_SCHEMA.fieldNames())


def read_metric_definitions(spark: SparkSession, path: str) -> DataFrame:
    """The declared metric definitions, one row per metric."""
    return read_table(spark, path, DEFINITIONS_SCHEMA).select(*DEFINITIONS_SCHEMA.fieldNames())


def metric_catalog(definitions: DataFrame) -> DataFrame:
    """Distinct non-null metric names that have a definition, compared exactly."""
    return definitions.select("metric").where(F.col("metric").isNotNull()).distinct()
