"""The daily star-schema build: three dimensions and two facts from the raw tables."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricseal.operators import modeling as m
from metricseal.params import CertifyParams
from metricseal.sources.raw import RawTables
from metricseal.sources.storage import store_many

STAR_TABLES = ("dim_user", "dim_date", "dim_plan", "fct_usage_daily", "fct_subscription_revenue")


@dataclass(frozen=True)
class StarSchema:
    """The five star-schema tables (stored or lazy) plus the staged inputs."""

    dim_user: DataFrame
    dim_date: DataFrame
    dim_plan: DataFrame
    fct_usage_daily: DataFrame
    fct_subscription_revenue: DataFrame
    stg_users: DataFrame
    stg_usage_events: DataFrame
    stg_subscriptions: DataFrame
    stg_refunds: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def star_schema(spark: SparkSession, raw: RawTables, params: CertifyParams) -> StarSchema:
    """All star-schema tables as lazy plans over the raw tables."""
    users = m.stg_users(raw.users)
    events = m.stg_usage_events(raw.usage_events)
    subs = m.stg_subscriptions(raw.subscriptions)
    refunds = m.stg_refunds(raw.refunds)
    return StarSchema(
        dim_user=m.dim_user(users),
        dim_date=m.dim_date(spark, params.calendar_start, params.calendar_end),
        dim_plan=m.dim_plan(spark),
        fct_usage_daily=m.fct_usage_daily(m.user_daily_activity(events)),
        fct_subscription_revenue=m.fct_subscription_revenue(
            m.subscription_months(subs, m.refunds_by_period(refunds))
        ),
        stg_users=users,
        stg_usage_events=events,
        stg_subscriptions=subs,
        stg_refunds=refunds,
    )


def store_star_schema(spark: SparkSession, schema: StarSchema, out_dir: str) -> StarSchema:
    """Write the five tables under ``out_dir``, each fully replaced, and scan them back."""
    stored = store_many(spark, {name: (df, os.path.join(out_dir, name)) for name, df in schema.tables().items()})
    return StarSchema(
        **stored,
        stg_users=schema.stg_users,
        stg_usage_events=schema.stg_usage_events,
        stg_subscriptions=schema.stg_subscriptions,
        stg_refunds=schema.stg_refunds,
    )


def row_counts(schema: StarSchema) -> DataFrame:
    """(table_name, row_count) of each star-schema table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in schema.tables().items()
    ]
    return reduce(DataFrame.unionByName, parts)


def build_star_schema(spark: SparkSession, raw: RawTables, params: CertifyParams, out_dir: str) -> DataFrame:
    """Build and write the star schema; one row per written table with its row count.

    Every table is written in overwrite mode, so a rerun (also after a stop
    midway) leaves the same five tables.
    """
    return row_counts(store_star_schema(spark, star_schema(spark, raw, params), out_dir))
