"""Keeping the dashboards' figures as small summaries, renewed month by month."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.operators.facts import fact_trips
from tripmart.operators.summaries import GROUP_COLUMNS, GROUPS, month_summaries
from tripmart.operators.validate import valid_trips
from tripmart.plans.sql_parts import CURRENT_TRIPS_CTE, FACT_SELECT, VALID_CONDITION, with_ctes
from tripmart.plans.warehouse import apply_deliveries
from tripmart.session import job_dir
from tripmart.sources.trips import TripTables

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("source_month", T.StringType()),
        T.StructField("summary", T.StringType()),
        *[T.StructField(column, T.IntegerType()) for column in GROUP_COLUMNS],
        T.StructField("trips", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def refresh_summaries(tables: TripTables, store: str) -> list[str]:
    """Renew the summaries of months that were delivered anew since the last run; returns those months."""

    def build(delivered: DataFrame) -> DataFrame:
        valid = valid_trips(delivered, carry=("source_month",))
        return month_summaries(fact_trips(valid, carry=("source_month",)))

    return apply_deliveries(tables, store, build)


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The summaries of all months, for the reports in ``operators.summaries``."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(store).select(*SUMMARY_SCHEMA.names)


def refresh_report_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    store = os.path.join(job_dir(spark, "summaries"), "summaries")
    refresh_summaries(TripTables(spark, data_dir), store)
    return read_summaries(spark, store)


REFRESH_REPORT_SUMMARIES_SQL = with_ctes(
    CURRENT_TRIPS_CTE
    + f""",
facts AS (SELECT source_month, {FACT_SELECT} FROM current_trips WHERE {VALID_CONDITION}),
hours AS (SELECT *, CAST(pickup_time_key // 100 AS INTEGER) AS hour FROM facts)""",
    "\nUNION ALL ".join(
        f"""SELECT source_month, '{name}' AS summary,
  {", ".join(c if c in columns else f"CAST(NULL AS INTEGER) AS {c}" for c in GROUP_COLUMNS)},
  count(*) AS trips, sum(total_amount) AS revenue, sum(trip_distance) AS distance
FROM hours GROUP BY source_month, {", ".join(columns)}"""
        for name, columns in GROUPS.items()
    ),
)
