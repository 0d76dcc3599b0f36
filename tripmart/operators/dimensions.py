"""Dimension tables of the star schema.

Payment types, rate codes, clock minutes and calendar days are generated from fixed
rules, so their size is known before they are built (at most a few thousand rows) and
they can always be broadcast. Zones come from the zone lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Payment type codes and their labels, as used by the meter feed.
PAYMENT_TYPES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Rate codes (tariffs) and their descriptions.
RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
]

# Day parts by pickup hour: Morning 5-11, Afternoon 12-17, Evening 18-22, otherwise Night.
DAY_PARTS = [("Morning", 5, 11), ("Afternoon", 12, 17), ("Evening", 18, 22)]
NIGHT = "Night"

CALENDAR_START = "2024-01-01"
CALENDAR_END = "2026-12-31"


def code_table(spark: SparkSession, rows: list[tuple[int, str]], code: str, label: str) -> DataFrame:
    """A small (code int, label string) table built inside the JVM: one generated row per pair.

    The pairs become a literal array expanded by ``inline`` over a one-row range, so the
    table is planned as a constant and broadcasting it needs no Python worker.
    """
    pairs = F.array(*[F.struct(F.lit(int(c)).alias(code), F.lit(text).alias(label)) for c, text in rows])
    return spark.range(1, numPartitions=1).select(F.inline(pairs)).select(
        F.col(code).cast("int").alias(code), F.col(label).cast("string").alias(label)
    )


def dim_payment_types(spark: SparkSession) -> DataFrame:
    return code_table(spark, PAYMENT_TYPES, "payment_type_id", "payment_name")


def dim_rate_codes(spark: SparkSession) -> DataFrame:
    return code_table(spark, RATE_CODES, "rate_code_id", "rate_description")


def dim_zones(lookup: DataFrame) -> DataFrame:
    """location_id, zone_name, borough_name from the zone lookup; text kept exactly."""
    return lookup.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Zone").alias("zone_name"),
        F.col("Borough").alias("borough_name"),
    )


def day_part(hour: F.Column) -> F.Column:
    label = F.lit(NIGHT)
    for name, lo, hi in reversed(DAY_PARTS):
        label = F.when(hour.between(lo, hi), F.lit(name)).otherwise(label)
    return label


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day (1,440): time_key, full_time 'HH:mm:00', hour, minute, time_of_day."""
    minutes = spark.range(0, 24 * 60, numPartitions=1)
    hour = (F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    return minutes.select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        F.format_string("%02d:%02d:00", hour, minute).alias("full_time"),
        hour.alias("hour"),
        minute.alias("minute"),
        day_part(hour).alias("time_of_day"),
    )


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = spark.range(1, numPartitions=1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    d = F.col("d")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
