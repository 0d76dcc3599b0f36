"""Jobs over trips in the older file format: shared ingestion, quarantine, and changes of a re-sent month."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import legacy, validate
from tripmart.plans.sql_parts import CURRENT_TRIPS_CTE, RULES, TRIP_COLUMN_LIST, VALID_CONDITION, with_ctes
from tripmart.schemas import RAW_TRIP_SCHEMA, TRIP_COLUMNS
from tripmart.session import job_dir
from tripmart.sources.trips import TripTables, compared_deliveries, current_trips, superseded_deliveries, to_declared_schema, with_source_month
from tripmart.sources.warehouse import overwrite_partition, write_validated


def ingest_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid current trips of both file formats as one dataset, replacing any previous one, and return it."""
    tables = TripTables(spark, data_dir)
    old = current_trips(to_declared_schema(tables.legacy(), RAW_TRIP_SCHEMA), tables.deliveries())
    parts = [validate.valid_trips(trips).withColumn("source_format", F.lit(name)) for name, trips in (("new", tables.current()), ("old", old))]
    target = os.path.join(job_dir(spark, "validated_formats"), "validated")
    write_validated(parts[0].unionByName(parts[1]), target, more=("source_format",))
    return spark.read.parquet(target).select(*TRIP_COLUMNS, "source_format")


_READABLE = "regexp_full_match({}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"


def _clock(column: str) -> str:
    return f"CASE WHEN {_READABLE.format(column)} THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END AS {column}"


CONVERTED_CTE = (
    CURRENT_TRIPS_CTE
    + f""",
current_legacy AS (SELECT l.* FROM legacy_trips l JOIN current_deliveries c ON l.delivery_id = c.delivery_id),
converted AS (
  SELECT feed_trip_id, delivery_id, tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text,
         TRY_CAST(VendorID AS INTEGER) AS VendorID, {_clock("tpep_pickup_datetime")}, {_clock("tpep_dropoff_datetime")},
         CASE WHEN passenger_count = floor(passenger_count) THEN TRY_CAST(passenger_count AS BIGINT) END AS passenger_count,
         trip_distance, CASE WHEN RatecodeID = floor(RatecodeID) THEN TRY_CAST(RatecodeID AS BIGINT) END AS RatecodeID,
         store_and_fwd_flag, TRY_CAST(PULocationID AS INTEGER) AS PULocationID, TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, airport_fee AS Airport_fee, CAST(NULL AS DOUBLE) AS cbd_congestion_fee
  FROM current_legacy
)"""
)

INGEST_MIXED_FORMATS_SQL = with_ctes(
    CONVERTED_CTE,
    f"""SELECT {TRIP_COLUMN_LIST}, 'new' AS source_format FROM current_trips WHERE {VALID_CONDITION}
   UNION ALL SELECT {TRIP_COLUMN_LIST}, 'old' FROM converted WHERE {VALID_CONDITION}""",
)


def quarantine_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the older-format trips that fail validation, as stored, and return where and why each failed."""
    tables = TripTables(spark, data_dir)
    stored = tables.legacy()
    current = with_source_month(stored, tables.deliveries()).select(*stored.columns)
    target = os.path.join(job_dir(spark, "quarantined_trips"), "quarantine")
    legacy.failing_legacy_trips(current).write.mode("overwrite").parquet(target)
    pickup, dropoff = F.col("tpep_pickup_datetime").alias("pickup_text"), F.col("tpep_dropoff_datetime").alias("dropoff_text")
    return spark.read.parquet(target).select("feed_trip_id", "delivery_id", pickup, dropoff, "failed_rules")


_FAILED = ", ".join(f"CASE WHEN NOT coalesce({condition}, false) THEN '{name}' END" for name, condition in RULES)

QUARANTINE_LEGACY_TRIPS_SQL = with_ctes(
    CONVERTED_CTE,
    f"""SELECT feed_trip_id, delivery_id, pickup_text, dropoff_text, list_filter([{_FAILED}], lambda x: x IS NOT NULL) AS failed_rules
   FROM converted WHERE NOT {VALID_CONDITION}""",
)


def repair_into(valid: DataFrame, quarantined: DataFrame, validated: str, remaining: str) -> DataFrame:
    """Validate repaired ``quarantined`` trips again; returns every one of them with its times and failed rules.

    ``validated`` gets the ``valid`` trips and, in a part of their own, the recovered ones; ``remaining``
    gets the other trips as stored. Each run replaces both parts and ``remaining`` as a whole, so it can be
    repeated or resumed without adding a trip twice.
    """
    spark = valid.sparkSession
    judged = legacy.repaired_trips(quarantined)
    recovered = F.size("failed_rules") == 0
    overwrite_partition(valid.select(*TRIP_COLUMNS), validated, "origin", "delivered")
    overwrite_partition(judged.where(recovered).select("trip.*"), validated, "origin", "repaired")
    judged.where(~recovered).select("stored.*", "failed_rules").write.mode("overwrite").parquet(remaining)
    pickup, dropoff = F.col("trip.tpep_pickup_datetime").alias("pickup"), F.col("trip.tpep_dropoff_datetime").alias("dropoff")
    return judged.select("stored.feed_trip_id", "stored.delivery_id", pickup, dropoff, "failed_rules")


def repair_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clock texts of quarantined older-format trips in their other spellings and recover what is then valid."""
    tables = TripTables(spark, data_dir)
    stored = tables.legacy()
    current = with_source_month(stored, tables.deliveries()).select(*stored.columns)
    target = job_dir(spark, "repaired_trips")
    quarantine = os.path.join(target, "quarantine")
    legacy.failing_legacy_trips(current).drop("failed_rules").write.parquet(quarantine)
    valid = validate.valid_trips(to_declared_schema(current, RAW_TRIP_SCHEMA))
    return repair_into(valid, spark.read.parquet(quarantine), os.path.join(target, "validated"), os.path.join(target, "remaining"))


def _respelled(column: str) -> str:
    time = "[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.]0+)?$"
    day = f"regexp_replace(trim({column}, ' '), '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){time}', '\\1 \\2')"
    return f"regexp_replace({day}, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}){time}', '\\3-\\1-\\2 \\4') AS {column}"


REPAIR_LEGACY_TRIPS_SQL = with_ctes(
    CONVERTED_CTE.replace("FROM current_legacy", "FROM respelled").replace(
        "converted AS (",
        f"""respelled AS (
  SELECT * REPLACE ({_respelled("tpep_pickup_datetime")}, {_respelled("tpep_dropoff_datetime")}),
         {_READABLE.format("tpep_pickup_datetime")} AND {_READABLE.format("tpep_dropoff_datetime")} AS readable
  FROM current_legacy
),
converted AS (""",
    ).replace("SELECT feed_trip_id, delivery_id,", "SELECT feed_trip_id, delivery_id, readable,"),
    f"""SELECT feed_trip_id, delivery_id, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
          list_filter([{_FAILED}], lambda x: x IS NOT NULL) AS failed_rules
   FROM converted WHERE NOT (coalesce(readable, false) AND {VALID_CONDITION})""",
)


def changed_trips_by_feed_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which older-format trips each re-sent month added, removed or changed, and in which columns."""
    tables = TripTables(spark, data_dir)
    superseded = superseded_deliveries(tables.deliveries())
    return legacy.changed_trips(compared_deliveries(tables.legacy(), superseded), superseded)


_COMPARED = """VendorID tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance RatecodeID store_and_fwd_flag
PULocationID DOLocationID payment_type fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge total_amount
congestion_surcharge airport_fee""".split()

_DIFFERENT = "\n  UNION ALL ".join(
    f"""SELECT DISTINCT old_delivery_id, feed_trip_id, {k} AS place, '{c}' AS name FROM (
    (SELECT old_delivery_id, feed_trip_id, {c} FROM old_rows EXCEPT SELECT old_delivery_id, feed_trip_id, {c} FROM new_rows)
    UNION ALL (SELECT old_delivery_id, feed_trip_id, {c} FROM new_rows EXCEPT SELECT old_delivery_id, feed_trip_id, {c} FROM old_rows))"""
    for k, c in enumerate(_COMPARED)
)

CHANGED_TRIPS_BY_FEED_ID_SQL = with_ctes(
    CURRENT_TRIPS_CTE
    + f""",
pairs AS (
  SELECT d.delivery_id AS old_delivery_id, c.delivery_id AS new_delivery_id
  FROM trip_deliveries d JOIN current_deliveries c ON d.source_month = c.source_month WHERE d.delivery_id <> c.delivery_id
),
old_rows AS (SELECT p.*, l.* FROM legacy_trips l JOIN pairs p ON l.delivery_id = p.old_delivery_id),
new_rows AS (SELECT p.*, l.* FROM legacy_trips l JOIN pairs p ON l.delivery_id = p.new_delivery_id),
ids AS (
  SELECT old_delivery_id, new_delivery_id, feed_trip_id, bool_or(is_old) AS any_old, bool_or(NOT is_old) AS any_new
  FROM (SELECT old_delivery_id, new_delivery_id, feed_trip_id, true AS is_old FROM old_rows
        UNION ALL SELECT old_delivery_id, new_delivery_id, feed_trip_id, false FROM new_rows) GROUP BY ALL
),
different AS ({_DIFFERENT})""",
    """SELECT i.old_delivery_id, i.new_delivery_id, i.feed_trip_id,
          CASE WHEN NOT any_old THEN 'added' WHEN NOT any_new THEN 'removed' ELSE 'changed' END AS change,
          CASE WHEN any_old AND any_new THEN list(d.name ORDER BY d.place) ELSE [] END AS changed_columns
   FROM ids i JOIN different d ON i.old_delivery_id = d.old_delivery_id AND i.feed_trip_id = d.feed_trip_id
   GROUP BY i.old_delivery_id, i.new_delivery_id, i.feed_trip_id, any_old, any_new""",
)
