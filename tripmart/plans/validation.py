"""Validation, profiling and audit jobs over the raw deliveries.

Each job takes a Spark session and the input folder and returns a lazy DataFrame; a job
whose purpose is to store data writes it under a fresh folder of the shared checkpoint
location and returns what it wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import dimensions, quality, reports, validate
from tripmart.operators.facts import assign_trip_ids as number_trips
from tripmart.operators.facts import fact_trips as project_facts
from tripmart.operators.star import Star, build_star
from tripmart.plans.sql_parts import (
    CURRENT_TRIPS_CTE,
    DIMENSIONS_CTE,
    FACTS_CTE,
    RULES,
    TRIP_COLUMN_LIST,
    VALID_CONDITION,
    VALID_TRIPS_CTE,
    with_ctes,
)
from tripmart.schemas import TRIP_COLUMNS
from tripmart.session import job_dir
from tripmart.sources.trips import TripTables, compared_deliveries, superseded_deliveries
from tripmart.sources.warehouse import write_validated


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripTables(spark, data_dir).current()


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw trip records with the declared schema, every delivery included."""
    return TripTables(spark, data_dir).raw()


SCAN_TRIPS_SQL = f"SELECT {TRIP_COLUMN_LIST}, delivery_id FROM trip_records"


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated dataset (replacing any previous one) and return it."""
    target = os.path.join(job_dir(spark, "validated_trips"), "validated")
    write_validated(validate.valid_trips(_current(spark, data_dir)), target)
    return spark.read.parquet(target).select(*TRIP_COLUMNS)


VALID_TRIPS_SQL = with_ctes(VALID_TRIPS_CTE, "SELECT * FROM valid_trips")


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.rejected_trips(_current(spark, data_dir))


REJECTED_TRIPS_SQL = with_ctes(
    CURRENT_TRIPS_CTE, f"SELECT DISTINCT {TRIP_COLUMN_LIST} FROM current_trips WHERE NOT {VALID_CONDITION}"
)


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.rule_failure_counts(_current(spark, data_dir))


def _rule_sql(name: str, condition: str) -> str:
    return f"SELECT '{name}' AS rule, count(*) FILTER (WHERE NOT coalesce({condition}, false)) AS failed_rows FROM current_trips"


RULE_FAILURE_COUNTS_SQL = with_ctes(CURRENT_TRIPS_CTE, "\nUNION ALL\n".join(_rule_sql(n, c) for n, c in RULES))


def rejected_share_by_rule_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rules each month's current delivery breaks, and how often."""
    return validate.rule_failures_by_month(_current(spark, data_dir))


REJECTED_SHARE_BY_RULE_AND_MONTH_SQL = with_ctes(
    CURRENT_TRIPS_CTE,
    "\nUNION ALL\n".join(
        f"""SELECT source_month, '{n}' AS rule,
       count(*) FILTER (WHERE NOT coalesce({c}, false)) AS failed_rows, count(*) AS raw_rows,
       count(*) FILTER (WHERE NOT coalesce({c}, false)) / count(*) AS failed_share
FROM current_trips GROUP BY source_month"""
        for n, c in RULES
    ),
)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_facts(validate.valid_trips(_current(spark, data_dir)))


FACT_TRIPS_SQL = with_ctes(FACTS_CTE, "SELECT * FROM facts")


def assign_trip_ids(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    return number_trips(fact_trips(spark, data_dir), start=start, materialize=False)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.ingest_counts(_current(spark, data_dir))


INGEST_COUNTS_SQL = with_ctes(
    CURRENT_TRIPS_CTE,
    f"""SELECT count(*) AS raw_rows,
          count(*) FILTER (WHERE {VALID_CONDITION}) AS valid_rows,
          (SELECT count(*) FROM (SELECT DISTINCT {TRIP_COLUMN_LIST} FROM current_trips WHERE NOT {VALID_CONDITION}) r) AS rejected_rows,
          count(*) FILTER (WHERE {VALID_CONDITION}) AS fact_rows
   FROM current_trips""",
)


def rejection_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.counts_by_month(_current(spark, data_dir))


REJECTION_RATE_BY_MONTH_SQL = with_ctes(
    CURRENT_TRIPS_CTE,
    f"""SELECT m.source_month, m.raw_rows, m.valid_rows, coalesce(r.rejected_rows, 0) AS rejected_rows,
          m.valid_rows / m.raw_rows AS valid_share
   FROM (SELECT source_month, count(*) AS raw_rows, count(*) FILTER (WHERE {VALID_CONDITION}) AS valid_rows
         FROM current_trips GROUP BY source_month) m
   LEFT JOIN (SELECT source_month, count(*) AS rejected_rows
              FROM (SELECT DISTINCT source_month, {TRIP_COLUMN_LIST} FROM current_trips WHERE NOT {VALID_CONDITION}) d
              GROUP BY source_month) r ON m.source_month = r.source_month""",
)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return reports.preview(validate.valid_trips(_current(spark, data_dir)), n)


def audit_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_trips(_current(spark, data_dir))


AUDIT_TRIPS_SQL = with_ctes(
    CURRENT_TRIPS_CTE,
    """SELECT CAST(check_no AS INTEGER) AS check_no, check_name, invalid_rows FROM (
     SELECT 1 AS check_no, 'vendor' AS check_name, count(*) FILTER (WHERE VendorID NOT IN (1, 2)) AS invalid_rows FROM current_trips
     UNION ALL SELECT 2, 'timestamps', count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) FROM current_trips
     UNION ALL SELECT 3, 'period_or_chronology', count(*) FILTER (WHERE year(tpep_pickup_datetime) <> 2025
            OR month(tpep_pickup_datetime) NOT IN (9, 10, 11) OR tpep_dropoff_datetime <= tpep_pickup_datetime) FROM current_trips
     UNION ALL SELECT 4, 'locations', count(*) FILTER (WHERE PULocationID < 1 OR PULocationID > 265
            OR DOLocationID < 1 OR DOLocationID > 265) FROM current_trips
     UNION ALL SELECT 5, 'distance', count(*) FILTER (WHERE trip_distance <= 0) FROM current_trips
     UNION ALL SELECT 6, 'rate_code', count(*) FILTER (WHERE RatecodeID < 1 OR RatecodeID > 6) FROM current_trips
     UNION ALL SELECT 7, 'store_flag', count(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y', 'N')) FROM current_trips
     UNION ALL SELECT 8, 'payment_type', count(*) FILTER (WHERE payment_type < 1 OR payment_type > 6) FROM current_trips
     UNION ALL SELECT 9, 'passengers', count(*) FILTER (WHERE passenger_count < 0) FROM current_trips
     UNION ALL SELECT 10, 'fare_amount', count(*) FILTER (WHERE fare_amount < 0) FROM current_trips
     UNION ALL SELECT 11, 'extra', count(*) FILTER (WHERE extra < 0) FROM current_trips
     UNION ALL SELECT 12, 'mta_tax', count(*) FILTER (WHERE mta_tax < 0) FROM current_trips
     UNION ALL SELECT 13, 'improvement_surcharge', count(*) FILTER (WHERE improvement_surcharge < 0) FROM current_trips
     UNION ALL SELECT 14, 'tip_amount', count(*) FILTER (WHERE tip_amount < 0) FROM current_trips
     UNION ALL SELECT 15, 'tolls_amount', count(*) FILTER (WHERE tolls_amount < 0) FROM current_trips
     UNION ALL SELECT 16, 'total_amount', count(*) FILTER (WHERE total_amount < 0) FROM current_trips) c""",
)


def audit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_requests(TripTables(spark, data_dir).requests())


AUDIT_REQUESTS_SQL = """SELECT CAST(check_no AS INTEGER) AS check_no, check_name, invalid_rows FROM (
  SELECT 1 AS check_no, 'vendor' AS check_name, count(*) FILTER (WHERE VendorID NOT IN (1, 2)) AS invalid_rows FROM scoring_requests
  UNION ALL SELECT 2, 'hour', count(*) FILTER (WHERE pickup_hour < 0 OR pickup_hour > 23) FROM scoring_requests
  UNION ALL SELECT 3, 'weekday', count(*) FILTER (WHERE pickup_dayofweek < 1 OR pickup_dayofweek > 7) FROM scoring_requests
  UNION ALL SELECT 4, 'locations', count(*) FILTER (WHERE PULocationID < 1 OR PULocationID > 265
         OR DOLocationID < 1 OR DOLocationID > 265) FROM scoring_requests
  UNION ALL SELECT 5, 'distance', count(*) FILTER (WHERE trip_distance <= 0) FROM scoring_requests
  UNION ALL SELECT 6, 'passengers', count(*) FILTER (WHERE passenger_count < 0) FROM scoring_requests) c
"""


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_null_profile(_current(spark, data_dir))


RAW_NULL_PROFILE_SQL = with_ctes(
    CURRENT_TRIPS_CTE,
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) AS total_rows FROM current_trips"
        for c in TRIP_COLUMNS
    ),
)


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_raw_rows(_current(spark, data_dir))


DUPLICATE_RAW_ROWS_SQL = with_ctes(
    CURRENT_TRIPS_CTE,
    f"""SELECT {TRIP_COLUMN_LIST}, count(*) AS copies FROM current_trips
   GROUP BY ALL HAVING count(*) >= 2""",
)


def unknown_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TripTables(spark, data_dir)
    return quality.unknown_location_ids(tables.current(), tables.zone_lookup())


UNKNOWN_LOCATION_IDS_SQL = with_ctes(
    CURRENT_TRIPS_CTE,
    """SELECT 'pickup' AS role, PULocationID AS location_id, count(*) AS rows FROM current_trips
   WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM zone_lookup) GROUP BY 2
   UNION ALL
   SELECT 'dropoff', DOLocationID, count(*) FROM current_trips
   WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM zone_lookup) GROUP BY 2""",
)


def refunds_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds and stray negative amounts per delivered month, which validation rejects alike."""
    return quality.refunds_by_month(_current(spark, data_dir))


REFUNDS_BY_MONTH_SQL = with_ctes(
    CURRENT_TRIPS_CTE
    + """,
flagged AS (
  SELECT *,
         coalesce(fare_amount <= 0 AND extra <= 0 AND mta_tax <= 0 AND tip_amount <= 0 AND tolls_amount <= 0
                  AND improvement_surcharge <= 0 AND total_amount <= 0 AND total_amount < 0, false) AS refund,
         coalesce(fare_amount < 0, false) OR coalesce(extra < 0, false) OR coalesce(mta_tax < 0, false)
           OR coalesce(tip_amount < 0, false) OR coalesce(tolls_amount < 0, false)
           OR coalesce(improvement_surcharge < 0, false) OR coalesce(total_amount < 0, false) AS any_negative
  FROM current_trips
)""",
    """SELECT source_month, count(*) AS rows, count(*) FILTER (WHERE refund) AS refund_rows,
          count(*) FILTER (WHERE any_negative AND NOT refund) AS stray_negative_rows,
          sum(CASE WHEN refund THEN total_amount END) AS refund_total
   FROM flagged GROUP BY source_month""",
)


def vendor_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How clean each meter vendor's rows are, month by delivered month."""
    return quality.vendor_feed_quality(_current(spark, data_dir))


VENDOR_FEED_QUALITY_SQL = with_ctes(
    CURRENT_TRIPS_CTE,
    f"""SELECT source_month, VendorID, count(*) AS raw_rows,
          count(*) FILTER (WHERE {VALID_CONDITION}) AS valid_rows,
          1.0 - (count(*) FILTER (WHERE {VALID_CONDITION})) / count(*) AS rejected_share,
          sum(CASE WHEN {VALID_CONDITION} THEN total_amount END) AS valid_revenue
   FROM current_trips GROUP BY source_month, VendorID""",
)


def late_pickups_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_pickups_by_month(_current(spark, data_dir))


LATE_PICKUPS_BY_MONTH_SQL = with_ctes(
    CURRENT_TRIPS_CTE,
    """SELECT source_month, count(*) AS rows,
          count(*) FILTER (WHERE tpep_pickup_datetime < CAST(source_month || '-01' AS TIMESTAMP)) AS early_rows,
          count(*) FILTER (WHERE tpep_pickup_datetime >= CAST(source_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH) AS later_rows,
          count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup_rows
   FROM current_trips GROUP BY source_month""",
)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TripTables(spark, data_dir)
    superseded = superseded_deliveries(tables.deliveries())
    return quality.delivery_changes(compared_deliveries(tables.raw(), superseded), superseded)


DELIVERY_CHANGES_SQL = with_ctes(
    CURRENT_TRIPS_CTE
    + f""",
pairs AS (
  SELECT d.source_month, d.delivery_id AS old_delivery_id, c.delivery_id AS new_delivery_id
  FROM trip_deliveries d JOIN current_deliveries c ON d.source_month = c.source_month
  WHERE d.delivery_id <> c.delivery_id
),
old_rows AS (
  SELECT p.old_delivery_id, {TRIP_COLUMN_LIST}, count(*) AS n
  FROM trip_records t JOIN pairs p ON t.delivery_id = p.old_delivery_id GROUP BY ALL
),
new_rows AS (
  SELECT p.old_delivery_id, {TRIP_COLUMN_LIST}, count(*) AS n
  FROM trip_records t JOIN pairs p ON t.delivery_id = p.new_delivery_id GROUP BY ALL
),
matched AS (
  SELECT coalesce(o.old_delivery_id, w.old_delivery_id) AS old_delivery_id,
         coalesce(o.n, 0) AS old_n, coalesce(w.n, 0) AS new_n
  FROM old_rows o FULL OUTER JOIN new_rows w
    ON o.old_delivery_id = w.old_delivery_id
   AND o.VendorID IS NOT DISTINCT FROM w.VendorID
   AND o.tpep_pickup_datetime IS NOT DISTINCT FROM w.tpep_pickup_datetime
   AND o.tpep_dropoff_datetime IS NOT DISTINCT FROM w.tpep_dropoff_datetime
   AND o.passenger_count IS NOT DISTINCT FROM w.passenger_count
   AND o.trip_distance IS NOT DISTINCT FROM w.trip_distance
   AND o.RatecodeID IS NOT DISTINCT FROM w.RatecodeID
   AND o.store_and_fwd_flag IS NOT DISTINCT FROM w.store_and_fwd_flag
   AND o.PULocationID IS NOT DISTINCT FROM w.PULocationID
   AND o.DOLocationID IS NOT DISTINCT FROM w.DOLocationID
   AND o.payment_type IS NOT DISTINCT FROM w.payment_type
   AND o.fare_amount IS NOT DISTINCT FROM w.fare_amount
   AND o.extra IS NOT DISTINCT FROM w.extra
   AND o.mta_tax IS NOT DISTINCT FROM w.mta_tax
   AND o.tip_amount IS NOT DISTINCT FROM w.tip_amount
   AND o.tolls_amount IS NOT DISTINCT FROM w.tolls_amount
   AND o.improvement_surcharge IS NOT DISTINCT FROM w.improvement_surcharge
   AND o.total_amount IS NOT DISTINCT FROM w.total_amount
   AND o.congestion_surcharge IS NOT DISTINCT FROM w.congestion_surcharge
   AND o.Airport_fee IS NOT DISTINCT FROM w.Airport_fee
   AND o.cbd_congestion_fee IS NOT DISTINCT FROM w.cbd_congestion_fee
)""",
    """SELECT p.source_month, p.old_delivery_id, p.new_delivery_id,
          CAST(coalesce(sum(greatest(m.old_n - m.new_n, 0)), 0) AS BIGINT) AS removed_rows,
          CAST(coalesce(sum(greatest(m.new_n - m.old_n, 0)), 0) AS BIGINT) AS added_rows
   FROM pairs p LEFT JOIN matched m ON p.old_delivery_id = m.old_delivery_id
   GROUP BY p.source_month, p.old_delivery_id, p.new_delivery_id""",
)


# Dimensions -----------------------------------------------------------------------------


def dim_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_payment_types(spark)


def dim_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_rate_codes(spark)


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_zones(TripTables(spark, data_dir).zone_lookup())


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_time(spark)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_date(spark)


DIM_PAYMENT_TYPES_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM dim_payment_types")
DIM_RATE_CODES_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM dim_rate_codes")
DIM_ZONES_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM dim_zones")
DIM_TIME_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM dim_time")
DIM_DATE_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM dim_date")


# Star audits ------------------------------------------------------------------------------


def warehouse_star(spark: SparkSession, data_dir: str) -> Star:
    """The star a warehouse refresh loads: numbered facts of current valid trips and the five dimensions."""
    tables = TripTables(spark, data_dir)
    facts = number_trips(project_facts(validate.valid_trips(tables.current())))
    return build_star(facts, tables.zone_lookup())


def unnumbered_star(spark: SparkSession, data_dir: str) -> Star:
    """The same star without trip ids, for audits that never read them: nothing is written or copied."""
    tables = TripTables(spark, data_dir)
    return build_star(project_facts(validate.valid_trips(tables.current())), tables.zone_lookup())


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_foreign_keys(unnumbered_star(spark, data_dir))


AUDIT_FOREIGN_KEYS_SQL = with_ctes(
    FACTS_CTE + "," + DIMENSIONS_CTE,
    """SELECT 'pickup_date_key' AS fk_column, count(*) FILTER (WHERE pickup_date_key IS NOT NULL AND pickup_date_key NOT IN (SELECT date_key FROM dim_date)) AS orphan_rows FROM facts
   UNION ALL SELECT 'dropoff_date_key', count(*) FILTER (WHERE dropoff_date_key IS NOT NULL AND dropoff_date_key NOT IN (SELECT date_key FROM dim_date)) FROM facts
   UNION ALL SELECT 'pickup_time_key', count(*) FILTER (WHERE pickup_time_key IS NOT NULL AND pickup_time_key NOT IN (SELECT time_key FROM dim_time)) FROM facts
   UNION ALL SELECT 'dropoff_time_key', count(*) FILTER (WHERE dropoff_time_key IS NOT NULL AND dropoff_time_key NOT IN (SELECT time_key FROM dim_time)) FROM facts
   UNION ALL SELECT 'pickup_location_id', count(*) FILTER (WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM dim_zones)) FROM facts
   UNION ALL SELECT 'dropoff_location_id', count(*) FILTER (WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM dim_zones)) FROM facts
   UNION ALL SELECT 'rate_code_id', count(*) FILTER (WHERE rate_code_id IS NOT NULL AND rate_code_id NOT IN (SELECT rate_code_id FROM dim_rate_codes)) FROM facts
   UNION ALL SELECT 'payment_type_id', count(*) FILTER (WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (SELECT payment_type_id FROM dim_payment_types)) FROM facts""",
)


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_primary_keys(warehouse_star(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_columns(unnumbered_star(spark, data_dir))


AUDIT_COLUMNS_SQL = with_ctes(
    DIMENSIONS_CTE,
    """SELECT 'dim_date' AS table_name, 'full_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE full_date IS NULL) AS invalid_rows FROM dim_date
   UNION ALL SELECT 'dim_date', 'day', 'not_null', count(*) FILTER (WHERE day IS NULL) FROM dim_date
   UNION ALL SELECT 'dim_date', 'month', 'not_null', count(*) FILTER (WHERE month IS NULL) FROM dim_date
   UNION ALL SELECT 'dim_date', 'year', 'not_null', count(*) FILTER (WHERE year IS NULL) FROM dim_date
   UNION ALL SELECT 'dim_date', 'weekday_name', 'not_null', count(*) FILTER (WHERE weekday_name IS NULL) FROM dim_date
   UNION ALL SELECT 'dim_date', 'is_weekend', 'not_null', count(*) FILTER (WHERE is_weekend IS NULL) FROM dim_date
   UNION ALL SELECT 'dim_time', 'full_time', 'not_null', count(*) FILTER (WHERE full_time IS NULL) FROM dim_time
   UNION ALL SELECT 'dim_time', 'hour', 'not_null', count(*) FILTER (WHERE hour IS NULL) FROM dim_time
   UNION ALL SELECT 'dim_time', 'minute', 'not_null', count(*) FILTER (WHERE minute IS NULL) FROM dim_time
   UNION ALL SELECT 'dim_payment_types', 'payment_name', 'not_null', count(*) FILTER (WHERE payment_name IS NULL) FROM dim_payment_types
   UNION ALL SELECT 'dim_zones', 'zone_name', 'max_length', count(*) FILTER (WHERE length(zone_name) > 255) FROM dim_zones
   UNION ALL SELECT 'dim_zones', 'borough_name', 'max_length', count(*) FILTER (WHERE length(borough_name) > 25) FROM dim_zones
   UNION ALL SELECT 'dim_date', 'weekday_name', 'max_length', count(*) FILTER (WHERE length(weekday_name) > 20) FROM dim_date
   UNION ALL SELECT 'dim_time', 'time_of_day', 'max_length', count(*) FILTER (WHERE length(time_of_day) > 20) FROM dim_time
   UNION ALL SELECT 'dim_payment_types', 'payment_name', 'max_length', count(*) FILTER (WHERE length(payment_name) > 50) FROM dim_payment_types
   UNION ALL SELECT 'dim_rate_codes', 'rate_description', 'max_length', count(*) FILTER (WHERE length(rate_description) > 100) FROM dim_rate_codes""",
)
