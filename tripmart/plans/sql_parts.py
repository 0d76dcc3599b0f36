"""Shared SQL text for the reference queries that check the jobs.

Each job that can be stated in SQL has a reference query (a module-level ``*_SQL``
constant beside the job). They run on DuckDB over the input tables registered as views
under their own names (trip_records, trip_deliveries, zone_lookup, scoring_requests), and
the test suite compares their rows with the job's. These fragments are the common
``WITH`` clauses: current deliveries, valid trips, facts and the dimensions.
"""

# Rows of each month's current delivery (latest delivered_at, ties: larger delivery_id).
CURRENT_TRIPS_CTE = """
current_deliveries AS (
  SELECT delivery_id, source_month FROM (
    SELECT delivery_id, source_month,
           row_number() OVER (PARTITION BY source_month
                              ORDER BY delivered_at DESC NULLS LAST, delivery_id DESC NULLS LAST) AS rn
    FROM trip_deliveries) d
  WHERE rn = 1
),
current_trips AS (
  SELECT t.*, c.source_month
  FROM trip_records t JOIN current_deliveries c ON t.delivery_id = c.delivery_id
)"""

# The eleven validation rules; NULL fails.
VALID_CONDITION = """coalesce(
    VendorID IN (1, 2)
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_pickup_datetime >= TIMESTAMP '2025-09-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265
    AND trip_distance > 0
    AND RatecodeID BETWEEN 1 AND 6
    AND store_and_fwd_flag IN ('Y', 'N')
    AND payment_type BETWEEN 1 AND 6
    AND passenger_count >= 0
    AND fare_amount >= 0 AND extra >= 0 AND mta_tax >= 0 AND improvement_surcharge >= 0
    AND tip_amount >= 0 AND tolls_amount >= 0 AND total_amount >= 0, false)"""

# The same rules by name.
RULES = [
    ("vendor", "VendorID IN (1, 2)"),
    ("timestamps", "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"),
    (
        "period",
        "tpep_pickup_datetime >= TIMESTAMP '2025-09-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'",
    ),
    ("chronology", "tpep_dropoff_datetime > tpep_pickup_datetime"),
    ("locations", "PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265"),
    ("distance", "trip_distance > 0"),
    ("rate_code", "RatecodeID BETWEEN 1 AND 6"),
    ("store_flag", "store_and_fwd_flag IN ('Y', 'N')"),
    ("payment_type", "payment_type BETWEEN 1 AND 6"),
    ("passengers", "passenger_count >= 0"),
    (
        "amounts",
        "fare_amount >= 0 AND extra >= 0 AND mta_tax >= 0 AND improvement_surcharge >= 0 "
        "AND tip_amount >= 0 AND tolls_amount >= 0 AND total_amount >= 0",
    ),
]

TRIP_COLUMN_LIST = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
  tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
  cbd_congestion_fee"""

VALID_TRIPS_CTE = (
    CURRENT_TRIPS_CTE
    + f""",
valid_trips AS (
  SELECT {TRIP_COLUMN_LIST} FROM current_trips WHERE {VALID_CONDITION}
)"""
)

FACT_SELECT = """
  CAST(VendorID AS INTEGER) AS vendor_id,
  CAST(year(tpep_pickup_datetime) * 10000 + month(tpep_pickup_datetime) * 100 + day(tpep_pickup_datetime) AS INTEGER) AS pickup_date_key,
  CAST(hour(tpep_pickup_datetime) * 100 + minute(tpep_pickup_datetime) AS INTEGER) AS pickup_time_key,
  CAST(year(tpep_dropoff_datetime) * 10000 + month(tpep_dropoff_datetime) * 100 + day(tpep_dropoff_datetime) AS INTEGER) AS dropoff_date_key,
  CAST(hour(tpep_dropoff_datetime) * 100 + minute(tpep_dropoff_datetime) AS INTEGER) AS dropoff_time_key,
  CAST(PULocationID AS INTEGER) AS pickup_location_id,
  CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
  CAST(RatecodeID AS INTEGER) AS rate_code_id,
  CAST(payment_type AS INTEGER) AS payment_type_id,
  CAST(passenger_count AS INTEGER) AS passenger_count,
  trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
  total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee"""

FACTS_CTE = (
    VALID_TRIPS_CTE
    + f""",
facts AS (
  SELECT {FACT_SELECT} FROM valid_trips
)"""
)

DIMENSIONS_CTE = """
dim_zones AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id, Zone AS zone_name, Borough AS borough_name FROM zone_lookup
),
dim_time AS (
  SELECT CAST((i // 60) * 100 + i % 60 AS INTEGER) AS time_key,
         lpad(CAST(i // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(i % 60 AS VARCHAR), 2, '0') || ':00' AS full_time,
         CAST(i // 60 AS INTEGER) AS hour, CAST(i % 60 AS INTEGER) AS minute,
         CASE WHEN i // 60 BETWEEN 5 AND 11 THEN 'Morning'
              WHEN i // 60 BETWEEN 12 AND 17 THEN 'Afternoon'
              WHEN i // 60 BETWEEN 18 AND 22 THEN 'Evening'
              ELSE 'Night' END AS time_of_day
  FROM range(1440) r(i)
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
         dayname(d) AS weekday_name, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(s AS DATE) AS d
        FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(s)) x
),
dim_payment_types AS (
  SELECT * FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
                        (6, 'Voided trip')) v(payment_type_id, payment_name)
),
dim_rate_codes AS (
  SELECT * FROM (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
                        (5, 'Negotiated fare'), (6, 'Group ride')) v(rate_code_id, rate_description)
)"""

# Facts joined on pickup keys to zones, clock, calendar and payment labels.
STAR_CTE = (
    FACTS_CTE
    + ","
    + DIMENSIONS_CTE
    + """,
star AS (
  SELECT f.*, z.zone_name, z.borough_name, t.hour, t.time_of_day, d.full_date, d.weekday_name, d.is_weekend,
         p.payment_name
  FROM facts f
  JOIN dim_zones z ON f.pickup_location_id = z.location_id
  JOIN dim_time t ON f.pickup_time_key = t.time_key
  JOIN dim_date d ON f.pickup_date_key = d.date_key
  JOIN dim_payment_types p ON f.payment_type_id = p.payment_type_id
)"""
)


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"
