"""Jobs that watch the fleet and the fare model's inputs, each beside the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import fare_model as fm
from tripmart.operators import monitoring
from tripmart.operators.empty_drives import empty_drives
from tripmart.operators.validate import valid_trips
from tripmart.plans.fare_model import PREPARE_REQUESTS_SQL
from tripmart.plans.sql_parts import VALID_TRIPS_CTE, with_ctes
from tripmart.sources.trips import TripTables


def long_trip_outliers_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that point to meter faults: over twelve hours, or far beyond their zone's typical distance."""
    tables = TripTables(spark, data_dir)
    return monitoring.trip_outliers(valid_trips(tables.current()), tables.zone_lookup())


LONG_TRIP_OUTLIERS_BY_ZONE_SQL = with_ctes(
    VALID_TRIPS_CTE
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trip_distance) AS place, count(*) OVER (PARTITION BY PULocationID) AS zone_trips
  FROM valid_trips
),
typical AS (SELECT PULocationID, zone_trips, trip_distance AS median_distance FROM ranked WHERE place = (zone_trips + 1) // 2),
flagged AS (
  SELECT v.*, m.median_distance, m.zone_trips, tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 12 HOURS AS too_long,
         trip_distance > 10 * median_distance AS too_far
  FROM valid_trips v JOIN typical m USING (PULocationID)
)""",
    """SELECT PULocationID AS location_id, z.Zone AS zone_name, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
          total_amount, too_long, too_far, median_distance, count(*) OVER (PARTITION BY PULocationID) AS zone_outliers, zone_trips
   FROM flagged LEFT JOIN zone_lookup z ON z.LocationID = PULocationID WHERE too_long OR too_far""",
)


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles are busy at once: each day's peak and when it was first reached."""
    return monitoring.peak_trips(valid_trips(TripTables(spark, data_dir).current()))


PEAK_TRIPS_UNDER_WAY_SQL = with_ctes(
    VALID_TRIPS_CTE
    + """,
events AS (
  SELECT tpep_pickup_datetime AS moment, 1 AS step FROM valid_trips
  UNION ALL SELECT tpep_dropoff_datetime, -1 FROM valid_trips
  UNION ALL SELECT date_trunc('day', tpep_pickup_datetime), 0 FROM valid_trips
),
instants AS (SELECT moment, sum(sum(step)) OVER (ORDER BY moment) AS trips FROM events GROUP BY moment)""",
    """SELECT CAST(moment AS DATE) AS pickup_date, CAST(trips AS BIGINT) AS peak_trips, moment AS peak_at FROM instants
   WHERE CAST(moment AS DATE) IN (SELECT CAST(tpep_pickup_datetime AS DATE) FROM valid_trips)
   QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY trips DESC, moment) = 1""",
)


def empty_drives_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where vehicles must arrive or leave empty, after pickups are given to vehicles just freed in the zone."""
    tables = TripTables(spark, data_dir)
    return empty_drives(valid_trips(tables.current()), tables.zone_lookup())


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's expected trips per zone and hour, beside how the same rule did in the latest week."""
    tables = TripTables(spark, data_dir)
    return monitoring.zone_demand_forecast(valid_trips(tables.current()), tables.zone_lookup())


_WEEKS_BEFORE = ", ".join(
    f"count(t.hour) FILTER (WHERE t.hour = g.forecast_hour - INTERVAL {7 * k} DAYS) AS week{k}" for k in range(1, 6)
)

FORECAST_ZONE_DEMAND_SQL = with_ctes(
    VALID_TRIPS_CTE
    + f""",
trips AS (SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour FROM valid_trips),
grid AS (
  SELECT LocationID AS location_id, (SELECT date_trunc('day', max(hour)) FROM trips) + to_hours(CAST(i AS INTEGER)) AS forecast_hour
  FROM zone_lookup, range(24, 192) r(i)
),
weeks AS (
  SELECT g.location_id, g.forecast_hour, {_WEEKS_BEFORE}
  FROM grid g LEFT JOIN trips t ON t.PULocationID = g.location_id
   AND hour(t.hour) = hour(g.forecast_hour) AND dayofweek(t.hour) = dayofweek(g.forecast_hour)
  WHERE g.forecast_hour IS NOT NULL GROUP BY ALL
)""",
    """SELECT location_id, forecast_hour, (week1 + week2 + week3 + week4) / 4 AS expected_trips, week1 AS last_actual,
          (week2 + week3 + week4 + week5) / 4 AS last_expected FROM weeks""",
)


def fare_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether fare requests still look like the trips the model learned from, per model input."""
    tables = TripTables(spark, data_dir)
    requests = fm.prepare_requests(tables.requests())
    accepted = requests.where(fm.first_failed_check(requests).isNull())
    return monitoring.request_drift(fm.time_features(valid_trips(tables.current())), accepted)


def _drift_sql(feature: str, trips: str, measured: bool) -> str:
    gap = "max(abs(run_t / nullif(trips, 0) - run_r / nullif(requests, 0)))"
    moved = "sum(abs(t / nullif(trips, 0) - r / nullif(requests, 0))) / 2"
    unseen = "CASE WHEN max(trips) > 0 THEN sum(r) FILTER (WHERE t = 0) END"
    return f"""SELECT '{feature}' AS feature, CAST(coalesce(max(trips), 0) AS BIGINT) AS trips, CAST(coalesce(max(requests), 0) AS BIGINT) AS requests,
  {gap if measured else moved} AS drift,
  {"CAST(NULL AS DOUBLE)" if measured else f"CASE WHEN max(trips) > 0 AND max(requests) > 0 THEN coalesce({unseen}, 0) / max(requests) END"} AS unseen_share
FROM (SELECT *, sum(t) OVER () AS trips, sum(r) OVER () AS requests, sum(t) OVER (ORDER BY value) AS run_t, sum(r) OVER (ORDER BY value) AS run_r
  FROM (SELECT value, sum(1 - asked) AS t, sum(asked) AS r FROM (
    SELECT CAST({trips} AS DOUBLE) AS value, 0 AS asked FROM valid_trips UNION ALL SELECT CAST({feature} AS DOUBLE), 1 FROM accepted)
  WHERE value IS NOT NULL GROUP BY value))"""


FARE_REQUEST_DRIFT_SQL = with_ctes(
    VALID_TRIPS_CTE
    + f""",
prepared AS ({PREPARE_REQUESTS_SQL}),
accepted AS (
  SELECT * FROM prepared
  WHERE coalesce(VendorID IN (1, 2), true) AND coalesce(pickup_hour BETWEEN 0 AND 23, true) AND coalesce(pickup_dayofweek BETWEEN 1 AND 7, true)
    AND coalesce(PULocationID BETWEEN 1 AND 265, true) AND coalesce(DOLocationID BETWEEN 1 AND 265, true)
    AND trip_distance > 0 AND passenger_count >= 0
)""",
    "\nUNION ALL ".join(
        _drift_sql(feature, trips, feature in monitoring.MEASURED)
        for feature, trips in [(c, c) for c in (*monitoring.MEASURED, "RatecodeID", "payment_type", "PULocationID", "DOLocationID")]
        + [("pickup_hour", "hour(tpep_pickup_datetime)"), ("pickup_dayofweek", "dayofweek(tpep_pickup_datetime) + 1")]
    ),
)
