"""Report jobs: read the input folder, build the star over current valid trips, report.

Each job takes a Spark session and the folder holding trip_records, trip_deliveries and
zone_lookup, and returns a lazy DataFrame. ``*_SQL`` constants state the same result in
SQL over those tables and serve as the jobs' reference queries in the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import reports
from tripmart.operators.star import Star, enriched_trips as enrich, join_pickup_zone, slice_trips as select_slice, star_from_tables
from tripmart.operators.validate import valid_trips
from tripmart.plans.sql_parts import DIMENSIONS_CTE, FACTS_CTE, STAR_CTE, VALID_TRIPS_CTE, with_ctes
from tripmart.sources.trips import TripTables


def _star(spark: SparkSession, data_dir: str) -> Star:
    return star_from_tables(TripTables(spark, data_dir))


def distinct_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_boroughs(_star(spark, data_dir))


DISTINCT_BOROUGHS_SQL = "SELECT DISTINCT Borough AS borough_name FROM zone_lookup ORDER BY borough_name"


def distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_vendors(_star(spark, data_dir))


DISTINCT_VENDORS_SQL = with_ctes(FACTS_CTE, "SELECT DISTINCT vendor_id FROM facts ORDER BY vendor_id")


def kpi_summary(spark: SparkSession, data_dir: str, borough: str | None = None, vendor: int | None = None) -> DataFrame:
    return reports.kpi_summary(_star(spark, data_dir), borough, vendor)


KPI_SUMMARY_SQL = with_ctes(
    STAR_CTE,
    """SELECT count(*) AS total_trips, sum(total_amount) AS total_revenue,
          count(DISTINCT pickup_location_id) AS total_zones, sum(trip_distance) AS total_distance
   FROM star""",
)


def revenue_by_hour(spark: SparkSession, data_dir: str, borough: str | None = None, vendor: int | None = None) -> DataFrame:
    return reports.revenue_by_hour(_star(spark, data_dir), borough, vendor)


REVENUE_BY_HOUR_SQL = with_ctes(
    STAR_CTE, "SELECT hour, sum(total_amount) AS profit FROM star GROUP BY hour ORDER BY hour"
)


def avg_distance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_distance_by_day(_star(spark, data_dir))


AVG_DISTANCE_BY_DAY_SQL = with_ctes(
    STAR_CTE, "SELECT full_date, avg(trip_distance) AS avg_distance FROM star GROUP BY full_date ORDER BY full_date"
)


def averages_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.averages_by_hour(_star(spark, data_dir))


AVERAGES_BY_HOUR_SQL = with_ctes(
    STAR_CTE,
    """SELECT hour, avg(total_amount) AS avg_profit, avg(trip_distance) AS avg_distance
   FROM star GROUP BY hour ORDER BY hour""",
)


def averages_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.averages_by_borough(_star(spark, data_dir))


AVERAGES_BY_BOROUGH_SQL = with_ctes(
    STAR_CTE,
    """SELECT borough_name, avg(total_amount) AS avg_profit, avg(trip_distance) AS avg_distance
   FROM star GROUP BY borough_name ORDER BY avg_profit DESC, borough_name""",
)


def trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_zone(_star(spark, data_dir))


TRIPS_BY_ZONE_SQL = with_ctes(
    STAR_CTE,
    "SELECT zone_name, count(*) AS total_trips FROM star GROUP BY zone_name ORDER BY total_trips DESC, zone_name",
)


def trips_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_payment(_star(spark, data_dir))


TRIPS_BY_PAYMENT_SQL = with_ctes(
    STAR_CTE,
    """SELECT payment_name, count(*) AS total_trips FROM star GROUP BY payment_name
   ORDER BY total_trips DESC, payment_name""",
)


def zone_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_trip_share(_star(spark, data_dir))


ZONE_TRIP_SHARE_SQL = with_ctes(
    STAR_CTE,
    """SELECT zone_name, total_trips, 100.0 * total_trips / sum(total_trips) OVER () AS share_pct
   FROM (SELECT zone_name, count(*) AS total_trips FROM star GROUP BY zone_name) r
   ORDER BY total_trips DESC, zone_name""",
)


def payment_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_trip_share(_star(spark, data_dir))


PAYMENT_TRIP_SHARE_SQL = with_ctes(
    STAR_CTE,
    """SELECT payment_name, total_trips, 100.0 * total_trips / sum(total_trips) OVER () AS share_pct
   FROM (SELECT payment_name, count(*) AS total_trips FROM star GROUP BY payment_name) r
   ORDER BY total_trips DESC, payment_name""",
)


def kpi_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_grid(_star(spark, data_dir))


KPI_GRID_SQL = with_ctes(
    STAR_CTE
    + """,
boroughs AS (SELECT DISTINCT borough_name FROM dim_zones UNION ALL SELECT NULL),
vendors AS (SELECT DISTINCT vendor_id FROM facts UNION ALL SELECT NULL),
choices AS (SELECT b.borough_name, v.vendor_id FROM boroughs b, vendors v)""",
    """SELECT c.borough_name, c.vendor_id,
          (SELECT count(*) FROM star s WHERE (c.borough_name IS NULL OR s.borough_name = c.borough_name)
                                         AND (c.vendor_id IS NULL OR s.vendor_id = c.vendor_id)) AS total_trips,
          (SELECT sum(total_amount) FROM star s WHERE (c.borough_name IS NULL OR s.borough_name = c.borough_name)
                                         AND (c.vendor_id IS NULL OR s.vendor_id = c.vendor_id)) AS total_revenue,
          (SELECT count(DISTINCT pickup_location_id) FROM star s WHERE (c.borough_name IS NULL OR s.borough_name = c.borough_name)
                                         AND (c.vendor_id IS NULL OR s.vendor_id = c.vendor_id)) AS total_zones,
          (SELECT sum(trip_distance) FROM star s WHERE (c.borough_name IS NULL OR s.borough_name = c.borough_name)
                                         AND (c.vendor_id IS NULL OR s.vendor_id = c.vendor_id)) AS total_distance
   FROM choices c""",
)


def revenue_by_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_hour_grid(_star(spark, data_dir))


REVENUE_BY_HOUR_GRID_SQL = with_ctes(
    STAR_CTE,
    """SELECT borough_name, vendor_id, hour, sum(total_amount) AS profit FROM star
   GROUP BY GROUPING SETS ((borough_name, vendor_id, hour), (borough_name, hour), (vendor_id, hour), (hour))""",
)


def revenue_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_time_of_day(_star(spark, data_dir))


REVENUE_BY_TIME_OF_DAY_SQL = with_ctes(
    STAR_CTE,
    """SELECT time_of_day, count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance
   FROM star GROUP BY time_of_day""",
)


def weekday_weekend_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_weekend_averages(_star(spark, data_dir))


WEEKDAY_WEEKEND_AVERAGES_SQL = with_ctes(
    STAR_CTE,
    """SELECT is_weekend, count(*) AS trips, avg(total_amount) AS avg_profit, avg(trip_distance) AS avg_distance
   FROM star GROUP BY is_weekend""",
)


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trip_counts(_star(spark, data_dir))


DAILY_TRIP_COUNTS_SQL = with_ctes(
    STAR_CTE,
    """SELECT full_date, weekday_name, count(*) AS trips, sum(total_amount) AS revenue
   FROM star GROUP BY full_date, weekday_name ORDER BY full_date""",
)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_flow_matrix(_star(spark, data_dir))


BOROUGH_FLOW_MATRIX_SQL = with_ctes(
    FACTS_CTE + "," + DIMENSIONS_CTE,
    """SELECT p.borough_name AS pickup_borough, d.borough_name AS dropoff_borough, count(*) AS trips,
          avg(f.total_amount) AS avg_profit
   FROM facts f JOIN dim_zones p ON f.pickup_location_id = p.location_id
                JOIN dim_zones d ON f.dropoff_location_id = d.location_id
   GROUP BY 1, 2""",
)


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_zone_demand(_star(spark, data_dir))


HOURLY_ZONE_DEMAND_SQL = with_ctes(
    FACTS_CTE,
    """SELECT pickup_location_id, CAST(pickup_time_key // 100 AS INTEGER) AS hour, count(*) AS trips,
          sum(total_amount) AS revenue
   FROM facts GROUP BY 1, 2""",
)


def trips_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_rate_code(_star(spark, data_dir))


TRIPS_BY_RATE_CODE_SQL = with_ctes(
    FACTS_CTE + "," + DIMENSIONS_CTE,
    """SELECT r.rate_description, count(*) AS trips, avg(f.total_amount) AS avg_profit
   FROM facts f JOIN dim_rate_codes r ON f.rate_code_id = r.rate_code_id
   GROUP BY r.rate_description ORDER BY trips DESC, r.rate_description""",
)


def trip_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_duration_by_hour(valid_trips(TripTables(spark, data_dir).current()))


TRIP_DURATION_BY_HOUR_SQL = with_ctes(
    VALID_TRIPS_CTE,
    """SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
          avg(epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60.0) AS avg_minutes
   FROM valid_trips GROUP BY 1""",
)


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tip_share_by_payment(_star(spark, data_dir))


TIP_SHARE_BY_PAYMENT_SQL = with_ctes(
    STAR_CTE,
    """SELECT payment_name, trips, tip_total, fare_total,
          CASE WHEN fare_total <> 0 THEN tip_total / fare_total END AS tip_rate
   FROM (SELECT payment_name, count(*) AS trips, sum(tip_amount) AS tip_total, sum(fare_amount) AS fare_total
         FROM star GROUP BY payment_name) r""",
)


def fee_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fee_totals_by_month(_star(spark, data_dir))


FEE_TOTALS_BY_MONTH_SQL = with_ctes(
    FACTS_CTE,
    """SELECT printf('%04d-%02d', pickup_date_key // 10000, (pickup_date_key // 100) % 100) AS pickup_month,
          count(*) AS trips, sum(congestion_surcharge) AS congestion_total, sum(airport_fee) AS airport_total,
          sum(cbd_congestion_fee) AS cbd_total,
          count(*) FILTER (WHERE congestion_surcharge IS NULL) AS congestion_missing,
          count(*) FILTER (WHERE airport_fee IS NULL) AS airport_missing
   FROM facts GROUP BY 1""",
)


def top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_zones_per_borough(_star(spark, data_dir))


TOP_ZONES_PER_BOROUGH_SQL = with_ctes(
    STAR_CTE,
    """SELECT borough_name, CAST(rank AS INTEGER) AS rank, zone_name, trips FROM (
     SELECT borough_name, zone_name, trips,
            row_number() OVER (PARTITION BY borough_name ORDER BY trips DESC, zone_name) AS rank
     FROM (SELECT borough_name, zone_name, count(*) AS trips FROM star GROUP BY 1, 2) c) r
   WHERE rank <= 5""",
)


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_snapshot(_star(spark, data_dir))


DASHBOARD_SNAPSHOT_SQL = with_ctes(
    STAR_CTE,
    """SELECT 'avg_distance_by_day' AS report, strftime(full_date, '%Y-%m-%d') AS group_key, 'avg_distance' AS metric,
          avg(trip_distance) AS value FROM star GROUP BY full_date
   UNION ALL
   SELECT 'averages_by_hour', CAST(hour AS VARCHAR), 'avg_profit', avg(total_amount) FROM star GROUP BY hour
   UNION ALL
   SELECT 'averages_by_hour', CAST(hour AS VARCHAR), 'avg_distance', avg(trip_distance) FROM star GROUP BY hour
   UNION ALL
   SELECT 'averages_by_borough', borough_name, 'avg_profit', avg(total_amount) FROM star GROUP BY borough_name
   UNION ALL
   SELECT 'averages_by_borough', borough_name, 'avg_distance', avg(trip_distance) FROM star GROUP BY borough_name
   UNION ALL
   SELECT 'trips_by_zone', zone_name, 'total_trips', CAST(count(*) AS DOUBLE) FROM star GROUP BY zone_name
   UNION ALL
   SELECT 'trips_by_payment', payment_name, 'total_trips', CAST(count(*) AS DOUBLE) FROM star GROUP BY payment_name""",
)


def slice_trips(spark: SparkSession, data_dir: str, borough: str = "Northbank", vendor: int | None = None) -> DataFrame:
    star = _star(spark, data_dir)
    return select_slice(join_pickup_zone(star.facts, star.zones), borough, vendor).select(*star.facts.columns, "borough_name")


SLICE_TRIPS_SQL = with_ctes(
    FACTS_CTE + "," + DIMENSIONS_CTE,
    """SELECT f.*, z.borough_name FROM facts f JOIN dim_zones z ON f.pickup_location_id = z.location_id
   WHERE z.borough_name = 'Northbank'""",
)


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(_star(spark, data_dir))


ENRICHED_TRIPS_SQL = with_ctes(
    FACTS_CTE + "," + DIMENSIONS_CTE,
    """SELECT f.*, pz.zone_name AS pickup_zone, pz.borough_name AS pickup_borough,
          dz.zone_name AS dropoff_zone, dz.borough_name AS dropoff_borough,
          d.full_date AS pickup_date, d.weekday_name AS pickup_weekday,
          t.hour AS pickup_hour, t.time_of_day AS pickup_time_of_day, p.payment_name, r.rate_description
   FROM facts f
   LEFT JOIN dim_zones pz ON f.pickup_location_id = pz.location_id
   LEFT JOIN dim_zones dz ON f.dropoff_location_id = dz.location_id
   LEFT JOIN dim_date d ON f.pickup_date_key = d.date_key
   LEFT JOIN dim_time t ON f.pickup_time_key = t.time_key
   LEFT JOIN dim_payment_types p ON f.payment_type_id = p.payment_type_id
   LEFT JOIN dim_rate_codes r ON f.rate_code_id = r.rate_code_id""",
)


def zone_pair_revenue_top(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The twenty pickup-dropoff zone pairs earning the most, for route planning."""
    return reports.zone_pair_revenue_top(_star(spark, data_dir), top)


ZONE_PAIR_REVENUE_TOP_SQL = with_ctes(
    FACTS_CTE
    + ","
    + DIMENSIONS_CTE
    + """,
pairs AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, sum(total_amount) AS revenue
  FROM facts GROUP BY pickup_location_id, dropoff_location_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, pickup_location_id, dropoff_location_id) AS INTEGER) AS rank
  FROM pairs
)""",
    """SELECT r.rank, r.pickup_location_id, r.dropoff_location_id, p.zone_name AS pickup_zone, p.borough_name AS pickup_borough,
          d.zone_name AS dropoff_zone, d.borough_name AS dropoff_borough, r.trips, r.revenue, r.revenue / r.trips AS avg_profit
   FROM ranked r
   LEFT JOIN dim_zones p ON r.pickup_location_id = p.location_id
   LEFT JOIN dim_zones d ON r.dropoff_location_id = d.location_id
   WHERE r.rank <= 20
   ORDER BY r.rank""",
)


def airport_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport traffic per pickup month: trips from, to and between airports, and the rest."""
    tables = TripTables(spark, data_dir)
    facts = _star(spark, data_dir).facts
    return reports.airport_trips_by_month(facts, reports.airport_location_ids(tables.zone_lookup()))


AIRPORT_TRIPS_BY_MONTH_SQL = with_ctes(
    FACTS_CTE
    + """,
airports AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id, coalesce(service_zone = 'Airports', false) AS is_airport FROM zone_lookup
),
flagged AS (
  SELECT f.*, coalesce(p.is_airport, false) AS pu_air, coalesce(d.is_airport, false) AS do_air
  FROM facts f
  LEFT JOIN airports p ON f.pickup_location_id = p.location_id
  LEFT JOIN airports d ON f.dropoff_location_id = d.location_id
)""",
    """SELECT printf('%04d-%02d', pickup_date_key // 10000, (pickup_date_key // 100) % 100) AS pickup_month,
          CASE WHEN pu_air AND do_air THEN 'between_airports' WHEN pu_air THEN 'from_airport'
               WHEN do_air THEN 'to_airport' ELSE 'other' END AS direction,
          count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance,
          sum(airport_fee) AS airport_fee_total, count(*) FILTER (WHERE airport_fee IS NULL) AS airport_fee_missing
   FROM flagged GROUP BY 1, 2""",
)


def approx_distinct_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_zone_pairs(_star(spark, data_dir))


def fare_percentiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fare_percentiles_by_borough(_star(spark, data_dir))


def sampled_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sampled_kpi_summary(_star(spark, data_dir))
