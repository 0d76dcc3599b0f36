"""Loading jobs: landing, monthly ingestion, validated-month merges, fact appends and refreshes.

Every job writes under a folder it is given (``root``); the ``(spark, data_dir)`` entry
points give each run a fresh folder under the shared checkpoint location. Writes that
stand for one month replace only that month's partition, and a month's partition counts
as loaded only once its write committed (``_SUCCESS``), so a stopped job can be rerun.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators import dimensions
from tripmart.operators.facts import assign_trip_ids, fact_trips
from tripmart.operators.quality import strict_star_audit
from tripmart.functions.sizing import bounded_broadcast
from tripmart.operators.star import MAX_BROADCAST_ZONES, Star
from tripmart.operators.validate import ingest_counts, valid_trips
from tripmart.plans.sql_parts import CURRENT_TRIPS_CTE, TRIP_COLUMN_LIST, VALID_CONDITION, VALID_TRIPS_CTE, with_ctes
from tripmart.schemas import FACT_COLUMNS, FACT_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from tripmart.session import job_dir
from tripmart.sources import warehouse as wh
from tripmart.sources.trips import TripTables, current_deliveries, with_source_month

RAW_ZONE_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("source_month", T.StringType(), True)])
FACT_TABLE_COLUMNS = ["trip_id", *FACT_COLUMNS]


def _months_in_order(deliveries: DataFrame) -> list[tuple[str, int]]:
    """(source_month, current delivery_id) for every month, ascending; one row per month."""
    rows = current_deliveries(deliveries).orderBy("source_month").collect()
    return [(r["source_month"], int(r["delivery_id"])) for r in rows]


# Landing ----------------------------------------------------------------------------------


def apply_deliveries(tables: TripTables, table: str, build: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Bring a table kept by source month up to date with the deliveries; returns the months rebuilt.

    ``build`` makes the table's rows, with their source_month, from delivered rows. Only months
    whose current delivery is not in the table yet are read and replaced, even by nothing; the ledger
    of the table tells which those are. A delivery is noted after its rows, so a stopped run is
    repeated; rows of one delivery never change.
    """
    spark = tables.spark
    applied = wh.applied_deliveries(spark, table)
    due = {month: delivery for month, delivery in _months_in_order(tables.deliveries()) if applied.get(month) != delivery}
    if due:
        delivered = tables.raw().where(F.col("delivery_id").isin(list(due.values())))
        built = build(with_source_month(delivered, tables.deliveries()))
        filled = Observation()
        wh.write_month_partitions(built.observe(filled, F.collect_set("source_month").alias("months")), table)
        for month in due.keys() - set(filled.get.get("months") or []):
            wh.overwrite_partition(spark.createDataFrame([], built.schema), table, "source_month", month)
        wh.note_deliveries(spark, table, due)
    return list(due)


def land_deliveries(tables: TripTables, raw_zone: str) -> list[str]:
    """Land the current delivery of every month in the raw zone, one partition per month.

    Rows of superseded deliveries never land, so landing in any order leaves the same rows, and
    landing again reads only new or replaced months. Returns the months landed.
    """
    return apply_deliveries(tables, raw_zone, lambda delivered: delivered.select(*TRIP_COLUMNS, "source_month"))


def read_raw_zone(spark: SparkSession, raw_zone: str) -> DataFrame:
    """The landed rows with their source_month (partition pruning on source_month)."""
    return spark.read.schema(RAW_ZONE_SCHEMA).parquet(raw_zone)


def land_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_zone = os.path.join(job_dir(spark, "raw_zone"), "raw")
    land_deliveries(TripTables(spark, data_dir), raw_zone)
    return read_raw_zone(spark, raw_zone)


LAND_RAW_MONTHS_SQL = with_ctes(CURRENT_TRIPS_CTE, f"SELECT {TRIP_COLUMN_LIST}, source_month FROM current_trips")


# Monthly ingestion -----------------------------------------------------------------------


def ingest_month(tables: TripTables, month: str, validated_root: str, facts_root: str) -> dict:
    """Ingest one source month: count, overwrite the month's validated rows, append its facts.

    Returns month, raw_rows, valid_rows, rejected_rows and fact_rows (rows appended,
    observed on the write itself). Rejected rows are counted, never stored.
    """
    spark = tables.spark
    # The month's one current delivery is named in the filter, so only its row groups are read.
    delivery = dict(_months_in_order(tables.deliveries())).get(month)
    month_rows = tables.raw().where(F.col("delivery_id") == F.lit(delivery).cast("bigint"))
    counts = ingest_counts(month_rows).first()
    wh.overwrite_partition(valid_trips(month_rows).withColumn("source_month", F.lit(month)), validated_root, "source_month", month)
    validated = spark.read.schema(TRIP_SCHEMA).parquet(os.path.join(validated_root, f"source_month={month}"))
    start = wh.max_trip_id(spark, facts_root) + 1
    appended = Observation("appended")
    facts = assign_trip_ids(fact_trips(validated), start=start, materialize=False).observe(
        appended, F.count(F.lit(1)).alias("rows")
    )
    wh.append_by_name(facts, facts_root, FACT_TABLE_COLUMNS)
    return {
        "month": month,
        "raw_rows": int(counts["raw_rows"]),
        "valid_rows": int(counts["valid_rows"]),
        "rejected_rows": int(counts["rejected_rows"]),
        "fact_rows": int(appended.get.get("rows", 0)),
    }


INGEST_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("fact_rows", T.LongType()),
    ]
)


def ingest_trip_month(spark: SparkSession, data_dir: str, month: str = "2025-11") -> DataFrame:
    root = job_dir(spark, "ingest")
    result = ingest_month(TripTables(spark, data_dir), month, os.path.join(root, "validated"), os.path.join(root, "fact_trips"))
    return spark.createDataFrame([tuple(result[f.name] for f in INGEST_RESULT_SCHEMA.fields)], INGEST_RESULT_SCHEMA)


INGEST_TRIP_MONTH_SQL = with_ctes(
    CURRENT_TRIPS_CTE
    + """,
month_rows AS (SELECT * FROM current_trips WHERE source_month = '2025-11')""",
    f"""SELECT '2025-11' AS month, count(*) AS raw_rows,
          count(*) FILTER (WHERE {VALID_CONDITION}) AS valid_rows,
          (SELECT count(*) FROM (SELECT DISTINCT {TRIP_COLUMN_LIST} FROM month_rows WHERE NOT {VALID_CONDITION}) r) AS rejected_rows,
          count(*) FILTER (WHERE {VALID_CONDITION}) AS fact_rows
   FROM month_rows""",
)


# Validated dataset, month by month --------------------------------------------------------


def merge_delivery(tables: TripTables, delivery_id: int, month: str, validated_root: str) -> None:
    """Replace the month's validated rows by the valid rows of one delivery."""
    rows = tables.raw().where(F.col("delivery_id") == F.lit(delivery_id))
    wh.overwrite_partition(valid_trips(rows).withColumn("source_month", F.lit(month)), validated_root, "source_month", month)


def refresh_validated(tables: TripTables, validated_root: str) -> None:
    """Apply every delivery in delivery order; a later delivery of a month replaces its rows.

    Only the re-delivered month's partition is rewritten each time, and rerunning the
    whole merge gives the same dataset.
    """
    order = tables.deliveries().orderBy(
        F.col("delivered_at").asc_nulls_first(), F.col("delivery_id").asc_nulls_first()
    ).select("delivery_id", "source_month").collect()
    for r in order:
        merge_delivery(tables, int(r["delivery_id"]), r["source_month"], validated_root)


def refresh_validated_month(spark: SparkSession, data_dir: str) -> DataFrame:
    validated_root = os.path.join(job_dir(spark, "validated_merge"), "validated")
    tables = TripTables(spark, data_dir)
    refresh_validated(tables, validated_root)
    return spark.read.schema(RAW_ZONE_SCHEMA).parquet(validated_root).select(*TRIP_COLUMNS, "source_month")


REFRESH_VALIDATED_MONTH_SQL = with_ctes(
    CURRENT_TRIPS_CTE, f"SELECT {TRIP_COLUMN_LIST}, source_month FROM current_trips WHERE {VALID_CONDITION}"
)


# Fact appends -----------------------------------------------------------------------------


def append_facts_to(facts: DataFrame, target: str, materialize: bool = True) -> int:
    """Append fact rows to the table at ``target`` by column name, ids after its largest id.

    Not idempotent by design: each call adds all rows again. Returns the rows appended.
    ``materialize`` is that of ``assign_trip_ids``: pass False for a filtered scan of stored files.
    """
    spark = facts.sparkSession
    start = wh.max_trip_id(spark, target) + 1
    appended = Observation("appended")
    numbered = assign_trip_ids(facts, start=start, materialize=materialize).observe(appended, F.count(F.lit(1)).alias("rows"))
    wh.append_by_name(numbered, target, FACT_TABLE_COLUMNS)
    return int(appended.get.get("rows", 0))


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fact rows twice to an empty table and read it back (2n rows, ids 1..2n)."""
    target = os.path.join(job_dir(spark, "append_facts"), "fact_trips")
    tables = TripTables(spark, data_dir)
    for _ in range(2):
        append_facts_to(fact_trips(valid_trips(tables.current())), target, materialize=False)
    return spark.read.schema(FACT_SCHEMA).parquet(target)


def load_months(tables: TripTables, target: str) -> None:
    """Append each month's facts in source-month order, ids continuing across months.

    A month is written as one partition and counts as loaded once the write committed;
    a rerun skips loaded months and resumes at the first month not yet loaded.
    """
    spark = tables.spark
    high_water = None
    for month, delivery_id in _months_in_order(tables.deliveries()):
        if wh.partition_complete(spark, target, "source_month", month):
            high_water = None
            continue
        if high_water is None:
            earlier = (
                spark.read.schema(FACT_SCHEMA).parquet(target).where(F.col("source_month") < month)
                if wh.path_exists(spark, target)
                else None
            )
            high_water = int(earlier.agg(F.max("trip_id")).first()[0] or 0) if earlier is not None else 0
        rows = tables.raw().where(F.col("delivery_id") == F.lit(delivery_id))
        # A filtered scan with projections only (no shuffle, nothing random): both passes of
        # the numbering see the same rows in the same partitions, so no materialised copy.
        facts = assign_trip_ids(fact_trips(valid_trips(rows)), start=high_water + 1, materialize=False)
        loaded = Observation(f"loaded_{month}")
        facts = facts.observe(loaded, F.count(F.lit(1)).alias("rows"), F.max("trip_id").alias("max_id"))
        wh.overwrite_partition(facts.withColumn("source_month", F.lit(month)), target, "source_month", month)
        high_water = int(loaded.get.get("max_id") or high_water)


def monthly_fact_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    target = os.path.join(job_dir(spark, "monthly_facts"), "fact_trips")
    load_months(TripTables(spark, data_dir), target)
    schema = T.StructType(FACT_SCHEMA.fields + [T.StructField("source_month", T.StringType(), True)])
    return spark.read.schema(schema).parquet(target).select("trip_id", "source_month", *FACT_COLUMNS)


# Warehouse build and refresh --------------------------------------------------------------


def write_dimensions(spark: SparkSession, lookup: DataFrame, path_of) -> None:
    """Rebuild the five dimension tables at ``path_of(table)``."""
    built = {
        "dim_zones": dimensions.dim_zones(lookup),
        "dim_date": dimensions.dim_date(spark),
        "dim_time": dimensions.dim_time(spark),
        "dim_payment_types": dimensions.dim_payment_types(spark),
        "dim_rate_codes": dimensions.dim_rate_codes(spark),
    }
    for name, df in built.items():
        df.coalesce(1).write.mode("overwrite").parquet(path_of(name))


def _row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(p).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_star_schema_at(spark: SparkSession, lookup: DataFrame, root: str) -> dict[str, str]:
    """Drop and recreate the six warehouse tables under ``root``: dimensions filled, facts empty."""
    paths = {t: wh.table_path(root, t) for t in ["dim_zones", "dim_date", "dim_time", "dim_payment_types", "dim_rate_codes"]}
    write_dimensions(spark, lookup, paths.get)
    paths["fact_trips"] = wh.table_path(root, "fact_trips")
    spark.createDataFrame([], FACT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(paths["fact_trips"])
    return paths


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "star_schema")
    paths = build_star_schema_at(spark, TripTables(spark, data_dir).zone_lookup(), root)
    return _row_counts(spark, paths)


BUILD_STAR_SCHEMA_SQL = """SELECT 'dim_zones' AS table_name, count(*) AS row_count FROM zone_lookup
UNION ALL SELECT 'dim_date', CAST(1096 AS BIGINT)
UNION ALL SELECT 'dim_time', CAST(1440 AS BIGINT)
UNION ALL SELECT 'dim_payment_types', CAST(6 AS BIGINT)
UNION ALL SELECT 'dim_rate_codes', CAST(6 AS BIGINT)
UNION ALL SELECT 'fact_trips', CAST(0 AS BIGINT)
"""


def refresh_warehouse_at(tables: TripTables, root: str, skip_ml: bool = True, model_params: dict | None = None) -> str:
    """Full refresh into ``root``; returns the published run id.

    Lands the deliveries, then writes every table of this run under a new run folder:
    validated trips, facts numbered 1..n, and the five dimensions. The star is audited
    strictly from the written tables; only if every audit passes is the run published, so
    readers never see a failed or half-written refresh, and a rerun after a stop simply
    produces (and publishes) a complete new run. Unless ``skip_ml``, the fare model is
    trained on the published validated trips and saved beside the run.
    """
    spark = tables.spark
    run_id = wh.new_run_id()
    raw_zone = os.path.join(root, "raw")
    land_deliveries(tables, raw_zone)

    def path_of(table: str) -> str:
        return wh.run_path(root, run_id, table)

    wh.write_validated(valid_trips(read_raw_zone(spark, raw_zone)), path_of("validated_trips"))
    validated = spark.read.schema(TRIP_SCHEMA).parquet(path_of("validated_trips"))
    numbered = assign_trip_ids(fact_trips(validated), start=1, materialize=False)
    wh.write_fact_table(numbered, path_of("fact_trips"))
    write_dimensions(spark, tables.zone_lookup(), path_of)

    star = Star(
        facts=spark.read.parquet(path_of("fact_trips")),
        zones=bounded_broadcast(spark.read.parquet(path_of("dim_zones")), MAX_BROADCAST_ZONES),
        dates=F.broadcast(spark.read.parquet(path_of("dim_date"))),
        times=F.broadcast(spark.read.parquet(path_of("dim_time"))),
        payments=F.broadcast(spark.read.parquet(path_of("dim_payment_types"))),
        rates=F.broadcast(spark.read.parquet(path_of("dim_rate_codes"))),
    )
    strict_star_audit(star)
    wh.publish_run(spark, root, run_id)

    if not skip_ml:
        from tripmart.operators import fare_model as fm

        trained = fm.train_fare_model(fm.time_features(spark.read.parquet(path_of("validated_trips"))), **(model_params or {}))
        fm.save_model(trained.model, os.path.join(root, "models", run_id))
    return run_id


WAREHOUSE_OUTPUTS = ["validated_trips", "fact_trips", "dim_zones", "dim_date", "dim_time", "dim_payment_types", "dim_rate_codes"]


def refresh_warehouse(spark: SparkSession, data_dir: str, skip_ml: bool = True) -> DataFrame:
    """Refresh into a fresh folder; one row per table with the rows it holds afterwards."""
    root = job_dir(spark, "warehouse")
    run_id = refresh_warehouse_at(TripTables(spark, data_dir), root, skip_ml=skip_ml)
    return _row_counts(spark, {t: wh.run_path(root, run_id, t) for t in WAREHOUSE_OUTPUTS})


REFRESH_WAREHOUSE_SQL = with_ctes(
    VALID_TRIPS_CTE,
    """SELECT 'validated_trips' AS table_name, (SELECT count(*) FROM valid_trips) AS row_count
   UNION ALL SELECT 'fact_trips', (SELECT count(*) FROM valid_trips)
   UNION ALL SELECT 'dim_zones', (SELECT count(*) FROM zone_lookup)
   UNION ALL SELECT 'dim_date', CAST(1096 AS BIGINT)
   UNION ALL SELECT 'dim_time', CAST(1440 AS BIGINT)
   UNION ALL SELECT 'dim_payment_types', CAST(6 AS BIGINT)
   UNION ALL SELECT 'dim_rate_codes', CAST(6 AS BIGINT)""",
)
