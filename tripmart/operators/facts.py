"""Fact rows of the star schema and their surrogate trip ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.keys import date_key, time_key
from tripmart.schemas import FACT_COLUMNS
from tripmart.session import ensure_checkpoint_dir


def fact_trips(valid: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Project valid trips into fact rows (one per trip, repeats kept).

    ``carry`` names input columns to keep in front of the fact columns (e.g. delivery_id).
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return valid.select(
        *carry,
        F.col("VendorID").cast("int").alias("vendor_id"),
        date_key(pickup).alias("pickup_date_key"),
        time_key(pickup).alias("pickup_time_key"),
        date_key(dropoff).alias("dropoff_date_key"),
        time_key(dropoff).alias("dropoff_time_key"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("RatecodeID").cast("int").alias("rate_code_id"),
        F.col("payment_type").cast("int").alias("payment_type_id"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
        F.col("Airport_fee").alias("airport_fee"),
        "cbd_congestion_fee",
    )


def assign_trip_ids(facts: DataFrame, start: int = 1, materialize: bool = True) -> DataFrame:
    """Number the rows ``start .. start + n - 1``, each id once, without a single-task sort.

    Each row gets its position inside its partition from ``monotonically_increasing_id``
    (partition index in the upper bits, row position in the lower 33 bits). A tiny
    aggregate gives every partition's row count; a running sum over those counts (one row
    per partition) gives each partition's first id, which is broadcast back. The work is
    two narrow passes plus one aggregation of at most one row per partition per task.

    Both passes must find as many rows in every partition, so by default the input is first
    checkpointed to the shared checkpoint folder. Pass ``materialize=False`` when ``facts`` is a
    scan of stored files with filters, projections and broadcast joins: a row's place in its
    files then gives its id, and nothing is copied first. Should the second pass split the files
    in another way (small files after a change of executors), the job fails rather than give
    an id twice, and can be run again.
    """
    if materialize:
        ensure_checkpoint_dir(facts.sparkSession)
        facts = facts.checkpoint(eager=True)
    position_bits = 33
    with_pos = facts.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), position_bits).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), position_bits), position_bits)).alias("_pos"),
    )
    sizes = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        "_n",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    # All rows are there in both passes, so if no partition has grown, none has shrunk either.
    trip_id = F.when(F.col("_pos") < F.col("_n"), F.lit(start).cast("bigint") + F.col("_before") + F.col("_pos")).otherwise(
        F.raise_error(F.lit("the input was split differently while its rows were numbered; run the job again"))
    )
    return with_pos.join(F.broadcast(offsets), "_part", "left").select(trip_id.alias("trip_id"), *FACT_COLUMNS)
