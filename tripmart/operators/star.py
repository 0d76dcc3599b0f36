"""The star schema as DataFrames, and the many-to-one joins the reports use.

Every report join goes from the fact table to a dimension on a pickup key. Dimensions
are broadcast (their size is bounded: generated ones by construction, zones after a
count), so the fact rows are never shuffled for a join; only the final, small
aggregates move between tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.sizing import bounded_broadcast
from tripmart.operators import dimensions
from tripmart.operators.facts import fact_trips
from tripmart.operators.validate import valid_trips
from tripmart.sources.trips import TripTables

# Zones that may be broadcast; a zone lookup is a few hundred rows.
MAX_BROADCAST_ZONES = 200_000


@dataclass
class Star:
    facts: DataFrame
    zones: DataFrame
    dates: DataFrame
    times: DataFrame
    payments: DataFrame
    rates: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            "fact_trips": self.facts,
            "dim_zones": self.zones,
            "dim_date": self.dates,
            "dim_time": self.times,
            "dim_payment_types": self.payments,
            "dim_rate_codes": self.rates,
        }[name]


def build_star(facts: DataFrame, lookup: DataFrame) -> Star:
    """A star over ``facts`` with freshly built dimensions; ``lookup`` is the zone lookup table."""
    spark = facts.sparkSession
    return Star(
        facts=facts,
        zones=bounded_broadcast(dimensions.dim_zones(lookup), MAX_BROADCAST_ZONES),
        dates=F.broadcast(dimensions.dim_date(spark)),
        times=F.broadcast(dimensions.dim_time(spark)),
        payments=F.broadcast(dimensions.dim_payment_types(spark)),
        rates=F.broadcast(dimensions.dim_rate_codes(spark)),
    )


def star_from_tables(tables: TripTables) -> Star:
    """Facts of the current valid trips and dimensions built from the input folder."""
    return build_star(fact_trips(valid_trips(tables.current())), tables.zone_lookup())


def join_pickup_zone(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds zone_name and borough_name of the pickup location (inner join)."""
    z = zones.select(F.col("location_id").alias("pickup_location_id"), "zone_name", "borough_name")
    return facts.join(z, "pickup_location_id", "inner")


def join_pickup_time(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Adds full_time, hour, minute and time_of_day of the pickup minute (inner join)."""
    t = times.withColumnRenamed("time_key", "pickup_time_key")
    return facts.join(t, "pickup_time_key", "inner")


def join_pickup_date(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Adds the calendar attributes of the pickup date (inner join)."""
    d = dates.withColumnRenamed("date_key", "pickup_date_key")
    return facts.join(d, "pickup_date_key", "inner")


def join_payment_type(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Adds payment_name (inner join)."""
    return facts.join(payments, "payment_type_id", "inner")


def join_rate_code(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds rate_description (inner join)."""
    return facts.join(rates, "rate_code_id", "inner")


def join_time_and_zone(star: Star) -> DataFrame:
    """Fact rows with their pickup clock and zone attributes."""
    return join_pickup_zone(join_pickup_time(star.facts, star.times), star.zones)


def slice_trips(facts_with_zone: DataFrame, borough: str | None = None, vendor: int | None = None) -> DataFrame:
    """Optional equality filters on pickup borough and vendor, combined with AND; None means all."""
    out = facts_with_zone
    if borough is not None:
        out = out.where(F.col("borough_name") == F.lit(borough))
    if vendor is not None:
        out = out.where(F.col("vendor_id") == F.lit(int(vendor)))
    return out


def enriched_trips(star: Star) -> DataFrame:
    """Fact rows with pickup/dropoff zones, pickup calendar and clock, payment and rate labels.

    Left joins: a key without a dimension row gets NULL attributes and the fact row stays.
    """
    zones = star.zones
    pickup_zone = zones.select(
        F.col("location_id").alias("pickup_location_id"),
        F.col("zone_name").alias("pickup_zone"),
        F.col("borough_name").alias("pickup_borough"),
    )
    dropoff_zone = zones.select(
        F.col("location_id").alias("dropoff_location_id"),
        F.col("zone_name").alias("dropoff_zone"),
        F.col("borough_name").alias("dropoff_borough"),
    )
    dates = star.dates.select(
        F.col("date_key").alias("pickup_date_key"),
        F.col("full_date").alias("pickup_date"),
        F.col("weekday_name").alias("pickup_weekday"),
    )
    times = star.times.select(
        F.col("time_key").alias("pickup_time_key"),
        F.col("hour").alias("pickup_hour"),
        F.col("time_of_day").alias("pickup_time_of_day"),
    )
    fact_cols = star.facts.columns
    out = (
        star.facts.join(pickup_zone, "pickup_location_id", "left")
        .join(dropoff_zone, "dropoff_location_id", "left")
        .join(dates, "pickup_date_key", "left")
        .join(times, "pickup_time_key", "left")
        .join(star.payments, "payment_type_id", "left")
        .join(star.rates, "rate_code_id", "left")
    )
    extra = [
        "pickup_zone",
        "pickup_borough",
        "dropoff_zone",
        "dropoff_borough",
        "pickup_date",
        "pickup_weekday",
        "pickup_hour",
        "pickup_time_of_day",
        "payment_name",
        "rate_description",
    ]
    return out.select(*fact_cols, *extra)


def read_star(spark, root: str) -> Star:
    """The star of the newest published warehouse run under ``root``, all tables from that one run."""
    from tripmart.sources.warehouse import published_run, read_warehouse

    run_id = published_run(spark, root)

    def table(name: str) -> DataFrame:
        return read_warehouse(spark, root, name, run_id)

    return Star(
        facts=table("fact_trips"),
        zones=bounded_broadcast(table("dim_zones"), MAX_BROADCAST_ZONES),
        dates=F.broadcast(table("dim_date")),
        times=F.broadcast(table("dim_time")),
        payments=F.broadcast(table("dim_payment_types")),
        rates=F.broadcast(table("dim_rate_codes")),
    )
