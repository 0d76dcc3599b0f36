"""Dashboard and analysis reports over the star schema.

All reports are aggregations of fact rows joined to broadcast dimensions. Aggregations
run partial-then-final, so a hot group (an airport zone holding a tenth of all trips)
is summed inside each task before anything is shuffled. Where several figures come from
one fact scan (the filter grids, the analysis snapshot), the facts are first reduced to
a small pre-aggregate and the figures are rolled up from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.keys import date_of_key
from tripmart.functions.sizing import bounded_broadcast
from tripmart.session import ensure_checkpoint_dir
from tripmart.operators.star import (
    MAX_BROADCAST_ZONES,
    Star,
    join_payment_type,
    join_pickup_date,
    join_pickup_time,
    join_pickup_zone,
    join_rate_code,
    join_time_and_zone,
    slice_trips,
)


def sort_by_key(report: DataFrame, *keys: str) -> DataFrame:
    """Ascending by group key, NULL last."""
    return report.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def sort_by_measure(report: DataFrame, measure: str, key: str) -> DataFrame:
    """Descending by aggregate, ties by key ascending."""
    return report.orderBy(F.col(measure).desc_nulls_first(), F.col(key).asc_nulls_last())


def distinct_boroughs(star: Star) -> DataFrame:
    """Borough labels of the zone dimension, with or without trips, ascending."""
    return sort_by_key(star.zones.select("borough_name").distinct(), "borough_name")


def distinct_vendors(star: Star) -> DataFrame:
    """Vendor ids present in the fact table, ascending."""
    return sort_by_key(star.facts.select("vendor_id").distinct(), "vendor_id")


def kpi_figures() -> list:
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.count_distinct("pickup_location_id").alias("total_zones"),
        F.sum("trip_distance").alias("total_distance"),
    ]


def kpi_summary(star: Star, borough: str | None = None, vendor: int | None = None) -> DataFrame:
    """Trips, revenue, distinct pickup ids and distance over a selection; always one row."""
    selected = slice_trips(join_time_and_zone(star), borough, vendor)
    return selected.agg(*kpi_figures())


def revenue_by_hour(star: Star, borough: str | None = None, vendor: int | None = None) -> DataFrame:
    """Sum of total_amount per pickup hour over a selection, hours without trips absent."""
    selected = slice_trips(join_time_and_zone(star), borough, vendor)
    return sort_by_key(selected.groupBy("hour").agg(F.sum("total_amount").alias("profit")), "hour")


def avg_distance_by_day(star: Star) -> DataFrame:
    joined = join_pickup_date(star.facts, star.dates)
    return sort_by_key(joined.groupBy("full_date").agg(F.avg("trip_distance").alias("avg_distance")), "full_date")


def averages_by_hour(star: Star) -> DataFrame:
    joined = join_pickup_time(star.facts, star.times)
    report = joined.groupBy("hour").agg(
        F.avg("total_amount").alias("avg_profit"), F.avg("trip_distance").alias("avg_distance")
    )
    return sort_by_key(report, "hour")


def averages_by_borough(star: Star) -> DataFrame:
    joined = join_pickup_zone(star.facts, star.zones)
    report = joined.groupBy("borough_name").agg(
        F.avg("total_amount").alias("avg_profit"), F.avg("trip_distance").alias("avg_distance")
    )
    return sort_by_measure(report, "avg_profit", "borough_name")


def _zone_counts(star: Star) -> DataFrame:
    joined = join_pickup_zone(star.facts, star.zones)
    return joined.groupBy("zone_name").agg(F.count(F.lit(1)).alias("total_trips"))


def _payment_counts(star: Star) -> DataFrame:
    joined = join_payment_type(star.facts, star.payments)
    return joined.groupBy("payment_name").agg(F.count(F.lit(1)).alias("total_trips"))


def trips_by_zone(star: Star) -> DataFrame:
    """Trips per pickup zone *name*: ids sharing a name are merged."""
    return sort_by_measure(_zone_counts(star), "total_trips", "zone_name")


def trips_by_payment(star: Star) -> DataFrame:
    return sort_by_measure(_payment_counts(star), "total_trips", "payment_name")


def share_of_total(report: DataFrame, value: str = "total_trips") -> DataFrame:
    """Adds share_pct, each row's percentage of the column total.

    The total is a window over the whole report, which is fine because a report is
    already aggregated (one row per zone or label).
    """
    total = F.sum(value).over(Window.partitionBy())
    return report.withColumn("share_pct", F.lit(100.0) * F.col(value) / total)


def zone_trip_share(star: Star) -> DataFrame:
    """trips_by_zone with each name's percentage; the share is taken before the one sort."""
    return sort_by_measure(share_of_total(_zone_counts(star)), "total_trips", "zone_name")


def payment_trip_share(star: Star) -> DataFrame:
    return sort_by_measure(share_of_total(_payment_counts(star)), "total_trips", "payment_name")


def _choice_grid(star: Star) -> DataFrame:
    """Every (borough choice, vendor choice) pair the dashboard offers; NULL means all.

    Vendor choices are the vendor ids present in the facts, which the vendor rule bounds.
    """
    vendors = [r[0] for r in distinct_vendors(star).collect()]
    vendor_choices = F.array(F.lit(None).cast("int"), *[F.lit(int(v)) for v in vendors])
    boroughs = star.zones.select("borough_name").distinct()
    all_boroughs = boroughs.sparkSession.range(1).select(F.lit(None).cast("string").alias("borough_name"))
    return boroughs.unionByName(all_boroughs).select("borough_name", F.explode(vendor_choices).alias("vendor_id"))


def kpi_grid(star: Star) -> DataFrame:
    """kpi_summary for every borough and vendor choice, empty selections included."""
    base = join_time_and_zone(star).groupBy("borough_name", "vendor_id", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("distance"),
    )
    rolled = base.cube("borough_name", "vendor_id").agg(
        F.sum("trips").alias("total_trips"),
        F.sum("revenue").alias("total_revenue"),
        F.count_distinct("pickup_location_id").alias("total_zones"),
        F.sum("distance").alias("total_distance"),
    )
    grid = _choice_grid(star)
    # Both sides hold at most one row per grid cell. No broadcast hint: adaptive
    # execution sees the real sizes after the roll-up and broadcasts the smaller side.
    joined = grid.join(
        rolled.withColumnRenamed("borough_name", "_b").withColumnRenamed("vendor_id", "_v"),
        grid["borough_name"].eqNullSafe(F.col("_b")) & grid["vendor_id"].eqNullSafe(F.col("_v")),
        "left",
    )
    return joined.select(
        "borough_name",
        "vendor_id",
        F.coalesce(F.col("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        "total_revenue",
        F.coalesce(F.col("total_zones"), F.lit(0)).cast("bigint").alias("total_zones"),
        "total_distance",
    )


def revenue_by_hour_grid(star: Star) -> DataFrame:
    """revenue_by_hour for every borough and vendor choice; empty combinations have no row."""
    base = join_time_and_zone(star).groupBy("borough_name", "vendor_id", "hour").agg(
        F.sum("total_amount").alias("profit")
    )
    b, v, h = F.col("borough_name"), F.col("vendor_id"), F.col("hour")
    return base.groupingSets([[b, v, h], [b, h], [v, h], [h]], b, v, h).agg(F.sum("profit").alias("profit"))


def revenue_by_time_of_day(star: Star) -> DataFrame:
    joined = join_pickup_time(star.facts, star.times)
    return joined.groupBy("time_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def weekday_weekend_averages(star: Star) -> DataFrame:
    joined = join_pickup_date(star.facts, star.dates)
    return joined.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("total_amount").alias("avg_profit"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def daily_trip_counts(star: Star) -> DataFrame:
    joined = join_pickup_date(star.facts, star.dates)
    report = joined.groupBy("full_date", "weekday_name").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return sort_by_key(report, "full_date")


def borough_flow_matrix(star: Star) -> DataFrame:
    pickup = star.zones.select(F.col("location_id").alias("pickup_location_id"), F.col("borough_name").alias("pickup_borough"))
    dropoff = star.zones.select(
        F.col("location_id").alias("dropoff_location_id"), F.col("borough_name").alias("dropoff_borough")
    )
    joined = star.facts.join(pickup, "pickup_location_id").join(dropoff, "dropoff_location_id")
    return joined.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_profit")
    )


def hourly_zone_demand(star: Star) -> DataFrame:
    hour = (F.col("pickup_time_key") / 100).cast("int")
    return star.facts.groupBy("pickup_location_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def trips_by_rate_code(star: Star) -> DataFrame:
    joined = join_rate_code(star.facts, star.rates)
    report = joined.groupBy("rate_description").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_profit")
    )
    return sort_by_measure(report, "trips", "rate_description")


def trip_duration_by_hour(valid: DataFrame) -> DataFrame:
    """Mean minutes from pickup to dropoff per pickup hour, from whole-second differences."""
    seconds = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return valid.groupBy(F.hour("tpep_pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(seconds / 60.0).alias("avg_minutes")
    )


def tip_share_by_payment(star: Star) -> DataFrame:
    joined = join_payment_type(star.facts, star.payments)
    report = joined.groupBy("payment_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("fare_amount").alias("fare_total"),
    )
    return report.withColumn(
        "tip_rate", F.when(F.col("fare_total") != 0, F.col("tip_total") / F.col("fare_total"))
    )


def fee_totals_by_month(star: Star) -> DataFrame:
    key = F.col("pickup_date_key")
    month = F.format_string("%04d-%02d", F.floor(key / 10000).cast("int"), (F.floor(key / 100) % 100).cast("int"))
    return star.facts.groupBy(month.alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("congestion_surcharge").alias("congestion_total"),
        F.sum("airport_fee").alias("airport_total"),
        F.sum("cbd_congestion_fee").alias("cbd_total"),
        F.count_if(F.col("congestion_surcharge").isNull()).alias("congestion_missing"),
        F.count_if(F.col("airport_fee").isNull()).alias("airport_missing"),
    )


def top_zones_per_borough(star: Star, top: int = 5) -> DataFrame:
    """The ``top`` busiest pickup zone names of each borough; the limit is the feature."""
    joined = join_pickup_zone(star.facts, star.zones)
    counts = joined.groupBy("borough_name", "zone_name").agg(F.count(F.lit(1)).alias("trips"))
    ranking = Window.partitionBy("borough_name").orderBy(F.col("trips").desc(), F.col("zone_name").asc())
    return (
        counts.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= top)
        .select("borough_name", "rank", "zone_name", "trips")
    )


def zone_pair_revenue_top(star: Star, top: int = 20) -> DataFrame:
    """The ``top`` pickup-dropoff location pairs by revenue, with trips and zone labels.

    Trips are summed per (pickup, dropoff) location id pair, partial-then-final, so the
    shuffle carries at most one row per pair per task (at most 265 x 265 pairs however
    many trips there are). The top ``top`` pairs are taken with an ordered limit (each task
    keeps its own best ``top``, then one merge), never a full sort; only those rows get
    their zone names. Ties in revenue are broken by pickup, then dropoff location id.
    The limit is the feature: a route-planning shortlist.
    """
    pairs = star.facts.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("pickup_location_id").asc(), F.col("dropoff_location_id").asc()]
    best = pairs.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    pickup = star.zones.select(
        F.col("location_id").alias("pickup_location_id"),
        F.col("zone_name").alias("pickup_zone"),
        F.col("borough_name").alias("pickup_borough"),
    )
    dropoff = star.zones.select(
        F.col("location_id").alias("dropoff_location_id"),
        F.col("zone_name").alias("dropoff_zone"),
        F.col("borough_name").alias("dropoff_borough"),
    )
    named = ranked.join(pickup, "pickup_location_id", "left").join(dropoff, "dropoff_location_id", "left")
    return named.select(
        "rank",
        "pickup_location_id",
        "dropoff_location_id",
        "pickup_zone",
        "pickup_borough",
        "dropoff_zone",
        "dropoff_borough",
        "trips",
        "revenue",
        (F.col("revenue") / F.col("trips")).alias("avg_profit"),
    ).orderBy("rank")


def airport_location_ids(lookup: DataFrame, service_class: str = "Airports") -> DataFrame:
    """(location_id, is_airport): every zone of the lookup, flagged when its service class is airport."""
    return lookup.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.coalesce(F.col("service_zone") == F.lit(service_class), F.lit(False)).alias("is_airport"),
    )


def airport_trips_by_month(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Per pickup month and direction: trips, revenue, mean distance and airport fees.

    ``airports`` is (location_id, is_airport) for every zone. Each trip gets exactly one
    direction: 'from_airport' (pickup at an airport only), 'to_airport' (dropoff only),
    'between_airports' (both) or 'other' (neither, or a zone missing from the lookup),
    so the trips of a month add up to its fact rows. The zone flags are broadcast (one
    row per zone, size-checked) twice, once per trip end, and the aggregation combines
    map-side, so the airport zones' large share of trips never meets in one task.
    """
    flags = bounded_broadcast(airports, MAX_BROADCAST_ZONES)
    pickup = flags.select(F.col("location_id").alias("pickup_location_id"), F.col("is_airport").alias("_pu_air"))
    dropoff = flags.select(F.col("location_id").alias("dropoff_location_id"), F.col("is_airport").alias("_do_air"))
    joined = facts.join(pickup, "pickup_location_id", "left").join(dropoff, "dropoff_location_id", "left")
    pu, do = F.coalesce(F.col("_pu_air"), F.lit(False)), F.coalesce(F.col("_do_air"), F.lit(False))
    direction = (
        F.when(pu & do, F.lit("between_airports"))
        .when(pu, F.lit("from_airport"))
        .when(do, F.lit("to_airport"))
        .otherwise(F.lit("other"))
    )
    key = F.col("pickup_date_key")
    month = F.format_string("%04d-%02d", F.floor(key / 10000).cast("int"), (F.floor(key / 100) % 100).cast("int"))
    return joined.groupBy(month.alias("pickup_month"), direction.alias("direction")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.sum("airport_fee").alias("airport_fee_total"),
        F.count_if(F.col("airport_fee").isNull()).alias("airport_fee_missing"),
    )


def approx_distinct_zone_pairs(star: Star, rsd: float = 0.01) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct (pickup, dropoff) zone pairs per date."""
    return star.facts.groupBy(date_of_key("pickup_date_key").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("pickup_location_id", "dropoff_location_id"), rsd).alias("zone_pairs"),
    )


def fare_percentiles_by_borough(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of total_amount per pickup borough (rank error 1/accuracy)."""
    joined = join_pickup_zone(star.facts, star.zones)
    pct = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("borough_name").agg(F.count(F.lit(1)).alias("trips"), pct.alias("_p")).select(
        "borough_name",
        "trips",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    )


def sampled_kpi_summary(star: Star, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Trip count and revenue estimated from a Bernoulli sample of the facts; the sample is the feature."""
    sample = join_time_and_zone(star).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_trips"),
        (F.sum("total_amount") / F.lit(fraction)).alias("est_revenue"),
    )


def dashboard_snapshot(star: Star) -> DataFrame:
    """The five unfiltered analysis reports as one long (report, group_key, metric, value) result.

    The facts get their pickup hour from the clock dimension (a broadcast join inside the
    scan's pipeline) and are reduced once to a pre-aggregate keyed by pickup date, hour,
    zone and payment type: at most days x 24 x zones x payment types rows, however many
    trips there are. Each report is rolled up from it; a mean is a sum of sums over a sum
    of counts. The pre-aggregate is checkpointed (eagerly, to the shared checkpoint
    folder), so the facts are scanned once for all five reports instead of once per
    report, and the roll-ups do not depend on the scan's lineage.
    """
    ensure_checkpoint_dir(star.facts.sparkSession)
    hours = star.times.select(F.col("time_key").alias("pickup_time_key"), "hour")
    base = star.facts.join(hours, "pickup_time_key").groupBy(
        "pickup_date_key", "hour", "pickup_location_id", "payment_type_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("amount_sum"),
        F.count("total_amount").alias("amount_n"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_n"),
    ).checkpoint(eager=True)

    def long(report: DataFrame, name: str, key: F.Column, metrics: dict) -> DataFrame:
        return report.select(
            F.lit(name).alias("report"),
            key.alias("group_key"),
            F.explode(F.map_from_arrays(F.array(*[F.lit(m) for m in metrics]), F.array(*metrics.values()))).alias(
                "metric", "value"
            ),
        )

    def mean(total: str, count: str) -> F.Column:
        return F.sum(total) / F.sum(count)

    by_day = join_pickup_date(base, star.dates).groupBy("full_date").agg(
        mean("distance_sum", "distance_n").alias("avg_distance")
    )
    by_hour = base.groupBy("hour").agg(
        mean("amount_sum", "amount_n").alias("avg_profit"), mean("distance_sum", "distance_n").alias("avg_distance")
    )
    zoned = join_pickup_zone(base, star.zones)
    by_borough = zoned.groupBy("borough_name").agg(
        mean("amount_sum", "amount_n").alias("avg_profit"), mean("distance_sum", "distance_n").alias("avg_distance")
    )
    by_zone = zoned.groupBy("zone_name").agg(F.sum("n").alias("total_trips"))
    by_payment = join_payment_type(base, star.payments).groupBy("payment_name").agg(F.sum("n").alias("total_trips"))
    parts = [
        long(by_day, "avg_distance_by_day", F.date_format("full_date", "yyyy-MM-dd"), {"avg_distance": F.col("avg_distance")}),
        long(
            by_hour,
            "averages_by_hour",
            F.col("hour").cast("string"),
            {"avg_profit": F.col("avg_profit"), "avg_distance": F.col("avg_distance")},
        ),
        long(
            by_borough,
            "averages_by_borough",
            F.col("borough_name"),
            {"avg_profit": F.col("avg_profit"), "avg_distance": F.col("avg_distance")},
        ),
        long(by_zone, "trips_by_zone", F.col("zone_name"), {"total_trips": F.col("total_trips").cast("double")}),
        long(by_payment, "trips_by_payment", F.col("payment_name"), {"total_trips": F.col("total_trips").cast("double")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("report", "group_key", "metric", F.col("value").cast("double").alias("value"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for inspection; the limit is the feature."""
    return df.limit(n)
