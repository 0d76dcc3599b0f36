"""Watching the fleet and the fare model's inputs: outliers, load, demand and drift.

Trips are reduced to counts per value or instant inside each task before anything is
shuffled, so a busy zone or day costs no more than its number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.fare_model import CATEGORICAL

LONG_TRIP = "INTERVAL 12 HOURS"
FAR_FACTOR = 10
#: Model inputs compared by their distribution, not value by value.
MEASURED = ("passenger_count", "trip_distance")


def trip_outliers(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Valid trips over twelve hours long or over ten times as far as their pickup zone's median trip.

    The median is the smallest distance that at least half of the zone's trips do not exceed.
    ``lookup`` and the figures per zone are broadcast: the location rule admits 265 zones.
    """
    zone, distance = F.col("PULocationID"), F.col("trip_distance")
    too_long = F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime") + F.expr(LONG_TRIP)
    by_distance = valid.groupBy(zone.alias("location_id"), distance.alias("distance")).agg(F.count("*").alias("n"), F.count_if(too_long).alias("n_long"))
    zone_rows = Window.partitionBy("location_id")
    running = by_distance.withColumn("zone_trips", F.sum("n").over(zone_rows)).withColumn("up_to", F.sum("n").over(zone_rows.orderBy("distance")))
    median = F.min(F.when(F.col("up_to") * 2 >= F.col("zone_trips"), F.col("distance"))).over(zone_rows)
    far = F.col("distance") > FAR_FACTOR * F.col("median_distance")
    zones = (
        running.withColumn("median_distance", median)
        .groupBy("location_id", "median_distance", "zone_trips").agg(F.sum(F.when(far, F.col("n")).otherwise(F.col("n_long"))).alias("zone_outliers"))
        .where("zone_outliers > 0")
    )
    names = lookup.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone_name"))
    zones = zones.join(names, "location_id", "left")
    too_far = distance > FAR_FACTOR * F.col("median_distance")
    return (
        valid.withColumn("location_id", zone).join(F.broadcast(zones), "location_id")
        .withColumn("too_long", too_long).withColumn("too_far", too_far).where("too_long or too_far")
        .select(
            "location_id", "zone_name", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount",
            "too_long", "too_far", "median_distance", "zone_outliers", "zone_trips",
        )
    )


def peak_trips(valid: DataFrame) -> DataFrame:
    """Per pickup date, the most trips under way at one instant and the first instant with that many.

    A trip counts from its pickup up to, but not at, its dropoff. Trips become +1 and -1 at
    their two times and are summed per instant; days are summed first, then instants within
    each day, so one task holds at most one day's distinct times.
    """
    begin, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    event = lambda at, step, begun: F.struct(at.alias("at"), F.lit(step).alias("step"), F.lit(begun).alias("begun"))
    midnight = F.to_date(begin).cast("timestamp_ntz")
    events = valid.select(F.inline(F.array(event(begin, 1, 1), event(end, -1, 0), event(midnight, 0, 0))))
    instants = events.groupBy("at").agg(F.sum("step").alias("step"), F.sum("begun").alias("begun")).withColumn("pickup_date", F.to_date("at"))
    days = instants.groupBy("pickup_date").agg(F.sum("step").alias("change"), F.sum("begun").alias("begun"))
    days = days.withColumn("before", F.sum("change").over(Window.orderBy("pickup_date")) - F.col("change")).where("begun > 0")
    within = F.sum("step").over(Window.partitionBy("pickup_date").orderBy("at"))
    under_way = instants.select("pickup_date", "at", within.alias("within")).join(days.select("pickup_date", "before"), "pickup_date")
    under_way = under_way.withColumn("trips", F.col("before") + F.col("within"))
    best = F.row_number().over(Window.partitionBy("pickup_date").orderBy(F.desc("trips"), "at"))
    return under_way.withColumn("best", best).where("best = 1").select("pickup_date", F.col("trips").alias("peak_trips"), F.col("at").alias("peak_at"))


def zone_demand_forecast(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Expected trips per zone and hour of the week after the latest pickup date.

    The forecast is the mean of the same weekday and hour over the four weeks before.
    ``last_expected`` is what the rule gave for the latest week, ``last_actual`` what came.
    Each counted hour belongs to one hour of the forecast week, a whole number of weeks later.
    """
    day = F.to_date("tpep_pickup_datetime")
    latest = valid.agg(F.max(day)).scalar()
    hourly = (
        valid.where(day > F.date_sub(latest, 35))
        .groupBy(F.col("PULocationID").alias("location_id"), day.alias("day"), F.hour("tpep_pickup_datetime").alias("hour")).agg(F.count("*").alias("n"))
        .withColumn("weeks", F.floor((F.datediff(latest, "day") + 7) / 7).cast("int"))
    )
    trips = lambda first, last: F.sum(F.when(F.col("weeks").between(first, last), F.col("n")).otherwise(0))
    history = hourly.groupBy("location_id", F.date_add("day", F.col("weeks") * 7).alias("day"), "hour").agg(
        (trips(1, 4) / 4).alias("expected_trips"), trips(1, 1).alias("last_actual"), (trips(2, 5) / 4).alias("last_expected")
    )
    week = F.sequence(F.date_add(latest, 1), F.date_add(latest, 7))
    hours = lookup.select(F.col("LocationID").alias("location_id"), F.explode(week).alias("day"))
    hours = hours.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return hours.join(history, ["location_id", "day", "hour"], "left").select(
        "location_id", start.alias("forecast_hour"), F.coalesce("expected_trips", F.lit(0.0)).alias("expected_trips"),
        F.coalesce("last_actual", F.lit(0)).alias("last_actual"), F.coalesce("last_expected", F.lit(0.0)).alias("last_expected"),
    )


def request_drift(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """How far the mix of requests is from the trips, per model input, from 0 (same) to 1 (nothing shared).

    Measured inputs: the largest gap between the two cumulative shares. Categories: half the
    summed differences of their shares, and the share of requests with a value no trip has.
    NULLs are left out; an input without values on one side has no drift.
    """
    features = [*MEASURED, *CATEGORICAL]

    def values(frame: DataFrame, asked: int) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
        return frame.select(F.inline(cells)).where("value is not null").select("*", F.lit(1 - asked).alias("trip"), F.lit(asked).alias("request"))

    counts = values(trips, 0).unionByName(values(requests, 1)).groupBy("feature", "value").agg(F.sum("trip").alias("t"), F.sum("request").alias("r"))
    counts = counts.withColumn("part", F.rint("value"))
    # Running counts in two steps, over whole numbers and then within each, so that no task sorts every value.
    parts = counts.groupBy("feature", "part").agg(F.sum("t").alias("part_t"), F.sum("r").alias("part_r"))
    whole, before = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("part")
    parts = parts.select(
        "feature", "part", F.sum("part_t").over(whole).alias("trips"), F.sum("part_r").over(whole).alias("requests"),
        (F.sum("part_t").over(before) - F.col("part_t")).alias("before_t"), (F.sum("part_r").over(before) - F.col("part_r")).alias("before_r"),
    )
    inside = Window.partitionBy("feature", "part").orderBy("value")
    up_to = lambda side: F.col(f"before_{side}") + F.col(f"run_{side}")
    share = lambda part, total: F.try_divide(part, F.col(total))
    counts = counts.withColumn("run_t", F.sum("t").over(inside)).withColumn("run_r", F.sum("r").over(inside))
    found = counts.join(parts, ["feature", "part"]).groupBy("feature").agg(
        F.max("trips").alias("trips"), F.max("requests").alias("requests"),
        F.max(F.abs(share(up_to("t"), "trips") - share(up_to("r"), "requests"))).alias("gap"),
        (F.sum(F.abs(share(F.col("t"), "trips") - share(F.col("r"), "requests"))) / 2).alias("moved"),
        F.sum(F.when(F.col("t") == 0, F.col("r")).otherwise(0)).alias("unseen"),
    )
    measured = F.col("feature").isin(*MEASURED)
    every = trips.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"))
    return every.join(found, "feature", "left").select(
        "feature", F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("requests", F.lit(0)).alias("requests"),
        F.when(measured, F.col("gap")).otherwise(F.col("moved")).alias("drift"),
        F.when(~measured & (F.col("trips") > 0), share(F.col("unseen"), "requests")).alias("unseen_share"),
    )
