"""Small summaries of the facts, per delivered month, from which the dashboard's figures follow.

A month's summaries hold at most zones x vendors x 24 hours, the days of its trips and the payment
types, however many trips it has. Sums and counts add up across months, so a report over all months
reads these rows instead of the facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import date_of_key
from tripmart.operators.reports import sort_by_key

GROUPS = {
    "zone_hour": ["pickup_location_id", "vendor_id", "hour"],
    "day": ["pickup_date_key"],
    "payment": ["payment_type_id"],
}
GROUP_COLUMNS = [column for columns in GROUPS.values() for column in columns]


def month_summaries(facts: DataFrame) -> DataFrame:
    """The three summaries of every ``source_month`` in ``facts``, from one scan.

    (source_month, summary, the grouping columns, trips, revenue, distance); grouping columns of the
    other summaries are NULL. ``facts`` are fact rows with their source_month.
    """
    hour = F.floor(F.col("pickup_time_key") / 100).cast("int")
    sets = [["source_month", *columns] for columns in GROUPS.values()]
    name = reduce(lambda other, item: F.when(F.grouping(item[1][0]) == 0, item[0]).otherwise(other), GROUPS.items(), F.lit(None))
    return facts.withColumn("hour", hour).groupingSets(sets, "source_month", *GROUP_COLUMNS).agg(
        name.alias("summary"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("distance"),
    ).select("source_month", "summary", *GROUP_COLUMNS, "trips", "revenue", "distance")


def _zone_hours(summaries: DataFrame, zones: DataFrame, borough: str | None, vendor: int | None) -> DataFrame:
    labels = zones.select(F.col("location_id").alias("pickup_location_id"), "zone_name", "borough_name")
    rows = summaries.where("summary = 'zone_hour'").join(labels, "pickup_location_id")
    if borough is not None:
        rows = rows.where(F.col("borough_name") == borough)
    return rows if vendor is None else rows.where(F.col("vendor_id") == vendor)


def kpi_summary(summaries: DataFrame, zones: DataFrame, borough: str | None = None, vendor: int | None = None) -> DataFrame:
    """Trips, revenue, distinct pickup ids and distance over a selection; always one row."""
    return _zone_hours(summaries, zones, borough, vendor).agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("total_trips"),
        F.sum("revenue").alias("total_revenue"),
        F.count_distinct("pickup_location_id").alias("total_zones"),
        F.sum("distance").alias("total_distance"),
    )


def revenue_by_hour(summaries: DataFrame, zones: DataFrame, borough: str | None = None, vendor: int | None = None) -> DataFrame:
    """Revenue per pickup hour over a selection, ordered by hour."""
    rows = _zone_hours(summaries, zones, borough, vendor)
    return sort_by_key(rows.groupBy("hour").agg(F.sum("revenue").alias("profit")), "hour")


def dashboard_snapshot(summaries: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """The five unfiltered analysis reports as (report, group_key, metric, value)."""
    trips = F.sum("trips").cast("double")
    means = {"avg_profit": F.sum("revenue") / trips, "avg_distance": F.sum("distance") / trips}
    zoned = _zone_hours(summaries, zones, None, None)
    days, paid = (summaries.where(F.col("summary") == name) for name in ("day", "payment"))

    def report(name: str, rows: DataFrame, key: Column, metrics: dict[str, Column]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(metric).alias("metric"), value.alias("value")) for metric, value in metrics.items()])
        return rows.groupBy(key.alias("group_key")).agg(values.alias("values")).select(F.lit(name).alias("report"), "group_key", F.inline("values"))

    return reduce(
        DataFrame.unionByName,
        [
            report("avg_distance_by_day", days, date_of_key("pickup_date_key").cast("string"), {"avg_distance": means["avg_distance"]}),
            report("averages_by_hour", zoned, F.col("hour").cast("string"), means),
            report("averages_by_borough", zoned, F.col("borough_name"), means),
            report("trips_by_zone", zoned, F.col("zone_name"), {"total_trips": trips}),
            report("trips_by_payment", paid.join(payments, "payment_type_id"), F.col("payment_name"), {"total_trips": trips}),
        ],
    )
