"""Trips in the older file format: rows that fail validation, and what a re-sent month changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.rules import passes, trip_rules
from tripmart.schemas import RAW_TRIP_SCHEMA, TRIP_COLUMNS
from tripmart.sources.trips import to_declared_schema


# Other spellings of a stored time, and how each reads as yyyy-MM-dd HH:mm:ss.
_TIME = r"[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.0+)?\z"
SPELLINGS = ((r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})" + _TIME, "$1 $2"), (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})" + _TIME, "$3-$1-$2 $4"))


def _failed_rules() -> Column:
    return F.array_compact(F.array(*[F.when(~passes(cond), F.lit(name)) for name, cond in trip_rules()]))


def failing_legacy_trips(legacy: DataFrame) -> DataFrame:
    """Rows of ``legacy`` that fail a rule after conversion: the stored columns and ``failed_rules``.

    Rules are judged on the converted values, FALSE and NULL alike, and named in rule order.
    Repeated rows are kept.
    """
    stored = legacy.withColumn("stored", F.struct(*legacy.columns))
    judged = to_declared_schema(stored, RAW_TRIP_SCHEMA, keep=("stored",)).select("stored", _failed_rules().alias("failed_rules"))
    return judged.where(F.size("failed_rules") > 0).select("stored.*", "failed_rules")


def repaired_trips(legacy: DataFrame) -> DataFrame:
    """(stored, trip, failed_rules) for every row, its clock texts read in any of their spellings.

    ``stored`` is the row as it was, ``trip`` its 20 trip columns after repair. Spaces around a time, a T
    before it, the month in front and a fraction of zeros are accepted; a text that still names no real time is NULL.
    """
    respelled = legacy.withColumn("stored", F.struct(*legacy.columns))
    for column in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        text = F.trim(column)
        for pattern, plain in SPELLINGS:
            text = F.regexp_replace(text, pattern, plain)
        respelled = respelled.withColumn(column, text)
    trips = to_declared_schema(respelled, RAW_TRIP_SCHEMA, keep=("stored",))
    return trips.select("stored", F.struct(*TRIP_COLUMNS).alias("trip"), _failed_rules().alias("failed_rules"))


def changed_trips(legacy: DataFrame, superseded: DataFrame) -> DataFrame:
    """Trips that differ between a superseded delivery and the current one of its month, by feed_trip_id.

    ``superseded`` holds (old_delivery_id, new_delivery_id). A column has changed when the
    distinct values over the id's rows differ. Rows equal in both deliveries are folded
    together first; only ids with another row left are compared column by column, as
    (column, value) rows, so no id's rows are gathered in one place.
    """
    compared = [f for f in legacy.schema.fields if f.name not in ("feed_trip_id", "delivery_id")]
    pair = ["old_delivery_id", "new_delivery_id", "feed_trip_id"]
    sides = superseded.select("old_delivery_id", "new_delivery_id", F.explode(F.array("old_delivery_id", "new_delivery_id")).alias("delivery_id"))
    # Adding 0.0 turns -0.0 into 0.0.
    values = [(F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.FractionalType) else F.col(f.name)).alias(f.name) for f in compared]
    is_old = F.col("delivery_id") == F.col("old_delivery_id")
    in_old, in_new = F.max(is_old).alias("in_old"), F.max(~is_old).alias("in_new")
    rows = legacy.join(sides, "delivery_id").select(*pair, "delivery_id", *values)
    rows = rows.groupBy(*pair, *[f.name for f in compared]).agg(in_old, in_new)

    both = [F.max("in_old").alias("any_old"), F.max("in_new").alias("any_new")]
    ids = rows.groupBy(*pair).agg(*both, F.min(F.col("in_old") & F.col("in_new")).alias("same")).where("not same").drop("same")
    cells = F.inline(F.array(*[F.struct(F.lit(k).alias("place"), F.col(f.name).cast("string").alias("value")) for k, f in enumerate(compared)]))
    places = (
        rows.join(ids.where("any_old and any_new").select(*pair), pair).select(*pair, "in_old", "in_new", cells)
        .groupBy(*pair, "place", "value").agg(*both).where("any_old <> any_new")
        .groupBy(*pair).agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    names = F.array(*[F.lit(f.name) for f in compared])
    changed = F.transform("places", lambda place: F.element_at(names, place + 1))
    whole = ids.where("not (any_old and any_new)").select(
        *pair, F.when(F.col("any_old"), "removed").otherwise("added").alias("change"), F.array().cast("array<string>").alias("changed_columns")
    )
    return whole.unionByName(places.select(*pair, F.lit("changed").alias("change"), changed.alias("changed_columns")))
