"""Jobs whose results no SQL states, against plain versions over made-up trips."""

from __future__ import annotations

import datetime
import os
import random

from pyspark.sql import functions as F

from tripmart.operators.empty_drives import empty_drives
from tripmart.operators.legacy import repaired_trips
from tripmart.plans.legacy import repair_into
from tripmart.schemas import TRIP_COLUMNS

DAY = datetime.datetime(2025, 10, 3, 23, 40)


def most_served(freed: list[int], wanted: list[int]) -> int:
    """The largest matching of pickups with vehicles, by augmenting paths."""
    given: dict[int, int] = {}

    def serve(k: int, tried: set[int]) -> bool:
        for v, at in enumerate(freed):
            if at <= wanted[k] <= at + 900 and v not in tried:
                tried.add(v)
                if v not in given or serve(given[v], tried):
                    given[v] = k
                    return True
        return False

    return sum(serve(k, set()) for k in range(len(wanted)))


def test_as_many_pickups_as_possible_are_served_on_the_spot(spark):
    # Made-up trips around midnight; many fall on the same second or exactly fifteen minutes apart.
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        begin = rng.randrange(0, 7200, 60)
        rows.append((rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 1, 2, 4]), begin, begin + rng.randrange(60, 3600, 60)))
    at = lambda seconds: DAY + datetime.timedelta(seconds=seconds)
    trips = spark.createDataFrame([(p, d, at(b), at(e)) for p, d, b, e in rows], "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    lookup = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Two"), (9, "Nine")], "LocationID int, Zone string")
    want = set()
    for place, name in ((1, "One"), (2, "Two"), (3, "Two"), (4, None)):
        wanted, freed = [b for p, _, b, _ in rows if p == place], [e for _, d, _, e in rows if d == place]
        served = most_served(sorted(freed), sorted(wanted))
        want.add((place, name, len(wanted), len(freed), served, len(wanted) - served, len(freed) - served))
    assert {tuple(r) for r in empty_drives(trips, lookup).collect()} == want
    assert empty_drives(trips.limit(0), lookup).count() == 0


# Made-up clock texts with the time each is repaired to; None stays unreadable.
CLOCKS = {
    "2025-10-03 08:00:00": "2025-10-03 08:00:00", "  2025-10-03T08:00:00 ": "2025-10-03 08:00:00", "10/03/2025 08:00:00.000": "2025-10-03 08:00:00",
    "10/03/2025T08:00:00": "2025-10-03 08:00:00", "13/03/2025 08:00:00": None, "2025-10-03 24:00:00": None, "2025-10-03  08:00:00": None,
    "2025-10-03 08:00:00.5": None, "2025-10-03 08:00:00.": None, "2025-10-03t08:00:00": None, "2025-10-03 08:00:00\n": None, "": None,
}


def legacy_rows(spark, clocks):
    values = {c: F.lit(1.0) for c in TRIP_COLUMNS} | {"store_and_fwd_flag": F.lit("N"), "tpep_dropoff_datetime": F.lit("2025-10-03 09:00:00")}
    texts = spark.createDataFrame(list(enumerate(clocks)), "feed_trip_id long, text string").withColumn("tpep_pickup_datetime", F.col("text"))
    return texts.withColumns({c: v for c, v in values.items() if c != "tpep_pickup_datetime"}).withColumn("delivery_id", F.lit(1).cast("long")).drop("text")


def test_clock_texts_are_repaired_by_their_spelling_alone(spark):
    texts = [*CLOCKS, None]
    got = {r["id"]: (r["at"], r["failed_rules"]) for r in repaired_trips(legacy_rows(spark, texts)).selectExpr("stored.feed_trip_id as id", "string(trip.tpep_pickup_datetime) as at", "failed_rules").collect()}
    assert [got[k][0] for k in range(len(texts))] == [*CLOCKS.values(), None]
    assert all(rules == ([] if at else ["timestamps", "period", "chronology"]) for at, rules in got.values())


def test_recovered_trips_are_added_once(spark, scratch):
    stored = legacy_rows(spark, [*CLOCKS, "10/03/2025 08:00:00"])
    valid = repaired_trips(stored.limit(1)).select("trip.*")
    validated, remaining = os.path.join(scratch, "validated"), os.path.join(scratch, "remaining")
    for _ in range(2):
        assert repair_into(valid, stored, validated, remaining).count() == len(CLOCKS) + 1
        assert {r[0]: r[1] for r in spark.read.parquet(validated).groupBy("origin").count().collect()} == {"delivered": 1, "repaired": 5}
        left = spark.read.parquet(remaining)
        assert left.count() == 8 and left.columns == [*stored.columns, "failed_rules"]
