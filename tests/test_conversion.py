"""Stored values of other types meet the declared trip schema without stopping a job."""

from __future__ import annotations

import datetime

from tripmart.operators.legacy import failing_legacy_trips
from tripmart.schemas import RAW_TRIP_SCHEMA
from tripmart.sources.trips import to_declared_schema

# Texts and numbers below are made up for the test, most of them deliberately malformed.
CLOCKS = {
    "2025-10-05 23:59:59": datetime.datetime(2025, 10, 5, 23, 59, 59),
    "2025-10-05T23:59:59": None,
    "2025-10-05 23:59:59 ": None,
    "2025-10-05 23:59:59\n": None,
    "2025-10-05 23:59:59.5": None,
    "2025-02-30 10:00:00": None,
    "2025-10-05 24:00:00": None,
    "not a time": None,
    "": None,
}
COUNTS = [(2.0, 2), (1.5, None), (float("nan"), None), (float("inf"), None), (2.0**63, None), (None, None)]


def test_clock_texts_count_only_in_the_exact_spelling(spark):
    rows = spark.createDataFrame([(text, text) for text in CLOCKS], "stored string, tpep_pickup_datetime string")
    got = {r["stored"]: r["tpep_pickup_datetime"] for r in to_declared_schema(rows, RAW_TRIP_SCHEMA, keep=("stored",)).collect()}
    assert got == CLOCKS


def test_numbers_are_never_rounded_or_wrapped(spark):
    rows = spark.createDataFrame([(k, value, 2**32 + 1) for k, (value, _) in enumerate(COUNTS)], "k int, passenger_count double, VendorID long")
    got = sorted((r["k"], r["passenger_count"], r["VendorID"]) for r in to_declared_schema(rows, RAW_TRIP_SCHEMA, keep=("k",)).collect())
    assert got == [(k, want, None) for k, (_, want) in enumerate(COUNTS)]


def test_unreadable_pickup_fails_the_three_rules_that_need_it(spark):
    row = {"feed_trip_id": 1, "tpep_pickup_datetime": "soon", "tpep_dropoff_datetime": "2025-10-05 10:00:00", "VendorID": 1}
    failed = failing_legacy_trips(spark.createDataFrame([row])).first()
    assert failed["tpep_pickup_datetime"] == "soon"
    assert failed["failed_rules"][:3] == ["timestamps", "period", "chronology"]
