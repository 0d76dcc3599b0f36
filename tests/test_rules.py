"""Business rules and audit checks on hand-built boundary rows.

Every row below is invented for the test: a valid trip, then copies with exactly one
field changed to a boundary or broken value (NULLs, NaN, flags with other case or a
trailing space, pickups just outside the period, dropoff equal to pickup, ...).
A plain-Python statement of each rule is the reference.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest

from tripmart.functions.rules import CHECKED_AMOUNTS
from tripmart.operators import quality, validate
from tripmart.schemas import RAW_TRIP_SCHEMA, TRIP_COLUMNS

BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": datetime(2025, 10, 5, 8, 30, 15),
    "tpep_dropoff_datetime": datetime(2025, 10, 5, 8, 52, 40),
    "passenger_count": 1,
    "trip_distance": 3.2,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 138,
    "DOLocationID": 230,
    "payment_type": 1,
    "fare_amount": 15.6,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 23.6,
    "congestion_surcharge": 2.5,
    "Airport_fee": 1.75,
    "cbd_congestion_fee": 0.75,
    "delivery_id": 1,
}

CHANGES = [
    {},
    {"VendorID": 2},
    {"VendorID": 6},
    {"VendorID": None},
    {"tpep_pickup_datetime": None},
    {"tpep_dropoff_datetime": None},
    {"tpep_pickup_datetime": datetime(2025, 9, 1, 0, 0, 0), "tpep_dropoff_datetime": datetime(2025, 9, 1, 0, 10, 0)},
    {"tpep_pickup_datetime": datetime(2025, 8, 31, 23, 59, 59)},
    {"tpep_pickup_datetime": datetime(2025, 11, 30, 23, 59, 59), "tpep_dropoff_datetime": datetime(2025, 12, 1, 0, 20, 0)},
    {"tpep_pickup_datetime": datetime(2025, 12, 1, 0, 0, 0), "tpep_dropoff_datetime": datetime(2025, 12, 1, 0, 20, 0)},
    {"tpep_pickup_datetime": datetime(2009, 1, 1, 12, 0, 0)},
    {"tpep_dropoff_datetime": datetime(2025, 10, 5, 8, 30, 15)},
    {"tpep_dropoff_datetime": datetime(2025, 10, 5, 8, 0, 0)},
    {"tpep_dropoff_datetime": datetime(2026, 8, 1, 8, 0, 0)},
    {"PULocationID": 0},
    {"PULocationID": 265},
    {"DOLocationID": 266},
    {"DOLocationID": None},
    {"trip_distance": 0.0},
    {"trip_distance": -1.5},
    {"trip_distance": float("nan")},
    {"trip_distance": 176222.43},
    {"RatecodeID": 6},
    {"RatecodeID": 99},
    {"RatecodeID": None},
    {"store_and_fwd_flag": "Y"},
    {"store_and_fwd_flag": "y"},
    {"store_and_fwd_flag": "N "},
    {"store_and_fwd_flag": None},
    {"payment_type": 0},
    {"payment_type": 6},
    {"passenger_count": 0},
    {"passenger_count": -1},
    {"passenger_count": 8},
    {"passenger_count": None},
    {"congestion_surcharge": None, "Airport_fee": None, "cbd_congestion_fee": -2.0},
] + [{c: -0.01} for c in CHECKED_AMOUNTS] + [{c: None} for c in CHECKED_AMOUNTS]


def rows():
    out = []
    for change in CHANGES:
        r = dict(BASE)
        r.update(change)
        out.append(tuple(r[c] for c in RAW_TRIP_SCHEMA.names))
    return out


def _gt(a, b):
    """SQL ``a > b`` for numbers: NULL is unknown, NaN is above every number."""
    if a is None or b is None:
        return None
    if isinstance(a, float) and math.isnan(a):
        return not (isinstance(b, float) and math.isnan(b))
    return a > b


def _ge(a, b):
    if a is None or b is None:
        return None
    if isinstance(a, float) and math.isnan(a):
        return True
    return a >= b


def expected_valid(r: dict) -> bool:
    def between(v, lo, hi):
        return v is not None and lo <= v <= hi

    p, d = r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"]
    checks = [
        r["VendorID"] in (1, 2),
        p is not None and d is not None,
        p is not None and datetime(2025, 9, 1) <= p < datetime(2025, 12, 1),
        p is not None and d is not None and d > p,
        between(r["PULocationID"], 1, 265) and between(r["DOLocationID"], 1, 265),
        _gt(r["trip_distance"], 0) is True,
        between(r["RatecodeID"], 1, 6),
        r["store_and_fwd_flag"] in ("Y", "N"),
        between(r["payment_type"], 1, 6),
        _ge(r["passenger_count"], 0) is True,
        all(_ge(r[c], 0) is True for c in CHECKED_AMOUNTS),
    ]
    return all(checks)


@pytest.fixture(scope="module")
def boundary(spark):
    return spark.createDataFrame(rows(), RAW_TRIP_SCHEMA)


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_valid_rows_follow_every_rule(boundary):
    want = [dict(zip(RAW_TRIP_SCHEMA.names, r)) for r in rows()]
    want_valid = Counter(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for k, v in r.items() if k in TRIP_COLUMNS)
        for r in want
        if expected_valid(r)
    )
    got = Counter(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in (r[c] for c in TRIP_COLUMNS))
        for r in _as_dicts(validate.valid_trips(boundary))
    )
    assert got == want_valid
    # The NaN distance passes "> 0", as SQL orders NaN above every number.
    assert any(isinstance(k[4], str) for k in got)


def test_rejected_rows_are_the_distinct_rest(boundary):
    doubled = boundary.unionByName(boundary)
    rejected = validate.rejected_trips(doubled)
    valid = validate.valid_trips(doubled)
    assert rejected.count() == len([1 for r in rows() if not expected_valid(dict(zip(RAW_TRIP_SCHEMA.names, r)))])
    assert rejected.join(valid, TRIP_COLUMNS, "left_semi").count() == 0
    # Same rows as raw EXCEPT DISTINCT valid.
    assert rejected.exceptAll(doubled.select(*TRIP_COLUMNS).subtract(valid)).count() == 0
    assert doubled.select(*TRIP_COLUMNS).subtract(valid).exceptAll(rejected).count() == 0


def test_rule_failure_counts_count_false_and_null(boundary):
    got = {r["rule"]: r["failed_rows"] for r in validate.rule_failure_counts(boundary).collect()}
    assert len(got) == 11
    assert got["store_flag"] == 3  # 'y', 'N ' and NULL
    assert got["vendor"] == 2  # 6 and NULL
    assert got["timestamps"] == 2
    assert got["period"] == 4  # NULL pickup, one second early, first instant of December, 2009
    assert got["amounts"] == 2 * len(CHECKED_AMOUNTS)


def test_audit_counts_only_true_violations(boundary):
    got = {r["check_name"]: r["invalid_rows"] for r in quality.audit_trips(boundary).collect()}
    assert list(got) == [
        "vendor", "timestamps", "period_or_chronology", "locations", "distance", "rate_code", "store_flag",
        "payment_type", "passengers", *CHECKED_AMOUNTS,
    ]
    assert got["vendor"] == 1  # a NULL vendor passes the audit but fails the filter
    assert got["store_flag"] == 2
    assert got["passengers"] == 1
    assert all(got[c] == 1 for c in CHECKED_AMOUNTS)


def test_audit_is_clean_after_validation(boundary):
    counts = quality.audit_trips(validate.valid_trips(boundary)).collect()
    assert all(r["invalid_rows"] == 0 for r in counts)


def test_strict_audit_names_first_failure(boundary):
    with pytest.raises(quality.AuditFailure) as failure:
        quality.raise_on_violations(quality.audit_trips(boundary), ["check_name"], "invalid_rows", order_col="check_no")
    assert failure.value.check == "vendor"
    assert failure.value.count == 1
