"""Business rules for trip records and the checks run before training and scoring.

Each rule is a boolean Column. A row is valid only when every rule is TRUE, so a NULL
input fails the rule it feeds. The audit checks are the opposite view: each is a
*violation* condition and only a TRUE violation is counted, so a NULL passes an audit.
Both views are kept on purpose; they disagree only on NULL inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Amount columns that must not be negative, in the order the audit checks them.
CHECKED_AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]

# Default warehouse period: pickups from September to November 2025, as a half-open range.
PERIOD_START = "2025-09-01 00:00:00"
PERIOD_END = "2025-12-01 00:00:00"
ALLOWED_VENDORS = (1, 2)
LOCATION_RANGE = (1, 265)


def ntz(text: str) -> Column:
    """A timestamp-without-time-zone literal."""
    return F.lit(text).cast(T.TimestampNTZType())


def all_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def any_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def rule_vendor(allowed: Sequence[int] = ALLOWED_VENDORS) -> Column:
    return F.col("VendorID").isin(*allowed)


def rule_timestamps() -> Column:
    return F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()


def rule_period(start: str = PERIOD_START, end: str = PERIOD_END) -> Column:
    """Pickup in [start, end). Written on the bare column so the range reaches the Parquet scan."""
    pickup = F.col("tpep_pickup_datetime")
    return (pickup >= ntz(start)) & (pickup < ntz(end))


def rule_chronology() -> Column:
    return F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")


def rule_locations(lo: int = LOCATION_RANGE[0], hi: int = LOCATION_RANGE[1]) -> Column:
    return F.col("PULocationID").between(lo, hi) & F.col("DOLocationID").between(lo, hi)


def rule_distance() -> Column:
    return F.col("trip_distance") > 0


def rule_rate_code() -> Column:
    return F.col("RatecodeID").between(1, 6)


def rule_store_flag() -> Column:
    return F.col("store_and_fwd_flag").isin("Y", "N")


def rule_payment_type() -> Column:
    return F.col("payment_type").between(1, 6)


def rule_passengers() -> Column:
    return F.col("passenger_count") >= 0


def rule_amounts() -> Column:
    return all_of([F.col(c) >= 0 for c in CHECKED_AMOUNTS])


def trip_rules(
    period_start: str = PERIOD_START,
    period_end: str = PERIOD_END,
    vendors: Sequence[int] = ALLOWED_VENDORS,
) -> list[tuple[str, Column]]:
    """The eleven validation rules, in order, as (name, condition)."""
    return [
        ("vendor", rule_vendor(vendors)),
        ("timestamps", rule_timestamps()),
        ("period", rule_period(period_start, period_end)),
        ("chronology", rule_chronology()),
        ("locations", rule_locations()),
        ("distance", rule_distance()),
        ("rate_code", rule_rate_code()),
        ("store_flag", rule_store_flag()),
        ("payment_type", rule_payment_type()),
        ("passengers", rule_passengers()),
        ("amounts", rule_amounts()),
    ]


def passes(condition: Column) -> Column:
    """TRUE only when ``condition`` is TRUE; NULL becomes FALSE, so the result is never NULL."""
    return F.coalesce(condition, F.lit(False))


def is_valid(rules: Sequence[tuple[str, Column]] | None = None) -> Column:
    """Never-NULL flag: every rule is TRUE."""
    rules = trip_rules() if rules is None else rules
    return passes(all_of([cond for _, cond in rules]))


def trip_audit_checks() -> list[tuple[str, Column]]:
    """The sixteen pre-training violation conditions, in order; NULL is not a violation."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    lo, hi = LOCATION_RANGE
    checks = [
        ("vendor", ~F.col("VendorID").isin(*ALLOWED_VENDORS)),
        ("timestamps", pickup.isNull() | dropoff.isNull()),
        (
            "period_or_chronology",
            (F.year(pickup) != 2025) | ~F.month(pickup).isin(9, 10, 11) | (dropoff <= pickup),
        ),
        (
            "locations",
            any_of(
                [
                    F.col("PULocationID") < lo,
                    F.col("PULocationID") > hi,
                    F.col("DOLocationID") < lo,
                    F.col("DOLocationID") > hi,
                ]
            ),
        ),
        ("distance", F.col("trip_distance") <= 0),
        ("rate_code", (F.col("RatecodeID") < 1) | (F.col("RatecodeID") > 6)),
        ("store_flag", ~F.col("store_and_fwd_flag").isin("Y", "N")),
        ("payment_type", (F.col("payment_type") < 1) | (F.col("payment_type") > 6)),
        ("passengers", F.col("passenger_count") < 0),
    ]
    checks += [(c, F.col(c) < 0) for c in CHECKED_AMOUNTS]
    return checks


def request_audit_checks() -> list[tuple[str, Column]]:
    """The six input checks on scoring requests, in order; NULL is not a violation."""
    lo, hi = LOCATION_RANGE
    return [
        ("vendor", ~F.col("VendorID").isin(*ALLOWED_VENDORS)),
        ("hour", (F.col("pickup_hour") < 0) | (F.col("pickup_hour") > 23)),
        ("weekday", (F.col("pickup_dayofweek") < 1) | (F.col("pickup_dayofweek") > 7)),
        (
            "locations",
            any_of(
                [
                    F.col("PULocationID") < lo,
                    F.col("PULocationID") > hi,
                    F.col("DOLocationID") < lo,
                    F.col("DOLocationID") > hi,
                ]
            ),
        ),
        ("distance", F.col("trip_distance") <= 0),
        ("passengers", F.col("passenger_count") < 0),
    ]
