"""Ranges around fare estimates that a chosen share of actual totals falls into.

How far totals stray from their estimate is measured on trips that the model has not learned from:
first the mean distance below and above, per size of the estimate, then one factor on both that
makes the ranges wide enough for the share. Long trips so get wider ranges than short ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators import fare_model as fm

COVERED = 0.9
#: Each size of estimates is judged together with this many average trips, so that rare sizes stay near the average.
AVERAGE_TRIPS = 30
#: The least distance in dollars, for estimates that are exact.
CENT = 0.01


def trips_as_requests(trips: DataFrame, key: Column) -> DataFrame:
    """What the request form would have sent for each trip: its own inputs, defaults elsewhere; ``key`` as request_id."""
    asked = ["passenger_count", "trip_distance", "pickup_hour", "pickup_dayofweek", "VendorID", "PULocationID", "DOLocationID"]
    left_open = [F.lit(None).cast("int").alias(c) for c in ("RatecodeID", "payment_type")]
    return fm.prepare_requests(trips.select(key.alias("request_id"), *asked, *left_open))


def _size() -> Column:
    """Estimates within a factor of the square root of two share a size."""
    return F.floor(F.log2(F.greatest("prediction", F.lit(1.0))) * 2).cast("int")


@dataclass(frozen=True)
class FareRanges:
    """Mean distances (below, above) by size of the estimate, those of all trips, and the factor on them."""

    by_size: dict[int, tuple[float, float]]
    average: tuple[float, float]
    factor: float = 1.0

    def _distance(self, side: int) -> Column:
        if not self.by_size:
            return F.lit(self.average[side])
        known = F.create_map(*[F.lit(x) for size, means in self.by_size.items() for x in (size, means[side])])
        return F.coalesce(F.try_element_at(known, _size()), F.lit(self.average[side]))

    def strayed(self) -> Column:
        """The smallest factor with which a row's range would hold its total."""
        off = F.col(fm.LABEL) - F.col("prediction")
        return F.greatest(-off / self._distance(0), off / self._distance(1))

    def add_to(self, scored: DataFrame) -> DataFrame:
        """``scored`` with ``low`` and ``high`` around ``prediction``."""
        low, high = (F.col("prediction") + sign * self.factor * self._distance(side) for side, sign in ((0, -1), (1, 1)))
        return scored.withColumns({"low": low, "high": high})


def learn_ranges(scored: DataFrame, covered: float = COVERED) -> FareRanges | None:
    """Ranges from rows of (prediction, total_amount) that the model has not learned from; None without rows.

    Estimates lie within the totals learned, so there are a few dozen sizes at most.
    """
    off = F.col(fm.LABEL) - F.col("prediction")
    sums = scored.groupBy(_size().alias("size")).agg(F.count("*").alias("n"), F.sum(F.greatest(-off, F.lit(0.0))).alias("below"), F.sum(F.greatest(off, F.lit(0.0))).alias("above")).collect()
    if not sums:
        return None
    rows = sum(r["n"] for r in sums)
    average = tuple(math.fsum(r[side] for r in sums) / rows + CENT for side in ("below", "above"))
    mean = lambda r, k: (r[("below", "above")[k]] + AVERAGE_TRIPS * average[k]) / (r["n"] + AVERAGE_TRIPS)
    ranges = FareRanges({r["size"]: (mean(r, 0), mean(r, 1)) for r in sums}, average)
    share = min(1.0, covered * (rows + 1) / rows)
    factor = scored.agg(F.percentile_approx(ranges.strayed(), share, 100_000)).first()[0]
    return FareRanges(ranges.by_size, average, factor)
