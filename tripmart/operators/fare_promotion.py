"""Whether a fare model that has learned the newest month should replace the one in use."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import fare_model as fm


@dataclass
class Contender:
    """A model, what it learned from, and its errors on the newest month's test rows (None without any)."""

    name: str
    model: PipelineModel
    train_rows: int
    test_rows: int
    rmse: float | None
    baseline_rmse: float | None
    published: bool = False


def contenders(split: DataFrame, candidate: fm.TrainedFareModel | Callable[[], fm.TrainedFareModel], pipeline: Pipeline | None = None, partitions: int = fm.TRAINING_PARTITIONS) -> list[Contender]:
    """The model in use, 'current', and ``candidate``, both tested on the newest month; the better one is published.

    ``split`` holds valid trips with time features and their ``split``; ``candidate`` has learned from
    all its training rows, 'current' learns from those picked up before the newest month. 'current' stays
    on a tie and where that month has no test rows; without earlier training rows there is only the candidate.
    A candidate that is still being trained can be given as a function that waits for it.
    """
    month = F.trunc("tpep_pickup_datetime", "month")
    newest = split.agg(F.max(month)).first()[0]
    test = split.where((F.col("split") == "test") & (month == F.lit(newest)))
    found = []
    earlier = split.where((F.col("split") == "train") & (month < F.lit(newest)))
    if not earlier.isEmpty():
        rows = fm.spread(earlier.unionByName(test), partitions).persist()
        try:
            current = fm.fit_and_evaluate(rows, pipeline or fm.fare_pipeline())
        finally:
            rows.unpersist()
        found.append(Contender("current", current.model, current.train_rows, current.test_rows, current.rmse, current.baseline_rmse))
    candidate = candidate() if callable(candidate) else candidate
    errors = fm.errors_of(candidate.model, test, candidate.train_mean)
    found.append(Contender("candidate", candidate.model, candidate.train_rows, errors["rows"], errors["rmse"], errors["baseline_rmse"]))
    # The first of equals is the model in use.
    min(found, key=lambda c: float("inf") if c.rmse is None else c.rmse).published = True
    return found
