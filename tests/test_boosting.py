"""Boosted trees over codes against Spark's trees over one-hot vectors."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from tripmart.operators import fare_model as fm


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up trips, more than the thresholds are chosen from; the total follows from some inputs and noise."""
    draw = lambda k, n: F.pmod(F.xxhash64("id", F.lit(k)), F.lit(n))
    trips = spark.range(0, 14_000, 1, 6).select(
        *[(1 + draw(i, n)).cast("int").alias(c) for i, (c, n) in enumerate(zip(fm.CATEGORICAL, (3, 4, 40, 50, 24, 7)))],
        (draw(10, 5)).cast("double").alias("passenger_count"),
        (draw(11, 3000) / 100).alias("trip_distance"),
        *[F.when(draw(12 + i, 3) > 0, 2.5).alias(c) for i, c in enumerate(fm.FEES)],
        (draw(20, 1000) / 500).alias("noise"),
    )
    total = 4 + 3 * F.col("trip_distance") + F.when(F.col("PULocationID") == 7, 30).otherwise(0) + F.col("pickup_hour") / 5 + F.col("noise")
    priced = trips.withColumn(fm.LABEL, total)
    found = Pipeline(stages=fm.feature_stages()).fit(priced).transform(priced).persist()
    yield found
    found.unpersist()


def test_equal_totals_need_no_split(rows):
    flat = rows.limit(50).withColumn(fm.LABEL, F.lit(12.5))
    assert {r[0] for r in fm.boosted_trees(2, 3, 0.1, 1).fit(flat).transform(flat).select("prediction").collect()} == {12.5}


def test_settings_that_learn_together_learn_as_they_do_alone(rows, spark):
    jobs = lambda group: len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    settings = ((2, 0.3), (4, 0.1))
    learner = fm.boosted_trees(3, 2, 0.1, 3)
    try:
        spark.sparkContext.setJobGroup("together", "all settings")
        together = learner.fit(rows, [{learner.maxDepth: depth, learner.stepSize: step} for depth, step in settings])
        for model, (depth, step) in zip(together, settings, strict=True):
            spark.sparkContext.setJobGroup(f"depth {depth}", "one setting")
            alone = fm.boosted_trees(3, depth, step, 3).fit(rows)
            for param in ("trees", "importances", "maxDepth", "stepSize"):
                assert model.getOrDefault(param) == alone.getOrDefault(param)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One job sums up a level of all settings.
    assert 0 < jobs("together") < jobs("depth 2") + jobs("depth 4")
