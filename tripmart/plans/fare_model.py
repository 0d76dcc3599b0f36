"""Fare model jobs: features, split, training, prediction, scoring and model diagnostics.

Training is the expensive step (100 boosted trees of depth 6), so within one Spark
application a model fitted on a given input folder with given parameters is kept and
reused by the jobs that need "the trained model"; each job still saves and loads the
model where its purpose requires it.
"""

from __future__ import annotations

import os
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.sizing import bounded_broadcast, file_versions
from tripmart.operators import fare_model as fm
from tripmart.operators import fare_promotion, fare_ranges, fare_tuning
from tripmart.operators.star import MAX_BROADCAST_ZONES
from tripmart.operators.dimensions import dim_zones
from tripmart.operators.quality import audit_trips, raise_on_violations
from tripmart.operators.validate import valid_trips
from tripmart.plans.sql_parts import VALID_TRIPS_CTE, with_ctes
from tripmart.schemas import ROW_PLACE, TRIP_COLUMNS
from tripmart.session import job_dir
from tripmart.sources import warehouse as wh
from tripmart.sources.trips import TripTables, with_row_place, with_source_month

_fitted: dict[tuple, fm.TrainedFareModel] = {}


def _valid_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return fm.time_features(valid_trips(TripTables(spark, data_dir).current()))


def _rows_to_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid trips with ``row_place``, so that repeated rows are drawn independently."""
    tables = TripTables(spark, data_dir)
    current = with_source_month(with_row_place(tables.raw()), tables.deliveries())
    return valid_trips(current, carry=(ROW_PLACE,))


def trained_model(
    spark: SparkSession,
    data_dir: str,
    max_iter: int = fm.DEFAULT_TREES,
    max_depth: int = fm.DEFAULT_DEPTH,
    seed: int = fm.DEFAULT_SEED,
) -> fm.TrainedFareModel:
    """The fare model trained on the folder's valid trips, fitted once per application and version of its files."""
    tables = TripTables(spark, data_dir)
    files = (file_versions(tables.raw()), file_versions(tables.deliveries()))
    key = (spark.sparkContext.applicationId, files, max_iter, max_depth, seed)
    if key not in _fitted:
        _fitted[key] = fm.train_fare_model(fm.time_features(_rows_to_draw(spark, data_dir)), max_iter=max_iter, max_depth=max_depth, seed=seed)
    return _fitted[key]


def _saved_model_path(spark: SparkSession, trained: fm.TrainedFareModel) -> str:
    path = os.path.join(job_dir(spark, "fare_model"), "model")
    fm.save_model(trained.model, path)
    return path


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_with_time(spark, data_dir)


TIME_FEATURES_SQL = with_ctes(
    VALID_TRIPS_CTE,
    """SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
          CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek
   FROM valid_trips""",
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fm.train_test_split(_rows_to_draw(spark, data_dir), (0.8, 0.2), 42)


def train_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit, featurise, split, fit, evaluate and save; one row of counts and errors."""
    trained = trained_model(spark, data_dir)
    _saved_model_path(spark, trained)
    schema = T.StructType(
        [
            T.StructField("train_rows", T.LongType()),
            T.StructField("test_rows", T.LongType()),
            T.StructField("rmse", T.DoubleType()),
            T.StructField("baseline_rmse", T.DoubleType()),
        ]
    )
    row = (trained.train_rows, trained.test_rows, float(trained.rmse), float(trained.baseline_rmse))
    return spark.createDataFrame([row], schema)


def tune_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of each depth and step size; the best is retrained, tested and saved."""
    tuned = fare_tuning.tune_fare_model(fm.time_features(_rows_to_draw(spark, data_dir)))
    fm.save_model(tuned.trained.model, os.path.join(job_dir(spark, "tuned_fare_model"), "model"))
    rows = [
        (depth, step, error, (depth, step) == tuned.chosen, tuned.trained.rmse if (depth, step) == tuned.chosen else None, tuned.trained.baseline_rmse)
        for (depth, step), error in tuned.errors.items()
    ]
    schema = "max_depth int, step_size double, cv_rmse double, chosen boolean, test_rmse double, baseline_rmse double"
    return spark.createDataFrame(rows, schema)


def publish_fare_model(spark: SparkSession, root: str, model: PipelineModel) -> None:
    """Save ``model`` beside the published one under ``root``, then let it take over."""
    run_id = wh.new_run_id()
    fm.save_model(model, wh.run_path(root, run_id, "fare_model"))
    wh.publish_run(spark, root, run_id)


def published_fare_model(spark: SparkSession, root: str) -> PipelineModel:
    """The fare model in use under ``root``."""
    run_id = wh.published_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published fare model under {root}")
    return fm.load_model(wh.run_path(root, run_id, "fare_model"))


def promote_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model of the earlier months with one that also knows the newest, and publish the better one.

    Both are trained side by side, after the audit: each is a long row of short Spark jobs.
    """
    rows = fm.time_features(_rows_to_draw(spark, data_dir)).where(~F.isnan(fm.LABEL))
    raise_on_violations(audit_trips(rows), ["check_name"], "invalid_rows", order_col="check_no")
    with ThreadPool(1) as pool:
        candidate = pool.apply_async(inheritable_thread_target(spark)(trained_model), (spark, data_dir))
        found = fare_promotion.contenders(fm.train_test_split(rows), candidate.get)
    publish_fare_model(spark, job_dir(spark, "promoted_fare_model"), next(c.model for c in found if c.published))
    schema = "model string, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double, published boolean"
    return spark.createDataFrame([(c.name, c.train_rows, c.test_rows, c.rmse, c.baseline_rmse, c.published) for c in found], schema)


def fare_prediction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges for fare estimates, set on one half of the test trips and returned for the other; requests get theirs too."""
    model = trained_model(spark, data_dir).model
    rows = fm.time_features(_rows_to_draw(spark, data_dir)).where(~F.isnan(fm.LABEL))
    # Another seed than the split's, or all test rows would be in one half.
    halves = rows.withColumn("sets_ranges", fm.row_draw(rows, fm.DEFAULT_SEED + 2) < 0.5)
    test = fm.train_test_split(halves).where("split = 'test'")
    asked = fare_ranges.trips_as_requests(test, F.struct(*TRIP_COLUMNS, "sets_ranges"))
    target = job_dir(spark, "fare_ranges")
    fm.predict_fares(model, asked).select("request_id.*", "prediction").write.parquet(os.path.join(target, "trips"))
    scored = spark.read.parquet(os.path.join(target, "trips"))
    # Without a trip to learn from, an estimate is its own range.
    ranges = fare_ranges.learn_ranges(scored.where("sets_ranges")) or fare_ranges.FareRanges({}, (0.0, 0.0))
    requests = fm.score_requests(model, TripTables(spark, data_dir).requests()).where("rejected_check is null")
    ranges.add_to(requests.select("request_id", "prediction")).write.parquet(os.path.join(target, "requests"))
    return ranges.add_to(scored.where("not sets_ranges").select(*TRIP_COLUMNS, "prediction"))


def predict_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = trained_model(spark, data_dir)
    out = fm.predict_fares(trained.model, trained.test)
    return out.select(*TRIP_COLUMNS, "pickup_hour", "pickup_dayofweek", "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with the fitted model and with a saved-and-reloaded copy."""
    trained = trained_model(spark, data_dir)
    reloaded = fm.load_model(_saved_model_path(spark, trained))
    first = fm.predict_fares(trained.model, trained.test).withColumnRenamed("prediction", "_before")
    both = fm.predict_fares(reloaded, first)
    compared = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.max(F.abs(F.col("_before") - F.col("prediction"))), F.lit(0.0)).alias("max_abs_diff"),
    )
    return compared


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved model, score every request (rejected ones with their reason), write and return."""
    trained = trained_model(spark, data_dir)
    model = fm.load_model(_saved_model_path(spark, trained))
    scored = fm.score_requests(model, TripTables(spark, data_dir).requests())
    target = os.path.join(job_dir(spark, "scored_requests"), "scored")
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def fare_model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every feature slot of the trained model, most important first."""
    trained = trained_model(spark, data_dir)
    schema = T.StructType(
        [
            T.StructField("slot", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("importance", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(fm.feature_importance(trained.model), schema).orderBy(
        F.col("importance").desc(), F.col("slot")
    )


def fare_residuals_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = trained_model(spark, data_dir)
    predictions = fm.predict_fares(trained.model, trained.test)
    zones = bounded_broadcast(dim_zones(TripTables(spark, data_dir).zone_lookup()), MAX_BROADCAST_ZONES)
    return fm.residuals_by_borough(predictions, zones)


def fare_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the fare model per pickup month, beside the error of the training mean.

    A month whose RMSE stands out against the others, or comes near its own baseline,
    is one the model fits badly (a tariff change, a bad delivery); ordered by month.
    """
    trained = trained_model(spark, data_dir)
    predictions = fm.predict_fares(trained.model, trained.test)
    month = F.date_format(F.col("tpep_pickup_datetime"), "yyyy-MM")
    return fm.error_by_group(predictions, month, "pickup_month", trained.train_mean).orderBy("pickup_month")


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fm.category_indexes(_valid_with_time(spark, data_dir))


_CATEGORY_UNPIVOT = "\n    UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS INTEGER) AS value FROM trips" for c in fm.CATEGORICAL
)

CATEGORY_INDEXES_CTE = (
    VALID_TRIPS_CTE
    + f""",
trips AS (
  SELECT *, hour(tpep_pickup_datetime) AS pickup_hour, dayofweek(tpep_pickup_datetime) + 1 AS pickup_dayofweek
  FROM valid_trips
),
pairs AS (
  {_CATEGORY_UNPIVOT}
),
counts AS (SELECT feature, value, count(*) AS rows FROM pairs WHERE value IS NOT NULL GROUP BY ALL),
indexes AS (
  SELECT feature, value, rows,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY rows DESC, CAST(value AS VARCHAR)) - 1 AS INTEGER) AS idx
  FROM counts
)"""
)

CATEGORY_INDEXES_SQL = with_ctes(CATEGORY_INDEXES_CTE, "SELECT * FROM indexes")


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return fm.prepare_requests(TripTables(spark, data_dir).requests())


PREPARED_REQUESTS_CTE = """
prepared AS (
  SELECT request_id, CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(pickup_hour AS INTEGER) AS pickup_hour, CAST(pickup_dayofweek AS INTEGER) AS pickup_dayofweek,
         CAST(VendorID AS INTEGER) AS VendorID, CAST(PULocationID AS INTEGER) AS PULocationID,
         CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CAST(coalesce(RatecodeID, 1) AS INTEGER) AS RatecodeID, CAST(coalesce(payment_type, 1) AS INTEGER) AS payment_type,
         0.0::DOUBLE AS congestion_surcharge, 0.0::DOUBLE AS Airport_fee, 0.0::DOUBLE AS cbd_congestion_fee
  FROM scoring_requests
)"""

PREPARE_REQUESTS_SQL = with_ctes(PREPARED_REQUESTS_CTE, "SELECT * FROM prepared")


def one_hot_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    indexes = category_indexes(spark, data_dir)
    return fm.one_hot_positions(prepare_requests(spark, data_dir), indexes)


_REQUEST_VALUES = "\n  UNION ALL ".join(
    f"SELECT request_id, '{c}' AS feature, CAST({c} AS INTEGER) AS value FROM prepared" for c in fm.CATEGORICAL
)

ONE_HOT_POSITIONS_SQL = with_ctes(
    CATEGORY_INDEXES_CTE
    + ",\nsizes AS (SELECT feature, CAST(count(*) AS INTEGER) AS block_size FROM indexes GROUP BY feature),"
    + PREPARED_REQUESTS_CTE
    + f""",
request_values AS (
  {_REQUEST_VALUES}
)""",
    """SELECT r.request_id, r.feature, r.value, coalesce(s.block_size, 0) AS block_size, i.idx AS hot_position
   FROM request_values r LEFT JOIN sizes s ON r.feature = s.feature
   LEFT JOIN indexes i ON r.feature = i.feature AND r.value = i.value""",
)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of the acceptable requests, with indexes learned on all valid trips."""
    feature_model = Pipeline(stages=fm.feature_stages()).fit(_valid_with_time(spark, data_dir))
    prepared = prepare_requests(spark, data_dir)
    accepted = prepared.where(fm.first_failed_check(prepared).isNull())
    return fm.feature_vectors(feature_model, accepted)


def rmse_of_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the stand-in prediction 4.0 + 3.0 * trip_distance over valid trips."""
    valid = valid_trips(TripTables(spark, data_dir).current())
    return fm.rmse(valid.withColumn("prediction", F.lit(4.0) + F.lit(3.0) * F.col("trip_distance")))


RMSE_OF_PREDICTIONS_SQL = with_ctes(
    VALID_TRIPS_CTE,
    """SELECT count(*) AS rows, sqrt(avg(power(total_amount - (4.0 + 3.0 * trip_distance), 2))) AS rmse
   FROM valid_trips""",
)
