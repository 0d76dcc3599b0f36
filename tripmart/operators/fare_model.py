"""The fare model: features, split, gradient-boosted trees, evaluation and batch scoring.

The model predicts ``total_amount`` from five numeric inputs and one-hot blocks of six
categorical inputs. Categories are indexed by frequency on the training rows (most
frequent first, ties by the value's text); values never seen in training, and NULL, get
an all-zero block. Everything runs as Spark ML stages over DataFrames: the indexers
fit all six columns in one pass, and the trees (``operators.boosting``) are trained on cached, binned data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripmart.functions.rules import request_audit_checks
from tripmart.operators.boosting import BoostedTrees
from tripmart.operators.quality import audit_trips, raise_on_violations
from tripmart.session import ensure_checkpoint_dir
from tripmart.schemas import ROW_PLACE, TRIP_COLUMNS

CATEGORICAL = ["RatecodeID", "payment_type", "PULocationID", "DOLocationID", "pickup_hour", "pickup_dayofweek"]
NUMERIC = ["passenger_count", "trip_distance", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]
FEES = ["congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]
LABEL = "total_amount"

# Library defaults: 100 trees of depth 6, step 0.1, squared loss.
DEFAULT_TREES = 100
DEFAULT_DEPTH = 6
DEFAULT_STEP = 0.1
DEFAULT_SEED = 42

# Partitions of the cached training rows; raise it with the input, to about 128 MB each.
TRAINING_PARTITIONS = 16


def time_features(trips: DataFrame) -> DataFrame:
    """Adds pickup_hour (0-23) and pickup_dayofweek (1 = Sunday ... 7 = Saturday)."""
    pickup = F.col("tpep_pickup_datetime")
    return trips.withColumn("pickup_hour", F.hour(pickup).cast("int")).withColumn(
        "pickup_dayofweek", F.dayofweek(pickup).cast("int")
    )


def train_test_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``split`` ('train' or 'test'): each row independently, test with probability w1/(w0+w1).

    The draw is ``row_draw``'s, so the same stored rows and seed give the same assignment however
    the input is partitioned; ``row_place`` is dropped afterwards.
    """
    share = weights[0] / (weights[0] + weights[1])
    side = F.when(row_draw(df, seed) < share, F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("split", side).drop(ROW_PLACE)


def row_draw(df: DataFrame, seed: int) -> Column:
    """A number from 0 to below 1 for each row, from the seed, the row's trip columns and its place.

    With the column ``row_place`` (``sources.trips.with_row_place``) repeated rows are drawn
    independently of each other; without it they share their number.
    """
    trip = [c for c in TRIP_COLUMNS if c in df.columns] or [c for c in df.columns if c != ROW_PLACE]
    place = [ROW_PLACE] if ROW_PLACE in df.columns else []
    return F.pmod(F.xxhash64(F.lit(seed), *place, *trip), F.lit(1 << 30)) / F.lit(float(1 << 30))


def model_input_stage() -> SQLTransformer:
    """First pipeline stage: categories as int (so 3 and 3.0 are one value), numbers as double,
    missing fees and NaN as 0.0, written to ``feat_*`` columns so the input columns stay untouched.

    Being a stage, it is saved with the model, so scoring applies exactly the same cleaning.
    """
    parts = [f"CAST({c} AS INT) AS feat_{c}" for c in CATEGORICAL]
    for c in NUMERIC:
        value = f"NANVL(CAST({c} AS DOUBLE), 0.0D)"
        parts.append(f"{'COALESCE(' + value + ', 0.0D)' if c in FEES else value} AS feat_{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def feature_stages() -> list:
    """Indexers, one-hot encoders and the assembler, in model order."""
    categorical = [f"feat_{c}" for c in CATEGORICAL]
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_ohe" for c in CATEGORICAL]
    return [
        model_input_stage(),
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True),
        VectorAssembler(inputCols=[f"feat_{c}" for c in NUMERIC] + encoded, outputCol="features"),
    ]


INTERNAL_COLUMNS = (
    [f"feat_{c}" for c in CATEGORICAL + NUMERIC]
    + [f"{c}_idx" for c in CATEGORICAL]
    + [f"{c}_ohe" for c in CATEGORICAL]
    + ["features"]
)


# What the trees read: the numbers and the category indexes behind the one-hot blocks.
TREE_NUMBERS = [f"feat_{c}" for c in NUMERIC]
TREE_CATEGORIES = [f"{c}_idx" for c in CATEGORICAL]


def boosted_trees(trees: int, depth: int, step: float, seed: int) -> BoostedTrees:
    return BoostedTrees(
        numberCols=TREE_NUMBERS,
        categoryCols=TREE_CATEGORIES,
        labelCol=LABEL,
        maxIter=trees,
        maxDepth=depth,
        stepSize=step,
        seed=seed,
    )


def fare_pipeline(max_iter: int = DEFAULT_TREES, max_depth: int = DEFAULT_DEPTH, step: float = DEFAULT_STEP, seed: int = DEFAULT_SEED) -> Pipeline:
    return Pipeline(stages=[*feature_stages(), boosted_trees(max_iter, max_depth, step, seed)])


def rmse(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: rows and the root mean squared error of ``prediction`` against ``label``."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"),
    )


def spread(df: DataFrame, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Deal the training rows over ``partitions`` by content, whatever the cluster or file layout.

    Boosting makes many passes over its cached input, one task per partition, and samples its
    split candidates by partition, so a fixed number keeps the model the same on any cluster.
    """
    return df.repartition(partitions, *df.columns)


@dataclass
class TrainedFareModel:
    model: PipelineModel
    train_rows: int
    test_rows: int
    rmse: float
    baseline_rmse: float
    test: DataFrame
    train_mean: float | None = None


def train_fare_model(
    valid_with_time: DataFrame,
    max_iter: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
    step: float = DEFAULT_STEP,
    seed: int = DEFAULT_SEED,
    strict_audit: bool = True,
    partitions: int = TRAINING_PARTITIONS,
) -> TrainedFareModel:
    """Audit, split, fit on the training rows only, and evaluate on the test rows.

    ``valid_with_time`` is validated trips with time features; rows whose amount is not a
    number are left out. The strict audit stops on
    the first non-zero check. The split is cached for the trees, the counts and the evaluation,
    and released afterwards; the returned test rows are drawn again, with the same outcome.
    """
    # Boosting checkpoints its running predictions every ten trees when a checkpoint
    # folder is set, which keeps the lineage short enough to recompute a lost executor's work.
    ensure_checkpoint_dir(valid_with_time.sparkSession)
    valid_with_time = valid_with_time.where(~F.isnan(LABEL))
    if strict_audit:
        raise_on_violations(audit_trips(valid_with_time), ["check_name"], "invalid_rows", order_col="check_no")
    drawn = train_test_split(valid_with_time, seed=seed)
    split = spread(drawn, partitions).persist()
    try:
        found = fit_and_evaluate(split, fare_pipeline(max_iter, max_depth, step, seed))
    finally:
        split.unpersist()
    found.test = drawn.where(F.col("split") == "test").drop("split")
    return found


def fit_and_evaluate(split: DataFrame, pipeline: Pipeline) -> TrainedFareModel:
    """Fit on the rows whose ``split`` is 'train' and measure the error on those of 'test'."""
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = pipeline.fit(train)
    stats = split.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean")).collect()
    by_split = {r["split"]: r for r in stats}
    train_rows = int(by_split["train"]["n"]) if "train" in by_split else 0
    test_rows = int(by_split["test"]["n"]) if "test" in by_split else 0
    train_mean = by_split["train"]["mean"] if "train" in by_split else None
    evaluation = errors_of(model, test, train_mean)
    return TrainedFareModel(model, train_rows, test_rows, evaluation["rmse"], evaluation["baseline_rmse"], test, train_mean)


def errors_of(model: PipelineModel, test: DataFrame, train_mean: float | None) -> Row:
    """Rows of ``test``, the model's RMSE on them and that of predicting ``train_mean``; both None without rows."""
    return model.transform(test).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col(LABEL) - F.lit(train_mean), 2))).alias("baseline_rmse"),
    ).first()


def error_by_group(predictions: DataFrame, group: F.Column, group_name: str, train_mean: float | None = None) -> DataFrame:
    """Per group of scored rows: rows, mean residual (label - prediction) and RMSE; given the
    training mean, also the RMSE of predicting it, so a group's error can be judged against it.

    One grouped aggregation of a few sums per group, combined map-side.
    """
    residual = F.col(LABEL) - F.col("prediction")
    figures = [
        F.count(F.lit(1)).alias("test_trips"),
        F.avg(residual).alias("mean_residual"),
        F.sqrt(F.avg(F.pow(residual, 2))).alias("rmse"),
    ]
    if train_mean is not None:
        baseline = F.col(LABEL) - F.lit(float(train_mean))
        figures.append(F.sqrt(F.avg(F.pow(baseline, 2))).alias("baseline_rmse"))
    return predictions.groupBy(group.alias(group_name)).agg(*figures)


def residuals_by_borough(predictions: DataFrame, zones: DataFrame) -> DataFrame:
    """Test rows, mean residual and RMSE per pickup borough; ``zones`` is the zone dimension."""
    pickup = zones.select(F.col("location_id").alias("PULocationID"), "borough_name")
    return error_by_group(predictions.join(pickup, "PULocationID"), F.col("borough_name"), "borough_name")


def save_model(model: PipelineModel, uri: str) -> None:
    """Save the whole pipeline, replacing any earlier one at ``uri``."""
    model.write().overwrite().save(uri)


def load_model(uri: str) -> PipelineModel:
    return PipelineModel.load(uri)


def predict_fares(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``prediction``; feature columns the model builds internally are dropped again."""
    return model.transform(df).drop(*INTERNAL_COLUMNS)


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Model input rows from form requests; rate and payment default to 1, fees are 0.0."""
    return requests.select(
        "request_id",
        F.col("passenger_count").cast("double").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
        F.col("pickup_dayofweek").cast("int").alias("pickup_dayofweek"),
        F.col("VendorID").cast("int").alias("VendorID"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.coalesce(F.col("RatecodeID").cast("int"), F.lit(1)).alias("RatecodeID"),
        F.coalesce(F.col("payment_type").cast("int"), F.lit(1)).alias("payment_type"),
        F.lit(0.0).alias("congestion_surcharge"),
        F.lit(0.0).alias("Airport_fee"),
        F.lit(0.0).alias("cbd_congestion_fee"),
    )


def first_failed_check(prepared: DataFrame) -> F.Column:
    """The first failing input check of a request, or NULL; a NULL distance or passenger count fails."""
    checks = request_audit_checks()
    missing = {"distance": F.col("trip_distance").isNull(), "passengers": F.col("passenger_count").isNull()}
    reason = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        failed = F.coalesce(cond, F.lit(False))
        if name in missing:
            failed = failed | missing[name]
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """(request_id, rejected_check, prediction) for every request; rejected ones get no prediction.

    Accepted and rejected requests stay in one DataFrame: the model scores every row and
    the prediction is kept only where no check failed, so nothing is split or collected.
    """
    prepared = prepare_requests(requests)
    prepared = prepared.withColumn("rejected_check", first_failed_check(prepared))
    # Rejected rows still pass through the assembler, so give them harmless numbers.
    safe = prepared.withColumn("passenger_count", F.coalesce("passenger_count", F.lit(0.0))).withColumn(
        "trip_distance", F.coalesce("trip_distance", F.lit(0.0))
    )
    scored = model.transform(safe)
    return scored.select(
        "request_id",
        "rejected_check",
        F.when(F.col("rejected_check").isNull(), F.col("prediction")).alias("prediction"),
    )


def category_indexes(valid_with_time: DataFrame) -> DataFrame:
    """(feature, value, rows, idx): frequency index of each categorical input over all rows.

    One aggregation over (feature, value) pairs: each row contributes six pairs through
    an ``inline`` of a six-element array, combined map-side, so the shuffle carries at most
    one row per distinct value per task. Ranking runs on the aggregate only.
    """
    pairs = valid_with_time.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("value")) for c in CATEGORICAL]))
    ).where(F.col("value").isNotNull())
    counts = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("feature").orderBy(F.col("rows").desc(), F.col("value").cast("string").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def one_hot_positions(prepared_requests: DataFrame, indexes: DataFrame) -> DataFrame:
    """(request_id, feature, value, block_size, hot_position) per request and categorical input.

    ``indexes`` holds one row per category value seen in valid trips; the validation
    rules bound those values (rate and payment codes 1-6, locations 1-265, hours 0-23,
    weekdays 1-7), so the table has at most 573 rows and is broadcast.
    """
    sizes = indexes.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("block_size"))
    per_feature = prepared_requests.select(
        "request_id",
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("value")) for c in CATEGORICAL])),
    )
    return (
        per_feature.join(F.broadcast(sizes), "feature", "left")
        .join(F.broadcast(indexes.select("feature", "value", F.col("idx").alias("hot_position"))), ["feature", "value"], "left")
        .select(
            "request_id",
            "feature",
            "value",
            F.coalesce(F.col("block_size"), F.lit(0)).cast("int").alias("block_size"),
            F.col("hot_position").cast("int"),
        )
    )


def feature_vectors(feature_model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """(request_id, features as array<double>) from fitted feature stages."""
    return feature_model.transform(prepared).select(
        "request_id", vector_to_array("features").alias("features")
    )


def feature_importance(model: PipelineModel) -> list[tuple[int, str, float]]:
    """(slot, name, importance) for every feature slot of a fitted fare pipeline."""
    indexer = model.stages[1]
    names = list(NUMERIC)
    for c, labels in zip(CATEGORICAL, indexer.labelsArray):
        names += [f"{c}={v}" for v in labels]
    weights = model.stages[-1].featureImportances.toArray()
    return [(i, names[i] if i < len(names) else f"slot_{i}", float(w)) for i, w in enumerate(weights)]
