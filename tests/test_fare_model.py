"""Fare model: split, indexing, encoding, training, persistence and request scoring.

Model tests train small forests (few shallow trees) to stay fast; the library default
of 100 trees of depth 6 is exercised by the registered training job.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tripmart.operators import fare_model as fm
from tripmart.operators.fare_promotion import contenders
from tripmart.operators.fare_ranges import learn_ranges, trips_as_requests
from tripmart.operators.validate import valid_trips
from tripmart.plans import fare_model as jobs
from tripmart.plans.fare_model import publish_fare_model, published_fare_model
from tripmart.schemas import REQUEST_SCHEMA, TRIP_COLUMNS
from tripmart.sources.trips import TripTables, with_row_place


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return fm.time_features(valid_trips(TripTables(spark, f"{data_root}/sf0.01").current())).cache()


@pytest.fixture(scope="module")
def small_model(trips):
    return fm.train_fare_model(trips, max_iter=8, max_depth=4)


def test_time_features(spark):
    df = spark.createDataFrame([("2025-11-02 23:59:59",), ("2025-11-08 00:00:00",)], "t string").select(
        F.to_timestamp_ntz("t").alias("tpep_pickup_datetime")
    )
    got = [(r.pickup_hour, r.pickup_dayofweek) for r in fm.time_features(df).collect()]
    assert got == [(23, 1), (0, 7)]  # a Sunday, then a Saturday


def test_split_is_complete_disjoint_and_reproducible(trips):
    split = fm.train_test_split(trips, (0.8, 0.2), 42)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    total = trips.count()
    assert counts["train"] + counts["test"] == total
    assert abs(counts["test"] / total - 0.2) <= 0.02
    dealt_anew = fm.train_test_split(trips.repartition(7), (0.8, 0.2), 42)
    assert dealt_anew.exceptAll(split).isEmpty() and split.exceptAll(dealt_anew).isEmpty()


def test_repeated_rows_are_drawn_one_by_one_and_keep_their_side(spark, scratch):
    path = os.path.join(scratch, "repeated")
    spark.range(0, 3000, 1, 3).selectExpr("1.5D as trip_distance", "id as VendorID").withColumn("VendorID", F.lit(1)).write.parquet(path)
    scan = with_row_place(spark.read.parquet(path))
    split = fm.train_test_split(scan, (0.8, 0.2), 7)
    assert split.columns == ["trip_distance", "VendorID", "split"]
    assert 450 < split.where("split = 'test'").count() < 750

    def sides(rows):
        drawn = rows.select("row_place", fm.row_draw(rows, 7).alias("draw"))
        return {r[0]: r[1] for r in drawn.collect()}

    assert len(sides(scan)) == 3000
    assert sides(scan.repartition(5)) == sides(scan)


def test_the_better_model_on_the_newest_month_is_published(trips, small_model):
    split = fm.train_test_split(trips)
    small = fm.fare_pipeline(max_iter=3, max_depth=3)
    current, candidate = contenders(split, small_model, small)
    assert (current.name, candidate.name) == ("current", "candidate") and current.published != candidate.published
    assert current.published == (current.rmse <= candidate.rmse) and current.rmse < current.baseline_rmse and candidate.rmse < candidate.baseline_rmse
    november = "tpep_pickup_datetime >= '2025-11-01'"
    assert current.test_rows == candidate.test_rows == split.where(f"split = 'test' and {november}").count()
    assert (current.train_rows, candidate.train_rows) == (split.where(f"split = 'train' and not {november}").count(), small_model.train_rows)
    # The candidate may still be in training when the comparison starts.
    assert [c.rmse for c in contenders(split, lambda: small_model, small)] == pytest.approx([current.rmse, candidate.rmse])
    untested = contenders(split.where(f"split = 'train' or not {november}"), small_model, small)
    assert [(c.rmse, c.baseline_rmse, c.published) for c in untested] == [(None, None, True), (None, None, False)]
    alone = contenders(split.where(november), small_model, small)
    assert [(c.name, c.published) for c in alone] == [("candidate", True)]


def test_a_published_model_takes_over_when_it_is_complete(spark, small_model, trips, scratch):
    with pytest.raises(FileNotFoundError):
        published_fare_model(spark, scratch)
    publish_fare_model(spark, scratch, small_model.model)
    publish_fare_model(spark, scratch, fm.fare_pipeline(max_iter=1, max_depth=1).fit(trips))
    assert published_fare_model(spark, scratch).stages[-1].getMaxDepth() == 1


def test_ranges_hold_their_share_of_totals(small_model):
    scored = fm.predict_fares(small_model.model, trips_as_requests(small_model.test, F.struct("total_amount", "trip_distance"))).select("request_id.*", "prediction")
    half = F.crc32(F.concat_ws(",", "total_amount", "trip_distance")) % 2 == 0
    ranged = learn_ranges(scored.where(half)).add_to(scored.where(~half))
    figures = ranged.selectExpr("avg(int(total_amount between low and high)) held", "min(int(prediction between low and high)) around", "avg(high - low) width", "percentile(total_amount, 0.95) - percentile(total_amount, 0.05) apart").first()
    assert 0.86 < figures["held"] < 0.94 and figures["around"] == 1 and figures["width"] < figures["apart"]
    assert learn_ranges(scored.limit(0)) is None


def test_range_and_promotion_jobs_follow_from_the_trained_model(spark, small_model, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "trained_model", lambda *_: small_model)
    monkeypatch.setattr(fm, "fare_pipeline", lambda: Pipeline(stages=[*fm.feature_stages(), fm.boosted_trees(3, 3, 0.3, 1)]))
    ranged = jobs.fare_prediction_ranges(spark, sf001)
    assert ranged.columns == [*TRIP_COLUMNS, "prediction", "low", "high"]
    figures = ranged.selectExpr("count(*) n", "avg(int(total_amount between low and high)) held", "min(int(prediction between low and high)) around").first()
    assert abs(figures["n"] / small_model.test_rows - 0.5) < 0.1 and 0.86 < figures["held"] < 0.94 and figures["around"] == 1
    rows = jobs.promote_fare_model(spark, sf001).collect()
    assert [r["model"] for r in rows] == ["current", "candidate"] and sum(r["published"] for r in rows) == 1
    assert rows[0]["test_rows"] == rows[1]["test_rows"] > 0 and all(r["rmse"] < r["baseline_rmse"] for r in rows)


def test_model_beats_the_mean_and_counts_add_up(small_model, trips):
    assert small_model.train_rows + small_model.test_rows == trips.count()
    assert small_model.rmse < small_model.baseline_rmse


def test_saved_model_predicts_identically(spark, small_model, scratch):
    path = os.path.join(scratch, "model")
    fm.save_model(small_model.model, path)
    fm.save_model(small_model.model, path)  # replacing an earlier model is allowed
    reloaded = fm.load_model(path)
    first = fm.predict_fares(small_model.model, small_model.test).withColumnRenamed("prediction", "before")
    diff = fm.predict_fares(reloaded, first).agg(F.max(F.abs(F.col("before") - F.col("prediction")))).first()[0]
    assert diff == 0.0


def test_category_index_ties_follow_text_order(spark):
    # Made-up rows: values 10 and 2 are equally frequent, 7 is the most frequent.
    rows = [(7,), (7,), (7,), (10,), (10,), (2,), (2,), (None,)]
    df = spark.createDataFrame(rows, "v int")
    for c in fm.CATEGORICAL:
        df = df.withColumn(c, F.col("v"))
    got = {
        r["value"]: r["idx"] for r in fm.category_indexes(df).where(F.col("feature") == "PULocationID").collect()
    }
    assert got == {7: 0, 10: 1, 2: 2}


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_requests_are_rejected_in_check_order_and_unseen_values_score(spark, small_model):
    # Made-up form submissions: one good request, one per failing check, one with unseen categories.
    import datetime

    at = datetime.datetime(2025, 12, 20, 10, 0, 0)
    good = [1, at, "s1", 1.0, 2.5, 12, 3, 1, 138, 230, None, None]
    variants = {
        1: {},
        2: {7: 3},
        3: {5: 24},
        4: {6: 0},
        5: {8: 266},
        6: {4: 0.0},
        7: {3: -1.0},
        8: {4: None},
        9: {3: None},
        10: {7: 3, 5: 24},
        11: {10: 99, 11: 42},
    }
    rows = []
    for request_id, change in variants.items():
        r = list(good)
        r[0] = request_id
        for i, v in change.items():
            r[i] = v
        rows.append(tuple(r))
    scored = {r["request_id"]: (r["rejected_check"], r["prediction"]) for r in fm.score_requests(small_model.model, _requests(spark, rows)).collect()}
    assert scored[1][0] is None and scored[1][1] is not None
    assert [scored[i][0] for i in range(2, 11)] == [
        "vendor", "hour", "weekday", "locations", "distance", "passengers", "distance", "passengers", "vendor"
    ]
    assert all(scored[i][1] is None for i in range(2, 11))
    assert scored[11][0] is None and scored[11][1] is not None  # unseen rate code and payment type


def test_feature_vectors_match_one_hot_positions(spark, trips, data_root):
    feature_model = Pipeline(stages=fm.feature_stages()).fit(trips)
    requests = fm.prepare_requests(TripTables(spark, f"{data_root}/sf0.01").requests())
    accepted = requests.where(fm.first_failed_check(requests).isNull())
    vectors = {r["request_id"]: r["features"] for r in fm.feature_vectors(feature_model, accepted).collect()}
    positions = fm.one_hot_positions(accepted, fm.category_indexes(trips)).collect()
    sizes = {}
    for p in positions:
        sizes[p["feature"]] = p["block_size"]
    offsets, start = {}, 5
    for c in fm.CATEGORICAL:
        offsets[c] = start
        start += sizes[c]
    for vec in vectors.values():
        assert len(vec) == start
    for p in positions:
        vec = vectors[p["request_id"]]
        block = vec[offsets[p["feature"]] : offsets[p["feature"]] + p["block_size"]]
        if p["hot_position"] is None:
            assert sum(block) == 0.0
        else:
            assert block[p["hot_position"]] == 1.0 and sum(block) == 1.0


def test_a_distance_that_is_no_number_still_scores(spark, small_model):
    # A made-up form submission.
    row = [1, datetime.datetime(2025, 12, 20, 10), "s1", 1.0, float("nan"), 12, 3, 1, 138, 230, None, None]
    scored = fm.score_requests(small_model.model, _requests(spark, [row])).collect()
    assert len(scored) == 1 and (scored[0]["rejected_check"] is None) == (scored[0]["prediction"] is not None)


def test_error_by_month_matches_brute_force(small_model):
    import math

    predictions = fm.predict_fares(small_model.model, small_model.test)
    month = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    got = {r["pickup_month"]: r for r in fm.error_by_group(predictions, month, "pickup_month", small_model.train_mean).collect()}
    pdf = predictions.select(month.alias("m"), "total_amount", "prediction").toPandas()
    assert sum(r["test_trips"] for r in got.values()) == small_model.test_rows
    for m, part in pdf.groupby("m"):
        residual = part["total_amount"] - part["prediction"]
        row = got[m]
        assert row["test_trips"] == len(part)
        assert math.isclose(row["mean_residual"], residual.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row["rmse"], math.sqrt((residual**2).mean()), rel_tol=1e-9)
        baseline = part["total_amount"] - small_model.train_mean
        assert math.isclose(row["baseline_rmse"], math.sqrt((baseline**2).mean()), rel_tol=1e-9)
        assert row["rmse"] >= abs(row["mean_residual"])


def test_residuals_by_borough_match_brute_force(spark, small_model, data_root):
    import math

    from tripmart.operators.dimensions import dim_zones

    zones = dim_zones(TripTables(spark, f"{data_root}/sf0.01").zone_lookup())
    predictions = fm.predict_fares(small_model.model, small_model.test)
    got = {r["borough_name"]: r for r in fm.residuals_by_borough(predictions, zones).collect()}
    pdf = predictions.select("PULocationID", "total_amount", "prediction").toPandas()
    pdf = pdf.merge(zones.toPandas(), left_on="PULocationID", right_on="location_id")
    assert sum(r["test_trips"] for r in got.values()) == small_model.test_rows
    for borough, part in pdf.groupby("borough_name"):
        residual = part["total_amount"] - part["prediction"]
        row = got[borough]
        assert row["test_trips"] == len(part)
        assert math.isclose(row["mean_residual"], residual.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row["rmse"], math.sqrt((residual**2).mean()), rel_tol=1e-9)
        assert row["rmse"] >= abs(row["mean_residual"])


def test_feature_importance_covers_every_slot(small_model):
    slots = fm.feature_importance(small_model.model)
    size = small_model.model.stages[-1].numFeatures
    assert [s[0] for s in slots] == list(range(size))
    assert [s[1] for s in slots[:5]] == fm.NUMERIC
    assert abs(sum(s[2] for s in slots) - 1.0) < 1e-9
    assert all(s[2] >= 0 for s in slots)


def test_streamed_scoring_equals_batch_and_survives_restart(spark, small_model, scratch):
    from tripmart.streaming import jobs as streams

    model_path = os.path.join(scratch, "model")
    fm.save_model(small_model.model, model_path)
    source, output, checkpoint = (os.path.join(scratch, d) for d in ("landing", "scored", "checkpoint"))
    # Made-up form submissions: good requests (one with its optional codes given) and one
    # with distance 0, which is rejected.
    rows = [
        (1, 1.0, 2.5, 9, 2, 1, 138, 236, None, None),
        (2, 2.0, 0.0, 9, 2, 1, 138, 236, None, None),
        (3, 1.0, 7.0, 18, 6, 2, 132, 230, 2, 1),
        (4, 1.0, 3.0, 12, 4, 2, 265, 48, None, None),
    ]
    requests = spark.createDataFrame([(r[0], None, "session-1", *r[1:]) for r in rows], REQUEST_SCHEMA)
    requests.where("request_id <= 2").write.parquet(os.path.join(source, "part-a"))

    def run() -> None:
        stream = streams.request_stream(spark, os.path.join(source, "*"))
        query = streams.start_request_scoring(stream, model_path, output, checkpoint)
        query.awaitTermination()
        assert query.exception() is None

    run()
    requests.where("request_id > 2").write.parquet(os.path.join(source, "part-b"))
    run()
    run()  # a restart with nothing new adds nothing
    got = sorted(tuple(r) for r in spark.read.parquet(output).select("request_id", "rejected_check", "prediction").collect())
    want = sorted(tuple(r) for r in fm.score_requests(fm.load_model(model_path), requests).collect())
    assert got == want
    assert [g[0] for g in got] == [1, 2, 3, 4]
    assert [g[1] for g in got] == [None, "distance", None, None]
