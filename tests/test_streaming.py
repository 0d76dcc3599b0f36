"""Streaming jobs survive a stop and restart without losing or repeating rows.

The test lands the sf0.001 trip records as several files (one per delivery) in a new
folder: half of them before the first run, the rest before the restart.
"""

from __future__ import annotations

import os
import time
from collections import Counter
from types import SimpleNamespace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart.functions.rules import is_valid
from tripmart.operators import fare_model as fm
from tripmart.operators.facts import fact_trips
from tripmart.plans import fare_model as fare_jobs
from tripmart.schemas import FACT_COLUMNS, RAW_TRIP_SCHEMA, REQUEST_SCHEMA
from tripmart.sources.trips import scan_trips
from tripmart.streaming import jobs


def _land(table, delivery_ids, folder):
    """Write each delivery's rows as one Parquet file, as a feed would drop them."""
    for d in delivery_ids:
        part = table.filter(pc.equal(table["delivery_id"], d))
        pq.write_table(part, os.path.join(folder, f"trips-{d}.parquet"))


def _bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_ingest_and_running_tables_across_restart(spark, tiny, scratch):
    raw = scan_trips(spark, f"{tiny}/trip_records.parquet")
    deliveries = sorted(r[0] for r in raw.select("delivery_id").distinct().collect())
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    facts, quarantine = os.path.join(scratch, "facts"), os.path.join(scratch, "quarantine")
    hourly, quality = os.path.join(scratch, "hourly"), os.path.join(scratch, "quality")
    checkpoints = {k: os.path.join(scratch, f"checkpoint-{k}") for k in ("ingest", "hourly", "quality")}

    def run_all():
        stream = jobs.trip_stream(spark, source, files_per_batch=1)
        for query in (
            jobs.start_trip_ingest(stream, facts, quarantine, checkpoints["ingest"]),
            jobs.start_running_table(jobs.hourly_revenue(stream), hourly, checkpoints["hourly"]),
            jobs.start_running_table(jobs.delivery_quality(stream), quality, checkpoints["quality"]),
        ):
            query.awaitTermination()
            assert query.exception() is None

    table = pq.read_table(f"{tiny}/trip_records.parquet")
    _land(table, deliveries[:3], source)
    run_all()
    _land(table, deliveries[3:], source)
    month_ago = time.time() - 30 * 86400
    for d in deliveries[3:]:  # files that keep an old timestamp count like any other
        os.utime(os.path.join(source, f"trips-{d}.parquet"), (month_ago, month_ago))
    run_all()
    run_all()  # a restart with nothing new changes nothing

    want_facts = _bag(fact_trips(raw.where(is_valid()), carry=("delivery_id",)), ["delivery_id", *FACT_COLUMNS])
    assert _bag(spark.read.parquet(facts), ["delivery_id", *FACT_COLUMNS]) == want_facts
    assert spark.read.parquet(quarantine).count() == raw.where(~is_valid()).count()

    batch_hourly = _bag(jobs.hourly_revenue(raw), ["pickup_date", "hour", "trips"])
    assert _bag(spark.read.parquet(hourly), ["pickup_date", "hour", "trips"]) == batch_hourly
    batch_quality = _bag(jobs.delivery_quality(raw), ["delivery_id", "rows", "valid_rows", "invalid_rows"])
    assert _bag(spark.read.parquet(quality), ["delivery_id", "rows", "valid_rows", "invalid_rows"]) == batch_quality


@pytest.fixture()
def folder_table(spark, scratch):
    """Made-up trips stored as a folder of part files: of each delivery's 20 rows 15 are valid."""
    values = {
        "VendorID": "1", "tpep_pickup_datetime": "timestamp_ntz'2025-10-03 08:30:00'", "tpep_dropoff_datetime": "timestamp_ntz'2025-10-03 08:50:00'",
        "passenger_count": "1", "trip_distance": "if(id % 4 = 0, 0, 2.5)", "RatecodeID": "1", "store_and_fwd_flag": "'N'", "PULocationID": "138",
        "DOLocationID": "230", "payment_type": "1", "delivery_id": "id div 20",
    }
    columns = [F.expr(values.get(f.name, "1.5")).cast(f.dataType).alias(f.name) for f in RAW_TRIP_SCHEMA.fields]
    spark.range(0, 40, 1, 4).select(*columns).write.parquet(os.path.join(scratch, "trip_records.parquet"))
    return scratch


def test_ingest_reads_a_table_stored_as_a_folder(spark, folder_table):
    assert jobs.stream_ingest_trips(spark, folder_table).count() == 30


def test_hourly_revenue_reads_a_table_stored_as_a_folder(spark, folder_table):
    rows = jobs.stream_hourly_revenue(spark, folder_table).collect()
    assert [(r["hour"], r["trips"], r["revenue"]) for r in rows] == [(8, 30, 45.0)]


def test_delivery_quality_reads_a_table_stored_as_a_folder(spark, folder_table):
    rows = jobs.stream_delivery_quality(spark, folder_table).orderBy("delivery_id").collect()
    assert [tuple(r) for r in rows] == [(0, 20, 15, 5), (1, 20, 15, 5)]


def test_request_scoring_reads_a_table_stored_as_a_folder(spark, folder_table, monkeypatch):
    trips = fm.time_features(scan_trips(spark, os.path.join(folder_table, "trip_records.parquet")))
    model = fm.fare_pipeline(max_iter=1, max_depth=1).fit(trips)
    monkeypatch.setattr(fare_jobs, "trained_model", lambda *_: SimpleNamespace(model=model))
    # Made-up form submissions; the second has no distance.
    rows = [(i, None, "session-1", 1.0, distance, 9, 2, 1, 138, 230, None, None) for i, distance in ((1, 2.5), (2, 0.0))]
    spark.createDataFrame(rows, REQUEST_SCHEMA).repartition(2).write.parquet(os.path.join(folder_table, "scoring_requests.parquet"))
    scored = jobs.stream_score_requests(spark, folder_table).orderBy("request_id").collect()
    assert [(r["request_id"], r["rejected_check"], r["prediction"]) for r in scored] == [(1, None, pytest.approx(1.5)), (2, "distance", None)]
