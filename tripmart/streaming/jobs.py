"""Structured Streaming jobs: ingest trips as files arrive, keep running figures, score requests.

Sources are file streams over a landing folder (new Parquet files are picked up once,
their offsets recorded in the checkpoint). Sinks are exactly-once:

* fact and quarantine rows go through ``foreachBatch`` into one folder per batch id,
  written in overwrite mode, so a batch replayed after a failure rewrites the same folder;
* running aggregates keep their state in the checkpoint and rewrite their (small,
  calendar- or manifest-bounded) result table on every batch;
* scored requests use the Parquet file sink, whose commit log makes it exactly-once.

No watermark is set on the running aggregates: late rows must count however late they
are, and the state is bounded by the number of groups (pickup dates in the warehouse
period times 24 hours; delivered files), not by the number of rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.rules import is_valid
from tripmart.operators import fare_model as fm
from tripmart.operators.facts import fact_trips
from tripmart.plans.sql_parts import FACT_SELECT, VALID_CONDITION
from tripmart.schemas import FACT_COLUMNS, RAW_TRIP_SCHEMA, REQUEST_SCHEMA, TRIP_COLUMNS
from tripmart.session import job_dir


# Files per micro-batch: a feed drops a month as many part files, and each batch has fixed
# costs (planning, a commit, rewriting the running tables), so batches take many files.
FILES_PER_BATCH = 100

# Files count however old their timestamp: without this, Spark skips files more than a week
# older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def trip_stream(spark: SparkSession, source: str, glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw trip records arriving as Parquet files in ``source``, with the declared schema."""
    return (
        spark.readStream.schema(RAW_TRIP_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source)
    )


def request_stream(spark: SparkSession, source: str, glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source)
    )


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))


def start_trip_ingest(trips: DataFrame, facts_root: str, quarantine_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate each batch; append fact rows (with delivery_id) and quarantine rejected raw rows."""

    def process(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_ok", is_valid()).persist()
        valid = flagged.where(F.col("_ok"))
        _write_batch(fact_trips(valid, carry=("delivery_id",)), facts_root, batch_id)
        _write_batch(flagged.where(~F.col("_ok")).select(*TRIP_COLUMNS, "delivery_id"), quarantine_root, batch_id)
        flagged.unpersist()

    writer = trips.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_revenue(trips: DataFrame) -> DataFrame:
    """Running trips and revenue per pickup date and hour over valid rows."""
    pickup = F.col("tpep_pickup_datetime")
    return (
        trips.where(is_valid())
        .groupBy(F.to_date(pickup).alias("pickup_date"), F.hour(pickup).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def delivery_quality(trips: DataFrame) -> DataFrame:
    """Running rows, valid rows and invalid rows per delivered file."""
    ok = is_valid()
    return (
        trips.groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("valid_rows"))
        .withColumn("invalid_rows", F.col("rows") - F.col("valid_rows"))
    )


def start_running_table(aggregate: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the aggregate's current result (complete mode, rewritten per batch)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_request_scoring(requests: DataFrame, model_path: str, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score arriving requests with the saved model into a Parquet file sink."""
    model = fm.load_model(model_path)
    scored = fm.score_requests(model, requests)
    writer = scored.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# Jobs over an input folder -----------------------------------------------------------------


def _arriving(data_dir: str, table: str) -> str:
    """What a stream watches for ``table``: its file, its folder of part files, or several of either."""
    return os.path.join(data_dir, f"{table}*.parquet")


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "stream_ingest")
    facts, quarantine = os.path.join(root, "facts"), os.path.join(root, "quarantine")
    stream = trip_stream(spark, _arriving(data_dir, "trip_records"), glob="*")
    _run(start_trip_ingest(stream, facts, quarantine, os.path.join(root, "checkpoint")))
    return spark.read.parquet(facts).select("delivery_id", *FACT_COLUMNS)


STREAM_INGEST_TRIPS_SQL = f"SELECT delivery_id, {FACT_SELECT} FROM trip_records WHERE {VALID_CONDITION}"


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "stream_hourly_revenue")
    table = os.path.join(root, "hourly_revenue")
    stream = trip_stream(spark, _arriving(data_dir, "trip_records"), glob="*")
    _run(start_running_table(hourly_revenue(stream), table, os.path.join(root, "checkpoint")))
    return spark.read.parquet(table)


STREAM_HOURLY_REVENUE_SQL = f"""SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips, sum(total_amount) AS revenue
FROM trip_records WHERE {VALID_CONDITION} GROUP BY 1, 2
"""


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "stream_delivery_quality")
    table = os.path.join(root, "delivery_quality")
    stream = trip_stream(spark, _arriving(data_dir, "trip_records"), glob="*")
    _run(start_running_table(delivery_quality(stream), table, os.path.join(root, "checkpoint")))
    return spark.read.parquet(table)


STREAM_DELIVERY_QUALITY_SQL = f"""SELECT delivery_id, count(*) AS rows, count(*) FILTER (WHERE {VALID_CONDITION}) AS valid_rows,
       count(*) - count(*) FILTER (WHERE {VALID_CONDITION}) AS invalid_rows
FROM trip_records GROUP BY delivery_id
"""


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripmart.plans.fare_model import trained_model

    root = job_dir(spark, "stream_score_requests")
    model_path = os.path.join(root, "model")
    fm.save_model(trained_model(spark, data_dir).model, model_path)
    output = os.path.join(root, "scored")
    stream = request_stream(spark, _arriving(data_dir, "scoring_requests"), glob="*")
    _run(start_request_scoring(stream, model_path, output, os.path.join(root, "checkpoint")))
    return spark.read.parquet(output).select("request_id", "rejected_check", "prediction")


