"""Sinks: the raw zone, the validated dataset and the warehouse tables.

All tables are Parquet folders addressed by path (any Hadoop URI). Writes that replace
one month use dynamic partition overwrite, so only the partitions present in the new
data are replaced. Appends select the target's columns by name before writing, so a
projection in a different column order cannot shift values between columns.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import TRIP_COLUMNS


def path_exists(spark: SparkSession, uri: str) -> bool:
    """True when ``uri`` exists, checked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(conf).exists(path)


def write_validated(df: DataFrame, uri: str, more: tuple[str, ...] = ()) -> None:
    """Overwrite the validated dataset (all trip columns kept, and those named in ``more``)."""
    df.select(*TRIP_COLUMNS, *more).write.mode("overwrite").parquet(uri)


def write_month_partitions(df: DataFrame, uri: str, partition_col: str = "source_month") -> None:
    """Replace exactly the ``partition_col`` partitions present in ``df``; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(uri)
    )


# Ledger of applied deliveries -------------------------------------------------------------
#
# A table kept by source month notes in <table>/_deliveries which delivery each month holds.
# Readers of the table skip the folder, since its name starts with an underscore.


def applied_deliveries(spark: SparkSession, table: str) -> dict[str, int]:
    """The delivery that each month of ``table`` was last built from."""
    ledger = os.path.join(table, "_deliveries")
    if not path_exists(spark, ledger):
        return {}
    rows = spark.read.parquet(ledger).groupBy("source_month").agg(F.max_by("delivery_id", "applied_at").alias("delivery_id"))
    return {r["source_month"]: r["delivery_id"] for r in rows.collect()}


def note_deliveries(spark: SparkSession, table: str, months: dict[str, int]) -> None:
    """Note the deliveries that ``months`` of ``table`` now hold; call it once their rows are written."""
    rows = spark.createDataFrame(list(months.items()), "source_month string, delivery_id bigint")
    rows.withColumn("applied_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(os.path.join(table, "_deliveries"))


def read_partitioned(spark: SparkSession, uri: str, schema_cols: list[str]) -> DataFrame:
    return spark.read.parquet(uri).select(*schema_cols)


def max_trip_id(spark: SparkSession, target: str) -> int:
    """The largest trip_id in the fact table at ``target``; 0 when the table is absent or empty."""
    if not path_exists(spark, target):
        return 0
    value = spark.read.parquet(target).agg(F.max("trip_id")).first()[0]
    return int(value or 0)


def append_by_name(df: DataFrame, target: str, columns: list[str]) -> None:
    """Append ``df`` to the Parquet table at ``target``, columns matched by name."""
    df.select(*columns).write.mode("append").parquet(target)


# The fact table's folder layout: one partition per pickup month (yyyyMM as int).
FACT_PARTITION = "pickup_month"


def pickup_month_of(date_key: Column) -> Column:
    """yyyyMM of a yyyyMMdd date key, the fact table's partition value."""
    return F.floor(date_key / 100).cast("int")


def write_fact_table(facts: DataFrame, uri: str) -> None:
    """Replace the fact table at ``uri``, one folder per pickup month, rows ordered by date.

    Rows are not shuffled for the layout: each task already holds mostly one delivery's
    month, so it writes one or two files. Inside each task the rows are sorted by month,
    date and minute, so the writer needs no extra sort and each Parquet row group covers a
    narrow date range for row-group skipping within a month.
    """
    (
        facts.withColumn(FACT_PARTITION, pickup_month_of(F.col("pickup_date_key")))
        .sortWithinPartitions(FACT_PARTITION, "pickup_date_key", "pickup_time_key")
        .write.mode("overwrite")
        .partitionBy(FACT_PARTITION)
        .parquet(uri)
    )


def fact_rows_between(facts: DataFrame, first_date_key: int, last_date_key: int) -> DataFrame:
    """Fact rows picked up between two yyyyMMdd keys, both included.

    The same bound is stated on the partition column too, so a scan of the fact table reads
    only the month folders in range, and the row groups of those months by their date range.
    """
    key = F.col("pickup_date_key")
    month = F.col(FACT_PARTITION)
    return facts.where(
        month.between(first_date_key // 100, last_date_key // 100) & key.between(first_date_key, last_date_key)
    )


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 20_000, max_connections: int = 8) -> None:
    """Append ``df`` to a database table over JDBC in batches; connections are capped."""
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    out.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read a database table; with ``partition_column`` (a numeric key such as trip_id) the read
    is split into ``num_partitions`` key ranges read in parallel, instead of one task.

    The range bounds come from one MIN/MAX query; they only shape the ranges, so rows outside
    them (added meanwhile) still land in the first or last range.
    """
    props = properties or {}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def table_path(root: str, table: str) -> str:
    return os.path.join(root, table)


def overwrite_partition(df: DataFrame, root: str, column: str, value: str) -> None:
    """Replace the single partition ``column=value`` of the table at ``root`` with ``df``.

    The partition folder is written as a whole (an empty ``df`` leaves an empty partition),
    so a month whose newer delivery has no valid rows ends up with no rows.
    """
    df.drop(column).write.mode("overwrite").parquet(os.path.join(root, f"{column}={value}"))


def partition_complete(spark: SparkSession, root: str, column: str, value: str) -> bool:
    """True when the partition folder was fully written (its job left a _SUCCESS marker)."""
    return path_exists(spark, os.path.join(root, f"{column}={value}", "_SUCCESS"))


# Published warehouse runs -----------------------------------------------------------------
#
# A refresh writes every table of a run under <root>/runs/<run_id>/<table> and, only after
# the run's audits pass, appends one row to <root>/_published. Readers take the newest
# published run, so a failed or interrupted refresh never replaces the tables readers see.


def new_run_id() -> str:
    """Run ids sort by the time they were made."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_path(root: str, run_id: str, table: str) -> str:
    return os.path.join(root, "runs", run_id, table)


def publish_run(spark: SparkSession, root: str, run_id: str) -> None:
    marker = spark.range(1).select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("published_at"))
    marker.coalesce(1).write.mode("append").parquet(os.path.join(root, "_published"))


def published_run(spark: SparkSession, root: str) -> str | None:
    """The newest published run id, or None when nothing was published yet."""
    marker = os.path.join(root, "_published")
    if not path_exists(spark, marker):
        return None
    return spark.read.parquet(marker).agg(F.max("run_id")).first()[0]


def read_warehouse(spark: SparkSession, root: str, table: str, run_id: str | None = None) -> DataFrame:
    """A table of one published warehouse run, by default the newest."""
    run_id = run_id or published_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published warehouse run under {root}")
    return spark.read.parquet(run_path(root, run_id, table))
