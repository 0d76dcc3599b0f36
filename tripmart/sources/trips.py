"""Raw trip deliveries: declared-schema scans and the choice of the current delivery per month.

A month can be delivered more than once; the delivery with the latest ``delivered_at``
(ties: the larger ``delivery_id``) supersedes the others. Rows of superseded deliveries are
ignored by validation, loading and reporting.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.sizing import collect_if_small, row_count_at_most
from tripmart.schemas import DELIVERY_SCHEMA, RAW_TRIP_SCHEMA, REQUEST_SCHEMA, ROW_PLACE, TRIP_COLUMNS, ZONE_LOOKUP_SCHEMA

# Upper bound on manifest rows that may be broadcast: one row per delivered monthly file.
MAX_BROADCAST_DELIVERIES = 100_000
# Upper bound on manifest rows handed to Spark as literal arrays (a plan constant).
MAX_INLINE_DELIVERIES = 10_000
# The only accepted spelling of a time stored as text.
CLOCK_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def scan_trips(spark: SparkSession, uri: str) -> DataFrame:
    """Read raw trip records with the declared schema; column names match case-insensitively.

    ``uri`` is any Hadoop path (local, HDFS, s3a with the session's ``fs.s3a.*`` settings),
    a single file or a folder of monthly files.
    """
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(uri)


def with_row_place(scan: DataFrame) -> DataFrame:
    """Adds ``row_place``, a number for each row from its file's name and its position in that file.

    Repeated rows get different numbers, and a row keeps its own however the files are split among
    tasks, filtered or read again. ``scan`` must be a plain read of stored files.
    """
    return scan.withColumn(ROW_PLACE, F.xxhash64("_metadata.file_name", "_metadata.row_index"))


def _converted(value: Column, stored: T.DataType, declared: T.DataType) -> Column:
    """``value`` in the declared type; NULL where it has no exact counterpart there."""
    if stored == declared:
        return value
    if isinstance(stored, T.StringType) and isinstance(declared, T.TimestampNTZType):
        return F.when(value.rlike(CLOCK_TEXT), value.try_cast(declared))
    if isinstance(stored, T.FractionalType) and isinstance(declared, T.IntegralType):
        whole = (value == F.rint(value)) & (value >= -(2.0**63)) & (value < 2.0**63)
        return F.when(whole, value.try_cast(declared))
    return value.try_cast(declared)


def to_declared_schema(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """``df``'s columns in ``schema``'s order and types, matched by name ignoring case.

    A declared column the input lacks (a fee added in later years) becomes NULL; input
    columns the schema does not declare are dropped, except those named in ``keep``. No
    stored value stops the job: a text that is not exactly ``yyyy-MM-dd HH:mm:ss`` or names
    no real time, and a number that is fractional, NaN or too large for an integer column,
    become NULL, so that the rules reject the row.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        stored = present.get(field.name.lower())
        value = F.lit(None).cast(field.dataType) if stored is None else _converted(F.col(stored.name), stored.dataType, field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns, *keep)


def scan_mixed_trip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read trip files whose stored column types or names differ between deliveries.

    Monthly feeds change over the years (a count stored as double, an int stored as long,
    a fee column renamed or missing). Reading such files with one declared schema fails on
    the first narrowing, so the files are grouped by their stored schema (each footer is
    read once, no data), each group is read as stored and cast by name to the declared
    trip schema, and the groups are unioned. Uniform inputs are better read with
    ``scan_trips``, which needs no footer pass.
    """
    groups: dict[tuple, list[str]] = {}
    for path in paths:
        stored = spark.read.parquet(path).schema
        key = tuple((f.name.lower(), f.dataType.simpleString()) for f in stored.fields)
        groups.setdefault(key, []).append(path)
    parts = [to_declared_schema(spark.read.parquet(*files), RAW_TRIP_SCHEMA) for files in groups.values()]
    if not parts:
        return spark.createDataFrame([], RAW_TRIP_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def read_deliveries(spark: SparkSession, uri: str) -> DataFrame:
    """The manifest of delivered monthly files."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(uri)


def read_zone_lookup(spark: SparkSession, uri: str) -> DataFrame:
    """The taxi zone lookup: LocationID, Borough, Zone, service_zone."""
    return spark.read.schema(ZONE_LOOKUP_SCHEMA).parquet(uri)


def read_requests(spark: SparkSession, uri: str) -> DataFrame:
    """Fare-scoring requests as submitted."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(uri)


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per source month: the delivery that supersedes the others (delivery_id, source_month)."""
    latest_first = Window.partitionBy("source_month").orderBy(
        F.col("delivered_at").desc_nulls_last(), F.col("delivery_id").desc_nulls_last()
    )
    return (
        deliveries.withColumn("_rank", F.row_number().over(latest_first))
        .where(F.col("_rank") == 1)
        .select("delivery_id", "source_month")
    )


def superseded_deliveries(deliveries: DataFrame) -> DataFrame:
    """Every delivery that is not current, paired with the current delivery of its month."""
    current = current_deliveries(deliveries).select(
        "source_month", F.col("delivery_id").alias("new_delivery_id")
    )
    return (
        deliveries.select("source_month", F.col("delivery_id").alias("old_delivery_id"))
        .join(current, "source_month")
        .where(F.col("old_delivery_id") != F.col("new_delivery_id"))
    )


def compared_deliveries(raw: DataFrame, superseded: DataFrame) -> DataFrame:
    """Rows of the superseded deliveries and of those that replaced them.

    Up to ``MAX_INLINE_DELIVERIES`` pairs are handed to the scan as a list of ids, so other
    months are not read. More pairs leave ``raw`` as it is, for the caller's join to select from.
    """
    pairs = collect_if_small(superseded.select("old_delivery_id", "new_delivery_id"), MAX_INLINE_DELIVERIES)
    return raw if pairs is None else raw.where(F.col("delivery_id").isin(sorted({delivery for pair in pairs for delivery in pair})))


def with_source_month(raw: DataFrame, deliveries: DataFrame, current_only: bool = True) -> DataFrame:
    """Attach each row's ``source_month``; with ``current_only`` drop rows of superseded deliveries.

    The manifest holds one row per delivered file. When it is small (at most
    ``MAX_INLINE_DELIVERIES`` rows, checked while collecting it) its (delivery_id,
    source_month) pairs are collected once per application and file version and handed back
    to Spark as literal arrays: the trip rows meet them in a broadcast join that needs no
    manifest scan or shuffle, and a ``delivery_id IN (...)`` filter reaches the Parquet scan,
    so row groups of superseded deliveries are skipped instead of read. A larger manifest is
    broadcast after a row-count check, or left to Spark above ``MAX_BROADCAST_DELIVERIES``.
    """
    manifest = current_deliveries(deliveries) if current_only else deliveries.select("delivery_id", "source_month")
    rows = collect_if_small(manifest, MAX_INLINE_DELIVERIES)
    if rows is None:
        if row_count_at_most(deliveries, MAX_BROADCAST_DELIVERIES):
            manifest = F.broadcast(manifest)
        return raw.join(manifest, "delivery_id", "inner")
    pairs = [(int(r["delivery_id"]), r["source_month"]) for r in rows if r["delivery_id"] is not None]
    ids = [d for d, _ in pairs]
    lookup = raw.sparkSession.range(1, numPartitions=1).select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(d) for d in ids]).cast("array<bigint>").alias("delivery_id"),
                F.array(*[F.lit(m) for _, m in pairs]).cast("array<string>").alias("source_month"),
            )
        )
    )
    return raw.where(F.col("delivery_id").isin(ids)).join(F.broadcast(lookup), "delivery_id", "inner")


def current_trips(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Raw rows of the current delivery of each month: the 20 trip columns, delivery_id and source_month."""
    return with_source_month(raw, deliveries).select(*TRIP_COLUMNS, "delivery_id", "source_month")


class TripTables:
    """The input tables of the warehouse, found by name in one folder (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def raw(self) -> DataFrame:
        return scan_trips(self.spark, self.path("trip_records"))

    def legacy(self) -> DataFrame:
        """Trips in the older file format, with their stored names and types."""
        return self.spark.read.parquet(self.path("legacy_trips"))

    def deliveries(self) -> DataFrame:
        return read_deliveries(self.spark, self.path("trip_deliveries"))

    def zone_lookup(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.path("zone_lookup"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("scoring_requests"))

    def current(self) -> DataFrame:
        """Rows of each month's current delivery, with delivery_id and source_month."""
        return current_trips(self.raw(), self.deliveries())
