"""Intermediate tables in the shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.session import job_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Words of 64 bits in the filter that ``thinned`` broadcasts: at most 262,144 rows of two numbers.
FILTER_WORDS = 1 << 18


def saved(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    Its shuffle files are dropped as soon as the table is complete, so the disk holds the
    shuffles of one step at a time.
    """
    path = job_dir(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def doc_key() -> F.Column:
    """doc_id for joins; rows without one are named by a hash of their text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce(F.col("text"), F.lit("")))).alias("doc_key")


def text_tag() -> F.Column:
    """A small tag of the text that tells rows sharing a doc_id apart."""
    return F.hash(F.coalesce(F.col("text"), F.lit(""))).alias("tag")


def row_name(*columns: str) -> F.Column:
    """A number of 64 bits that only rows with the same values in ``columns`` share, nulls included."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))]).alias("name")


def one_per_name(rows: DataFrame, names: DataFrame) -> DataFrame:
    """One row for each ``name``; ``names`` has those of all rows, and tells whether any is repeated."""
    repeated = names.groupBy("name").count().where("count > 1")
    return rows if repeated.isEmpty() else rows.dropDuplicates(["name"])


def small_enough(frame: DataFrame, most: int) -> bool:
    """Whether a table has at most ``most`` rows, reading no more than one row beyond it."""
    return frame.limit(most + 1).count() <= most


def thinned(frame: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``frame`` without most of the rows whose ``keys`` are not in ``wanted``, for use before a join on them.

    The wanted keys set bits by their hash in a filter of bounded size, which every task gets. No
    wanted row is lost; a full filter only lets more of the others through to the join.
    """
    bit = F.xxhash64(*keys)
    word = F.pmod(F.shiftright(bit, 6), F.lit(FILTER_WORDS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    words = wanted.groupBy(word.alias("filter_word")).agg(F.bit_or(mask).alias("filter_bits"))
    met = frame.join(F.broadcast(words), word == F.col("filter_word"))
    return met.where(F.col("filter_bits").bitwiseAND(mask) != 0).drop("filter_word", "filter_bits")


def maybe_among(frame: DataFrame, wanted: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``frame`` with a flag that is true wherever ``keys`` are in ``wanted``, and for a few other rows by chance.

    The filter is that of ``thinned``; once it is full, more rows are flagged by chance, never fewer.
    """
    bit = F.xxhash64(*keys)
    word = F.pmod(F.shiftright(bit, 6), F.lit(FILTER_WORDS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    words = wanted.groupBy(word.alias("filter_word")).agg(F.bit_or(mask).alias("filter_bits"))
    met = frame.join(F.broadcast(words), word == F.col("filter_word"), "left")
    return met.withColumn(name, F.coalesce(F.col("filter_bits").bitwiseAND(mask) != 0, F.lit(False))).drop("filter_word", "filter_bits")


def running_total(frame: DataFrame, group: str, part: str, order: list[str], amount: str, out: str) -> DataFrame:
    """``frame`` with the sum of ``amount`` over earlier rows of the group, in the order of parts, then of ``order``.

    Rows are summed within parts and parts within groups, so no task gets a whole group.
    """
    parts = frame.groupBy(group, part).agg(F.sum(amount).alias("of_part"))
    earlier = F.sum("of_part").over(Window.partitionBy(group).orderBy(part)) - F.col("of_part")
    within = F.sum(amount).over(Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col(amount)
    return frame.withColumn(out, within).join(parts.select(group, part, earlier.alias("earlier")), [group, part]).withColumn(out, F.col(out) + F.col("earlier")).drop("earlier")
