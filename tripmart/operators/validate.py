"""Validation of raw trips: valid rows, distinct rejected rows, per-rule failures and counts.

Everything here is one scan of the current raw rows. The rejected side is built as a
negated filter plus ``distinct`` (the same rows as ``raw EXCEPT DISTINCT valid``): the
distinct aggregation combines copies map-side first, so a trip repeated millions of times
sends one row per task to the shuffle, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rules import all_of, is_valid, passes, trip_rules
from tripmart.schemas import TRIP_COLUMNS


def valid_trips(
    current: DataFrame, rules: Sequence[tuple[str, Column]] | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Rows passing every rule, repeats kept, the 20 trip columns unchanged, then those named in ``carry``.

    The filter is the bare conjunction of the rules (a WHERE drops NULL as it drops FALSE),
    so Catalyst can split it and push the period range and null checks into the scan.
    """
    rules = trip_rules() if rules is None else rules
    return current.where(all_of([cond for _, cond in rules])).select(*TRIP_COLUMNS, *carry)


def rejected_trips(current: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Distinct rows failing at least one rule (FALSE or NULL); NULL equals NULL, NaN equals NaN."""
    return current.where(~is_valid(rules)).select(*TRIP_COLUMNS).distinct()


def unpivot_counts(wide: DataFrame, names: Sequence[str], name_col: str, value_col: str, number_col: str | None = None) -> DataFrame:
    """Turn a one-row frame of counts ``c0..cN`` into one row per name, keeping the given order."""
    entries = []
    for i, name in enumerate(names):
        fields = [F.lit(name).alias(name_col), F.col(f"c{i}").cast("bigint").alias(value_col)]
        if number_col:
            fields.insert(0, F.lit(i + 1).alias(number_col))
        entries.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*entries)))


def rule_failure_counts(current: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """For each rule, the rows (repeats included) for which it is FALSE or NULL; one pass."""
    rules = trip_rules() if rules is None else rules
    wide = current.agg(*[F.count_if(~passes(cond)).alias(f"c{i}") for i, (_, cond) in enumerate(rules)])
    return unpivot_counts(wide, [name for name, _ in rules], "rule", "failed_rows")


def trip_digest() -> Column:
    """128 bits that stand for a row's 20 trip columns when only distinct rows are counted.

    NULL differs from every value; 0.0 equals -0.0 and NaN equals NaN, as in a distinct count. Two
    different rows share a digest with a chance below one in 10^14 even among 10^12 rows, while
    the shuffle carries 16 bytes for each distinct row instead of all its columns.
    """
    values = [part for c in TRIP_COLUMNS for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(*[F.xxhash64(F.lit(seed), *values).alias(f"d{seed}") for seed in (1, 2)])


def ingest_counts(current: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """raw_rows, valid_rows, rejected_rows (distinct) and fact_rows in one aggregation.

    A fact row is a one-to-one projection of a valid row, so fact_rows equals valid_rows.
    """
    ok = is_valid(rules)
    rejected_row = F.when(~ok, trip_digest())
    return current.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_distinct(rejected_row).alias("rejected_rows"),
    ).select(
        "raw_rows",
        "valid_rows",
        "rejected_rows",
        F.col("valid_rows").alias("fact_rows"),
    )


def counts_by_month(current: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Per source_month: raw rows, valid rows, distinct rejected rows and the valid share."""
    ok = is_valid(rules)
    rejected_row = F.when(~ok, trip_digest())
    return current.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_distinct(rejected_row).alias("rejected_rows"),
    ).withColumn("valid_share", F.col("valid_rows") / F.col("raw_rows"))


def rule_failures_by_month(current: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Per source month and rule: rows failing the rule, the month's rows, and the failing share.

    One grouped aggregation over the current rows (one row per month comes out of it),
    then one row per rule through an ``inline`` of the per-month counts.
    """
    rules = trip_rules() if rules is None else rules
    wide = current.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~passes(cond)).alias(f"c{i}") for i, (_, cond) in enumerate(rules)],
    )
    entries = [
        F.struct(F.lit(name).alias("rule"), F.col(f"c{i}").cast("bigint").alias("failed_rows"))
        for i, (name, _) in enumerate(rules)
    ]
    return wide.select("source_month", F.col("_rows").alias("raw_rows"), F.inline(F.array(*entries))).select(
        "source_month",
        "rule",
        "failed_rows",
        "raw_rows",
        (F.col("failed_rows") / F.col("raw_rows")).alias("failed_share"),
    )
