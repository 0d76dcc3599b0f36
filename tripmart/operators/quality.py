"""Data-quality checks and raw-data profiles.

Each audit evaluates all its checks in one aggregation (one scan), then turns the
one-row result into one row per check. A strict audit raises on the first non-zero check
in declared order, naming it and its count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rules import CHECKED_AMOUNTS, all_of, any_of, is_valid, request_audit_checks, trip_audit_checks
from tripmart.functions.sizing import bounded_broadcast
from tripmart.operators.star import MAX_BROADCAST_ZONES, Star
from tripmart.operators.validate import unpivot_counts
from tripmart.schemas import FOREIGN_KEYS, NOT_NULL_COLUMNS, PRIMARY_KEYS, TEXT_LIMITS, TRIP_COLUMNS


# Rows of the (old, new) delivery pair list that may be broadcast: two per monthly file.
MAX_BROADCAST_PAIRS = 200_000


class AuditFailure(ValueError):
    """A strict audit found violations."""

    def __init__(self, check: str, count: int):
        super().__init__(f"audit check '{check}' failed: {count} invalid rows")
        self.check = check
        self.count = count


def count_violations(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """(check_no, check_name, invalid_rows): rows whose violation condition is TRUE."""
    wide = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    return unpivot_counts(wide, [n for n, _ in checks], "check_name", "invalid_rows", number_col="check_no").select(
        F.col("check_no").cast("int"), "check_name", "invalid_rows"
    )


def raise_on_violations(report: DataFrame, name_cols: Sequence[str], count_col: str, order_col: str | None = None) -> None:
    """Collect a (small) audit report and raise on its first non-zero row."""
    rows = report.collect()
    if order_col:
        rows = sorted(rows, key=lambda r: r[order_col])
    for r in rows:
        if r[count_col]:
            raise AuditFailure(".".join(str(r[c]) for c in name_cols), int(r[count_col]))


def audit_trips(df: DataFrame) -> DataFrame:
    """The sixteen pre-training checks; NULL is not counted, so a NULL vendor passes."""
    return count_violations(df, trip_audit_checks())


def audit_requests(df: DataFrame) -> DataFrame:
    """The six input checks on scoring requests."""
    return count_violations(df, request_audit_checks())


def audit_foreign_keys(star: Star) -> DataFrame:
    """(fk_column, orphan_rows): non-null fact keys absent from their dimension.

    Each dimension key set is broadcast and marked on the facts by a left join; one
    aggregation counts the orphans of all eight keys. Calendar, clock and code keys are
    bounded by construction; zone keys come from input data and are broadcast only after
    a row-count check (above it, Spark picks the join strategy at run time).
    """
    facts = star.facts
    flags = []
    for i, (column, table, key) in enumerate(FOREIGN_KEYS):
        keys = star.table(table).select(F.col(key).alias(f"_k{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        keys = bounded_broadcast(keys, MAX_BROADCAST_ZONES) if table == "dim_zones" else F.broadcast(keys)
        facts = facts.join(keys, facts[column] == F.col(f"_k{i}"), "left")
        flags.append(F.count_if(F.col(column).isNotNull() & F.col(f"_hit{i}").isNull()).alias(f"c{i}"))
    wide = facts.agg(*flags)
    return unpivot_counts(wide, [c for c, _, _ in FOREIGN_KEYS], "fk_column", "orphan_rows")


def rows_without_own_id(df: DataFrame, key: str) -> DataFrame:
    """One row, ``bad_rows``: rows minus distinct non-null values of the integer column ``key``.

    Ids are marked as bits, 64 neighbouring ids to a word, and the words of all tasks are joined
    by OR. Ids that were given out in order fill their words, so a task sends one row for 64 ids
    instead of one for each; scattered ids cost no more than a plain distinct count would.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(key).bitwiseAND(F.lit(63)).cast("int"))
    words = df.groupBy(F.shiftright(F.col(key), 6).alias("_word")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_ids")
    )
    return words.agg((F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum(F.bit_count("_ids")), F.lit(0))).alias("bad_rows"))


def audit_primary_keys(star: Star) -> DataFrame:
    """(table_name, key_column, bad_rows): rows minus distinct non-null key values."""
    parts = []
    for table, key in PRIMARY_KEYS:
        counted = rows_without_own_id(star.table(table), key)
        parts.append(counted.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), F.col("bad_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_columns(star: Star) -> DataFrame:
    """(table_name, column_name, rule, invalid_rows) for NOT NULL columns and text length limits."""
    checks: dict[str, list[tuple[str, str, Column]]] = {}
    for table, column in NOT_NULL_COLUMNS:
        checks.setdefault(table, []).append((column, "not_null", F.col(column).isNull()))
    for table, column, limit in TEXT_LIMITS:
        checks.setdefault(table, []).append((column, "max_length", F.length(F.col(column)) > limit))
    parts = []
    for table, items in checks.items():
        wide = star.table(table).agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(items)])
        entries = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"c{i}").cast("bigint").alias("invalid_rows"),
            )
            for i, (column, rule, _) in enumerate(items)
        ]
        parts.append(wide.select(F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def strict_fact_audit(star: Star) -> None:
    """Raise AuditFailure if fact rows lack an id of their own or point to missing dimension rows.

    For facts added beside dimensions that an earlier audit has passed.
    """
    raise_on_violations(audit_foreign_keys(star), ["fk_column"], "orphan_rows")
    ids = rows_without_own_id(star.facts, "trip_id").withColumn("key_column", F.lit("fact_trips.trip_id"))
    raise_on_violations(ids, ["key_column"], "bad_rows")


def strict_star_audit(star: Star) -> None:
    """Raise AuditFailure on the first violation of the foreign key, primary key or column audits."""
    raise_on_violations(audit_foreign_keys(star), ["fk_column"], "orphan_rows")
    raise_on_violations(audit_primary_keys(star), ["table_name", "key_column"], "bad_rows")
    raise_on_violations(audit_columns(star), ["table_name", "column_name", "rule"], "invalid_rows")


def raw_null_profile(current: DataFrame) -> DataFrame:
    """NULL count of each of the twenty trip columns (NaN is not NULL), plus the row count."""
    wide = current.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(TRIP_COLUMNS)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").cast("bigint").alias("null_rows"),
            F.col("_total").cast("bigint").alias("total_rows"),
        )
        for i, c in enumerate(TRIP_COLUMNS)
    ]
    return wide.select(F.inline(F.array(*entries)))


def duplicate_raw_rows(current: DataFrame) -> DataFrame:
    """Trip rows occurring at least twice, with their number of copies (NULL equals NULL)."""
    return (
        current.groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def unknown_location_ids(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """(role, location_id, rows) for non-null pickup/dropoff ids without a zone.

    One scan counts both roles' ids (at most one row per role and id); only the counts are
    anti-joined against the lookup, so no trip row is joined.
    """
    zones = lookup.select(F.col("LocationID").alias("location_id")).distinct()
    place = lambda role, column: F.struct(F.lit(role).alias("role"), F.col(column).cast("int").alias("location_id"))
    places = current.select(F.inline(F.array(place("pickup", "PULocationID"), place("dropoff", "DOLocationID")))).where("location_id is not null")
    counts = places.groupBy("role", "location_id").agg(F.count("*").alias("rows"))
    return counts.join(zones, "location_id", "left_anti").select("role", "location_id", "rows")


def late_pickups_by_month(current: DataFrame) -> DataFrame:
    """Per source month: rows, pickups before the month, on/after the next month, NULL pickups."""
    first_day = F.to_timestamp_ntz(F.concat(F.col("source_month"), F.lit("-01 00:00:00")))
    next_month = F.to_timestamp_ntz(
        F.concat(F.date_format(F.add_months(F.to_date(F.concat(F.col("source_month"), F.lit("-01"))), 1), "yyyy-MM-dd"), F.lit(" 00:00:00"))
    )
    pickup = F.col("tpep_pickup_datetime")
    return current.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pickup < first_day).alias("early_rows"),
        F.count_if(pickup >= next_month).alias("later_rows"),
        F.count_if(pickup.isNull()).alias("null_pickup_rows"),
    )


def refunds_by_month(current: DataFrame) -> DataFrame:
    """Per source month: rows, refunds, rows with a stray negative amount, and the refunded total.

    A refund row has every checked amount present and not positive, with a negative total
    (a refund negates each amount; zero amounts stay zero). A stray negative row has at least
    one negative checked amount but is not a refund. Both fail validation; this report tells
    the two apart. One grouped aggregation, combined map-side.
    """
    amounts = [F.col(c) for c in CHECKED_AMOUNTS]
    refund = F.coalesce(all_of([a <= 0 for a in amounts]) & (F.col("total_amount") < 0), F.lit(False))
    any_negative = any_of([F.coalesce(a < 0, F.lit(False)) for a in amounts])
    return current.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(refund).alias("refund_rows"),
        F.count_if(any_negative & ~refund).alias("stray_negative_rows"),
        F.sum(F.when(refund, F.col("total_amount"))).alias("refund_total"),
    )


def vendor_feed_quality(current: DataFrame) -> DataFrame:
    """Per delivered month and meter vendor: raw rows, valid rows, rejected share, valid revenue.

    Vendor codes are taken as delivered, so unknown codes and NULL get their own rows: a
    vendor whose feed goes bad shows up as a jump in its rejected share. One grouped
    aggregation, combined map-side (a dominant vendor is summed inside each task first).
    """
    ok = is_valid()
    return current.groupBy("source_month", "VendorID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(ok).alias("valid_rows"),
        F.sum(F.when(ok, F.col("total_amount"))).alias("valid_revenue"),
    ).select(
        "source_month",
        "VendorID",
        "raw_rows",
        "valid_rows",
        (F.lit(1.0) - F.col("valid_rows") / F.col("raw_rows")).alias("rejected_share"),
        "valid_revenue",
    )


def delivery_changes(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows removed and added between each superseded delivery and its month's current one.

    ``raw`` holds all deliveries' rows; ``pairs`` holds (source_month,
    old_delivery_id, new_delivery_id), one row per superseded delivery. Each raw row is
    tagged with the pairs it belongs to (old side -1, new side +1) through a broadcast of
    the pair list, so the raw data is scanned once. Rows are then compared as multisets by
    grouping on the 20 trip columns (NULL matches NULL) and counting copies per side: no
    join on the trip columns, and a trip repeated many times is combined map-side.
    """
    membership = pairs.select(
        F.col("old_delivery_id").alias("delivery_id"), "source_month", "old_delivery_id", "new_delivery_id", F.lit(-1).alias("_side")
    ).unionByName(
        pairs.select(
            F.col("new_delivery_id").alias("delivery_id"), "source_month", "old_delivery_id", "new_delivery_id", F.lit(1).alias("_side")
        )
    )
    # Two rows per superseded delivery: broadcast after a row-count check on the pair list.
    tagged = raw.select("delivery_id", *TRIP_COLUMNS).join(
        bounded_broadcast(membership, MAX_BROADCAST_PAIRS), "delivery_id"
    )
    copies = tagged.groupBy("source_month", "old_delivery_id", "new_delivery_id", *TRIP_COLUMNS).agg(
        F.count_if(F.col("_side") < 0).alias("_old"), F.count_if(F.col("_side") > 0).alias("_new")
    )
    changes = copies.groupBy("source_month", "old_delivery_id", "new_delivery_id").agg(
        F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).cast("bigint").alias("removed_rows"),
        F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).cast("bigint").alias("added_rows"),
    )
    # A superseded delivery whose files hold no rows still gets its row.
    return pairs.join(changes, ["source_month", "old_delivery_id", "new_delivery_id"], "left").select(
        "source_month",
        "old_delivery_id",
        "new_delivery_id",
        F.coalesce("removed_rows", F.lit(0)).cast("bigint").alias("removed_rows"),
        F.coalesce("added_rows", F.lit(0)).cast("bigint").alias("added_rows"),
    )
