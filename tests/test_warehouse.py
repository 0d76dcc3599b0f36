"""Laws of the loading jobs and report invariants: ids, appends, reruns, audits, sums."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from frames import plan_of, same_bag
from tripmart.operators import reports
from tripmart.operators.facts import assign_trip_ids, fact_trips
from tripmart.operators.quality import AuditFailure, delivery_changes, rows_without_own_id
from tripmart.operators.star import read_star, star_from_tables
from tripmart.functions.rules import is_valid
from tripmart.operators.validate import valid_trips
from tripmart.plans import reports as report_jobs
from tripmart.plans import warehouse
from tripmart.plans.sql_parts import FACTS_CTE, with_ctes
from tripmart.schemas import FACT_COLUMNS, TRIP_COLUMNS
from tripmart.sources import warehouse as wh
from tripmart.sources.trips import TripTables, superseded_deliveries, with_source_month


def _bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_trip_ids_are_consecutive_from_start(spark, tiny):
    facts = fact_trips(valid_trips(TripTables(spark, tiny).current()))
    numbered = assign_trip_ids(facts, start=10)
    n = facts.count()
    ids = [r[0] for r in numbered.select("trip_id").collect()]
    assert sorted(ids) == list(range(10, 10 + n))
    assert _bag(numbered, FACT_COLUMNS) == _bag(facts, FACT_COLUMNS)


def test_trip_ids_over_many_partitions(spark, tiny):
    facts = fact_trips(valid_trips(TripTables(spark, tiny).current())).repartition(13)
    numbered = assign_trip_ids(facts)
    ids = sorted(r[0] for r in numbered.select("trip_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_trip_ids_over_split_scan_without_copy(spark, sf001):
    """A filtered scan split into many small partitions is numbered without materialising."""
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        raw = TripTables(spark, sf001).raw()
        delivery = raw.select("delivery_id").distinct().orderBy("delivery_id").first()[0]
        facts = fact_trips(valid_trips(raw.where(F.col("delivery_id") == delivery)))
        assert facts.rdd.getNumPartitions() > 1
        numbered = assign_trip_ids(facts, start=1, materialize=False)
        ids = sorted(r[0] for r in numbered.select("trip_id").collect())
        assert ids == list(range(1, facts.count() + 1))
        assert _bag(numbered, FACT_COLUMNS) == _bag(facts, FACT_COLUMNS)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_numbering_a_scan_copies_nothing_and_notices_another_split(spark, tiny):
    facts = fact_trips(valid_trips(TripTables(spark, tiny).current()))
    assert "ExistingRDD" not in plan_of(assign_trip_ids(facts, materialize=False))
    # Rows drawn anew in each pass stand for partitions that differ between the two.
    coin = F.udf(lambda: os.urandom(1)[0] < 128, "boolean").asNondeterministic()
    unstable = spark.range(0, 10_000, 1, 40).where(coin()).select(*[F.lit(None).alias(c) for c in FACT_COLUMNS])
    with pytest.raises(Exception, match="split differently"):
        assign_trip_ids(unstable, materialize=False).collect()


def test_append_twice_doubles_rows_and_continues_ids(spark, tiny, scratch):
    target = os.path.join(scratch, "fact_trips")
    tables = TripTables(spark, tiny)
    facts = fact_trips(valid_trips(tables.current()))
    n = facts.count()
    assert warehouse.append_facts_to(facts, target) == n
    first_ids = sorted(r[0] for r in spark.read.parquet(target).select("trip_id").collect())
    assert first_ids == list(range(1, n + 1))
    warehouse.append_facts_to(facts, target)
    table = spark.read.parquet(target)
    assert sorted(r[0] for r in table.select("trip_id").collect()) == list(range(1, 2 * n + 1))
    once = _bag(facts, FACT_COLUMNS)
    assert _bag(table, FACT_COLUMNS) == Counter({k: 2 * v for k, v in once.items()})


class FirstMonths(TripTables):
    """The input folder as it looked when only the first ``months`` months were delivered."""

    def __init__(self, spark, data_dir, last_month):
        super().__init__(spark, data_dir)
        self.last_month = last_month

    def deliveries(self):
        return super().deliveries().where(F.col("source_month") <= self.last_month)


def test_monthly_appends_resume_and_keep_month_order(spark, tiny, scratch):
    target = os.path.join(scratch, "fact_trips")
    warehouse.load_months(FirstMonths(spark, tiny, "2025-09"), target)
    warehouse.load_months(TripTables(spark, tiny), target)
    warehouse.load_months(TripTables(spark, tiny), target)
    table = spark.read.parquet(target)
    rows = table.select("trip_id", "source_month").collect()
    assert sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))
    by_month = {}
    for r in rows:
        lo, hi = by_month.get(r[1], (r[0], r[0]))
        by_month[r[1]] = (min(lo, r[0]), max(hi, r[0]))
    months = sorted(by_month)
    for a, b in zip(months, months[1:]):
        assert by_month[a][1] < by_month[b][0]
    facts = fact_trips(valid_trips(TripTables(spark, tiny).current()))
    assert _bag(table, FACT_COLUMNS) == _bag(facts, FACT_COLUMNS)


def test_landing_is_idempotent_and_drops_superseded(spark, tiny, scratch):
    tables = TripTables(spark, tiny)
    raw_zone = os.path.join(scratch, "raw")
    warehouse.land_deliveries(tables, raw_zone)
    once = _bag(warehouse.read_raw_zone(spark, raw_zone), TRIP_COLUMNS + ["source_month"])
    assert warehouse.land_deliveries(tables, raw_zone) == []
    assert _bag(warehouse.read_raw_zone(spark, raw_zone), TRIP_COLUMNS + ["source_month"]) == once
    current = _bag(tables.current(), TRIP_COLUMNS + ["source_month"])
    assert once == current


def test_an_empty_redelivery_empties_its_month(spark, tiny, scratch):
    class Redelivered(TripTables):
        def deliveries(self):
            newer = "delivery_id + 1000 as delivery_id", "source_month", "delivered_at + interval 1 day as delivered_at", "file_name"
            return super().deliveries().unionByName(super().deliveries().where("source_month = '2025-10'").selectExpr(*newer))

    raw_zone = os.path.join(scratch, "raw")
    warehouse.land_deliveries(TripTables(spark, tiny), raw_zone)
    before = {r[0]: r[1] for r in warehouse.read_raw_zone(spark, raw_zone).groupBy("source_month").count().collect()}
    warehouse.land_deliveries(Redelivered(spark, tiny), raw_zone)
    after = {r[0]: r[1] for r in warehouse.read_raw_zone(spark, raw_zone).groupBy("source_month").count().collect()}
    assert before.pop("2025-10") > 0 and after == before


def test_validated_merge_replaces_only_redelivered_month(spark, tiny, scratch):
    tables = TripTables(spark, tiny)
    root = os.path.join(scratch, "validated")
    warehouse.refresh_validated(tables, root)
    first = _bag(spark.read.parquet(root), TRIP_COLUMNS + ["source_month"])
    warehouse.refresh_validated(tables, root)
    assert _bag(spark.read.parquet(root), TRIP_COLUMNS + ["source_month"]) == first
    current = tables.current()
    want = _bag(current.where(is_valid()), TRIP_COLUMNS + ["source_month"])
    assert first == want


def test_refresh_twice_equals_one_run_and_publishes(spark, tiny, scratch):
    tables = TripTables(spark, tiny)
    first = warehouse.refresh_warehouse_at(tables, scratch)
    facts_first = _bag(spark.read.parquet(wh.run_path(scratch, first, "fact_trips")), ["trip_id"] + FACT_COLUMNS)
    second = warehouse.refresh_warehouse_at(tables, scratch)
    assert wh.published_run(spark, scratch) == second
    assert _bag(wh.read_warehouse(spark, scratch, "fact_trips"), ["trip_id"] + FACT_COLUMNS) == facts_first
    ids = sorted(r[0] for r in wh.read_warehouse(spark, scratch, "fact_trips").select("trip_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    published = reports.revenue_by_hour(read_star(spark, scratch)).toPandas()
    ok, msg = same_bag(published, report_jobs.revenue_by_hour(spark, tiny).toPandas())
    assert ok, msg


class MissingZone(TripTables):
    """A zone lookup that lost the busiest pickup zone, so the facts have orphan keys."""

    def zone_lookup(self):
        return super().zone_lookup().where(F.col("LocationID") != 138)


def test_failed_star_audit_publishes_nothing(spark, tiny, scratch):
    good = warehouse.refresh_warehouse_at(TripTables(spark, tiny), scratch)
    with pytest.raises(AuditFailure) as failure:
        warehouse.refresh_warehouse_at(MissingZone(spark, tiny), scratch)
    assert failure.value.check == "pickup_location_id"
    assert failure.value.count > 0
    assert wh.published_run(spark, scratch) == good


def test_ingest_month_appends_valid_rows(spark, tiny, scratch):
    tables = TripTables(spark, tiny)
    result = warehouse.ingest_month(tables, "2025-11", os.path.join(scratch, "v"), os.path.join(scratch, "f"))
    assert result["fact_rows"] == result["valid_rows"]
    assert spark.read.parquet(os.path.join(scratch, "f")).count() == result["valid_rows"]
    missing = warehouse.ingest_month(tables, "1999-01", os.path.join(scratch, "v2"), os.path.join(scratch, "f2"))
    assert missing["raw_rows"] == 0 and missing["fact_rows"] == 0


def test_report_totals_agree(spark, sf001):
    star = star_from_tables(TripTables(spark, sf001))
    kpi = reports.kpi_summary(star).first()
    by_hour = reports.revenue_by_hour(star).collect()
    assert math.isclose(sum(r["profit"] for r in by_hour), kpi["total_revenue"], rel_tol=1e-9)
    assert sum(r["total_trips"] for r in reports.trips_by_zone(star).collect()) == kpi["total_trips"]
    assert sum(r["total_trips"] for r in reports.trips_by_payment(star).collect()) == kpi["total_trips"]
    assert math.isclose(sum(r["share_pct"] for r in reports.zone_trip_share(star).collect()), 100.0)
    assert math.isclose(sum(r["share_pct"] for r in reports.payment_trip_share(star).collect()), 100.0)


def test_kpi_empty_selection_and_grid_size(spark, tiny):
    star = star_from_tables(TripTables(spark, tiny))
    empty = reports.kpi_summary(star, borough="No Such Borough").first()
    assert tuple(empty) == (0, None, 0, None)
    grid = reports.kpi_grid(star).collect()
    boroughs = reports.distinct_boroughs(star).count()
    vendors = reports.distinct_vendors(star).count()
    assert len(grid) == (boroughs + 1) * (vendors + 1)
    everything = [r for r in grid if r["borough_name"] is None and r["vendor_id"] is None][0]
    assert everything["total_trips"] == reports.kpi_summary(star).first()["total_trips"]
    one = reports.kpi_summary(star, borough="Northbank", vendor=2).first()
    cell = [r for r in grid if r["borough_name"] == "Northbank" and r["vendor_id"] == 2][0]
    assert cell["total_trips"] == one["total_trips"] and cell["total_zones"] == one["total_zones"]


def test_delivery_changes_against_brute_force(spark, odd):
    tables = TripTables(spark, odd)
    deliveries = tables.deliveries()
    got = delivery_changes(with_source_month(tables.raw(), deliveries, current_only=False), superseded_deliveries(deliveries))
    raw = tables.raw().toPandas()
    for r in got.collect():
        def bag(delivery):
            part = raw[raw["delivery_id"] == delivery][TRIP_COLUMNS]
            return Counter(tuple(None if v != v else v for v in t) for t in part.itertuples(index=False, name=None))

        old, new = bag(r["old_delivery_id"]), bag(r["new_delivery_id"])
        assert r["removed_rows"] == sum((old - new).values())
        assert r["added_rows"] == sum((new - old).values())


def test_approximate_reports_within_their_bounds(spark, sf001):
    star = star_from_tables(TripTables(spark, sf001))
    facts = star.facts.toPandas()
    pairs = facts.groupby("pickup_date_key").apply(
        lambda g: len(set(zip(g.pickup_location_id, g.dropoff_location_id))), include_groups=False
    )
    for r in reports.approx_distinct_zone_pairs(star).collect():
        key = r["pickup_date"].year * 10000 + r["pickup_date"].month * 100 + r["pickup_date"].day
        assert abs(r["zone_pairs"] - pairs[key]) <= 0.05 * pairs[key]
    zones = star.zones.toPandas().rename(columns={"location_id": "pickup_location_id"})
    joined = facts.merge(zones, on="pickup_location_id")
    for r in reports.fare_percentiles_by_borough(star).collect():
        values = sorted(joined[joined.borough_name == r["borough_name"]].total_amount)
        n = len(values)
        assert r["trips"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
    est = reports.sampled_kpi_summary(star).first()
    exact = reports.kpi_summary(star).first()
    bound = 10 / math.sqrt(0.01 * exact["total_trips"])
    assert abs(est["est_trips"] - exact["total_trips"]) <= bound * exact["total_trips"]
    assert abs(est["est_revenue"] - exact["total_revenue"]) <= bound * exact["total_revenue"]


def test_fact_keys_match_sql(spark, odd):
    facts = fact_trips(valid_trips(TripTables(spark, odd).current()))
    con = duckdb.connect()
    for t in ("trip_records", "trip_deliveries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    want = Counter(con.execute(with_ctes(FACTS_CTE, "SELECT pickup_date_key, pickup_time_key, dropoff_date_key, dropoff_time_key FROM facts")).fetchall())
    got = _bag(facts, ["pickup_date_key", "pickup_time_key", "dropoff_date_key", "dropoff_time_key"])
    assert got == want


def test_zone_pair_top_breaks_revenue_ties_by_ids(spark, tiny):
    from tripmart.operators.star import build_star
    from tripmart.schemas import FACT_SCHEMA

    # Made-up fact rows: pairs (3, 4) and (2, 9) tie on revenue 30, (7, 7) earns most,
    # (5, 6) has no amount and so no revenue.
    pairs = [(3, 4, 10.0), (3, 4, 20.0), (2, 9, 30.0), (7, 7, 50.0), (5, 6, None)]
    template = {f.name: None for f in FACT_SCHEMA.fields}
    template.update(vendor_id=1, pickup_date_key=20251103, pickup_time_key=930, payment_type_id=1, rate_code_id=1)
    rows = [
        tuple({**template, "pickup_location_id": pu, "dropoff_location_id": do, "total_amount": amount}[f.name] for f in FACT_SCHEMA.fields)
        for pu, do, amount in pairs
    ]
    star = build_star(spark.createDataFrame(rows, FACT_SCHEMA), TripTables(spark, tiny).zone_lookup())
    got = [
        (r["rank"], r["pickup_location_id"], r["dropoff_location_id"], r["trips"])
        for r in reports.zone_pair_revenue_top(star, top=3).collect()
    ]
    assert got == [(1, 7, 7, 1), (2, 2, 9, 1), (3, 3, 4, 2)]


def test_airport_directions_cover_every_trip_once(spark):
    from tripmart.schemas import FACT_SCHEMA

    # Made-up zones: 1 and 2 are airports, 3 is not, 4 has no service class, 9 is missing.
    lookup = spark.createDataFrame(
        [(1, "B", "Field", "Airports"), (2, "B", "Terminal", "Airports"), (3, "B", "Town", "Core Zone"), (4, "B", "Edge", None)],
        "LocationID int, Borough string, Zone string, service_zone string",
    )
    trips = [(1, 3, 20251101), (3, 2, 20251101), (1, 2, 20251101), (3, 4, 20251101), (9, 1, 20251001), (4, 9, 20251001)]
    template = {f.name: None for f in FACT_SCHEMA.fields}
    rows = [
        tuple({**template, "pickup_location_id": pu, "dropoff_location_id": do, "pickup_date_key": d, "total_amount": 10.0}[f.name]
              for f in FACT_SCHEMA.fields)
        for pu, do, d in trips
    ]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    got = {
        (r["pickup_month"], r["direction"]): r["trips"]
        for r in reports.airport_trips_by_month(facts, reports.airport_location_ids(lookup)).collect()
    }
    assert got == {
        ("2025-11", "from_airport"): 1,
        ("2025-11", "to_airport"): 1,
        ("2025-11", "between_airports"): 1,
        ("2025-11", "other"): 1,
        ("2025-10", "to_airport"): 1,
        ("2025-10", "other"): 1,
    }


def test_fact_table_is_split_by_pickup_month_and_ranges_prune(spark, tiny, scratch):
    import io
    from contextlib import redirect_stdout

    run = warehouse.refresh_warehouse_at(TripTables(spark, tiny), scratch)
    folder = wh.run_path(scratch, run, "fact_trips")
    months = sorted(name for name in os.listdir(folder) if name.startswith("pickup_month="))
    facts = wh.read_warehouse(spark, scratch, "fact_trips")
    assert months == [f"pickup_month={m}" for m in sorted({r[0] // 100 for r in facts.select("pickup_date_key").collect()})]

    ranged = wh.fact_rows_between(facts, 20251015, 20251110)
    want = facts.where(F.col("pickup_date_key").between(20251015, 20251110))
    assert _bag(ranged, ["trip_id"] + FACT_COLUMNS) == _bag(want, ["trip_id"] + FACT_COLUMNS)
    out = io.StringIO()
    with redirect_stdout(out):
        ranged.explain("formatted")
    scan = [line for line in out.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert scan and "pickup_month" in scan[0]


def test_refunds_are_told_apart_from_stray_negatives(spark):
    from tripmart.operators.quality import refunds_by_month

    cols = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]
    # Made-up amounts: a refund (zeros stay zero), a stray negative tip, a refund-like row with
    # a missing amount (not a refund), an ordinary trip, and a zero-total row (not a refund).
    rows = [
        ("2025-11", -12.0, -1.0, -0.5, 0.0, 0.0, -1.0, -14.5),
        ("2025-11", 12.0, 1.0, 0.5, -2.0, 0.0, 1.0, 12.5),
        ("2025-11", -12.0, None, -0.5, 0.0, 0.0, -1.0, -13.5),
        ("2025-10", 12.0, 1.0, 0.5, 2.0, 0.0, 1.0, 16.5),
        ("2025-10", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "source_month string, " + ", ".join(f"{c} double" for c in cols))
    got = {r["source_month"]: tuple(r)[1:] for r in refunds_by_month(df).collect()}
    assert got == {"2025-11": (3, 1, 2, -14.5), "2025-10": (2, 0, 0, None)}


def test_preview_rows_are_valid_rows(spark, tiny, odd):
    from tripmart.plans import validation

    for data_dir, n in ((tiny, 5), (odd, 3), (tiny, 10**9)):
        shown = validation.preview_rows(spark, data_dir, n)
        valid = valid_trips(TripTables(spark, data_dir).current())
        assert shown.columns == TRIP_COLUMNS
        shown_bag, valid_bag = _bag(shown, TRIP_COLUMNS), _bag(valid, TRIP_COLUMNS)
        assert sum(shown_bag.values()) == min(n, sum(valid_bag.values()))
        assert all(valid_bag[row] >= copies for row, copies in shown_bag.items())


def test_primary_key_audit_counts_repeated_and_missing_keys(spark, tiny):
    from tripmart.operators.quality import audit_primary_keys
    from tripmart.operators.star import build_star

    facts = fact_trips(valid_trips(TripTables(spark, tiny).current()))
    numbered = assign_trip_ids(facts)
    clean = build_star(numbered, TripTables(spark, tiny).zone_lookup())
    assert {r["table_name"]: r["bad_rows"] for r in audit_primary_keys(clean).collect()} == {
        t: 0 for t in ("fact_trips", "dim_zones", "dim_date", "dim_time", "dim_payment_types", "dim_rate_codes")
    }
    # Damage the ids: trip 1 appears three times and trip 2 loses its id.
    damaged_ids = numbered.withColumn(
        "trip_id",
        F.when(F.col("trip_id").isin(3, 4), F.lit(1)).when(F.col("trip_id") == 2, F.lit(None)).otherwise(F.col("trip_id")),
    )
    damaged = build_star(damaged_ids, TripTables(spark, tiny).zone_lookup())
    got = {r["table_name"]: r["bad_rows"] for r in audit_primary_keys(damaged).collect()}
    assert got["fact_trips"] == 3 and got["dim_zones"] == 0


def test_ids_are_counted_by_words_of_bits(spark):
    ids = [0, 63, 64, 64, -1, -64, -65, None, None, 2**62, 2**63 - 1, -(2**63), -(2**63)]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint").repartition(3)
    counted = rows_without_own_id(df, "k")
    assert counted.first()[0] == len(ids) - len(set(ids) - {None})
    assert "bit_or" in plan_of(counted) and "hashpartitioning(k#" not in plan_of(counted)
    assert rows_without_own_id(df.limit(0), "k").first()[0] == 0


def test_mixed_trip_files_are_cast_to_the_declared_schema(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tripmart.schemas import RAW_TRIP_SCHEMA
    from tripmart.sources.trips import scan_mixed_trip_files

    # Made-up trip files: an older layout (counts as double, ids as long, a lower-case fee
    # name, no CBD fee) and the current one with the declared types.
    older = pa.table(
        {
            "VendorID": pa.array([2], pa.int64()),
            "passenger_count": pa.array([3.0], pa.float64()),
            "RateCodeID": pa.array([1.0], pa.float64()),
            "PULocationID": pa.array([138], pa.int64()),
            "airport_fee": pa.array([1.75], pa.float64()),
            "total_amount": pa.array([70.5], pa.float64()),
            "delivery_id": pa.array([7], pa.int64()),
        }
    )
    newer = pa.table(
        {
            "VendorID": pa.array([1], pa.int32()),
            "passenger_count": pa.array([1], pa.int64()),
            "RatecodeID": pa.array([2], pa.int64()),
            "PULocationID": pa.array([132], pa.int32()),
            "Airport_fee": pa.array([0.0], pa.float64()),
            "cbd_congestion_fee": pa.array([0.75], pa.float64()),
            "total_amount": pa.array([55.0], pa.float64()),
            "delivery_id": pa.array([8], pa.int64()),
        }
    )
    paths = [os.path.join(scratch, "older.parquet"), os.path.join(scratch, "newer.parquet")]
    pq.write_table(older, paths[0])
    pq.write_table(newer, paths[1])
    df = scan_mixed_trip_files(spark, paths)
    assert df.schema == RAW_TRIP_SCHEMA
    got = {r["delivery_id"]: r for r in df.collect()}
    assert (got[7]["VendorID"], got[7]["passenger_count"], got[7]["RatecodeID"], got[7]["Airport_fee"]) == (2, 3, 1, 1.75)
    assert got[7]["cbd_congestion_fee"] is None and got[7]["tpep_pickup_datetime"] is None
    assert (got[8]["VendorID"], got[8]["PULocationID"], got[8]["cbd_congestion_fee"]) == (1, 132, 0.75)


def test_refresh_with_training_saves_a_model_that_scores(spark, tiny, scratch):
    from pyspark.ml import PipelineModel

    from tripmart.operators import fare_model as fm

    run = warehouse.refresh_warehouse_at(
        TripTables(spark, tiny), scratch, skip_ml=False, model_params={"max_iter": 3, "max_depth": 3}
    )
    model = PipelineModel.load(os.path.join(scratch, "models", run))
    scored = fm.predict_fares(model, fm.time_features(spark.read.parquet(wh.run_path(scratch, run, "validated_trips"))))
    values = [r["prediction"] for r in scored.select("prediction").collect()]
    assert values and all(math.isfinite(v) for v in values)


def test_large_manifest_path_gives_the_same_current_rows(spark, odd, monkeypatch):
    from tripmart.sources import trips

    tables = TripTables(spark, odd)
    inline = _bag(tables.current(), [*TRIP_COLUMNS, "delivery_id", "source_month"])
    monkeypatch.setattr(trips, "MAX_INLINE_DELIVERIES", 0)
    joined = tables.current()
    import io
    from contextlib import redirect_stdout

    plan = io.StringIO()
    with redirect_stdout(plan):
        joined.explain()
    assert "BroadcastHashJoin" in plan.getvalue() and "Generate" not in plan.getvalue()
    assert _bag(joined, [*TRIP_COLUMNS, "delivery_id", "source_month"]) == inline
