"""Physical plans: broadcast dimension joins, pushed-down scans, no Python in report plans."""

from __future__ import annotations

from frames import plan_of
from tripmart.operators import reports
from tripmart.operators.star import star_from_tables
from tripmart.operators.validate import valid_trips
from tripmart.sources.trips import TripTables


def final_plan_of(df) -> str:
    """The adaptive plan Spark actually ran: execute, then keep only the final plan's text."""
    df.collect()
    plan = plan_of(df)
    assert "isFinalPlan=true" in plan
    final = plan.split("== Final Plan ==", 1)[-1]
    return final.split("== Initial Plan ==", 1)[0]


def test_report_joins_are_broadcast_and_stay_in_the_jvm(spark, tiny):
    star = star_from_tables(TripTables(spark, tiny))
    for report in (
        reports.trips_by_zone(star),
        reports.revenue_by_hour(star, "Northbank", 2),
        reports.kpi_grid(star),
        reports.dashboard_snapshot(star),
    ):
        plan = final_plan_of(report)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_period_and_columns_reach_the_scan(spark, tiny):
    plan = plan_of(valid_trips(TripTables(spark, tiny).current()))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "LessThan(tpep_pickup_datetime" in plan


def test_reports_read_only_needed_columns(spark, tiny):
    star = star_from_tables(TripTables(spark, tiny))
    plan = plan_of(reports.trips_by_zone(star))
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "VendorID" in line]
    assert scan
    # The flag and rule columns are read for validation; the unchecked fees are not.
    assert "cbd_congestion_fee" not in scan[0]
