"""Published versions and report summaries: what a further or corrected delivery may and may not change."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import same_bag, same_list
from tripmart.operators import reports, summaries
from tripmart.operators.quality import AuditFailure
from tripmart.operators.star import star_from_tables
from tripmart.plans.summaries import read_summaries, refresh_summaries
from tripmart.sources.trips import TripTables


class Arrived(TripTables):
    """Only the first ``count`` deliveries have arrived."""

    def __init__(self, spark, data_dir, count):
        super().__init__(spark, data_dir)
        self.count = count

    def deliveries(self):
        return super().deliveries().orderBy("delivered_at", "delivery_id").limit(self.count)


class EmptyRedelivery(TripTables):
    """October is delivered once more, without a single trip."""

    def deliveries(self):
        again = "-1L as delivery_id", "source_month", "timestamp_ntz'2027-01-01' as delivered_at", "file_name"
        return super().deliveries().unionByName(super().deliveries().where("source_month = '2025-10'").selectExpr(*again))


class WithoutBusiestZone(EmptyRedelivery):
    """The zone lookup has lost a zone that trips refer to."""

    def zone_lookup(self):
        return super().zone_lookup().where("LocationID != 138")


def test_a_redelivery_renews_only_its_own_summaries(spark, tiny, scratch):
    store = os.path.join(scratch, "summaries")
    months = refresh_summaries(Arrived(spark, tiny, 4), store)
    assert sorted(months) == ["2025-08", "2025-09", "2025-10", "2025-11"]
    before = read_summaries(spark, store).toPandas()
    assert sorted(refresh_summaries(TripTables(spark, tiny), store)) == ["2025-11", "2025-12"]
    assert refresh_summaries(TripTables(spark, tiny), store) == []
    after = read_summaries(spark, store).toPandas()
    kept = ["2025-08", "2025-09", "2025-10"]
    ok, message = same_bag(after[after.source_month.isin(kept)], before[before.source_month.isin(kept)])
    assert ok, message
    assert refresh_summaries(EmptyRedelivery(spark, tiny), store) == ["2025-10"]
    assert read_summaries(spark, store).where("source_month = '2025-10'").isEmpty()


def test_reports_follow_from_the_summaries(spark, sf001, scratch):
    tables = TripTables(spark, sf001)
    refresh_summaries(tables, scratch)
    stored, star = read_summaries(spark, scratch), star_from_tables(tables)
    for borough, vendor in ((None, None), ("Northbank", None), (None, 1), ("Northbank", 2), ("Nowhere", None)):
        ok, message = same_bag(
            summaries.kpi_summary(stored, star.zones, borough, vendor).toPandas(), reports.kpi_summary(star, borough, vendor).toPandas()
        )
        assert ok, message
        ok, message = same_list(
            summaries.revenue_by_hour(stored, star.zones, borough, vendor).toPandas(), reports.revenue_by_hour(star, borough, vendor).toPandas()
        )
        assert ok, message
    ok, message = same_bag(
        summaries.dashboard_snapshot(stored, star.zones, star.payments).toPandas(), reports.dashboard_snapshot(star).toPandas()
    )
    assert ok, message
    trips = {r[0]: r[1] for r in stored.groupBy("summary").agg(F.sum("trips")).collect()}
    assert set(trips) == {"zone_hour", "day", "payment"} and len(set(trips.values())) == 1
