"""Publishing all reports from stored silver gives the same rows as computing each alone."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tests.edge_fixture import write_fixture
from tripmart.operators import gold as gd
from tripmart.operators import reports as rp
from tripmart.plans import layers, reporting
from tripmart.plans.layers import Lakehouse


def test_published_reports_match_direct_computation(spark, tmp_path):
    trips, zones = write_fixture(spark, str(tmp_path / "in"))
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    layers.refresh(lake, [trips], zones)
    names = reporting.publish_reports(lake)
    assert len(names) == 12
    silver = lake.silver_trips()
    perf = gd.zone_performance(silver)
    daily = gd.daily_trip_summary(silver)
    assert_same_rows(reporting.read_report(lake, "unusual_days").collect(), rp.unusual_days(daily).collect(), "q7")
    assert_same_rows(reporting.read_report(lake, "top_zones_per_borough").collect(),
                     rp.top_zones_per_borough(perf).collect(), "q12")
    assert_same_rows(reporting.read_report(lake, "above_zone_mean").collect(), rp.above_zone_mean(silver).collect(), "q8")
    assert reporting.read_report(lake, "valid_trip_count").first()["total_valid_trips"] == 12
