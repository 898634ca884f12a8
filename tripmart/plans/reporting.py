"""Publishing the twelve business reports from the current silver layer in one run.

The daily summary and zone performance feed eight of the reports; they are aggregated once,
kept in memory for the run (they hold one row per date or zone) and released afterwards.
Every report is written as a new version and all are published together, so readers see
either the previous set or the new one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tripmart.operators import gold as gd
from tripmart.operators import reports as rp
from tripmart.plans.layers import Lakehouse

REPORT_PREFIX = "report_"


def business_reports(silver: DataFrame, daily: DataFrame, perf: DataFrame, lookup_small: bool) -> dict[str, DataFrame]:
    """The twelve reports, named, over silver and the two shared gold aggregates."""
    return {
        "valid_trip_count": rp.valid_trip_count(silver),
        "revenue_summary": rp.revenue_summary(silver),
        "payment_mix": rp.payment_mix(silver),
        "top_zones_by_revenue": rp.top_zones_by_revenue(silver),
        "top_zones_by_trips": rp.top_zones_by_trips(perf),
        "time_period_summary": rp.time_period_summary(silver),
        "unusual_days": rp.unusual_days(daily),
        "above_zone_mean": rp.above_zone_mean(silver, lookup_small),
        "zone_revenue_rank": rp.zone_revenue_rank(perf),
        "zone_rank_in_borough": rp.zone_rank_in_borough(perf),
        "revenue_day_over_day": rp.revenue_day_over_day(daily),
        "top_zones_per_borough": rp.top_zones_per_borough(perf),
    }


def publish_reports(lake: Lakehouse) -> list[str]:
    """Write every report from the current silver tables and publish them as one set."""
    silver = lake.silver_trips()
    zones = lake.silver_zones()
    daily = gd.daily_trip_summary(silver).persist(StorageLevel.MEMORY_AND_DISK)
    perf = gd.zone_performance(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = business_reports(silver, daily, perf, lake.zones_fit_broadcast(zones))
        locations = {
            f"{REPORT_PREFIX}{name}": lake.store.write_version(f"{REPORT_PREFIX}{name}", df)
            for name, df in reports.items()
        }
    finally:
        daily.unpersist()
        perf.unpersist()
    lake.store.publish(locations)
    return sorted(locations)


def read_report(lake: Lakehouse, name: str) -> DataFrame:
    return lake.store.read(f"{REPORT_PREFIX}{name}")
