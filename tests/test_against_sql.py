"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from tests.compare import duckdb_over_folder
from tripmart import jobs

# Jobs that only read: job -> reference statement.
READ_ONLY = {
    jobs.assign_trip_ids: "assign_trip_ids",
    jobs.bronze_zones_table: "bronze_zones",
    jobs.silver_zones: "silver_zones",
    jobs.silver_trips: "silver_trips",
    jobs.schema_drift_report: "schema_drift_report",
    jobs.check_constraints: "check_constraints",
    jobs.filter_valid_trips: "filter_valid_trips",
    jobs.data_quality_issues: "data_quality_issues",
    jobs.lost_trips: "lost_trips",
    jobs.trip_time_features: "trip_time_features",
    jobs.trip_amounts_rounded: "trip_amounts_rounded",
    jobs.trip_code_labels: "trip_code_labels",
    jobs.trip_zone_lookup: "trip_zone_lookup",
    jobs.trip_enriched: "trip_enriched",
    jobs.daily_trip_summary: "daily_trip_summary",
    jobs.zone_pickup_stats: "zone_pickup_stats",
    jobs.zone_dropoff_counts: "zone_dropoff_counts",
    jobs.zone_performance: "zone_performance",
    jobs.zone_performance_by_edition: "zone_performance_by_edition",
    jobs.valid_trip_count: "valid_trip_count",
    jobs.revenue_summary: "revenue_summary",
    jobs.payment_mix: "payment_mix",
    jobs.top_zones_by_revenue: "top_zones_by_revenue",
    jobs.top_zones_by_trips: "top_zones_by_trips",
    jobs.time_period_summary: "time_period_summary",
    jobs.unusual_days: "unusual_days",
    jobs.above_zone_mean: "above_zone_mean",
    jobs.zone_revenue_rank: "zone_revenue_rank",
    jobs.zone_rank_in_borough: "zone_rank_in_borough",
    jobs.revenue_day_over_day: "revenue_day_over_day",
    jobs.top_zones_per_borough: "top_zones_per_borough",
    jobs.monthly_trip_summary: "monthly_trip_summary",
    jobs.hourly_demand_profile: "hourly_demand_profile",
    jobs.borough_flow_matrix: "borough_flow_matrix",
    jobs.top_routes_per_pickup_zone: "top_routes_per_pickup_zone",
    jobs.payment_mix_by_period: "payment_mix_by_period",
    jobs.daily_revenue_components: "daily_revenue_components",
    jobs.vendor_daily_summary: "vendor_daily_summary",
    jobs.tip_rate_by_borough: "tip_rate_by_borough",
    jobs.airport_daily_trips: "airport_daily_trips",
    jobs.store_forward_daily_share: "store_forward_daily_share",
    jobs.repeated_trip_records: "repeated_trip_records",
    jobs.trips_outside_period: "trips_outside_period",
    jobs.unknown_zone_ids: "unknown_zone_ids",
    jobs.zone_edition_changes: "zone_edition_changes",
    jobs.quality_issue_daily_counts: "quality_issue_daily_counts",
    jobs.trip_reversals: "trip_reversals",
    jobs.weekend_weekday_comparison: "weekend_weekday_comparison",
    jobs.zone_daily_revenue: "zone_daily_revenue",
    jobs.audit_step_summary: "audit_step_summary",
    jobs.failed_attempts_report: "failed_attempts_report",
    jobs.audit_daily_outcomes: "audit_daily_outcomes",
    jobs.refresh_history: "refresh_history",
    jobs.trip_zones_as_of: "trip_zones_as_of",
    jobs.trip_speed_outliers: "trip_speed_outliers",
    jobs.fleet_in_use_hourly: "fleet_in_use_hourly",
    jobs.shared_ride_potential: "shared_ride_potential",
}

# Jobs that write tables or run streams before returning their result.
WRITING = {
    jobs.bronze_load: "bronze_trips",
    jobs.bronze_zones_load: "bronze_zones",
    jobs.silver_transform: "silver_trips",
    jobs.gold_mart: "daily_trip_summary",
    jobs.lasting_gold_store: "gold_reconciliation",
    jobs.apply_trip_corrections: "trip_corrections",
    jobs.medallion_refresh: "refresh_audit_rows",
    jobs.medallion_rerun: "rerun_row_counts",
    jobs.stream_bronze_ingest: "bronze_trips_current",
    jobs.stream_daily_summary: "daily_trip_summary",
    jobs.stream_quality_issues: "quality_issue_keys",
    jobs.stream_zone_pickup_counts: "zone_pickup_counts",
    jobs.stream_hourly_trip_windows: "hourly_trip_windows",
    jobs.stream_late_row_report: "late_row_report",
    jobs.stream_resend_filter: "trips_sent_once",
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_over_folder(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over_folder(odd)


def test_every_statement_is_used():
    from tripmart.operators.sql import available

    used = set(READ_ONLY.values()) | set(WRITING.values())
    assert set(available()) == used
