"""Runnable jobs: each takes a SparkSession and a folder of source tables and returns the
result DataFrame of one report or layer.

The folder holds Parquet tables named taxi_trips, taxi_trips_legacy, taxi_trip_corrections,
taxi_zones, taxi_zones_next, taxi_zone_history and pipeline_runs. Jobs that write (layer loads, refreshes, streams) store
their tables in the folder given as store: a second load there replaces the first, and a
stream continues where it stopped. Without one they start afresh in a new folder under the
cluster's shared checkpoint folder (spark.checkpoint.dir).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import analytics as an
from tripmart.operators import approx as ap
from tripmart.operators import audit as ad
from tripmart.operators import fare_model as fm
from tripmart.operators import forecast as fc
from tripmart.operators import gold as gd
from tripmart.operators import quality as qa
from tripmart.operators import reports as rp
from tripmart.operators import routes as rt
from tripmart.operators import silver as sv
from tripmart.operators import traffic as tf
from tripmart.operators import zones as zd
from tripmart.operators.joins import fits_broadcast
from tripmart.plans import gold_views, layers
from tripmart.plans.corrections import CorrectedTrips
from tripmart.plans.history import TripHistory
from tripmart.plans.layers import Lakehouse
from tripmart.plans.storage import new_run_folder, written
from tripmart.plans.tables import LEGACY_TRIPS, TRIP_CORRECTIONS, TRIPS, ZONES, ZONES_NEXT, SourceTables
from tripmart.schemas import MONEY_COLUMNS
from tripmart.sources import drift
from tripmart.sources.trips import LINEAGE_COLUMNS
from tripmart.streaming import runs as streams


def _silver(spark: SparkSession, source_dir: str) -> tuple[SourceTables, DataFrame]:
    tables = SourceTables(spark, source_dir)
    return tables, tables.silver()


def _silver_rows(spark: SparkSession, source_dir: str) -> tuple[SourceTables, DataFrame]:
    """Silver without trip ids, for reports that only aggregate."""
    tables = SourceTables(spark, source_dir)
    return tables, tables.silver(with_ids=False)


# ---- bronze and its checks -------------------------------------------------------------


def assign_trip_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip rows numbered 1..N in storage order (files in path order, rows in file order)."""
    raw = SourceTables(spark, source_dir).raw_trips_with_ids(TRIPS)
    return raw.select("trip_id", "tpep_pickup_datetime", "PULocationID", "total_amount")


def bronze_zones_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup conformed to the bronze layout, missing-value tokens as NULL."""
    return SourceTables(spark, source_dir).zones()


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renamed, kept, missing and unknown columns of each trip file against bronze."""
    tables = SourceTables(spark, source_dir)
    sources = [(name, tables.raw_trips(name).drop(*LINEAGE_COLUMNS)) for name in (LEGACY_TRIPS, TRIPS)]
    return drift.schema_drift_report(spark, sources)


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of the zone key and audit key/status rules."""
    tables = SourceTables(spark, source_dir)
    return qa.check_constraints(tables.raw_zones(), tables.audit())


def repeated_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip records delivered more than once, identical in every column."""
    raw = SourceTables(spark, source_dir).raw_trips_with_ids(TRIPS)
    return qa.repeated_trip_records(raw)


def trip_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup date: reversal records, those cancelling an original, and the amount cancelled."""
    return qa.trip_reversals(SourceTables(spark, source_dir).bronze(with_ids=False))


def quality_issue_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup date: rows arrived and rows breaking each data-quality rule."""
    return qa.quality_issue_daily_counts(SourceTables(spark, source_dir).bronze(with_ids=False))


def unknown_zone_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip zone ids missing from the lookup, with the rows each one drops."""
    tables = SourceTables(spark, source_dir)
    return qa.unknown_zone_ids(tables.bronze(with_ids=False), tables.zones(), tables.lookup_small)


def trips_outside_period(
    spark: SparkSession,
    source_dir: str,
    period_start: dt.date = dt.date(2026, 1, 1),
    period_end: dt.date = dt.date(2026, 4, 1),
) -> DataFrame:
    """Trip rows whose pickup date lies outside the months the trip file covers."""
    tables = SourceTables(spark, source_dir)
    return qa.trips_outside_period(
        tables.bronze(with_ids=False), tables.silver_zones(), period_start, period_end, tables.lookup_small
    )


def zone_edition_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones added, retired or changed between the two lookup editions."""
    tables = SourceTables(spark, source_dir)
    return zd.zone_edition_changes(tables.zones(ZONES), tables.zones(ZONES_NEXT))


# ---- silver ----------------------------------------------------------------------------


def filter_valid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned trip set: valid duration, positive distance, both zones known."""
    tables = SourceTables(spark, source_dir)
    cleaned = sv.cleaned_trips(tables.bronze(), tables.silver_zones(), tables.lookup_small)
    return cleaned.select("trip_id", "pickup_location_id", "dropoff_location_id")


def silver_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver zone dimension: zones that have an id."""
    return SourceTables(spark, source_dir).silver_zones()


def data_quality_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (trip, broken rule) with dense issue ids."""
    return qa.quality_issues(SourceTables(spark, source_dir).bronze())


def lost_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze trips that neither silver table keeps."""
    tables = SourceTables(spark, source_dir)
    return qa.lost_trips(tables.bronze(), tables.silver_zones(), tables.lookup_small)


def silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full 35-column cleaned trip fact computed from the source tables, without storing it."""
    return _silver(spark, source_dir)[1]


def trip_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup calendar features of each cleaned trip."""
    _, silver = _silver(spark, source_dir)
    return silver.select("trip_id", "pickup_date", "pickup_hour", "pickup_day_name", "is_weekend", "time_period")


def trip_amounts_rounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration, distance and the ten amounts of each cleaned trip as stored fixed-point values."""
    _, silver = _silver(spark, source_dir)
    return silver.select("trip_id", "trip_duration_minutes", "trip_distance", *MONEY_COLUMNS)


def trip_code_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-and-forward and payment labels of each cleaned trip."""
    _, silver = _silver(spark, source_dir)
    return silver.select(
        "trip_id", "store_and_fwd_flag", "store_and_fwd_label", "payment_type_id", "payment_type_label"
    )


_ZONE_LOOKUP_COLUMNS = [
    "trip_id",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
]


def trip_zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup and drop-off zone attributes of each cleaned trip, as stored in silver."""
    _, silver = _silver(spark, source_dir)
    return silver.select(*_ZONE_LOOKUP_COLUMNS)


def trip_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips re-labelled with the current zone edition; retired zones give NULLs."""
    tables, silver = _silver(spark, source_dir)
    current = tables.silver_zones(ZONES_NEXT)
    return sv.relabel_zones(silver, current, fits_broadcast(current)).select(*_ZONE_LOOKUP_COLUMNS)


def trip_zones_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned trip of both trip files with the zone names in force on its pickup date."""
    tables = SourceTables(spark, source_dir)
    periods = zd.zone_periods(tables.zone_history())
    trips = tables.silver((LEGACY_TRIPS, TRIPS))
    return zd.label_zones_as_of(trips, periods, fits_broadcast(periods)).select("trip_id", "pickup_date", *_ZONE_LOOKUP_COLUMNS[1:])


def trip_speed_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned trips whose average speed is implausible for their pickup zone and hour."""
    tables, silver = _silver(spark, source_dir)
    return tf.speed_outliers(written(tf.trip_speeds(silver), "speeds"), tables.lookup_small)


# ---- gold ------------------------------------------------------------------------------


def daily_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup date: trips, exact revenue and means."""
    return gd.daily_trip_summary(_silver_rows(spark, source_dir)[1])


def zone_pickup_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone: pickups, exact revenue, mean fare and tip."""
    return gd.zone_pickup_stats(_silver_rows(spark, source_dir)[1])


def zone_dropoff_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per drop-off zone id."""
    return gd.zone_dropoff_counts(_silver_rows(spark, source_dir)[1])


def zone_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup statistics per zone with its drop-off count."""
    return gd.zone_performance(_silver_rows(spark, source_dir)[1])


def zone_performance_by_edition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone performance with zone attributes from the current lookup edition: the trips are
    those cleaned with the first edition, retired zone ids keep their figures with NULL
    attributes, so renamed or re-boroughed zones show under their current names."""
    tables, silver = _silver_rows(spark, source_dir)
    current = tables.silver_zones(ZONES_NEXT)
    return gd.zone_performance(sv.relabel_zones(silver, current, fits_broadcast(current)))


# ---- the twelve business reports -------------------------------------------------------


def valid_trip_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that still pass both rules once distance is rounded."""
    return rp.valid_trip_count(_silver_rows(spark, source_dir)[1])


def revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall revenue and mean revenue, fare and tip."""
    return rp.revenue_summary(_silver_rows(spark, source_dir)[1])


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per payment label, most used first."""
    return rp.payment_mix(_silver_rows(spark, source_dir)[1])


def top_zones_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five pickup zone names with most revenue."""
    return rp.top_zones_by_revenue(_silver_rows(spark, source_dir)[1])


def top_zones_by_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five pickup zone ids with most pickups, by name."""
    return rp.top_zones_by_trips(gd.zone_performance(_silver_rows(spark, source_dir)[1]))


def time_period_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per time-of-day period."""
    return rp.time_period_summary(_silver_rows(spark, source_dir)[1])


def unusual_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates with unusually few or many trips against the mean daily count."""
    return rp.unusual_days(gd.daily_trip_summary(_silver_rows(spark, source_dir)[1]))


def above_zone_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips longer than their pickup zone's mean duration, longest first."""
    tables, silver = _silver(spark, source_dir)
    return rp.above_zone_mean(silver, tables.lookup_small)


def zone_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pickup zone ranked by revenue."""
    return rp.zone_revenue_rank(gd.zone_performance(_silver_rows(spark, source_dir)[1]))


def zone_rank_in_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zones ranked within their borough by pickups."""
    return rp.zone_rank_in_borough(gd.zone_performance(_silver_rows(spark, source_dir)[1]))


def revenue_day_over_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip date's revenue against the previous trip date's."""
    return rp.revenue_day_over_day(gd.daily_trip_summary(_silver_rows(spark, source_dir)[1]))


def top_zones_per_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top three pickup zones per borough, ties kept."""
    return rp.top_zones_per_borough(gd.zone_performance(_silver_rows(spark, source_dir)[1]))


# ---- further reports -------------------------------------------------------------------


def monthly_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup month over both trip layouts."""
    tables = SourceTables(spark, source_dir)
    return an.monthly_trip_summary(tables.silver((LEGACY_TRIPS, TRIPS), with_ids=False))


def hourly_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean duration and mean total per pickup hour, weekdays against weekends."""
    return an.hourly_demand_profile(_silver_rows(spark, source_dir)[1])


def borough_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup-to-drop-off borough pair."""
    return an.borough_flow_matrix(_silver_rows(spark, source_dir)[1])


def top_routes_per_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each pickup zone's three most frequent drop-off zones, ties kept."""
    return an.top_routes_per_pickup_zone(_silver_rows(spark, source_dir)[1])


def payment_mix_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment label counts and shares within each time-of-day period."""
    return an.payment_mix_by_period(_silver_rows(spark, source_dir)[1])


def daily_revenue_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup date, the exact total of each money column."""
    return an.daily_revenue_components(_silver_rows(spark, source_dir)[1])


def vendor_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup date and meter vendor."""
    return an.vendor_daily_summary(_silver_rows(spark, source_dir)[1])


def tip_rate_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips as a share of fares over card-paid trips, per pickup borough."""
    return an.tip_rate_by_borough(_silver_rows(spark, source_dir)[1])


def airport_daily_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily pickups, revenue and mean distance at each airport zone."""
    tables, silver = _silver_rows(spark, source_dir)
    return an.airport_daily_trips(silver, tables.silver_zones(), tables.lookup_small)


def store_forward_daily_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup date, stored-and-forwarded trips, unreadable flags and the stored share."""
    return an.store_forward_daily_share(_silver_rows(spark, source_dir)[1])


def weekend_weekday_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average trips per day in each time-of-day period, weekends against weekdays."""
    return an.weekend_weekday_comparison(_silver_rows(spark, source_dir)[1])


def zone_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup date and pickup zone id."""
    return an.zone_daily_revenue(_silver_rows(spark, source_dir)[1])


def fleet_in_use_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clock hour: cleaned trips under way, at peak and on average."""
    return tf.fleet_in_use_hourly(_silver_rows(spark, source_dir)[1])


def shared_ride_potential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route: different cleaned trips, and how many pairs could have shared one car."""
    tables = SourceTables(spark, source_dir)
    cleaned = sv.cleaned_trips(tables.bronze(with_ids=False), tables.silver_zones(), tables.lookup_small)
    return rt.shared_ride_potential(cleaned)


def zone_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    learn_from: dt.date = dt.date(2026, 1, 1),
    forecast_from: dt.date = dt.date(2026, 3, 1),
    forecast_to: dt.date = dt.date(2026, 4, 1),
) -> DataFrame:
    """Expected pickups per zone and day of the forecast period, learnt from the months before."""
    tables, silver = _silver_rows(spark, source_dir)
    return fc.zone_demand_forecast(silver, tables.silver_zones(), learn_from, forecast_from, forecast_to, tables.lookup_small)


# ---- approximate statistics ------------------------------------------------------------


def duration_quantiles_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per time-of-day period."""
    return ap.duration_quantiles_by_period(_silver_rows(spark, source_dir)[1])


def distinct_routes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup date, trips and the approximate number of distinct zone pairs."""
    return ap.distinct_routes_daily(_silver_rows(spark, source_dir)[1])


def distinct_routes_by_span(
    spark: SparkSession, source_dir: str, store: str | None = None, spans: tuple[int, ...] = (7, 30, 90)
) -> DataFrame:
    """Trips and the approximate number of different routes in the days up to each date, from the
    daily summaries of a stored history of both trip files."""
    tables = SourceTables(spark, source_dir)
    history = TripHistory(spark, store or new_run_folder(spark, "history"))
    for name in (LEGACY_TRIPS, TRIPS):
        history.deliver(name, tables.path(name), tables.zones())
    return history.distinct_routes(spans)


def fare_median_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median rounded total amount per pickup zone id."""
    return ap.fare_median_by_zone(_silver_rows(spark, source_dir)[1])


def top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zone ids holding at least 2% of cleaned trips, with their counts."""
    return ap.top_pickup_zones(_silver_rows(spark, source_dir)[1])


def fare_estimate_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted total amount of every March trip from a model fitted on January-February."""
    return fm.fare_estimate(_silver(spark, source_dir)[1])


# ---- audit log reports -----------------------------------------------------------------


def audit_step_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per layer: attempts, successes, failures, latest outcome and last success time."""
    return ad.audit_step_summary(SourceTables(spark, source_dir).audit())


def failed_attempts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every failed attempt with its error message's first line and length."""
    return ad.failed_attempts_report(SourceTables(spark, source_dir).audit())


def audit_daily_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of the audit log: attempts, failures and whether gold was published."""
    return ad.audit_daily_outcomes(SourceTables(spark, source_dir).audit())


def refresh_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit log's attempts as whole refreshes: outcome, failed layer and next publication."""
    return ad.refresh_history(SourceTables(spark, source_dir).audit())


# ---- layer loads and refreshes ---------------------------------------------------------


def _lakehouse(spark: SparkSession, purpose: str, store: str | None = None) -> Lakehouse:
    return Lakehouse(spark, store or new_run_folder(spark, purpose))


def bronze_load(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Load both trip files (older layout first) and the zones into bronze, audited;
    returns the bronze trip table as stored."""
    tables = SourceTables(spark, source_dir)
    lake = _lakehouse(spark, "bronze", store)
    lake.audit.record(
        layers.STEP_BRONZE,
        lambda: layers.load_bronze(lake, [tables.path(LEGACY_TRIPS), tables.path(TRIPS)], tables.path(ZONES)),
    )
    return lake.bronze_trips()


def bronze_zones_load(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Load the zone lookup alone into the bronze zone table; returns the stored table."""
    tables = SourceTables(spark, source_dir)
    lake = _lakehouse(spark, "zones", store)
    location = layers.load_bronze_zones(lake, tables.path(ZONES))
    lake.store.publish({layers.BRONZE_ZONES: location})
    return lake.bronze_zones()


def silver_transform(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Build bronze and silver from the current trip file; returns the stored silver fact."""
    tables = SourceTables(spark, source_dir)
    lake = _lakehouse(spark, "silver", store)
    layers.refresh(lake, [tables.path(TRIPS)], tables.path(ZONES))
    return lake.silver_trips()


def gold_mart(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Refresh all layers and publish gold; returns the published daily summary by name."""
    tables = SourceTables(spark, source_dir)
    lake = _lakehouse(spark, "gold", store)
    layers.refresh(lake, [tables.path(TRIPS)], tables.path(ZONES))
    return spark.table(gold_views.DAILY_SUMMARY)


def lasting_gold_store(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Refresh all layers into a store, continuing the audit log from pipeline_runs, then read the
    gold relations by name in a new session that knows only the store's location; returns what
    each relation covers."""
    tables = SourceTables(spark, source_dir)
    lake = _lakehouse(spark, "lasting", store)
    if lake.audit.read().isEmpty():
        lake.audit.adopt(tables.audit())
    layers.refresh(lake, [tables.path(TRIPS)], tables.path(ZONES))
    later = spark.newSession()
    gold_views.open_gold(later, lake.root)
    return gold_views.reconcile_gold(later)


def apply_trip_corrections(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Store the trips, apply the correction file to them, and return how each day's trips and
    revenue changed. With a store that has these corrections already, nothing changes."""
    tables = SourceTables(spark, source_dir)
    trips = CorrectedTrips(spark, store or new_run_folder(spark, "corrected"))
    if not trips.is_loaded():
        trips.load(tables.path(TRIPS))
    trips.apply(tables.path(TRIP_CORRECTIONS), tables.zones())
    return trips.daily_changes()


def audited_layer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the bronze layer once against an audit log started from pipeline_runs; returns the
    whole audit log afterwards. A failed layer is recorded and its error re-raised."""
    tables = SourceTables(spark, source_dir)
    lake = _lakehouse(spark, "audited")
    lake.audit.adopt(tables.audit())
    lake.audit.record(
        layers.STEP_BRONZE, lambda: layers.load_bronze(lake, [tables.path(TRIPS)], tables.path(ZONES))
    )
    return lake.audit.read()


def medallion_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold from the trip file and zones, continuing the audit log
    from pipeline_runs; returns the audit rows this refresh appended."""
    tables = SourceTables(spark, source_dir)
    lake = _lakehouse(spark, "refresh")
    prior = tables.audit()
    lake.audit.adopt(prior)
    start = prior.agg(F.max("run_id")).first()[0] or 0
    layers.refresh(lake, [tables.path(TRIPS)], tables.path(ZONES), raise_on_failure=False)
    return (
        lake.audit.read()
        .where(F.col("run_id") > start)
        .select("run_id", "step_name", "status", "error_message")
    )


def medallion_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh twice from an empty store, as a restart would; returns each stored relation's
    row count after the second run."""
    tables = SourceTables(spark, source_dir)
    lake = _lakehouse(spark, "rerun")
    for _ in range(2):
        layers.refresh(lake, [tables.path(TRIPS)], tables.path(ZONES), raise_on_failure=False)
    relations = {
        "bronze_trips": lake.bronze_trips(),
        "bronze_zones": lake.bronze_zones(),
        "silver_zones": lake.silver_zones(),
        "silver_trips": lake.silver_trips(),
        "data_quality_issues": lake.quality_issues(),
        "audit": lake.audit.read(),
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in relations.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---- streaming jobs (the trip file is read as a stream, to completion) -----------------


def _stream_source(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    return SourceTables(spark, source_dir).path(TRIPS), "*.parquet"


def stream_bronze_ingest(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Ingest the trip file as a stream into bronze, numbering rows in arrival order."""
    folder, glob = _stream_source(spark, source_dir)
    sink = streams.ingest_bronze(spark, folder, glob, store or new_run_folder(spark, "stream-bronze"))
    return streams.read_ingested_bronze(sink)


def stream_quality_issues(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Capture duration and distance rule breaks as trip rows stream in."""
    folder, glob = _stream_source(spark, source_dir)
    sink = streams.capture_quality_issues(spark, folder, glob, store or new_run_folder(spark, "stream-issues"))
    return streams.read_quality_issues(sink)


def stream_late_row_report(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Rows arriving more than an hour behind the newest earlier pickup, per pickup date."""
    folder, glob = _stream_source(spark, source_dir)
    sink = streams.track_late_rows(spark, folder, glob, store or new_run_folder(spark, "stream-late"))
    return streams.read_late_rows(sink)


def stream_resend_filter(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Trip records as they stream in, without those that an identical one preceded within a day."""
    folder, glob = _stream_source(spark, source_dir)
    sink = streams.drop_resent_trips(spark, folder, glob, store or new_run_folder(spark, "stream-once"))
    return streams.read_trips_sent_once(sink)


def _stream_aggregate(
    spark: SparkSession, source_dir: str, store: str | None, build, purpose: str, columns: list[str]
) -> DataFrame:
    folder, glob = _stream_source(spark, source_dir)
    zones = SourceTables(spark, source_dir).silver_zones()
    cleaned = streams.cleaned_trip_stream(spark, folder, glob, zones)
    sink = streams.run_aggregate(spark, build(cleaned), store or new_run_folder(spark, purpose))
    return sink.read(columns)


def stream_daily_summary(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The daily trip summary kept current while trips stream in; late rows still count."""
    return _stream_aggregate(
        spark, source_dir, store, streams.daily_summary_aggregate, "stream-daily",
        ["pickup_date", "total_trips", "total_revenue", "average_fare", "average_distance",
         "average_duration", "average_passenger"],
    )


def stream_zone_pickup_counts(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Running cleaned pickups and revenue per pickup zone id."""
    return _stream_aggregate(
        spark, source_dir, store, streams.zone_pickup_aggregate, "stream-zones",
        ["location_id", "total_pickup_trips", "total_revenue"],
    )


def stream_hourly_trip_windows(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Cleaned trips and revenue per one-hour pickup window, late rows included."""
    return _stream_aggregate(
        spark, source_dir, store, streams.hourly_window_aggregate, "stream-hourly",
        ["window_start", "window_end", "total_trips", "total_revenue"],
    )
