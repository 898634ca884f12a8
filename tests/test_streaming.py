"""Streaming jobs resume after a stop and end equal to the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripmart.operators import arrival
from tripmart.operators import gold as gd
from tripmart.operators import quality as qa
from tripmart.operators import silver as sv
from tripmart.sources import trips as tr
from tripmart.sources import zones as zn
from tripmart.streaming import numbered, runs


@pytest.fixture(scope="module")
def split_trips(spark, sf0001, tmp_path_factory):
    """The smallest trip file cut into four files whose path order is the row order."""
    source = tr.number_rows_in_storage_order(tr.read_trip_source(spark, os.path.join(sf0001, "taxi_trips.parquet")))
    n = source.count()
    staged = str(tmp_path_factory.mktemp("staged"))
    cuts = [0, n // 4, n // 2, (3 * n) // 4, n]
    for i in range(4):
        part = source.where((F.col("trip_id") > cuts[i]) & (F.col("trip_id") <= cuts[i + 1]))
        part.orderBy("trip_id").drop("trip_id").coalesce(1).write.parquet(f"{staged}/chunk-{i}")
    files = []
    for i in range(4):
        folder = f"{staged}/chunk-{i}"
        files.append(os.path.join(folder, next(f for f in os.listdir(folder) if f.endswith(".parquet"))))
    return files


def _land(files, inbox, upto):
    """Place files in the arrival folder under names that sort in arrival order."""
    for i, f in enumerate(files[:upto]):
        target = os.path.join(inbox, f"trips-{i:03d}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


def test_bronze_ingest_resumes_without_loss_or_repeats(spark, split_trips, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    root = str(tmp_path / "state")
    _land(split_trips, inbox, 2)
    runs.ingest_bronze(spark, inbox, "*.parquet", root, max_files=1)
    _land(split_trips, inbox, 4)
    sink = runs.ingest_bronze(spark, inbox, "*.parquet", root, max_files=1)
    # running again with nothing new changes nothing
    runs.ingest_bronze(spark, inbox, "*.parquet", root, max_files=1)
    streamed = runs.read_ingested_bronze(sink)
    batch = tr.bronze_trips([tr.read_trip_source(spark, f"{inbox}/*.parquet")])
    assert_same_rows(streamed.collect(), batch.collect(), "bronze")
    ids = sorted(r["trip_id"] for r in streamed.select("trip_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_issue_and_lateness_streams_match_batch(spark, split_trips, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    _land(split_trips, inbox, 3)
    issues_root, late_root = str(tmp_path / "issues"), str(tmp_path / "late")
    runs.capture_quality_issues(spark, inbox, "*.parquet", issues_root, max_files=2)
    runs.track_late_rows(spark, inbox, "*.parquet", late_root, max_files=2)
    _land(split_trips, inbox, 4)
    issues = runs.read_quality_issues(runs.capture_quality_issues(spark, inbox, "*.parquet", issues_root, max_files=2))
    late = runs.read_late_rows(runs.track_late_rows(spark, inbox, "*.parquet", late_root, max_files=2))
    bronze = tr.bronze_trips([tr.read_trip_source(spark, f"{inbox}/*.parquet")])
    assert_same_rows(issues.collect(), qa.quality_issues(bronze).select("trip_id", "error_type").collect(), "issues")
    assert_same_rows(late.collect(), arrival.late_row_report(bronze).collect(), "late rows")


def test_running_aggregates_count_late_rows_once(spark, split_trips, sf0001, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    root = str(tmp_path / "daily")
    zones = sv.silver_zones(zn.conform_zones(zn.read_zone_lookup(spark, os.path.join(sf0001, "taxi_zones.parquet"))))
    _land(split_trips, inbox, 2)
    runs.run_aggregate(spark, runs.daily_summary_aggregate(runs.cleaned_trip_stream(spark, inbox, "*.parquet", zones, 1)), root)
    _land(split_trips, inbox, 4)
    sink = runs.run_aggregate(
        spark, runs.daily_summary_aggregate(runs.cleaned_trip_stream(spark, inbox, "*.parquet", zones, 1)), root
    )
    streamed = sink.read(["pickup_date", "total_trips", "total_revenue", "average_fare", "average_distance",
                          "average_duration", "average_passenger"])
    silver = sv.silver_trips(tr.bronze_trips([tr.read_trip_source(spark, f"{inbox}/*.parquet")]), zones)
    assert_same_rows(streamed.collect(), gd.daily_trip_summary(silver).collect(), "daily summary")


def test_blocked_prefix_scan_matches_a_single_window(spark, sf0001):
    from pyspark.sql import Window

    bronze = tr.bronze_trips([tr.read_trip_source(spark, os.path.join(sf0001, "taxi_trips.parquet"))])
    blocked = arrival.latest_earlier_pickup(bronze, block_size=97).select("trip_id", "h")
    w = Window.orderBy("trip_id").rowsBetween(Window.unboundedPreceding, -1)
    direct = bronze.select("trip_id", F.max("pickup_datetime").over(w).alias("h"))
    assert_same_rows(blocked.collect(), direct.collect(), "prefix max")


def test_files_are_numbered_by_path_however_old_they_are(spark, sf0001, tmp_path):
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "state")
    trips = spark.read.parquet(os.path.join(sf0001, "taxi_trips.parquet"))
    trips.repartition(70).write.parquet(inbox)
    files = sorted(f for f in os.listdir(inbox) if f.endswith(".parquet"))
    assert len(files) == 70
    for age, name in enumerate(files):
        os.utime(f"{inbox}/{name}", (1_700_000_000 - age, 1_700_000_000 - age))
    want = tr.bronze_trips([tr.read_trip_source(spark, f"{inbox}/*.parquet")]).collect()
    for _ in range(2):
        sink = runs.ingest_bronze(spark, inbox, "*.parquet", root)
        assert_same_rows(runs.read_ingested_bronze(sink).collect(), want, "bronze")
    late = runs.read_late_rows(runs.track_late_rows(spark, inbox, "*.parquet", str(tmp_path / "late")))
    batch = arrival.late_row_report(tr.bronze_trips([tr.read_trip_source(spark, f"{inbox}/*.parquet")]))
    assert_same_rows(late.collect(), batch.collect(), "late rows")


def test_resent_trips_are_stored_once_across_restarts(spark, tmp_path):
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "state")
    os.makedirs(inbox)
    start = dt.datetime(2026, 1, 1)
    # (pickup hour, amount): the clock is the latest hour so far; a copy more than 24 hours on is new
    batches = [[(0, 5.0), (0, 5.0), (0, None), (20, 1.0)], [(0, 5.0), (0, None), (44, 2.0), (0, -0.0)], [(0, 5.0), (0, 0.0), (69, 3.0)], [(0, 5.0)]]
    for i, rows in enumerate(batches):
        folder = str(tmp_path / f"new-{i}")
        frame = spark.createDataFrame([(start + dt.timedelta(hours=h), 7, a) for h, a in rows],
                                      "tpep_pickup_datetime timestamp_ntz, PULocationID int, total_amount double")
        frame.coalesce(1).write.parquet(folder)
        os.link(f"{folder}/{next(f for f in os.listdir(folder) if f.endswith('.parquet'))}", f"{inbox}/{i}.parquet")
        sink = runs.drop_resent_trips(spark, inbox, "*.parquet", root)
    stored = sorted((r.trip_id, r.total_amount) for r in runs.read_trips_sent_once(sink).collect())
    assert stored == [(1, 5.0), (3, None), (4, 1.0), (7, 2.0), (8, 0.0), (11, 3.0), (12, 5.0)]


@pytest.mark.parametrize("start", [runs.ingest_bronze, runs.track_late_rows, runs.capture_quality_issues, runs.drop_resent_trips])
def test_batches_are_read_from_files_not_from_a_cache(spark, split_trips, tmp_path, monkeypatch, start):
    plans, inbox = [], str(tmp_path / "inbox")
    os.makedirs(inbox)
    _land(split_trips, inbox, 4)
    number = numbered.number_batch

    def noted(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return number(rows, *args)

    monkeypatch.setattr(numbered, "number_batch", noted)
    start(spark, inbox, "*.parquet", str(tmp_path / "state"))
    assert plans and not any("InMemoryTableScan" in plan for plan in plans)
