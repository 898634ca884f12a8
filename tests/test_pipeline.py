"""Refreshes: failures keep the previous tables, reruns replace, every attempt is audited."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.edge_fixture import TRIP_SCHEMA, trip_rows, write_fixture
from tripmart.operators import gold as gd
from tripmart.operators import reports as rp
from tripmart.operators import silver as sv
from tripmart.plans import layers
from tripmart.plans.layers import Lakehouse
from tripmart.sources.trips import UnknownColumnError


@pytest.fixture()
def fixture_files(spark, tmp_path):
    return write_fixture(spark, str(tmp_path / "in"))


def _statuses(lake):
    return [(r["step_name"], r["status"]) for r in lake.audit.read().orderBy("run_id").collect()]


def test_refresh_builds_all_layers_and_audits(spark, tmp_path, fixture_files):
    trips, zones = fixture_files
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    layers.refresh(lake, [trips], zones)
    assert lake.bronze_trips().count() == 21
    assert lake.silver_trips().count() == 13
    assert lake.quality_issues().count() == 5
    assert lake.silver_trips().columns[4] == "pickup_date"
    assert _statuses(lake) == [("bronze_load", "success"), ("silver_transform", "success"), ("gold_mart", "success")]
    assert spark.table("vw_daily_trip_summary").count() == 4


def test_rerun_replaces_and_restarts_ids(spark, tmp_path, fixture_files):
    trips, zones = fixture_files
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    layers.refresh(lake, [trips], zones)
    first = sorted(tuple(r) for r in lake.quality_issues().collect())
    layers.refresh(lake, [trips], zones)
    assert lake.bronze_trips().count() == 21
    assert sorted(r["trip_id"] for r in lake.bronze_trips().collect()) == list(range(1, 22))
    assert sorted(tuple(r) for r in lake.quality_issues().collect()) == first
    assert lake.audit.read().count() == 6
    assert [r["run_id"] for r in lake.audit.read().orderBy("run_id").collect()] == [1, 2, 3, 4, 5, 6]


def test_repeated_zone_id_fails_bronze_and_keeps_previous(spark, tmp_path, fixture_files):
    trips, zones = fixture_files
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    layers.refresh(lake, [trips], zones)
    bad_zones = str(tmp_path / "bad_zones.csv")
    with open(zones) as src, open(bad_zones, "w") as dst:
        dst.write(src.read() + "3,East,Copy,Boro\n")
    outcome = layers.refresh(lake, [trips], bad_zones, raise_on_failure=False)
    assert outcome.steps == ["bronze_load"] and outcome.error is not None
    assert _statuses(lake)[-1] == ("bronze_load", "failed")
    last = lake.audit.read().orderBy(F.desc("run_id")).first()
    assert last["error_message"] and "LocationID" in last["error_message"]
    assert lake.bronze_zones().count() == 9
    assert lake.bronze_trips().count() == 21


def test_unknown_column_fails_before_writing(spark, tmp_path, fixture_files):
    _, zones = fixture_files
    path = str(tmp_path / "extra.parquet")
    spark.createDataFrame(trip_rows(), TRIP_SCHEMA).withColumn("surprise", F.lit(1)).write.parquet(path)
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    with pytest.raises(UnknownColumnError):
        lake.audit.record("bronze_load", lambda: layers.load_bronze(lake, [path], zones))
    assert _statuses(lake) == [("bronze_load", "failed")]
    assert not lake.store.exists(layers.BRONZE_TRIPS)


@pytest.mark.parametrize(
    "column,value",
    [("total_amount", 1e13), ("fare_amount", float("inf")), ("payment_type", 40000)],
)
def test_unstorable_values_fail_silver_and_keep_previous(spark, tmp_path, fixture_files, column, value):
    trips, zones = fixture_files
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    layers.refresh(lake, [trips], zones)
    # trip 1 is a cleaned trip; give it a value that cannot be stored
    bad = spark.read.parquet(trips).withColumn(
        column,
        F.when(F.col("tpep_pickup_datetime") == F.lit(dt.datetime(2025, 12, 31, 23, 50)), F.lit(value))
        .otherwise(F.col(column))
        .cast({f.name: f.dataType for f in TRIP_SCHEMA.fields}[column]),
    )
    bad_path = str(tmp_path / "bad.parquet")
    bad.coalesce(1).write.parquet(bad_path)
    outcome = layers.refresh(lake, [bad_path], zones, raise_on_failure=False)
    assert outcome.steps == ["bronze_load", "silver_transform"]
    assert _statuses(lake)[-2:] == [("bronze_load", "success"), ("silver_transform", "failed")]
    assert lake.silver_trips().count() == 13
    assert sorted(r["trip_id"] for r in lake.silver_trips().collect()) == list(range(1, 14))


def test_no_trips(spark, tmp_path, fixture_files):
    _, zones = fixture_files
    empty = spark.createDataFrame([], TRIP_SCHEMA)
    from tripmart.sources import zones as zn

    z = sv.silver_zones(zn.conform_zones(zn.read_zone_lookup(spark, zones)))
    path = str(tmp_path / "empty.parquet")
    empty.write.parquet(path)
    from tripmart.sources import trips as tr

    silver = sv.silver_trips(tr.bronze_trips([tr.read_trip_source(spark, path)]), z)
    assert rp.valid_trip_count(silver).first()["total_valid_trips"] == 0
    assert tuple(rp.revenue_summary(silver).first()) == (None, None, None, None)
    perf = gd.zone_performance(silver)
    daily = gd.daily_trip_summary(silver)
    for df in [rp.payment_mix(silver), rp.top_zones_by_revenue(silver), rp.top_zones_by_trips(perf),
               rp.time_period_summary(silver), rp.unusual_days(daily), rp.above_zone_mean(silver),
               rp.zone_revenue_rank(perf), rp.zone_rank_in_borough(perf), rp.revenue_day_over_day(daily),
               rp.top_zones_per_borough(perf)]:
        assert df.count() == 0


def test_audited_layer_load_appends_one_row(spark, sf0001):
    import os

    from tests.compare import assert_same_rows
    from tripmart import jobs

    prior = spark.read.parquet(os.path.join(sf0001, "pipeline_runs.parquet"))
    result = jobs.audited_layer_load(spark, sf0001)
    top = prior.agg(F.max("run_id")).first()[0]
    old = result.where(F.col("run_id") <= top)
    assert_same_rows(old.collect(), prior.select(*result.columns).collect(), "audit rows kept")
    new = result.where(F.col("run_id") > top).collect()
    assert len(new) == 1
    row = new[0]
    assert (row["run_id"], row["step_name"], row["status"], row["error_message"]) == (top + 1, "bronze_load", "success", None)
    assert row["run_time"] is not None
