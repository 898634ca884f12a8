"""Reports that combine several aggregates of the trips read them once, and stored silver has
few files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.edge_fixture import write_fixture
from tripmart import jobs
from tripmart.operators import analytics, approx, gold, quality, silver
from tripmart.plans import layers
from tripmart.plans.gold_views import open_gold
from tripmart.plans.history import TripHistory
from tripmart.plans.layers import Lakehouse
from tripmart.plans.store import TableStore
from tripmart.sources.zones import conform_zones, read_zone_lookup


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("scans"))
    trips, zones = write_fixture(spark, folder + "/in")
    spread = f"{folder}/spread"
    spark.read.parquet(trips).repartition(12).write.parquet(spread)
    lake = Lakehouse(spark, folder + "/lake")
    layers.refresh(lake, [spread], zones)
    return lake


@pytest.mark.parametrize("report", [gold.zone_performance, analytics.weekend_weekday_comparison, approx.top_pickup_zones])
def test_trips_are_scanned_once(lake, report):
    plan = report(lake.silver_trips())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_issues_are_numbered_from_one_scan(lake):
    issues = quality.quality_issues(lake.bronze_trips())
    ids = [row["issue_id"] for row in issues.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1)) and ids
    final = issues._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1


@pytest.mark.parametrize("load", ["refresh", "history"])
def test_zone_names_are_attached_after_trips_are_dealt_out(spark, lake, tmp_path, monkeypatch, load):
    plans, write = [], TableStore.write_version

    def noted(store, name, df, *args, **kwargs):
        if "pickup_zone" in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(store, name, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write_version", noted)
    if load == "refresh":
        layers.transform_silver(lake)
    else:
        trips, zones = write_fixture(spark, str(tmp_path / "in"))
        TripHistory(spark, str(tmp_path / "history")).deliver("first", trips, conform_zones(read_zone_lookup(spark, zones)))
    assert len(plans) == 1
    dealt_out = plans[0].split("RebalancePartitions")
    assert len(dealt_out) == 2 and "Join" in dealt_out[0] and "Join" not in dealt_out[1].split("Relation")[0]


def test_silver_files_follow_dates_not_tasks(lake):
    location = lake.store.current_locations()[layers.SILVER_TRIPS]
    files = [f for _, _, names in os.walk(location) for f in names if f.endswith(".parquet")]
    assert len(files) == lake.silver_trips().select("pickup_date").distinct().count()


def test_another_session_finds_gold_by_name(spark, lake):
    other = spark.newSession()
    assert open_gold(other, lake.root) == ["vw_daily_trip_summary", "vw_trip_enriched", "vw_zone_performance"]
    assert other.table("vw_daily_trip_summary").agg(F.sum("total_trips")).first()[0] == 13


def test_gold_views_equal_the_reports(spark, lake):
    zones = lake.silver_zones()
    expected = {
        "vw_trip_enriched": silver.relabel_zones(lake.silver_trips(), zones, True),
        "vw_daily_trip_summary": gold.daily_trip_summary(lake.silver_trips()),
        "vw_zone_performance": gold.zone_performance(lake.silver_trips()),
    }
    open_gold(spark, lake.root)
    for name, report in expected.items():
        view = spark.table(name)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in report.schema]
        assert_same_rows(view.collect(), report.collect(), name)


def test_refreshes_replace_their_tables_and_keep_the_audit(spark, sf0001, tmp_path):
    first, again = (sorted(map(tuple, jobs.lasting_gold_store(spark, sf0001, f"{tmp_path}/gold").collect())) for _ in range(2))
    assert first == again and len({row[2:] for row in first}) == 1
    lake = Lakehouse(spark, f"{tmp_path}/gold")
    assert lake.store.replaced_locations().count() == 6  # left by the first run, which another object wrote
    trips, zones = (f"{sf0001}/{name}.parquet" for name in ("taxi_trips", "taxi_zones"))
    for _ in range(2):
        layers.refresh(lake, [trips], zones)
    versions = {name: len(os.listdir(f"{tmp_path}/gold/tables/{name}")) for name in os.listdir(f"{tmp_path}/gold/tables")}
    assert set(versions.values()) == {3}  # those of the two earlier runs, and one for both refreshes
    before = spark.read.parquet(f"{sf0001}/pipeline_runs.parquet").count()
    assert lake.audit.read().count() == before + 4 * 3


def test_no_layer_starts_with_a_broken_audit_log(spark, sf0001, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "broken"))
    lake.audit.append("bronze_load", "half done")
    with pytest.raises(quality.ConstraintViolation, match="run_status_invalid"):
        layers.refresh(lake, [f"{sf0001}/taxi_trips.parquet"], f"{sf0001}/taxi_zones.parquet")
    assert lake.audit.read().count() == 1 and not lake.store.current_locations()


def test_jobs_go_on_with_the_store_they_are_given(spark, sf0001, tmp_path):
    def rows(job, store):
        return job(spark, sf0001, f"{tmp_path}/{store}").count()

    for job in (jobs.bronze_load, jobs.stream_bronze_ingest, jobs.stream_daily_summary):
        assert rows(job, job.__name__) == rows(job, job.__name__) > 0
