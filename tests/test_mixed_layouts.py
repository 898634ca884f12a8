"""Trip sources that are folders of files with different layouts, in batch loads and streams."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripmart import jobs
from tripmart.operators.quality import ConstraintViolation
from tripmart.plans import layers
from tripmart.plans.layers import Lakehouse
from tripmart.sources import trips as tr
from tripmart.sources.trips import UnknownColumnError
from tripmart.streaming import runs


@pytest.fixture()
def mixed(sf0001, tmp_path) -> str:
    """A folder with the older layout first, then the newer, then the older again."""
    folder = tmp_path / "trips.parquet"
    folder.mkdir()
    for name, source in (("a", "taxi_trips_legacy"), ("b", "taxi_trips"), ("c", "taxi_trips_legacy")):
        shutil.copy(os.path.join(sf0001, f"{source}.parquet"), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture()
def with_surprise(spark, mixed) -> str:
    """The same folder with a column that bronze doesn't know, in its last file only."""
    extra = spark.read.parquet(f"{mixed}/b.parquet").limit(5).withColumn("surprise", F.lit(1))
    extra.coalesce(1).write.parquet(f"{mixed}-extra")
    part = next(f for f in os.listdir(f"{mixed}-extra") if f.endswith(".parquet"))
    shutil.copy(f"{mixed}-extra/{part}", f"{mixed}/d.parquet")
    return mixed


def test_no_column_of_any_file_is_lost(spark, mixed):
    bronze = tr.bronze_trips([tr.read_trip_source(spark, mixed)])
    one_by_one = tr.bronze_trips([tr.read_trip_source(spark, f"{mixed}/{f}.parquet", i) for i, f in enumerate("abc")])
    assert bronze.where("cbd_congestion_fee is not null").count() > 0
    assert_same_rows(bronze.collect(), one_by_one.collect(), "mixed folder")


def test_an_unknown_column_in_any_file_fails_before_publishing(spark, with_surprise, sf0001, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    with pytest.raises(UnknownColumnError):
        layers.load_bronze(lake, [with_surprise], os.path.join(sf0001, "taxi_zones.parquet"))
    assert not lake.store.exists(layers.BRONZE_TRIPS)
    with pytest.raises(Exception, match="surprise"):
        runs.ingest_bronze(spark, with_surprise, "*.parquet", str(tmp_path / "state"))
    assert not [f for f in os.listdir(tmp_path / "state") if f.startswith("batch-")]


def test_an_unknown_column_that_arrives_later_stops_the_stream(spark, with_surprise, tmp_path):
    late = str(tmp_path / "late.parquet")
    shutil.copy(f"{with_surprise}/d.parquet", late)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(f"{with_surprise}/b.parquet", inbox / "b.parquet")
    sink = runs.ingest_bronze(spark, str(inbox), "*.parquet", str(tmp_path / "state"))
    before = runs.read_ingested_bronze(sink).count()
    stream = runs.read_trip_stream(spark, str(inbox), "*.parquet")
    shutil.copy(late, inbox / "d.parquet")
    with pytest.raises(Exception, match="surprise"):
        runs._run(stream, sink, str(tmp_path / "state"), "append", True, None)
    assert runs.read_ingested_bronze(sink).count() == before


@pytest.mark.parametrize("job", ["stream_bronze_ingest", "stream_daily_summary", "stream_quality_issues"])
def test_streams_read_a_folder_like_a_file(spark, sf0001, tmp_path, job):
    folder = tmp_path / "tables"
    (folder / "taxi_trips.parquet").mkdir(parents=True)
    shutil.copy(os.path.join(sf0001, "taxi_trips.parquet"), folder / "taxi_trips.parquet" / "part-0.parquet")
    shutil.copy(os.path.join(sf0001, "taxi_zones.parquet"), folder)
    run = getattr(jobs, job)
    assert_same_rows(run(spark, str(folder)).collect(), run(spark, sf0001).collect(), job)


def test_numbering_moves_no_trips(spark, mixed):
    for source in (mixed, f"{mixed}/a.parquet"):
        numbered = tr.number_rows_in_storage_order(tr.read_trip_source(spark, source))
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        above_join = plan[: plan.index("BroadcastExchange")]
        assert "Exchange" not in above_join.replace("BroadcastHashJoin", "")


RULES = {
    "zone_id_null": (",Nowhere,Copy,Boro\n", None),
    "zone_id_repeated": ("03,East,Copy,Boro\n", None),
    "run_id_null": ("", (None, "bronze_load", "success")),
    "run_id_repeated": ("", (7, "bronze_load", "success")),
    "run_required_null": ("", (8, None, "success")),
    "run_status_invalid": ("", (8, "bronze_load", "maybe")),
}
