"""Correction files: reversals cancel one trip each, and a file has its effect once."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripmart.plans.corrections import CorrectedTrips
from tripmart.plans.tables import TRIPS, SourceTables
from tripmart.sources.trips import UnknownColumnError


@pytest.fixture
def sources(spark, sf0001, tmp_path):
    """Writes records (made up for the test) in the layout of the trip file."""
    schema = spark.read.parquet(SourceTables(spark, sf0001).path(TRIPS)).schema

    def write(name: str, rows: list[dict]) -> str:
        base = dict.fromkeys(schema.names) | {
            "tpep_pickup_datetime": dt.datetime(2026, 1, 5, 8), "tpep_dropoff_datetime": dt.datetime(2026, 1, 5, 9),
            "trip_distance": 2.0, "PULocationID": 1, "DOLocationID": 1,
        }
        path = str(tmp_path / name)
        spark.createDataFrame([tuple((base | row)[c] for c in schema.names) for row in rows], schema).repartition(3).write.parquet(path)
        return path

    return write


def test_each_reversal_cancels_one_trip(spark, sf0001, sources, tmp_path):
    zones = SourceTables(spark, sf0001).zones()
    stored = CorrectedTrips(spark, str(tmp_path / "store"))
    stored.load(sources("trips", [
        *[{"total_amount": 10.0, "extra": 0.0}] * 40,  # a record sent very often
        {"total_amount": 20.0, "passenger_count": math.nan, "tip_amount": math.nan},
        {"total_amount": 20.0, "passenger_count": None, "tip_amount": math.nan},
        {"total_amount": 30.0, "store_and_fwd_flag": "Y"},
    ]))
    corrections = [
        *[{"total_amount": -10.0, "extra": -0.0}] * 15,
        *[{"total_amount": -20.0, "passenger_count": math.nan, "tip_amount": math.nan}] * 2,
        {"total_amount": -30.0, "store_and_fwd_flag": "Y "},
        {"total_amount": 5.0}, {"total_amount": None}, {"total_amount": math.nan},
    ]
    assert stored.apply(sources("corrections", corrections), zones)
    amounts = {r[0]: r[1] for r in stored.trips().groupBy(F.col("total_amount").cast("string")).count().collect()}
    assert amounts == {"10.0": 25, "20.0": 1, "30.0": 1, "5.0": 1, None: 1, "NaN": 1}
    assert [r["passenger_count"] for r in stored.trips().where("total_amount = 20").collect()] == [None]
    alone = stored.unmatched_reversals()
    assert alone.columns == stored.trips().columns
    assert sorted((r["total_amount"], r["store_and_fwd_flag"]) for r in alone.collect()) == [(-30.0, "Y "), (-20.0, None)]
    [day] = stored.daily_changes().collect()
    assert (day["old_trips"], int(day["old_revenue"]), day["new_trips"], int(day["new_revenue"])) == (43, 470, 30, 305)
    assert day["unmatched_reversals"] == 2

    # The same records in another order and under another name change nothing.
    before = stored.store.current_locations()
    assert not stored.apply(sources("again", corrections[::-1]), zones)
    assert CorrectedTrips(spark, str(tmp_path / "store")).store.current_locations() == before
    # Another file is applied to the corrected trips, and its unmatched reversals join the others.
    assert stored.apply(sources("later", [{"total_amount": -5.0}, {"total_amount": -7.0}]), zones)
    assert (stored.trips().count(), stored.unmatched_reversals().count()) == (29, 3)


def test_a_failed_run_leaves_the_trips_as_they_were(spark, sf0001, sources, tmp_path, monkeypatch):
    zones = SourceTables(spark, sf0001).zones()
    stored = CorrectedTrips(spark, str(tmp_path / "store"))
    stored.load(sources("trips", [{"total_amount": 10.0}]))
    before, rows = stored.store.current_locations(), stored.trips().collect()
    strange = str(tmp_path / "strange")
    spark.read.parquet(sources("corrections", [{"total_amount": -10.0}])).withColumn("surprise", F.lit(1)).write.parquet(strange)
    with pytest.raises(UnknownColumnError, match="surprise"):
        stored.apply(strange, zones)

    def fail(*_):
        raise OSError("made up: the catalog can't be written")

    monkeypatch.setattr(stored.store, "publish", fail)
    with pytest.raises(OSError, match="made up"):
        stored.apply(str(tmp_path / "corrections"), zones)
    again = CorrectedTrips(spark, str(tmp_path / "store"))
    assert again.store.current_locations() == before
    assert_same_rows(again.trips().collect(), rows, "after a failure")
