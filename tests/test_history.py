"""A history of deliveries: one can be replaced alone, and a refused one changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripmart.operators import gold
from tripmart.plans.history import TripHistory
from tripmart.plans.tables import LEGACY_TRIPS, TRIPS, SourceTables
from tripmart.sources.trips import UnknownColumnError


def test_deliveries_are_replaced_one_by_one(spark, sf0001, tmp_path):
    tables = SourceTables(spark, sf0001)
    zones, history = tables.zones(), TripHistory(spark, str(tmp_path / "history"))
    late = str(tmp_path / "late")  # made up: a delivery with wrong dates
    spark.read.parquet(tables.path(TRIPS)).withColumn(
        "tpep_dropoff_datetime", F.col("tpep_dropoff_datetime") + F.expr("INTERVAL 1 DAY")
    ).write.parquet(late)
    assert history.deliver("old", tables.path(LEGACY_TRIPS), zones) and history.deliver("new", late, zones)
    stored = history.store.current_locations()
    assert history.deliver("new", tables.path(TRIPS), zones)
    assert {n: at for n, at in history.store.current_locations().items() if n.startswith("old/")} == {
        n: at for n, at in stored.items() if n.startswith("old/")
    }
    assert not os.path.exists(stored["new/trips"])
    assert history.deliveries() == ["new", "old"]

    whole = gold.daily_trip_summary(tables.silver((LEGACY_TRIPS, TRIPS), with_ids=False))
    assert_same_rows(history.daily_summary().drop("total_cbd_fee").collect(), whole.collect(), "history")
    assert_same_rows(gold.daily_trip_summary(history.trips()).collect(), whole.collect(), "stored trips")

    before = history.store.current_locations()
    assert not history.deliver("new", tables.path(TRIPS), zones)
    strange = str(tmp_path / "strange")
    spark.read.parquet(tables.path(TRIPS)).withColumn("surprise", F.lit(1)).write.parquet(strange)
    with pytest.raises(UnknownColumnError):
        history.deliver("new", strange, zones)
    with pytest.raises(ValueError, match="not a name"):
        history.deliver("../new", strange, zones)
    again = TripHistory(spark, str(tmp_path / "history"))
    assert again.store.current_locations() == before
    assert_same_rows(again.daily_summary().collect(), history.daily_summary().collect(), "another session")


def test_an_empty_history_says_so(spark, tmp_path):
    with pytest.raises(LookupError, match="no deliveries"):
        TripHistory(spark, str(tmp_path / "none")).daily_summary()
