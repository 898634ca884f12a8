"""Trip ids are 1..N in storage order for any split size and number of files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart.sources import trips as tr


@pytest.fixture(scope="module")
def reference(spark, sf0001):
    path = os.path.join(sf0001, "taxi_trips.parquet")
    numbered = tr.number_rows_in_storage_order(tr.read_trip_source(spark, path))
    df = numbered.orderBy("trip_id").cache()
    yield df
    df.unpersist()


def _signature(df):
    return [
        (r["trip_id"], r["tpep_pickup_datetime"], r["PULocationID"], r["store_and_fwd_flag"])
        for r in df.orderBy("trip_id").select("trip_id", "tpep_pickup_datetime", "PULocationID", "store_and_fwd_flag").collect()
    ]


def test_ids_dense_and_in_file_order(spark, sf0001, reference):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(sf0001, "taxi_trips.parquet"), columns=["tpep_pickup_datetime"])
    got = [r["tpep_pickup_datetime"] for r in reference.select("tpep_pickup_datetime").collect()]
    assert got == table.column(0).to_pylist()
    ids = [r["trip_id"] for r in reference.select("trip_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("split_bytes", ["4k", "64k", "128m"])
def test_ids_stable_over_files_and_splits(spark, reference, tmp_path, split_bytes):
    n = reference.count()
    cuts = [0, n // 3, (2 * n) // 3, n]
    folder = str(tmp_path / "trips")
    for i, name in enumerate(["part-a", "part-b", "part-c"]):
        chunk = reference.where((F.col("trip_id") > cuts[i]) & (F.col("trip_id") <= cuts[i + 1]))
        chunk.orderBy("trip_id").drop("trip_id").coalesce(1).write.parquet(f"{folder}/{name}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        renumbered = tr.number_rows_in_storage_order(tr.read_trip_source(spark, f"{folder}/*/*.parquet"))
        assert renumbered.rdd.getNumPartitions() >= 1
        assert _signature(renumbered) == _signature(reference)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sources_number_in_load_order(spark, sf0001):
    legacy = tr.read_trip_source(spark, os.path.join(sf0001, "taxi_trips_legacy.parquet"), 0)
    current = tr.read_trip_source(spark, os.path.join(sf0001, "taxi_trips.parquet"), 1)
    bronze = tr.bronze_trips([legacy, current])
    n_legacy = legacy.count()
    first_current = bronze.where(F.col("trip_id") == n_legacy + 1).first()
    first_row = current.orderBy("_row").first()
    assert first_current["pickup_datetime"] == first_row["tpep_pickup_datetime"]
    assert bronze.where(F.col("trip_id") <= n_legacy).where(F.col("cbd_congestion_fee").isNotNull()).count() == 0
