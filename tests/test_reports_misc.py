"""Schema drift, audit log reports and zone edition changes on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T
from tripmart.sources import drift


def test_schema_drift(spark):
    legacy = T.StructType(
        [
            T.StructField("VendorID", T.LongType()),
            T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
            T.StructField("trip_distance", T.DoubleType()),
            T.StructField("airport_fee", T.DoubleType()),
            T.StructField("mystery", T.StringType()),
        ]
    )
    as_dicts = [dict(zip(drift.DRIFT_SCHEMA.names, x)) for x in drift.drift_rows("legacy", legacy)]
    rows = {(r["bronze_column"], r["source_column"]): r for r in as_dicts}
    assert rows[("vendor_id", "VendorID")]["status"] == "renamed"
    assert rows[("vendor_id", "VendorID")]["source_type"] == "bigint"
    assert rows[("trip_distance", "trip_distance")]["status"] == "kept"
    assert rows[("airport_fee", "airport_fee")]["status"] == "kept"
    assert rows[("cbd_congestion_fee", None)]["status"] == "missing"
    assert rows[(None, "mystery")]["status"] == "unknown"
    assert len(rows) == 21


def test_repeated_trip_records(spark):
    from tripmart.operators import quality as qa

    t, nan = dt.datetime(2026, 1, 5, 8, 0), float("nan")
    # made-up records for the test: two and three copies, then a value that changes its column
    # next to a NULL, a sign, and NULL in place of NaN
    rows = [
        (1, t, 1, None, 5.0, "N"), (2, t, 1, None, 5.0, "N"),
        (3, t, None, 2, nan, None), (4, t, None, 2, nan, None), (5, t, None, 2, nan, None),
        (6, t, None, 1, 5.0, "N"), (7, t, 1, None, -5.0, "N"), (8, t, None, 2, None, None),
    ]
    raw = spark.createDataFrame(
        rows, "trip_id long, tpep_pickup_datetime timestamp_ntz, VendorID long, RatecodeID long, total_amount double, flag string"
    )
    got = {r["first_trip_id"]: (r["copies"], str(r["total_amount"])) for r in qa.repeated_trip_records(raw).collect()}
    assert got == {1: (2, "5.0"), 3: (3, "nan")}
