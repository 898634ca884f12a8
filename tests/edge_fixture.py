"""A hand-built set of 21 trips and 9 zones covering the cleaning, rounding and labelling
edge cases, with results derived by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ZONES_CSV = """LocationID,Borough,Zone,service_zone
1,North,Alder,Yellow
2,North,Birch,Yellow
3,North,Cedar,Yellow
4,North,Dune,Yellow
5,North,Elm,Yellow
6,South,Alder,Boro
7,South,Fir,Boro
8,N/A,Outer,N/A
9,South,N/A,Boro
"""

NAN = float("nan")
# pickup, dropoff, passengers, distance, flag, PU, DO, payment, fare, tip, total
TRIPS = [
    ("2025-12-31 23:50:00", "2026-01-01 00:10:00", 1.0, 2.0, "N", 1, 2, 1, 10.0, 2.0, 12.0),
    ("2026-01-02 00:00:00", "2026-01-02 00:10:00", 1.9, 1.0005, "Y", 1, 7, 2, 1.005, 0.0, 1.005),
    ("2026-01-02 05:59:59", "2026-01-02 06:00:00", NAN, 0.0004, " Y ", 1, 1, 3, 5.0, 0.0, 5.0),
    ("2026-01-02 06:00:00", "2026-01-02 06:15:00", 2.0, 3.0, "y", 2, 1, 4, -8.0, 0.0, -8.0),
    ("2026-01-02 07:00:00", "2026-01-02 07:15:00", 0.0, 3.0, None, 2, 3, 0, 20.0, 0.0, 20.0),
    ("2026-01-02 09:59:59", "2026-01-02 10:29:59", 1.0, 5.0, "N", 3, 1, 5, 25.0, 5.0, 30.0),
    ("2026-01-02 10:00:00", "2026-01-02 10:10:00", 1.0, 1.0, "N", 3, 2, None, 10.0, 0.0, 10.0),
    ("2026-01-03 11:00:00", "2026-01-03 11:05:00", 1.0, 1.0, "N", 4, 1, 1, 6.0, 1.0, 7.0),
    ("2026-01-03 15:59:59", "2026-01-03 16:24:59", 3.0, 4.0, "N", 4, 4, 1, 20.0, 3.0, 23.0),
    ("2026-01-03 16:00:00", "2026-01-03 16:12:00", 2.0, 1.0, "N", 5, 1, 2, None, None, None),
    ("2026-01-04 19:59:59", "2026-01-04 20:19:59", 1.0, 6.0, "N", 6, 1, 1, 30.0, 5.0, 35.0),
    ("2026-01-04 20:00:00", "2026-01-04 20:40:00", 1.0, 9.0, "N", 8, 8, 1, 45.0, 5.0, 50.0),
    ("2026-01-04 23:59:59", "2026-01-05 00:05:59", 1.0, 3.0, "N", 9, 1, 2, 12.0, 0.0, 12.0),
    ("2026-01-05 12:00:00", "2026-01-05 12:00:00", 1.0, 1.0, "N", 1, 2, 1, 9.0, 0.0, 9.0),
    ("2026-01-05 12:00:00", "2026-01-05 11:00:00", 1.0, -1.0, "N", 1, 2, 1, 9.0, 0.0, 9.0),
    ("2026-01-05 12:00:00", "2026-01-05 12:10:00", 1.0, 0.0, "N", 1, 2, 1, 9.0, 0.0, 9.0),
    ("2026-01-05 12:00:00", None, 1.0, 1.0, "N", 1, 2, 1, 9.0, 0.0, 9.0),
    ("2026-01-05 12:00:00", "2026-01-05 12:10:00", 1.0, NAN, "N", 1, 2, 1, 9.0, 0.0, 9.0),
    ("2026-01-05 12:00:00", "2026-01-05 12:10:00", 1.0, 1.0, "N", 99, 2, 1, 9.0, 0.0, 9.0),
    ("2026-01-05 12:00:00", "2026-01-05 12:10:00", 1.0, 0.0, "N", 1, 99, 1, 9.0, 0.0, 9.0),
    ("2026-01-05 12:00:00", "2026-01-05 12:10:00", 1.0, 1.0, "N", 1, None, 1, 9.0, 0.0, 9.0),
]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)


def _ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def trip_rows() -> list[tuple]:
    rows = []
    for pu, do, pax, dist, flag, pul, dol, pay, fare, tip, total in TRIPS:
        rows.append(
            (1, _ts(pu), _ts(do), pax, dist, 1.0, flag, pul, dol, pay, fare, 0.0, 0.0, tip, 0.0, 0.0, total, 0.0, 0.0, 0.0)
        )
    return rows


def trips_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(trip_rows(), TRIP_SCHEMA)


def write_fixture(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Write the trips as one Parquet file and the zones as CSV text; return both paths."""
    trips_path = f"{folder}/taxi_trips.parquet"
    trips_frame(spark).coalesce(1).write.parquet(trips_path)
    zones_path = f"{folder}/taxi_zones.csv"
    with open(zones_path, "w") as fh:
        fh.write(ZONES_CSV)
    return trips_path, zones_path
