"""A stored trip history that grows by deliveries, each of which can be replaced alone.

A delivery is a trip source under a name. Its cleaned trips are stored with their sums per pickup
date, and both enter the history together, in one catalog file. Delivering under a known name
replaces that delivery only; the others are neither read nor written. Summaries of the whole
history merge the daily sums of all deliveries, so they don't read any trips.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import silver as sv
from tripmart.operators.joins import fits_broadcast
from tripmart.operators.routes import distinct_routes_by_span, route_sketch
from tripmart.plans.store import TableStore
from tripmart.schemas import SILVER_TRIP_COLUMNS
from tripmart.sources import trips as tr

TRIPS, SUMS, FILES = "trips", "daily_sums", "files"
AVERAGED = {
    "average_fare": "fare_amount",
    "average_distance": "trip_distance",
    "average_duration": "trip_duration_minutes",
    "average_passenger": "passenger_count",
}


def daily_sums(trips: DataFrame) -> DataFrame:
    """Per pickup date what summaries need: exact sums and counts that can be added up, and a
    sketch of the routes that can be merged."""
    parts = [F.struct(F.sum(c).alias("sum"), F.count(c).alias("count")).alias(c) for c in AVERAGED.values()]
    return trips.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("cbd_congestion_fee").alias("cbd_fee"),
        route_sketch().alias("routes"), *parts,
    )


def merge_daily_sums(sums: DataFrame) -> DataFrame:
    """The daily summary over rows of `daily_sums`, several of which may be for one date."""
    means = [
        F.try_divide(F.sum(f"{c}.sum").cast("double"), F.sum(f"{c}.count")).alias(name) for name, c in AVERAGED.items()
    ]
    return sums.groupBy("pickup_date").agg(
        F.sum("trips").alias("total_trips"), F.sum("revenue").cast("decimal(24,2)").alias("total_revenue"), *means,
        F.sum("cbd_fee").cast("decimal(24,2)").alias("total_cbd_fee"),
    )


class TripHistory:
    """The deliveries stored under one root folder. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root).create()

    def deliveries(self) -> list[str]:
        """Names of the deliveries that the history holds."""
        return sorted(name.split("/")[0] for name in self.store.current_locations() if name.endswith(f"/{TRIPS}"))

    def _files(self, path: str) -> DataFrame:
        """The files of a source as they are now; their contents are not read."""
        listed = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
        return listed.select("path", "length", "modificationTime").coalesce(1)

    def deliver(self, name: str, path: str, zones: DataFrame) -> bool:
        """Store the cleaned trips of the source at path as the delivery of this name, in place of
        an earlier one. Returns False, having done nothing, if these very files are stored already.

        zones is the conformed zone lookup that decides which trips are clean. Every file is
        conformed by its own columns; one with an unknown column is refused before any trip is
        read. Until all is written, and if anything fails, the history stays as it was.
        """
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(f"not a name for a delivery: {name!r}")
        files = self._files(path)
        if self.store.exists(f"{name}/{FILES}"):
            known = self.store.read(f"{name}/{FILES}")
            if files.exceptAll(known).isEmpty() and known.exceptAll(files).isEmpty():
                return False
        rows = tr.bronze_rows([tr.read_trip_source(self.spark, path)])
        trips = sv.silver_trips_by_date(rows, sv.silver_zones(zones), fits_broadcast(zones))
        stored = self.store.write_version(f"{name}/{TRIPS}", trips, sort_within=["pickup_date"])
        sums = daily_sums(self.spark.read.schema(trips.schema).parquet(stored))
        self.store.publish({
            f"{name}/{TRIPS}": stored,
            f"{name}/{SUMS}": self.store.write_version(f"{name}/{SUMS}", sums),
            f"{name}/{FILES}": self.store.write_version(f"{name}/{FILES}", files),
        })
        self.store.remove_replaced()
        return True

    def _all(self, table: str) -> DataFrame:
        locations = [at for name, at in self.store.current_locations().items() if name.endswith(f"/{table}")]
        if not locations:
            raise LookupError(f"no deliveries in {self.store.root}")
        # All deliveries are stored in one layout, so the first one's schema holds for all.
        schema = self.spark.read.parquet(locations[0]).schema
        return self.spark.read.schema(schema).parquet(*locations)

    def trips(self) -> DataFrame:
        """The cleaned trips of all deliveries, in the silver layout without trip ids."""
        return self._all(TRIPS).select(*[c for c in SILVER_TRIP_COLUMNS if c != "trip_id"])

    def daily_summary(self) -> DataFrame:
        """The history's daily trip summary, merged from the stored sums of each delivery."""
        return merge_daily_sums(self._all(SUMS))

    def distinct_routes(self, spans: tuple[int, ...]) -> DataFrame:
        """Trips and different routes in the spans of days that end on each date, from the stored
        sketches."""
        return distinct_routes_by_span(self._all(SUMS), spans)
