"""Loading a folder of source tables into conformed bronze and silver DataFrames.

Nothing here runs a job except the zone lookup's size check; everything else composes lazy
plans that Catalyst prunes to the columns each report needs.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import silver as sv
from tripmart.operators.joins import fits_broadcast
from tripmart.sources import audit as au
from tripmart.sources import trips as tr
from tripmart.sources import zones as zn

TRIPS = "taxi_trips"
LEGACY_TRIPS = "taxi_trips_legacy"
TRIP_CORRECTIONS = "taxi_trip_corrections"
ZONES = "taxi_zones"
ZONES_NEXT = "taxi_zones_next"
ZONE_HISTORY = "taxi_zone_history"
AUDIT = "pipeline_runs"


def table_path(source_dir: str, name: str) -> str:
    """Path of a named source table inside a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet")


class SourceTables:
    """The source tables of one folder, conformed lazily and shared by the reports of a run."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)

    def raw_trips(self, name: str = TRIPS, order: int = 0) -> DataFrame:
        """A trip file as delivered, with lineage columns for row numbering."""
        return tr.read_trip_source(self.spark, self.path(name), order)

    def raw_trips_with_ids(self, name: str = TRIPS) -> DataFrame:
        """A trip file's source columns with trip ids in storage order."""
        return tr.number_rows_in_storage_order(self.raw_trips(name))

    def bronze(self, names: tuple[str, ...] = (TRIPS,), with_ids: bool = True) -> DataFrame:
        """Bronze trips from the named trip files, numbered in the given order.

        with_ids=False leaves out trip_id, which saves the numbering work for reports that
        only aggregate.
        """
        sources = [self.raw_trips(n, i) for i, n in enumerate(names)]
        return tr.bronze_trips(sources) if with_ids else tr.bronze_rows(sources)

    def raw_zones(self, name: str = ZONES) -> DataFrame:
        return zn.read_zone_lookup(self.spark, self.path(name))

    def zones(self, name: str = ZONES) -> DataFrame:
        """Conformed zone lookup (bronze zones)."""
        return zn.conform_zones(self.raw_zones(name))

    def silver_zones(self, name: str = ZONES) -> DataFrame:
        return sv.silver_zones(self.zones(name))

    def zone_history(self) -> DataFrame:
        """Dated zone changes with conformed attributes."""
        return zn.conform_zone_history(self.spark.read.parquet(self.path(ZONE_HISTORY)))

    @functools.cached_property
    def lookup_small(self) -> bool:
        """Whether the zone lookup was measured small enough to broadcast."""
        return fits_broadcast(self.zones())

    def silver(self, names: tuple[str, ...] = (TRIPS,), with_ids: bool = True) -> DataFrame:
        """The silver trip fact computed from the named trip files and the zone lookup."""
        return sv.silver_trips(self.bronze(names, with_ids), self.silver_zones(), self.lookup_small)

    def audit(self) -> DataFrame:
        return au.read_audit_log(self.spark, self.path(AUDIT))
