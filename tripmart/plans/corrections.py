"""Stored trips as delivered, to which correction files are applied one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.corrections import daily_changes, is_reversal, match_reversals
from tripmart.operators.joins import fits_broadcast
from tripmart.operators.quality import row_digest
from tripmart.plans.store import TableStore
from tripmart.sources.trips import LINEAGE_COLUMNS, UnknownColumnError, read_trip_source, with_lineage

TRIPS, UNMATCHED, CHANGES, APPLIED = "trips", "unmatched_reversals", "daily_changes", "applied_corrections"


class CorrectedTrips:
    """Trips stored under one root folder in their delivered layout. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root).create()

    def is_loaded(self) -> bool:
        return self.store.exists(TRIPS)

    def load(self, path: str) -> None:
        """Store the trips of a source, before any corrections."""
        if self.is_loaded():
            raise ValueError(f"{self.store.root} holds trips already")
        rows = read_trip_source(self.spark, path).drop(*LINEAGE_COLUMNS)
        self.store.publish({TRIPS: self.store.write_version(TRIPS, rows)})

    def apply(self, path: str, zones: DataFrame) -> bool:
        """Apply a correction file: cancel the trips that it reverses and add its other records.

        Reversals that cancel nothing are set aside whole, in `unmatched_reversals`. A file with
        the records of one applied before, in any order and under any name, changes nothing, and
        False is returned. All results become current together; if anything fails before, the
        stored trips stay as they were. zones decides which trips the daily changes count.
        """
        trips = with_lineage(self.store.read(TRIPS))
        corrections = read_trip_source(self.spark, path)
        if set(corrections.columns) != set(trips.columns):
            raise UnknownColumnError(f"columns differ from those of the stored trips: {sorted(set(corrections.columns) ^ set(trips.columns))}")
        corrections = corrections.select(*[F.col(f.name).cast(f.dataType) for f in trips.schema])
        contents = self._contents(corrections.drop(*LINEAGE_COLUMNS))
        if self.store.exists(APPLIED):
            if not contents.join(self.store.read(APPLIED), contents.columns, "left_semi").isEmpty():
                return False
            contents = contents.unionByName(self.store.read(APPLIED))

        kept, alone = match_reversals(trips, corrections.where(is_reversal()))
        corrected = kept.unionByName(corrections.where(~is_reversal())).drop(*LINEAGE_COLUMNS)
        versions = {TRIPS: self.store.write_version(TRIPS, corrected)}
        set_aside = self.store.write_version(UNMATCHED, alone.drop(*LINEAGE_COLUMNS))
        new, unmatched = (self.spark.read.schema(corrected.schema).parquet(at) for at in (versions[TRIPS], set_aside))
        changes = daily_changes(trips.drop(*LINEAGE_COLUMNS), new, unmatched, zones, fits_broadcast(zones))
        versions[CHANGES] = self.store.write_version(CHANGES, changes)
        if self.store.exists(UNMATCHED):
            set_aside = self.store.write_version(UNMATCHED, unmatched.unionByName(self.unmatched_reversals()))
        versions[UNMATCHED] = set_aside
        versions[APPLIED] = self.store.write_version(APPLIED, contents)
        self.store.publish(versions)
        self.store.remove_replaced()
        return True

    @staticmethod
    def _contents(records: DataFrame) -> DataFrame:
        """One row that tells the records of a file from those of others, whatever their order."""
        digests = records.select(row_digest([F.col(c) for c in records.columns]).alias("_d"))
        sums = [F.coalesce(F.sum(F.col(f"_d.{h}").cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)").alias(h) for h in ("h1", "h2")]
        return digests.agg(F.count(F.lit(1)).alias("records"), *sums)

    def trips(self) -> DataFrame:
        """The trips with all corrections applied, as delivered."""
        return self.store.read(TRIPS)

    def unmatched_reversals(self) -> DataFrame:
        """The reversals of all correction files that cancelled nothing."""
        return self.store.read(UNMATCHED)

    def daily_changes(self) -> DataFrame:
        """What the latest corrections changed: trips and revenue per pickup date."""
        return self.store.read(CHANGES)
