"""A folder of versioned Parquet tables with an append-only catalog of current versions.

Each write goes to a new version folder; nothing existing is overwritten. Publishing appends
one catalog file naming the new versions of one or more tables, so a layer's tables switch
together, and a failed load leaves the previous versions current and readable. This gives
the all-or-nothing refresh a transactional table format would, with plain Parquet.

Versions that a store object wrote and then replaced can be removed with `remove_replaced`.
It never removes what other sessions wrote; `replaced_locations` lists all that is left over.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("location", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
    ]
)


class TableStore:
    """Versioned tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_path = f"{self.root}/_catalog"
        self._snapshot: dict[str, str] | None = None
        self._last_seq: int | None = None
        self._written: set[str] = set()

    # -- catalog ------------------------------------------------------------------------

    def create(self) -> TableStore:
        """Create the catalog folder if it is missing (appending no rows changes nothing)."""
        self.spark.createDataFrame([], _CATALOG_SCHEMA).write.mode("append").parquet(self.catalog_path)
        return self

    def _catalog(self) -> DataFrame:
        return self.spark.read.schema(_CATALOG_SCHEMA).parquet(self.catalog_path)

    def current_locations(self) -> dict[str, str]:
        """Table name -> location of its latest published version (one row per table).

        The catalog is read once and remembered until this store publishes again; the store
        assumes it is the only writer of its folder.
        """
        if self._snapshot is None:
            latest = self._catalog().groupBy("table_name").agg(
                F.max_by("location", "seq").alias("location"), F.max("seq").alias("seq")
            )
            rows = latest.collect()
            self._snapshot = {r["table_name"]: r["location"] for r in rows}
            self._last_seq = max((r["seq"] for r in rows), default=0)
        return dict(self._snapshot)

    def _next_seq(self) -> int:
        self.current_locations()
        return (self._last_seq or 0) + 1

    def publish(self, locations: dict[str, str]) -> None:
        """Make the given versions current, all in one catalog file."""
        seq = self._next_seq()
        now = dt.datetime.now()
        rows = [(seq, name, loc, now) for name, loc in sorted(locations.items())]
        self.spark.createDataFrame(rows, _CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.catalog_path
        )
        if self._snapshot is not None:
            self._snapshot.update(locations)
            self._last_seq = seq

    # -- tables -------------------------------------------------------------------------

    def write_version(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, sort_within: list[str] | None = None
    ) -> str:
        """Write a new version of a table and return its location; nothing is published."""
        location = f"{self.root}/tables/{name}/v-{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.add(location)
        writer.parquet(location)
        return location

    def replaced_locations(self) -> DataFrame:
        """(table_name, location) of every published version that is no longer current."""
        latest = self._catalog().groupBy("table_name").agg(F.max_by("location", "seq").alias("location"))
        return self._catalog().select("table_name", "location").join(latest, ["table_name", "location"], "left_anti")

    def remove_replaced(self) -> list[str]:
        """Remove the versions written through this object that are not current, and return them.

        A DataFrame that still reads such a version fails afterwards.
        """
        gone = sorted(self._written - set(self.current_locations().values()))
        context = self.spark.sparkContext
        for location in gone:
            path = context._jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(location)
        return gone

    def read(self, name: str, schema: T.StructType | None = None, columns: list[str] | None = None) -> DataFrame:
        """Read the current version of a table, in the given column order."""
        location = self.current_locations().get(name)
        if location is None:
            raise LookupError(f"table {name!r} has no published version in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(location)
        return df.select(*columns) if columns else df

    def exists(self, name: str) -> bool:
        return name in self.current_locations()
