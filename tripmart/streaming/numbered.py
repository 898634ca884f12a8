"""Micro-batch sinks that number streamed rows by arrival position, exactly once.

Each micro-batch continues the numbering where the earlier batches stopped: the batch log
records, per committed batch, its first id, row count and newest pickup. A batch's output
goes to a new partition of one table and becomes visible only when its log row is appended; a batch that is
replayed after a restart finds its log row and is skipped, so no row is lost, repeated or
renumbered, and nothing already written is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.joins import fits_broadcast, maybe_broadcast
from tripmart.sources.trips import FILE_COL, LINEAGE_COLUMNS, ROW_COL, conform_trips, read_layouts

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("first_id", T.LongType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("max_pickup", T.TimestampNTZType(), True),
        T.StructField("attempt", T.StringType(), False),
    ]
)

# Turns one numbered bronze batch into the rows to store, given the newest pickup of all
# earlier batches (NULL column when there are none).
BatchTransform = Callable[[DataFrame, Column], DataFrame]


class NumberedBatchSink:
    """foreachBatch target that numbers rows and stores a transform of each batch."""

    def __init__(
        self, spark: SparkSession, root: str, transform: BatchTransform,
        layout: Callable[[DataFrame], DataFrame] = conform_trips, pickup: str = "pickup_datetime",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_batches"
        self.data_path = f"{self.root}/data"
        self.transform = transform
        self.layout = layout  # of the rows that are numbered; pickup is their pickup time
        self.pickup = pickup
        spark.createDataFrame([], _LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def log(self) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.log().where(F.col("batch_id") <= batch_id)
        seen = earlier.agg(
            F.count_if(F.col("batch_id") == batch_id).alias("done"),
            F.coalesce(F.max(F.col("first_id") + F.col("rows")), F.lit(1)).alias("next_id"),
            F.max("max_pickup").alias("max_pickup"),
        ).first()
        if seen["done"]:
            return
        rows = self.layout(batch)
        # Only this small table is kept: each later step reads the columns it needs from the files.
        per_file = rows.groupBy(FILE_COL).agg(F.count(F.lit(1)).alias("_rows"), F.max(self.pickup).alias("_newest")).persist()
        try:
            self._refuse_unknown_columns(per_file)
            bronze = number_batch(rows, seen["next_id"], per_file)
            carried = F.lit(seen["max_pickup"]).cast("timestamp_ntz")
            stats = per_file.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"), F.max("_newest").alias("mx")).first()
            attempt = f"a{uuid.uuid4().hex}"
            location = f"{self.data_path}/batch_id={batch_id}/attempt={attempt}"
            self.transform(bronze, carried).write.mode("errorifexists").parquet(location)
            entry = [(batch_id, seen["next_id"], stats["rows"], stats["mx"], attempt)]
            self.spark.createDataFrame(entry, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        finally:
            per_file.unpersist()

    def _refuse_unknown_columns(self, per_file: DataFrame) -> None:
        """A stream reads new files by the schema it began with, which would pass over columns
        that only they have; their own layouts are checked before anything is written."""
        files = [unquote(row[0]) for row in per_file.select(FILE_COL).collect()]
        if files:
            for layout in read_layouts(self.spark.read.parquet(*files)):
                conform_trips(layout)

    def read(self, schema: T.StructType, newest_from: Column | None = None) -> DataFrame:
        """Rows of all committed batches, or of those whose newest pickup is not before a time; what
        an attempt left that never committed is skipped."""
        log = self.log() if newest_from is None else self.log().where(F.col("max_pickup") >= newest_from)
        committed = log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        if committed.isEmpty():
            return self.spark.createDataFrame([], schema)
        partitioned = T.StructType([*schema, *[f for f in _LOG_SCHEMA if f.name in ("batch_id", "attempt")]])
        rows = self.spark.read.schema(partitioned).parquet(self.data_path)
        return rows.join(committed, ["batch_id", "attempt"], "left_semi").select(*schema.names)


def number_batch(rows: DataFrame, first_id: int, per_file: DataFrame) -> DataFrame:
    """Rows of one batch numbered from first_id by (file path, row in file), trip_id first.

    per_file has each file's number of rows as `_rows`. Only one row per file is ordered; the
    offsets are broadcast unless a batch has very many files.
    """
    before = Window.orderBy(FILE_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(FILE_COL, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = rows.join(maybe_broadcast(offsets, fits_broadcast(per_file)), FILE_COL, "inner")
    keep = [c for c in rows.columns if c not in LINEAGE_COLUMNS]
    return joined.select((F.lit(first_id) + F.col("_offset") + F.col(ROW_COL)).cast("bigint").alias("trip_id"), *keep)
