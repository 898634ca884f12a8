"""Streaming trip jobs: bronze ingest, issue capture, lateness and running summaries.

Every job keeps its progress in a checkpoint folder under its root, so a stopped job resumes
where it left off. Numbered outputs go through NumberedBatchSink; running aggregates keep
their state in Spark's state store (no watermark, so late rows for any date still count) and
publish the whole, small result table as a new version after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.aggregates import exact_sum
from tripmart.operators import arrival
from tripmart.operators import gold as gd
from tripmart.operators import quality as qa
from tripmart.operators import resends
from tripmart.operators import silver as sv
from tripmart.operators.joins import fits_broadcast
from tripmart.plans.store import TableStore
from tripmart.schemas import BRONZE_TRIP_SCHEMA, DISTANCE_INVALID, DURATION_INVALID
from tripmart.sources.trips import conform_trips
from tripmart.streaming.numbered import NumberedBatchSink
from tripmart.streaming.source import read_trip_stream

ISSUE_KEY_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType(), False), T.StructField("error_type", T.StringType(), False)]
)
LATE_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("pickup_date", T.DateType(), True),
        T.StructField("late_rows", T.LongType(), False),
        T.StructField("max_lateness_minutes", T.DoubleType(), True),
    ]
)


def _run(df: DataFrame, sink, root: str, output_mode: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (
        df.writeStream.foreachBatch(sink)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- numbered streams -------------------------------------------------------------------


def _identity(bronze: DataFrame, carried: Column) -> DataFrame:
    return bronze


def _issue_keys(bronze: DataFrame, carried: Column) -> DataFrame:
    labels = F.array_compact(
        F.array(
            F.when(qa.duration_issue(), F.lit(DURATION_INVALID)),
            F.when(qa.distance_issue(), F.lit(DISTANCE_INVALID)),
        )
    )
    return bronze.select("trip_id", F.explode(labels).alias("error_type"))


def _late_partials(bronze: DataFrame, carried: Column) -> DataFrame:
    return arrival.late_row_report(bronze, carried)


def _numbered_stream(
    spark: SparkSession, folder: str, file_glob: str, root: str, transform, max_files: int | None,
    available_now: bool, processing_time: str | None,
) -> tuple[NumberedBatchSink, StreamingQuery]:
    return _run_numbered(NumberedBatchSink(spark, root, transform), folder, file_glob, max_files, available_now, processing_time)


def _run_numbered(
    sink: NumberedBatchSink, folder: str, file_glob: str, max_files: int | None, available_now: bool, processing_time: str | None
) -> tuple[NumberedBatchSink, StreamingQuery]:
    """Rows are numbered in storage order: files that are there at the start by path, then later
    ones as they arrive. Spark hands out files by age, so the first batch takes all at once."""
    root, first = sink.root, sink.log().isEmpty()
    stream = read_trip_stream(sink.spark, folder, file_glob, max_files, whole_backlog=first)
    return sink, _run(stream, sink, root, "append", available_now, processing_time)


def ingest_bronze(
    spark: SparkSession, folder: str, file_glob: str, root: str, max_files: int | None = None,
    available_now: bool = True, processing_time: str | None = None,
) -> NumberedBatchSink:
    """Append arriving trip files to a bronze trip table numbered in arrival order."""
    return _numbered_stream(spark, folder, file_glob, root, _identity, max_files, available_now, processing_time)[0]


def read_ingested_bronze(sink: NumberedBatchSink) -> DataFrame:
    return sink.read(BRONZE_TRIP_SCHEMA)


def capture_quality_issues(
    spark: SparkSession, folder: str, file_glob: str, root: str, max_files: int | None = None,
    available_now: bool = True, processing_time: str | None = None,
) -> NumberedBatchSink:
    """Append (trip id, rule) rows for rule breaks as trip files arrive."""
    return _numbered_stream(spark, folder, file_glob, root, _issue_keys, max_files, available_now, processing_time)[0]


def read_quality_issues(sink: NumberedBatchSink) -> DataFrame:
    return sink.read(ISSUE_KEY_SCHEMA)


def track_late_rows(
    spark: SparkSession, folder: str, file_glob: str, root: str, max_files: int | None = None,
    available_now: bool = True, processing_time: str | None = None,
) -> NumberedBatchSink:
    """Per micro-batch, count rows arriving over an hour behind the newest earlier pickup."""
    return _numbered_stream(spark, folder, file_glob, root, _late_partials, max_files, available_now, processing_time)[0]


def read_late_rows(sink: NumberedBatchSink) -> DataFrame:
    """Late rows per pickup date over all committed batches."""
    partials = sink.read(LATE_PARTIAL_SCHEMA)
    return partials.groupBy("pickup_date").agg(
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.max("max_lateness_minutes").alias("max_lateness_minutes"),
    )


# ---- records sent again -----------------------------------------------------------------


def drop_resent_trips(
    spark: SparkSession, folder: str, file_glob: str, root: str, max_files: int | None = None,
    available_now: bool = True, processing_time: str | None = None,
) -> NumberedBatchSink:
    """Append arriving trip records unless an identical one came within a day before.

    What a batch must know about earlier ones is in the rows that they stored; batches from more
    than a day back, on the clock of newest pickups, are not read again.
    """

    def transform(rows: DataFrame, carried: Column) -> DataFrame:
        return resends.first_arrivals(rows, carried, sink.read(resends.ARRIVAL_SCHEMA, resends.remembered_from(carried)))

    sink = NumberedBatchSink(spark, root, transform, lambda rows: rows, "tpep_pickup_datetime")
    return _run_numbered(sink, folder, file_glob, max_files, available_now, processing_time)[0]


def read_trips_sent_once(sink: NumberedBatchSink) -> DataFrame:
    return sink.read(resends.ARRIVAL_SCHEMA).where("stored").select("trip_id", "trip.*")


# ---- running aggregates -----------------------------------------------------------------


class SnapshotSink:
    """foreachBatch target for complete-mode aggregates: each batch's full result becomes the
    current version of one table."""

    def __init__(self, spark: SparkSession, root: str, name: str = "result"):
        self.store = TableStore(spark, root).create()
        self.name = name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.publish({self.name: self.store.write_version(self.name, batch)})

    def read(self, columns: list[str]) -> DataFrame:
        return self.store.read(self.name, columns=columns)


def cleaned_trip_stream(
    spark: SparkSession, folder: str, file_glob: str, zones: DataFrame, max_files: int | None = None
) -> DataFrame:
    """Arriving trips cleaned and enriched as in silver, joined to a fixed zone lookup."""
    raw = read_trip_stream(spark, folder, file_glob, max_files)
    return sv.silver_projection(sv.cleaned_trips(conform_trips(raw), zones, fits_broadcast(zones)))


def daily_summary_aggregate(cleaned: DataFrame) -> DataFrame:
    return gd.daily_trip_summary(cleaned)


def zone_pickup_aggregate(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(F.col("pickup_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("total_pickup_trips"), exact_sum("total_amount").alias("total_revenue")
    )


def hourly_window_aggregate(cleaned: DataFrame) -> DataFrame:
    w = F.window("pickup_datetime", "1 hour")
    return cleaned.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("total_trips"), exact_sum("total_amount").alias("total_revenue")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_trips", "total_revenue"
    )


def run_aggregate(
    spark: SparkSession, aggregate: DataFrame, root: str, available_now: bool = True, processing_time: str | None = None
) -> SnapshotSink:
    """Run a streaming aggregate in complete mode, publishing its result after each batch."""
    sink = SnapshotSink(spark, root)
    _run(aggregate, sink, root, "complete", available_now, processing_time)
    return sink
