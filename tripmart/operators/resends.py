"""Telling trip records that are sent again from new ones, batch by batch.

The clock at a row is the latest pickup up to it, in arrival order. A record is a re-send if an
identical one arrived before and the clock has moved on by a day at most since its last arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.arrival import latest_earlier_pickup
from tripmart.operators.quality import row_digest

REMEMBERED_HOURS = 24
REPORTED = [("tpep_pickup_datetime", T.TimestampNTZType()), ("PULocationID", T.IntegerType()), ("total_amount", T.DoubleType())]

# What is stored of arrivals: a digest of the record, the clock, and whether it was no re-send.
ARRIVAL_SCHEMA = T.StructType([
    T.StructField("h1", T.LongType()),
    T.StructField("h2", T.LongType()),
    T.StructField("clock", T.TimestampNTZType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("trip", T.StructType([T.StructField(name, kind) for name, kind in REPORTED])),
    T.StructField("stored", T.BooleanType()),
])


def remembered_from(clock: Column) -> Column:
    """The earliest clock at which an arrival still makes a record at this clock a re-send."""
    return F.timestamp_add("HOUR", F.lit(-REMEMBERED_HOURS), clock)


def first_arrivals(rows: DataFrame, carried: Column, earlier: DataFrame) -> DataFrame:
    """One batch's arrivals in the layout of ARRIVAL_SCHEMA.

    rows has trip_id and the source's columns, all of which must agree for records to be identical
    (NULL equals NULL, NaN equals NaN). carried is the clock before the batch, earlier holds
    stored arrivals. Arrivals of one record at the same clock count once, however many they are,
    so copies that make up much of a batch are combined before they are put in order.
    """
    values = [F.col(f"`{c}`") for c in rows.columns if c != "trip_id"]
    trip = F.struct(*[F.col(name).cast(kind).alias(name) for name, kind in REPORTED]).alias("trip")
    keyed = rows.select("trip_id", row_digest(values).alias("_row"), trip, F.col("tpep_pickup_datetime").alias("pickup_datetime"))
    timed = latest_earlier_pickup(keyed, carried).withColumn("clock", F.greatest("h", "pickup_datetime"))
    arrivals = timed.groupBy(F.col("_row.h1").alias("h1"), F.col("_row.h2").alias("h2"), "clock").agg(
        F.min(F.struct("trip_id", "trip")).alias("first")
    ).select("h1", "h2", "clock", "first.trip_id", "first.trip")
    known = earlier.where(F.col("clock") >= remembered_from(carried)).groupBy("h1", "h2").agg(F.max("clock").alias("clock"))
    none = [F.lit(None).cast(ARRIVAL_SCHEMA[c].dataType).alias(c) for c in ("trip_id", "trip")]
    in_order = Window.partitionBy("h1", "h2").orderBy("clock", F.asc_nulls_first("trip_id"))
    last = F.lag("clock").over(in_order)
    again = F.coalesce(last >= remembered_from(F.col("clock")), F.lit(False))
    judged = arrivals.unionAll(known.select("h1", "h2", "clock", *none)).withColumn("stored", ~again)
    return judged.where("trip_id is not null").select(*ARRIVAL_SCHEMA.names)
