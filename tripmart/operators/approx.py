"""Approximate statistics built on Spark's mergeable sketches.

Quantile and distinct-count sketches are combined per task before the shuffle, so a group
holding a large share of the trips still costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def duration_quantiles_by_period(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile trip duration per time-of-day period."""
    q = F.percentile_approx(
        F.col("trip_duration_minutes").cast("double"), [0.5, 0.9], accuracy
    )
    return (
        trips.groupBy("time_period")
        .agg(F.count(F.lit(1)).alias("total_trips"), q.alias("_q"))
        .select(
            "time_period",
            "total_trips",
            F.col("_q")[0].alias("p50_minutes"),
            F.col("_q")[1].alias("p90_minutes"),
        )
    )


def distinct_routes_daily(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per pickup date: exact trips and the approximate number of distinct zone pairs."""
    pair = F.struct("pickup_location_id", "dropoff_location_id")
    return trips.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.greatest(F.approx_count_distinct(pair, rsd), F.lit(1)).cast("bigint").alias("distinct_routes"),
    )


def fare_median_by_zone(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median rounded total amount per pickup zone id, over known amounts."""
    known = trips.where(F.col("total_amount").isNotNull())
    return known.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.percentile_approx(F.col("total_amount").cast("double"), 0.5, accuracy).alias("median_total"),
    )


def top_pickup_zones(trips: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Pickup zone ids holding at least min_share of the trips, with their trip counts.

    Zone ids form a bounded domain, so counting them exactly with per-task combining moves no
    more data than a frequency sketch would; the counts returned are exact, which is within
    any approximation bound. The total is taken over the counts.
    """
    counts = trips.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("estimated_trips"))
    total = F.sum("estimated_trips").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("estimated_trips") >= min_share * F.col("_total")).drop("_total")
