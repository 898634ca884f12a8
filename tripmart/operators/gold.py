"""Gold relations over the silver trip fact: daily summary and zone performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.aggregates import exact_sum, mean


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Per pickup date with trips: count, exact revenue and means of fare, distance,
    duration and passengers. Dates without trips are absent."""
    return trips.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        mean("fare_amount").alias("average_fare"),
        mean("trip_distance").alias("average_distance"),
        mean("trip_duration_minutes").alias("average_duration"),
        mean("passenger_count").alias("average_passenger"),
    )


def zone_pickup_stats(trips: DataFrame) -> DataFrame:
    """Per pickup zone id with its stored attributes: pickups, revenue, mean fare and tip."""
    return trips.groupBy(
        F.col("pickup_location_id").alias("location_id"),
        F.col("pickup_borough").alias("borough"),
        F.col("pickup_zone").alias("zone"),
        F.col("pickup_service_zone").alias("service_zone"),
    ).agg(
        F.count(F.lit(1)).alias("total_pickup_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        mean("fare_amount").alias("average_fare"),
        mean("tip_amount").alias("average_tip"),
    )


def zone_dropoff_counts(trips: DataFrame) -> DataFrame:
    """Trips per drop-off zone id."""
    return trips.groupBy(F.col("dropoff_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("total_dropoff_trips")
    )


def zone_performance(trips: DataFrame) -> DataFrame:
    """Pickup statistics per zone with the zone's drop-off count beside them.

    A zone without drop-offs gets NULL, not 0; drop-off-only zones are absent. Trips are read
    once: each counts for its pickup zone, with its amounts, and for its drop-off zone, and
    both are combined per task before anything is shuffled.
    """
    amounts = ("total_amount", "fare_amount", "tip_amount")

    def role(name: str, *, pickup: bool) -> Column:
        zone = [F.col(f"{name}_{c}").alias(c) for c in ("location_id", "borough", "zone", "service_zone")]
        own = [F.when(F.lit(pickup), F.col(c)).alias(c) for c in amounts]
        return F.struct(*zone, *own, F.lit(pickup).alias("is_pickup"))

    roles = trips.select(F.inline(F.array(role("pickup", pickup=True), role("dropoff", pickup=False))))
    dropoffs = F.count_if(~F.col("is_pickup"))
    return roles.groupBy("location_id", "borough", "zone", "service_zone").agg(
        F.count_if("is_pickup").alias("total_pickup_trips"),
        F.when(dropoffs > 0, dropoffs).alias("total_dropoff_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        mean("fare_amount").alias("average_fare"),
        mean("tip_amount").alias("average_tip"),
    ).where("total_pickup_trips > 0")
