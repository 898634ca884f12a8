"""Further reports over cleaned trips: histories, demand profiles, flows and shares.

All are grouped aggregations that Spark combines per task before shuffling, so a busy key
(one zone, one date) costs one partial row per task; the windows run over aggregated rows
whose count is bounded by the number of zones or periods, never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.aggregates import exact_sum, mean
from tripmart.operators.joins import maybe_broadcast
from tripmart.schemas import MONEY_COLUMNS


def monthly_trip_summary(trips: DataFrame) -> DataFrame:
    """Per pickup month (first day of the month): trips, exact revenue, mean fare and duration."""
    return trips.groupBy(F.trunc("pickup_date", "month").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        mean("fare_amount").alias("average_fare"),
        mean("trip_duration_minutes").alias("average_duration"),
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Per (weekend flag, pickup hour): trips, mean duration and mean total amount."""
    return trips.groupBy("is_weekend", "pickup_hour").agg(
        F.count(F.lit(1)).alias("total_trips"),
        mean("trip_duration_minutes").alias("average_duration"),
        mean("total_amount").alias("average_total"),
    )


def borough_flow_matrix(trips: DataFrame) -> DataFrame:
    """Per (pickup borough, drop-off borough): trips, exact revenue and mean distance."""
    return trips.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        mean("trip_distance").alias("average_distance"),
    )


def top_routes_per_pickup_zone(trips: DataFrame, n: int = 3) -> DataFrame:
    """Each pickup zone's n most frequent drop-off zones, ties at the cut kept.

    The rank window runs over route counts, so one pickup zone's partition holds at most
    one row per drop-off zone however many trips it has.
    """
    routes = trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    w = Window.partitionBy("pickup_location_id").orderBy(F.desc("total_trips"))
    return routes.withColumn("route_rank", F.rank().over(w)).where(F.col("route_rank") <= n)


def payment_mix_by_period(trips: DataFrame) -> DataFrame:
    """Per (time period, payment label): trips and their share of the period's trips."""
    counts = trips.groupBy("time_period", "payment_type_label").agg(F.count(F.lit(1)).alias("total_trips"))
    period_total = F.sum("total_trips").over(Window.partitionBy("time_period"))
    return counts.withColumn("share", F.col("total_trips") / period_total.cast("double"))


def daily_revenue_components(trips: DataFrame) -> DataFrame:
    """Per pickup date, the exact total of each of the ten money columns."""
    return trips.groupBy("pickup_date").agg(*[exact_sum(c).alias(c) for c in MONEY_COLUMNS])


def vendor_daily_summary(trips: DataFrame) -> DataFrame:
    """Per (pickup date, vendor): trips, exact revenue and mean duration; NULL vendor is a group."""
    return trips.groupBy("pickup_date", "vendor_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        mean("trip_duration_minutes").alias("average_duration"),
    )


def tip_rate_by_borough(trips: DataFrame, card_code: int = 1) -> DataFrame:
    """Tips as a share of fares over card-paid trips, per pickup borough."""
    agg = (
        trips.where(F.col("payment_type_id") == card_code)
        .groupBy("pickup_borough")
        .agg(
            F.count(F.lit(1)).alias("card_trips"),
            exact_sum("tip_amount").alias("total_tip"),
            exact_sum("fare_amount").alias("total_fare"),
        )
    )
    rate = F.when(
        F.col("total_fare") != 0, F.col("total_tip").cast("double") / F.col("total_fare").cast("double")
    )
    return agg.withColumn("tip_rate", rate)


def airport_daily_trips(
    trips: DataFrame, zones: DataFrame, lookup_small: bool = True, airport_service_zone: str = "Airports"
) -> DataFrame:
    """Daily pickups, exact revenue and mean distance at each airport zone."""
    airports = zones.where(F.col("service_zone") == airport_service_zone).select(
        F.col("location_id").alias("pickup_location_id")
    )
    at_airports = trips.join(maybe_broadcast(airports, lookup_small), "pickup_location_id", "left_semi")
    return at_airports.groupBy("pickup_date", "pickup_location_id", "pickup_zone").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        mean("trip_distance").alias("average_distance"),
    )


def store_forward_daily_share(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, store-and-forward trips, unreadable flags and the stored share."""
    agg = trips.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("store_and_fwd_label") == "Store and Forward").alias("store_forward_trips"),
        F.count_if(F.col("store_and_fwd_label") == "Unknown").alias("unknown_flag_trips"),
    )
    return agg.withColumn("store_forward_share", F.col("store_forward_trips") / F.col("total_trips").cast("double"))


def weekend_weekday_comparison(trips: DataFrame) -> DataFrame:
    """Average trips per day in each time-of-day period, weekends against weekdays.

    days counts distinct trip dates per weekend flag over all periods. Trips are read once,
    into counts per flag, period and date; the rest works on those.
    """
    daily = trips.groupBy("is_weekend", "time_period", "pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    days = F.size(F.collect_set("pickup_date").over(Window.partitionBy("is_weekend"))).cast("bigint")
    return (
        daily.withColumn("days", days)
        .groupBy("is_weekend", "time_period", "days").agg(F.sum("trips").alias("total_trips"))
        .select("is_weekend", "time_period", "total_trips", "days",
                (F.col("total_trips") / F.col("days").cast("double")).alias("trips_per_day"))
    )


def zone_daily_revenue(trips: DataFrame) -> DataFrame:
    """Per (pickup date, pickup zone id): trips and exact revenue."""
    return trips.groupBy("pickup_date", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("total_trips"), exact_sum("total_amount").alias("total_revenue")
    )
