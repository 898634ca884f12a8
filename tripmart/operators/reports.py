"""The twelve business reports over the enriched trips and the gold relations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.aggregates import exact_sum, mean
from tripmart.operators.joins import maybe_broadcast


def valid_trip_count(trips: DataFrame) -> DataFrame:
    """Trips that still pass the duration and distance rules once distance is rounded.

    No date filter: pickups in any month count. One row, 0 when there are no trips.
    """
    ok = (F.col("dropoff_datetime") > F.col("pickup_datetime")) & (F.col("trip_distance") > 0)
    return trips.where(ok).agg(F.count(F.col("pickup_datetime")).alias("total_valid_trips"))


def revenue_summary(trips: DataFrame) -> DataFrame:
    """Overall exact revenue and mean revenue, fare and tip; one row of NULLs for no trips."""
    return trips.agg(
        exact_sum("total_amount").alias("total_revenue"),
        mean("total_amount").alias("avg_revenue"),
        mean("fare_amount").alias("avg_fare"),
        mean("tip_amount").alias("avg_tip"),
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Trips per payment label, most used first."""
    return (
        trips.groupBy("payment_type_label")
        .agg(F.count(F.col("payment_type_label")).alias("total_user_payment"))
        .orderBy(F.desc("total_user_payment"), F.asc("payment_type_label"))
    )


def top_zones_by_revenue(trips: DataFrame, n: int = 5) -> DataFrame:
    """The n pickup zone names with most revenue; ids sharing an exact name merge.

    NULL revenue sorts first; ties are broken by name (NULL name last).
    """
    return (
        trips.groupBy("pickup_zone")
        .agg(exact_sum("total_amount").alias("total_revenue"))
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("pickup_zone"))
        .limit(n)
    )


def top_zones_by_trips(zone_perf: DataFrame, n: int = 5) -> DataFrame:
    """The n pickup zone ids with most pickups, shown by zone name; ties by smaller id."""
    return (
        zone_perf.orderBy(F.desc("total_pickup_trips"), F.asc("location_id"))
        .limit(n)
        .select(F.col("zone").alias("zona_pickup"), "total_pickup_trips")
    )


def time_period_summary(trips: DataFrame) -> DataFrame:
    """Trips, exact revenue and mean duration per time-of-day period, highest revenue first."""
    return (
        trips.groupBy("time_period")
        .agg(
            F.count(F.lit(1)).alias("jumlah_trip"),
            exact_sum("total_amount").alias("jumlah_revenue"),
            mean("trip_duration_minutes").alias("average_duration_trip"),
        )
        .orderBy(F.desc_nulls_first("jumlah_revenue"), F.asc("time_period"))
    )


def unusual_days(daily: DataFrame, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Dates whose trip count is strictly below low x or above high x the mean daily count.

    The mean is a scalar subquery over the daily relation (computed once, not a join), and
    both comparisons are made exactly by cross-multiplying: count x days against factor x sum.
    """
    stats = daily.agg(
        F.struct(
            F.sum("total_trips").cast("decimal(38,0)").alias("s"),
            F.count(F.lit(1)).cast("decimal(38,0)").alias("n"),
        )
    ).scalar()
    total, days = stats.getField("s"), stats.getField("n")
    scaled = F.col("total_trips").cast("decimal(38,0)") * days
    below = scaled < F.lit(Decimal(str(low))) * total
    above = scaled > F.lit(Decimal(str(high))) * total
    return daily.where(below | above).select(
        "pickup_date",
        "total_trips",
        (total.cast("double") / days.cast("double")).alias("average_trip"),
    )


def above_zone_mean(trips: DataFrame, lookup_small: bool = True) -> DataFrame:
    """Trips strictly longer than the mean duration of their pickup zone id, longest first.

    The per-zone sums and counts hold one row per pickup zone id of a cleaned trip, so their
    size is bounded by the zone lookup, whose size was checked; they are broadcast to the
    fact instead of a window partitioned by zone, which would put a busy zone in one task.
    The comparison duration x count > sum is exact. The sort adds trip_id so that range
    partitioning can split a run of equal durations.
    """
    per_zone = trips.groupBy("pickup_location_id").agg(
        F.sum("trip_duration_minutes").alias("_sum"), F.count("trip_duration_minutes").alias("_n")
    )
    joined = trips.join(maybe_broadcast(per_zone, lookup_small), "pickup_location_id", "inner")
    return (
        joined.where(F.col("trip_duration_minutes") * F.col("_n") > F.col("_sum"))
        .select(
            "trip_id",
            "pickup_zone",
            "trip_duration_minutes",
            (F.col("_sum").cast("double") / F.col("_n")).alias("average_duration"),
        )
        .orderBy(F.desc("trip_duration_minutes"), F.asc("trip_id"))
    )


def zone_revenue_rank(zone_perf: DataFrame) -> DataFrame:
    """Rank every pickup zone by revenue, NULL highest, with gaps after ties.

    The window has no partition key, which is safe: its input holds one row per zone.
    """
    w = Window.orderBy(F.desc_nulls_first("total_revenue"))
    return (
        zone_perf.select("zone", "total_revenue", F.rank().over(w).alias("revenue_rank"))
        .orderBy("revenue_rank")
    )


def zone_rank_in_borough(zone_perf: DataFrame) -> DataFrame:
    """Rank zones within their borough (exact text, NULL one group) by pickups, with gaps."""
    w = Window.partitionBy("borough").orderBy(F.desc("total_pickup_trips"))
    return zone_perf.select(
        "zone", "borough", "total_pickup_trips", F.rank().over(w).alias("borough_rank")
    )


def revenue_day_over_day(daily: DataFrame) -> DataFrame:
    """Each trip date's revenue beside the previous trip date's and the exact difference.

    The window is unpartitioned over one row per date, which stays small at any scale.
    """
    w = Window.orderBy("pickup_date")
    prev = F.lag("total_revenue").over(w)
    return (
        daily.select(
            "pickup_date",
            F.col("total_revenue").alias("revenue_hari_ini"),
            prev.alias("revenue_kemarin"),
        )
        .withColumn(
            "selisih_perbandingan_revenue", F.col("revenue_hari_ini") - F.col("revenue_kemarin")
        )
        .orderBy("pickup_date")
    )


def top_zones_per_borough(zone_perf: DataFrame, n: int = 3) -> DataFrame:
    """Zones ranked at most n within their borough by pickups; ties at the cut all stay."""
    return (
        zone_rank_in_borough(zone_perf)
        .where(F.col("borough_rank") <= n)
        .withColumnRenamed("borough_rank", "rank_zone_per_trips")
    )
