"""Forecasting how many trips start in each zone on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import maybe_broadcast

# Days of a zone's own weekday pattern that weigh as much as the pattern of all zones together.
PRIOR_WEEKS = 8


def _calendar(start: dt.date, end: dt.date):
    return F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1))))


def zone_demand_forecast(
    trips: DataFrame, zones: DataFrame, learn_from: dt.date, forecast_from: dt.date, forecast_to: dt.date, zones_small: bool
) -> DataFrame:
    """(location_id, pickup_date, predicted_trips) for every zone and date of the forecast period.

    Learns from trips picked up in [learn_from, forecast_from) alone; days without trips count
    as zero. A prediction is the zone's mean day times a weekday factor: that of all zones,
    drawn towards the zone's own the more trips the zone has. A zone without trips gets 0.
    """
    seen = trips.where((F.col("pickup_date") >= F.lit(learn_from)) & (F.col("pickup_date") < F.lit(forecast_from)))
    counts = seen.groupBy(F.col("pickup_location_id").alias("location_id"), F.weekday("pickup_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    period = (forecast_from - learn_from).days
    days = zones.sparkSession.range(1).select(_calendar(learn_from, forecast_from).alias("day")).groupBy(
        F.weekday("day").alias("weekday")
    ).agg(F.count(F.lit(1)).alias("days"))
    # At most seven rows a zone from here on.
    daily = counts.groupBy("location_id").agg((F.sum("trips") / period).alias("mean_day"))
    overall = counts.groupBy("weekday").agg(F.sum("trips").alias("all_trips")).join(F.broadcast(days), "weekday", "right").select(
        "weekday", "days", (F.coalesce("all_trips", F.lit(0)) / F.col("days")).alias("all_day")
    )
    mean_day = F.sum(F.col("all_day") * F.col("days")) / F.sum("days")
    factors = overall.join(F.broadcast(overall.agg(mean_day.alias("all_mean")))).select(
        "weekday", "days", F.coalesce(F.try_divide("all_day", "all_mean"), F.lit(1.0)).alias("factor")
    )
    dates = zones.select("location_id").withColumn("pickup_date", _calendar(forecast_from, forecast_to)).withColumn(
        "weekday", F.weekday("pickup_date")
    )
    known = dates.join(maybe_broadcast(daily, zones_small), "location_id", "left").join(F.broadcast(factors), "weekday").join(
        maybe_broadcast(counts, zones_small), ["location_id", "weekday"], "left"
    )
    expected = F.coalesce("mean_day", F.lit(0.0)) * F.col("factor")
    # Trips counted on this weekday, and PRIOR_WEEKS further weeks as the pattern of all zones has them.
    predicted = (F.coalesce("trips", F.lit(0)) + PRIOR_WEEKS * expected) / (F.col("days") + PRIOR_WEEKS)
    return known.select("location_id", "pickup_date", predicted.alias("predicted_trips"))
