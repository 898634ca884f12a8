"""Trips as movements: how many are under way at once, and how fast they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import maybe_broadcast

HOUR_MICROS = 3_600_000_000
SPEED_INVALID = "speed invalid"
# A trip is implausible beyond this factor of the typical speed, either way.
SPEED_FACTOR = 4
# Speed classes per unit of log(1 + mph): about 0.01 mph wide at 10 mph.
SPEED_CLASSES = 1000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def fleet_in_use_hourly(trips: DataFrame) -> DataFrame:
    """Per clock hour: trips under way at any moment, at one moment at most, and on average.

    trips has pickup_datetime and dropoff_datetime; a trip is under way from pickup to just before
    drop-off. Starts and ends are first counted per moment. Each hour then runs through its own
    moments, knowing only how the number of trips changes; how many were already under way when
    it began follows from one pass over the hours, which are few. No trip is expanded into
    the hours that it lasts.
    """
    moments = trips.select(F.inline(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    ))).groupBy(F.timestamp_diff("MICROSECOND", _epoch(), "at").alias("at")).agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    hour = F.floor(F.col("at") / F.lit(HOUR_MICROS).cast("decimal(20,0)")).cast("bigint")
    in_hour = Window.partitionBy("hour").orderBy("at")
    steps = moments.withColumn("hour", hour).withColumns({
        "change": F.sum(F.col("starts") - F.col("ends")).over(in_hour),
        "until": F.lead("at").over(in_hour),
    })
    begins = F.col("hour") * HOUR_MICROS
    lasting = F.coalesce("until", begins + HOUR_MICROS) - F.col("at")
    hours = steps.groupBy("hour").agg(
        F.sum(F.col("starts") - F.col("ends")).alias("change"),
        F.sum("starts").alias("starts"),
        F.sum(F.when(F.col("at") == begins, F.col("ends")).otherwise(0)).alias("ends_at_once"),
        F.max("change").alias("highest"),
        F.min("at").alias("first"),
        F.sum((F.col("change") * lasting).cast("decimal(38,0)")).alias("micros"),
    )
    # One row per hour with a start or an end; a window over all of them stays small.
    in_order = Window.orderBy("hour")
    before = F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumns({"before": before, "next_hour": F.lead("hour").over(in_order)})
    highest = F.when(F.col("first") > begins, F.greatest(F.col("highest"), F.lit(0))).otherwise(F.col("highest"))
    busy = hours.select(
        "hour", (F.col("before") + F.col("starts") - F.col("ends_at_once")).alias("trips"), (F.col("before") + highest).alias("peak"),
        (F.col("before").cast("decimal(20,0)") * HOUR_MICROS + F.col("micros")).cast("double").alias("micros"),
    )
    after = F.col("before") + F.col("change")
    quiet = hours.where((after > 0) & (F.col("next_hour") > F.col("hour") + 1)).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next_hour") - 1)).alias("hour"), after.alias("trips"), after.alias("peak"),
        (after.cast("double") * HOUR_MICROS).alias("micros"),
    )
    return busy.unionAll(quiet).where("trips > 0").select(
        F.timestamp_add("HOUR", "hour", _epoch()).alias("hour_start"), F.col("trips").cast("bigint").alias("trips_under_way"),
        F.col("peak").cast("bigint").alias("peak_trips"), (F.col("micros") / HOUR_MICROS).alias("average_trips"),
    )


def trip_speeds(trips: DataFrame) -> DataFrame:
    """(trip_id, pickup_location_id, pickup_hour, speed_mph) of silver trips: rounded distance over
    exact duration."""
    micros = F.timestamp_diff("MICROSECOND", "pickup_datetime", "dropoff_datetime")
    speed = (F.col("trip_distance") * F.lit(HOUR_MICROS).cast("decimal(10,0)")).cast("double") / micros.cast("double")
    return trips.select("trip_id", "pickup_location_id", "pickup_hour", speed.alias("speed_mph"))


def typical_speeds(speeds: DataFrame) -> DataFrame:
    """The exact median speed per pickup zone and hour (of an even number, the lower middle one).

    Counts per class of speed tell in which class a group's median lies and at which place there;
    only the speeds of that class are put in order. No task orders a whole group.
    """
    group = ["pickup_location_id", "pickup_hour"]
    classed = speeds.withColumn("class", F.floor(F.log1p("speed_mph") * SPEED_CLASSES))
    so_far = Window.partitionBy(*group).orderBy("class")
    counts = classed.groupBy(*group, "class").agg(F.count(F.lit(1)).alias("n")).withColumns({
        "until": F.sum("n").over(so_far), "total": F.sum("n").over(Window.partitionBy(*group))
    })
    place = F.floor((F.col("total") + 1) / 2)
    middle = counts.where((place <= F.col("until")) & (place > F.col("until") - F.col("n"))).select(
        *group, "class", (place - F.col("until") + F.col("n")).alias("place")
    )
    values = classed.join(middle, [*group, "class"]).groupBy(*group, "place", "speed_mph").agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum("n").over(Window.partitionBy(*group).orderBy("speed_mph"))
    return values.withColumn("reached", reached).where("reached >= place").groupBy(*group).agg(F.min("speed_mph").alias("typical_speed_mph"))


def speed_outliers(speeds: DataFrame, zones_small: bool) -> DataFrame:
    """Trips more than four times faster or slower than is typical of their pickup zone and hour.

    There is one typical speed per zone and hour, so the medians are broadcast where the zone
    lookup was measured small.
    """
    typical = maybe_broadcast(typical_speeds(speeds), zones_small)
    speed, usual = F.col("speed_mph"), F.col("typical_speed_mph")
    return speeds.join(typical, ["pickup_location_id", "pickup_hour"]).where(
        (speed > usual * SPEED_FACTOR) | (speed * SPEED_FACTOR < usual)
    ).select("trip_id", F.lit(SPEED_INVALID).alias("error_type"), "pickup_location_id", "pickup_hour", "speed_mph", "typical_speed_mph")
