"""Trips by route: which could have shared a car, and how many routes were driven."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARED_WITHIN_MICROS = 5 * 60 * 1_000_000
ROUTE = ["pickup_location_id", "dropoff_location_id"]
# What makes two records one trip, sent again or reversed.
SAME_TRIP = ["vendor_id", "pickup_datetime", "dropoff_datetime", "trip_distance", *ROUTE]
# Trips that one task puts in order.
TRIPS_A_TASK = 1 << 18
# 2^14 registers: a standard error of 0.8 % at 16 KB.
SKETCH_BITS = 14


def route_sketch() -> Column:
    """A mergeable sketch of the different routes of a group of trips; direction matters."""
    route = F.shiftleft(F.col("pickup_location_id").cast("bigint"), 32) + F.col("dropoff_location_id")
    return F.hll_sketch_agg(route, SKETCH_BITS)


def _runs(trips: DataFrame, part: list[str], order: list[str]) -> DataFrame:
    """Add columns _run, which goes up in each part where a gap is too long to share a car, and _last_run."""
    in_order = Window.partitionBy(*part).orderBy(*order)
    apart = F.coalesce(F.col("begins") - F.lag("ends").over(in_order) > SHARED_WITHIN_MICROS, F.lit(True))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_all = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = trips.withColumn("_apart", apart.cast("int"))
    return marked.withColumns({"_run": F.sum("_apart").over(so_far), "_last_run": F.sum("_apart").over(in_all)})


def shared_ride_potential(trips: DataFrame) -> DataFrame:
    """Per route: different trips, and how many pairs of them could have shared one car at most.

    trips are cleaned trips with the unrounded distance. Where pickups follow each other closely
    enough, half of the trips can be paired with their neighbours. Such runs are found within
    each day; only a day's first and last run can go on in the days beside it, so a busy
    route is never put in order as a whole. Trips are dealt out once, by route and day, to as
    many tasks as their number asks for: what a task keeps in memory doesn't grow with the table.
    """
    pickup = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "pickup_datetime")
    day = [*ROUTE, "_day"]
    times = trips.select(*SAME_TRIP, F.col("pickup_datetime").cast("date").alias("_day")).repartition(1 + trips.count() // TRIPS_A_TASK, *day)
    by_pickup = ["begins", *[c for c in SAME_TRIP if c not in (*ROUTE, "pickup_datetime")]]
    # Records of one trip have the same rank, so a run has as many trips as ranks.
    rank = F.dense_rank().over(Window.partitionBy(*day).orderBy(*by_pickup))
    ranked = _runs(times.withColumns({"begins": pickup, "ends": pickup}), day, by_pickup).withColumn("_rank", rank)
    daily = ranked.groupBy(*day, "_run", "_last_run").agg(
        F.min("begins").alias("begins"), F.max("ends").alias("ends"), (F.max("_rank") - F.min("_rank") + 1).alias("trips")
    )
    # The runs between a day's first and last are settled, and go on as one.
    inner = (F.col("_run") > 1) & (F.col("_run") < F.col("_last_run"))
    parts = daily.groupBy(*day, F.when(~inner, F.col("_run")).alias("_edge")).agg(
        F.min("begins").alias("begins"), F.max("ends").alias("ends"), F.sum("trips").alias("trips"),
        F.sum(F.when(inner, F.floor(F.col("trips") / 2))).alias("settled"),
    )
    runs = _runs(parts, ROUTE, ["begins"]).groupBy(*ROUTE, "_run").agg(F.sum("trips").alias("trips"), F.sum("settled").alias("settled"))
    pairs = F.coalesce("settled", F.floor(F.col("trips") / 2))
    return runs.groupBy(*ROUTE).agg(F.sum("trips").alias("total_trips"), F.sum(pairs).cast("bigint").alias("shared_rides"))


def distinct_routes_by_span(daily: DataFrame, spans: tuple[int, ...]) -> DataFrame:
    """(span_end, span_days, total_trips, distinct_routes) for spans of days that end on each date.

    daily has pickup_date, trips and a route sketch; a date may have several rows. Sketches are
    merged, so a route counts once however many days it is driven on. The windows run over one
    row per date.
    """
    per_date = daily.groupBy("pickup_date").agg(F.sum("trips").alias("trips"), F.hll_union_agg("routes").alias("routes"))
    rows = None
    for days in spans:
        span = Window.orderBy(F.unix_date("pickup_date")).rangeBetween(1 - days, 0)
        part = per_date.select(
            F.col("pickup_date").alias("span_end"), F.lit(days).alias("span_days"), F.sum("trips").over(span).alias("total_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes").over(span)).alias("distinct_routes"),
        )
        rows = part if rows is None else rows.unionAll(part)
    return rows
