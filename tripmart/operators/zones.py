"""Comparing editions of the zone lookup, and labelling trips from the dated history of its changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import maybe_broadcast
from tripmart.schemas import ZONE_ATTRIBUTES


def zone_edition_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Zones added, retired or changed between two conformed editions of the lookup.

    Attributes compare exactly with NULL equal to NULL; unchanged ids are absent. Both sides
    are lookup tables, joined once on the id.
    """
    o = old.select(F.col("location_id"), *[F.col(a).alias(f"old_{a}") for a in ZONE_ATTRIBUTES], F.lit(True).alias("_in_old"))
    n = new.select(F.col("location_id"), *[F.col(a).alias(f"new_{a}") for a in ZONE_ATTRIBUTES], F.lit(True).alias("_in_new"))
    joined = o.join(n, "location_id", "full_outer")
    differs = None
    for a in ZONE_ATTRIBUTES:
        d = ~F.col(f"old_{a}").eqNullSafe(F.col(f"new_{a}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "retired")
        .when(differs, "changed")
    )
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "location_id",
            "change",
            *[f"old_{a}" for a in ZONE_ATTRIBUTES],
            *[f"new_{a}" for a in ZONE_ATTRIBUTES],
        )
    )


def zone_periods(history: DataFrame) -> DataFrame:
    """Dated zone changes as periods [valid_from, valid_until) in which a zone's attributes hold.

    Of entries for one zone and day the one with the largest change_id counts; a zone's last
    period has no end (NULL). Attributes that are NULL, as of a closed zone, hold like others.
    """
    entries = history.groupBy("location_id", "valid_from").agg(
        F.max_by(F.struct(*ZONE_ATTRIBUTES), "change_id").alias("zone")
    )
    following = F.lead("valid_from").over(Window.partitionBy("location_id").orderBy("valid_from"))
    return entries.select("location_id", "valid_from", following.alias("valid_until"), "zone.*")


def label_zones_as_of(trips: DataFrame, periods: DataFrame, small: bool) -> DataFrame:
    """trips with the pickup and drop-off zone attributes that held on each trip's pickup_date.

    No trip is added or dropped: a zone's periods don't overlap, and an id without a period that
    old gives NULLs. The periods are broadcast when they were measured small enough; else each
    trip's id is joined by a shuffle, whose busy ids Spark splits.
    """
    names = [f"{role}_{a}" for role in ("pickup", "dropoff") for a in ZONE_ATTRIBUTES]
    out = trips.drop(*names)
    for role in ("pickup", "dropoff"):
        dated = periods.select(
            F.col("location_id").alias("_id"), F.col("valid_from").alias("_from"), F.col("valid_until").alias("_until"),
            *[F.col(a).alias(f"{role}_{a}") for a in ZONE_ATTRIBUTES],
        )
        in_force = (F.col(f"{role}_location_id") == F.col("_id")) & (F.col("pickup_date") >= F.col("_from")) & (
            F.col("_until").isNull() | (F.col("pickup_date") < F.col("_until"))
        )
        out = out.join(maybe_broadcast(dated, small), in_force, "left").drop("_id", "_from", "_until")
    return out
