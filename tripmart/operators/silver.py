"""Silver layer: the cleaned, labelled and zone-enriched trip fact and the zone dimension.

Every fact-to-lookup join broadcasts the zone lookup when its size has been checked
(fits_broadcast), so the fact is never shuffled for a lookup and a hot zone cannot skew a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import features as fx
from tripmart.operators.joins import fits_broadcast, maybe_broadcast
from tripmart.schemas import MONEY_COLUMNS, SILVER_TRIP_COLUMNS, ZONE_ATTRIBUTES


def silver_zones(bronze_zones: DataFrame) -> DataFrame:
    """Zones that have an id; names are neither trimmed nor de-duplicated."""
    return bronze_zones.where(F.col("location_id").isNotNull())


def valid_trip_condition() -> Column:
    """Drop-off strictly after pickup and a positive unrounded distance; NULLs fail."""
    return (F.col("dropoff_datetime") > F.col("pickup_datetime")) & (F.col("trip_distance") > 0)


def role_zones(zones: DataFrame, role: str) -> DataFrame:
    """The zone lookup with its columns prefixed for the pickup or drop-off role."""
    return zones.select(
        F.col("location_id").alias(f"{role}_location_id"),
        *[F.col(a).alias(f"{role}_{a}") for a in ZONE_ATTRIBUTES],
    )


def attach_zones(
    trips: DataFrame, zones: DataFrame, how: str = "inner", lookup_small: bool | None = None
) -> DataFrame:
    """Join pickup and drop-off zone attributes onto trips by location id.

    'inner' drops trips whose zone id is unknown or NULL; 'left' keeps them with NULLs.
    """
    if lookup_small is None:
        lookup_small = fits_broadcast(zones)
    out = trips
    for role in ("pickup", "dropoff"):
        out = out.join(maybe_broadcast(role_zones(zones, role), lookup_small), f"{role}_location_id", how)
    return out


def cleaned_trips(
    bronze: DataFrame, zones: DataFrame, lookup_small: bool | None = None
) -> DataFrame:
    """Bronze trips passing the duration and distance rules whose two zones are known,
    with the six zone attributes attached."""
    return attach_zones(bronze.where(valid_trip_condition()), zones, "inner", lookup_small)


def silver_projection(trips: DataFrame) -> DataFrame:
    """The 35 silver columns from cleaned trips carrying bronze columns and zone attributes."""
    pu = F.col("pickup_datetime")
    hour = fx.pickup_hour(pu)
    derived = {
        "pickup_date": fx.pickup_date(pu),
        "pickup_hour": hour,
        "pickup_day_name": fx.pickup_day_name(pu),
        "is_weekend": fx.is_weekend(pu),
        "time_period": fx.time_period(hour),
        "trip_duration_minutes": fx.trip_duration_minutes(pu, F.col("dropoff_datetime")),
        "trip_distance": fx.round_distance("trip_distance"),
        "store_and_fwd_label": fx.store_and_fwd_label("store_and_fwd_flag"),
        "payment_type_id": fx.payment_type_id("payment_type"),
        "payment_type_label": fx.payment_type_label("payment_type"),
    }
    for name in MONEY_COLUMNS:
        derived[name] = fx.round_money(name, name)
    # Streams that do not number rows carry no trip_id; every other column is required.
    columns = [c for c in SILVER_TRIP_COLUMNS if c != "trip_id" or c in trips.columns]
    return trips.select(*[(derived[c] if c in derived else F.col(c)).alias(c) for c in columns])


def silver_trips(bronze: DataFrame, zones: DataFrame, lookup_small: bool | None = None) -> DataFrame:
    """The cleaned trip fact: filter, two zone lookups and the derived columns."""
    return silver_projection(cleaned_trips(bronze, zones, lookup_small))


def silver_trips_by_date(bronze: DataFrame, zones: DataFrame, lookup_small: bool) -> DataFrame:
    """The cleaned trip fact, dealt out by pickup date: small dates share a task, large ones are
    split. Trips travel with their bronze columns, which take far less room than the zone names
    and labels that are attached afterwards."""
    if not lookup_small:  # joins that shuffle would deal the trips out anew
        return silver_trips(bronze, zones, lookup_small).hint("rebalance", "pickup_date")
    valid = bronze.where(valid_trip_condition()).withColumn("_date", fx.pickup_date(F.col("pickup_datetime")))
    return silver_projection(attach_zones(valid.hint("rebalance", "_date"), zones, "inner", lookup_small))


def relabel_zones(
    silver: DataFrame, current_zones: DataFrame, lookup_small: bool | None = None
) -> DataFrame:
    """Replace the six stored zone attributes with those of another zone edition.

    Left joins keep every trip; a zone id absent from the edition gives NULL attributes.
    Column order is that of silver.
    """
    stored = [f"{role}_{a}" for role in ("pickup", "dropoff") for a in ZONE_ATTRIBUTES]
    base = silver.drop(*stored)
    joined = attach_zones(base, current_zones, "left", lookup_small)
    return joined.select(*silver.columns)
