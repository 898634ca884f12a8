"""The gold relations as lasting views over a store's silver tables.

Their definitions are SQL over the stored files and are kept in the store. They are also entered
in the session's catalog as views, so that every session that shares the catalog finds them by
name; a session with another catalog enters them again with `open_gold`, knowing only the location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.store import TableStore
from tripmart.schemas import SILVER_TRIP_COLUMNS, ZONE_ATTRIBUTES, ZONE_ROLE_COLUMNS

GOLD_VIEWS = "gold_views"
TRIP_ENRICHED, DAILY_SUMMARY, ZONE_PERFORMANCE = "vw_trip_enriched", "vw_daily_trip_summary", "vw_zone_performance"


def _mean(column: str) -> str:
    return f"try_divide(cast(sum({column}) AS double), count({column}))"


def gold_definitions(trips: str, zones: str) -> dict[str, str]:
    """View name -> SQL over the silver trips and zones, which are given as relations."""
    labels = {f"{role}_{a}": f"{role}_zones.{a}" for role in ("pickup", "dropoff") for a in ZONE_ATTRIBUTES}
    columns = ", ".join(f"{labels[c]} AS {c}" if c in ZONE_ROLE_COLUMNS else f"trips.{c}" for c in SILVER_TRIP_COLUMNS)

    def role(name: str, amounts: str) -> str:
        return (
            f"struct({name}_location_id AS location_id, {name}_borough AS borough, {name}_zone AS zone, "
            f"{name}_service_zone AS service_zone, {amounts}, {name == 'pickup'} AS is_pickup)"
        )

    money = ("total_amount", "fare_amount", "tip_amount")
    own = ", ".join(f"{c} AS {c}" for c in money)
    none = ", ".join(f"cast(NULL AS decimal(14,2)) AS {c}" for c in money)
    by_zone = ", ".join(["location_id", *ZONE_ATTRIBUTES])
    return {
        TRIP_ENRICHED: f"""SELECT {columns} FROM {trips} trips
            LEFT JOIN {zones} pickup_zones ON trips.pickup_location_id = pickup_zones.location_id
            LEFT JOIN {zones} dropoff_zones ON trips.dropoff_location_id = dropoff_zones.location_id""",
        DAILY_SUMMARY: f"""SELECT pickup_date, count(*) AS total_trips, sum(total_amount) AS total_revenue,
            {_mean("fare_amount")} AS average_fare, {_mean("trip_distance")} AS average_distance,
            {_mean("trip_duration_minutes")} AS average_duration, {_mean("passenger_count")} AS average_passenger
            FROM {trips} GROUP BY pickup_date""",
        ZONE_PERFORMANCE: f"""SELECT {by_zone}, count_if(is_pickup) AS total_pickup_trips,
            nullif(count_if(NOT is_pickup), 0) AS total_dropoff_trips, sum(total_amount) AS total_revenue,
            {_mean("fare_amount")} AS average_fare, {_mean("tip_amount")} AS average_tip
            FROM (SELECT inline(array({role("pickup", own)}, {role("dropoff", none)})) FROM {trips})
            GROUP BY {by_zone} HAVING count_if(is_pickup) > 0""",
    }


def publish_gold_views(store: TableStore, trips_table: str, zones_table: str) -> None:
    """Define the gold relations over the current versions of two tables and enter them in the
    catalog. Reading those versions is what can fail (for example missing tables)."""
    locations = store.current_locations()
    missing = {trips_table, zones_table} - set(locations)
    if missing:
        raise LookupError(f"no published version of {sorted(missing)} in {store.root}")
    definitions = gold_definitions(*(f"parquet.`{locations[name]}`" for name in (trips_table, zones_table)))
    rows = store.spark.createDataFrame(list(definitions.items()), "name string, definition string")
    store.publish({GOLD_VIEWS: store.write_version(GOLD_VIEWS, rows.coalesce(1))})
    _enter(store.spark, definitions)


def open_gold(spark: SparkSession, location: str) -> list[str]:
    """Enter the gold relations of the store at a location in this session's catalog."""
    rows = TableStore(spark, location).read(GOLD_VIEWS).collect()  # one row per relation
    _enter(spark, {row["name"]: row["definition"] for row in rows})
    return sorted(row["name"] for row in rows)


def _enter(spark: SparkSession, definitions: dict[str, str]) -> None:
    for name, definition in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {definition}")


def reconcile_gold(spark: SparkSession) -> DataFrame:
    """One row per gold relation: its rows, the trips that it covers and their exact revenue,
    which must agree."""
    trips = {TRIP_ENRICHED: F.count(F.lit(1)), DAILY_SUMMARY: F.sum("total_trips"), ZONE_PERFORMANCE: F.sum("total_pickup_trips")}
    rows = None
    for name, covered in trips.items():
        revenue = F.sum("total_amount" if name == TRIP_ENRICHED else "total_revenue").cast("decimal(24,2)")
        row = spark.table(name).agg(
            F.lit(name).alias("relation_name"), F.count(F.lit(1)).alias("row_count"),
            F.coalesce(covered, F.lit(0)).alias("total_trips"), revenue.alias("total_revenue"),
        )
        rows = row if rows is None else rows.unionAll(row)
    return rows
