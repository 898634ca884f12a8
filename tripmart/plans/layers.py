"""The three refresh layers and the full medallion refresh.

bronze: trip files and zone lookup, conformed and numbered; silver: cleaned fact, zone
dimension and data-quality issues, published together; gold: relations published by name
over silver. Each layer writes new table versions and publishes them only once every write
has succeeded, so a failed layer leaves the previous tables current.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import quality as qa
from tripmart.operators import silver as sv
from tripmart.operators.joins import fits_broadcast
from tripmart.plans.audit_log import AuditLog
from tripmart.plans.gold_views import publish_gold_views
from tripmart.plans.store import TableStore
from tripmart.schemas import BRONZE_TRIP_COLUMNS, BRONZE_TRIP_SCHEMA, SILVER_TRIP_COLUMNS, ZONE_SCHEMA
from tripmart.sources import trips as tr
from tripmart.sources import zones as zn

log = logging.getLogger(__name__)

BRONZE_TRIPS = "bronze_trips"
BRONZE_ZONES = "bronze_zones"
SILVER_TRIPS = "silver_trips"
SILVER_ZONES = "silver_zones"
QUALITY_ISSUES = "data_quality_issues"

STEP_BRONZE = "bronze_load"
STEP_SILVER = "silver_transform"
STEP_GOLD = "gold_mart"


@dataclass
class Lakehouse:
    """A table store plus its audit log, under one root folder."""

    spark: SparkSession
    root: str
    store: TableStore = field(init=False)
    audit: AuditLog = field(init=False)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.store = TableStore(self.spark, self.root).create()
        self.audit = AuditLog(self.spark, f"{self.root}/audit").create()
        self._small_zones: dict[str, bool] = {}

    def zones_fit_broadcast(self, zones: DataFrame) -> bool:
        """Size check of the current zone version, made once per version."""
        location = self.store.current_locations().get(BRONZE_ZONES, "")
        if location not in self._small_zones:
            self._small_zones[location] = fits_broadcast(zones)
        return self._small_zones[location]

    # readers of the current published tables, in their declared column order
    def bronze_trips(self) -> DataFrame:
        return self.store.read(BRONZE_TRIPS, BRONZE_TRIP_SCHEMA, BRONZE_TRIP_COLUMNS)

    def bronze_zones(self) -> DataFrame:
        return self.store.read(BRONZE_ZONES, ZONE_SCHEMA)

    def silver_zones(self) -> DataFrame:
        return self.store.read(SILVER_ZONES, ZONE_SCHEMA)

    def silver_trips(self) -> DataFrame:
        return self.store.read(SILVER_TRIPS, columns=SILVER_TRIP_COLUMNS)

    def quality_issues(self) -> DataFrame:
        return self.store.read(QUALITY_ISSUES)


def _write_counted(store: TableStore, name: str, df: DataFrame, **kwargs) -> str:
    """Write a table version and log its row count, measured during the write itself."""
    obs = Observation(name)
    location = store.write_version(name, df.observe(obs, F.count(F.lit(1)).alias("rows")), **kwargs)
    log.info("%s: wrote %s rows to %s", name, obs.get.get("rows"), location)
    return location


def write_together(writes: dict[str, Callable[[], str]]) -> dict[str, str]:
    """Run independent table writes as concurrent Spark jobs; return name -> location.

    Each write lands in its own new version folder, so nothing is visible until the caller
    publishes; if any write fails, its error is raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = {name: pool.submit(write) for name, write in writes.items()}
        return {name: future.result() for name, future in futures.items()}


def load_bronze_zones(lake: Lakehouse, zone_path: str) -> str:
    """Check the zone lookup and the audit log, and write a bronze zone version (not yet
    published)."""
    raw = zn.read_zone_lookup(lake.spark, zone_path)
    qa.assert_constraints(raw, lake.audit.read())
    return _write_counted(lake.store, BRONZE_ZONES, zn.conform_zones(raw).coalesce(1))


def load_bronze(lake: Lakehouse, trip_paths: Sequence[str], zone_path: str) -> None:
    """Bronze layer: every trip source conformed and numbered in load order, and the zones.

    Schemas are checked before any data is read (an unknown column in any file fails the
    load), zone keys and audit log before any trip is written. Both tables are published
    together, only after both writes succeed.
    """
    sources = tr.read_bronze_sources(lake.spark, trip_paths)
    trips = tr.bronze_trips(sources)
    zones = load_bronze_zones(lake, zone_path)
    lake.store.publish({BRONZE_ZONES: zones, BRONZE_TRIPS: _write_counted(lake.store, BRONZE_TRIPS, trips)})


def transform_silver(lake: Lakehouse) -> None:
    """Silver layer: zone dimension, cleaned trip fact and issue table, published together.

    The fact is partitioned by pickup date and rebalanced by it before the write, so small
    dates share a task, large ones are split, and the number of files follows the data.
    """
    bronze = lake.bronze_trips()
    zones = sv.silver_zones(lake.bronze_zones())
    small = lake.zones_fit_broadcast(zones)
    trips = sv.silver_trips_by_date(bronze, zones, small)
    issues = qa.quality_issues(bronze)
    locations = write_together(
        {
            SILVER_ZONES: lambda: _write_counted(lake.store, SILVER_ZONES, zones.coalesce(1)),
            SILVER_TRIPS: lambda: _write_counted(
                lake.store, SILVER_TRIPS, trips, partition_by=["pickup_date"], sort_within=["pickup_date"]
            ),
            QUALITY_ISSUES: lambda: _write_counted(lake.store, QUALITY_ISSUES, issues),
        }
    )
    lake.store.publish(locations)


def publish_gold(lake: Lakehouse) -> None:
    """Gold layer: the gold relations as lasting views over current silver. Nothing is computed
    until they are queried."""
    publish_gold_views(lake.store, SILVER_TRIPS, SILVER_ZONES)


@dataclass
class RefreshOutcome:
    steps: list[str]
    error: BaseException | None


def refresh(
    lake: Lakehouse, trip_paths: Sequence[str], zone_path: str, raise_on_failure: bool = True
) -> RefreshOutcome:
    """Rebuild bronze, silver and gold in order, auditing each attempt and stopping at the
    first failed layer.

    No layer starts if the audit log itself breaks its rules. After a complete refresh, versions
    that this lakehouse object wrote before and has now replaced are removed.
    """
    qa.assert_audit_rules(lake.audit.read())
    steps: list[str] = []
    plan = [
        (STEP_BRONZE, lambda: load_bronze(lake, trip_paths, zone_path)),
        (STEP_SILVER, lambda: transform_silver(lake)),
        (STEP_GOLD, lambda: publish_gold(lake)),
    ]
    for step, action in plan:
        steps.append(step)
        try:
            lake.audit.record(step, action)
        except Exception as exc:
            log.error("refresh stopped at %s: %s", step, exc)
            if raise_on_failure:
                raise
            return RefreshOutcome(steps, exc)
    lake.store.remove_replaced()
    return RefreshOutcome(steps, None)
