"""Physical plans: lookups are broadcast, no Python runs per row, scans are pruned and
stored tables prune by partition and push filters into the Parquet reader."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.edge_fixture import write_fixture
from tripmart.operators import reports as rp
from tripmart.plans import layers
from tripmart.plans.layers import Lakehouse
from tripmart.plans.tables import SourceTables


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    """Cached DataFrames from other tests would replace scans in the plans checked here."""
    spark.catalog.clearCache()


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def test_silver_broadcasts_zones_and_stays_in_the_jvm(spark, sf001):
    silver = SourceTables(spark, sf001).silver()
    plan = plan_of(silver)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_revenue_summary_reads_only_needed_columns(spark, sf001):
    plan = plan_of(rp.revenue_summary(SourceTables(spark, sf001).silver()))
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "tpep_pickup_datetime" in line]
    assert scans, plan
    for line in scans:
        for unused in ("store_and_fwd_flag", "mta_tax", "congestion_surcharge", "RatecodeID"):
            assert unused not in line


def _window_arguments(plan: str) -> list[str]:
    """The Arguments line of every Window node in a formatted plan."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if line.startswith("(") and line.rstrip().endswith(") Window"):
            out.extend(x for x in lines[i + 1 : i + 6] if x.startswith("Arguments"))
    return out


def test_above_zone_mean_avoids_a_window_over_trips(spark, sf001):
    tables = SourceTables(spark, sf001)
    plan = plan_of(rp.above_zone_mean(tables.silver(), tables.lookup_small))
    # the only window numbers files (one row per file); none is partitioned by zone
    assert all("pickup_location_id" not in a for a in _window_arguments(plan))
    assert all("_file" in a for a in _window_arguments(plan))
    assert plan.count("BroadcastHashJoin") >= 3


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("plans"))
    trips, zones = write_fixture(spark, folder + "/in")
    lake = Lakehouse(spark, folder + "/lake")
    layers.refresh(lake, [trips], zones)
    return lake


def test_stored_silver_prunes_partitions(lake):
    plan = plan_of(lake.silver_trips().where(F.col("pickup_date") == F.lit("2026-01-02").cast("date")))
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_stored_bronze_pushes_the_distance_filter(lake):
    from tripmart.operators import silver as sv

    plan = plan_of(sv.silver_trips(lake.bronze_trips(), lake.silver_zones()))
    assert "GreaterThan(trip_distance,0.0)" in plan


def _tree(plan: str) -> list[tuple[int, str]]:
    """(depth, node) pairs of the formatted plan's tree, in order."""
    nodes = []
    for line in plan.split("\n\n")[0].splitlines()[1:]:
        stripped = line.lstrip(" :+-")
        if stripped:
            nodes.append((len(line) - len(stripped), stripped))
    return nodes


def _single_partition_ids(plan: str) -> set[str]:
    ids = set()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if line.startswith("(") and ") Exchange" in line:
            args = next((x for x in lines[i + 1 : i + 5] if x.startswith("Arguments")), "")
            if "SinglePartition" in args:
                ids.add(line.split(")")[0] + ")")
    return ids


def _paths_to_scans_aggregate(nodes: list[tuple[int, str]], start: int) -> bool:
    """Whether every scan below nodes[start] has an aggregation between it and nodes[start]."""
    depth = nodes[start][0]
    stack: list[tuple[int, bool]] = []
    for d, name in nodes[start + 1 :]:
        if d <= depth:
            break
        while stack and stack[-1][0] >= d:
            stack.pop()
        aggregated = any(a for _, a in stack) or "HashAggregate" in name or "ObjectHashAggregate" in name
        if name.startswith("Scan") and not any(a for _, a in stack):
            return False
        stack.append((d, aggregated))
    return True


@pytest.mark.parametrize(
    "job",
    ["data_quality_issues", "above_zone_mean", "revenue_day_over_day", "zone_revenue_rank", "unusual_days",
     "top_routes_per_pickup_zone", "assign_trip_ids"],
)
def test_single_partition_exchanges_only_above_aggregates(spark, sf001, job):
    from tripmart import jobs

    plan = plan_of(getattr(jobs, job)(spark, sf001))
    singles = _single_partition_ids(plan)
    nodes = _tree(plan)
    for i, (_, name) in enumerate(nodes):
        if name.startswith("Exchange") and any(name.endswith(x) for x in singles):
            assert _paths_to_scans_aggregate(nodes, i), f"{job}: {name} has a scan below it without aggregation"
