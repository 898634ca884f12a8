"""Approximate statistics within their stated bounds of the exact answers, and the fare
model's held-out accuracy."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from tripmart.operators import approx as ap
from tripmart.operators import fare_model as fm
from tripmart.plans.tables import SourceTables


@pytest.fixture(scope="module")
def silver(spark, sf001):
    df = SourceTables(spark, sf001).silver().cache()
    yield df
    df.unpersist()


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_duration_quantiles_within_rank_bounds(silver):
    values = collections.defaultdict(list)
    for r in silver.select("time_period", F.col("trip_duration_minutes").cast("double").alias("d")).collect():
        values[r["time_period"]].append(r["d"])
    rows = ap.duration_quantiles_by_period(silver).collect()
    assert {r["time_period"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["time_period"]])
        assert r["total_trips"] == len(vals)
        assert _rank_ok(vals, r["p50_minutes"], 0.5)
        assert _rank_ok(vals, r["p90_minutes"], 0.9)


def test_fare_median_within_rank_bounds(silver):
    values = collections.defaultdict(list)
    for r in silver.where(F.col("total_amount").isNotNull()).select(
        "pickup_location_id", F.col("total_amount").cast("double").alias("t")
    ).collect():
        values[r["pickup_location_id"]].append(r["t"])
    rows = ap.fare_median_by_zone(silver).collect()
    assert {r["pickup_location_id"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["pickup_location_id"]])
        assert r["n_trips"] == len(vals)
        assert _rank_ok(vals, r["median_total"], 0.5)


def test_distinct_routes_within_five_percent(silver):
    exact = {
        r["pickup_date"]: (r["n"], r["routes"])
        for r in silver.groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("pickup_location_id", "dropoff_location_id").alias("routes"))
        .collect()
    }
    rows = ap.distinct_routes_daily(silver).collect()
    assert {r["pickup_date"] for r in rows} == set(exact)
    for r in rows:
        n, routes = exact[r["pickup_date"]]
        assert r["total_trips"] == n
        assert r["distinct_routes"] >= 1
        assert abs(r["distinct_routes"] - routes) <= 0.05 * routes


def test_top_pickup_zones_bounds(silver):
    counts = collections.Counter(r["pickup_location_id"] for r in silver.select("pickup_location_id").collect())
    total = sum(counts.values())
    got = {r["pickup_location_id"]: r["estimated_trips"] for r in ap.top_pickup_zones(silver).collect()}
    for z, c in counts.items():
        if c >= 0.02 * total:
            assert z in got
        if c < 0.019 * total:
            assert z not in got
    for z, est in got.items():
        assert abs(est - counts[z]) <= 0.001 * total


def test_fare_model_beats_the_median_on_held_out_month(silver):
    predictions = fm.fare_estimate(silver)
    test_ids = silver.where(
        (F.col("pickup_datetime") >= F.lit("2026-03-01").cast("timestamp_ntz"))
        & (F.col("pickup_datetime") < F.lit("2026-04-01").cast("timestamp_ntz"))
        & F.col("total_amount").isNotNull()
    ).select("trip_id")
    assert predictions.count() == test_ids.count()
    assert predictions.join(test_ids, "trip_id", "left_anti").count() == 0
    score = fm.evaluate(predictions, silver).first()
    assert score["model_mae"] < score["baseline_mae"]
    assert score["model_mae_ordinary"] <= 0.5 * score["baseline_mae_ordinary"]


def test_training_trips_are_kept_in_tasks_of_bounded_size(silver, monkeypatch):
    monkeypatch.setattr(fm, "TRIPS_A_TASK", 1000, raising=False)
    kept, fit = [], fm.LinearRegression.fit

    def noted(regression, rows):
        kept.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
        return fit(regression, rows)

    monkeypatch.setattr(fm.LinearRegression, "fit", noted)
    train = fm.model_frame(silver.where("pickup_datetime < timestamp_ntz'2026-03-01'"))
    fm.fit_fare_model(train)
    assert sum(kept) == train.count() > 10_000
    assert max(kept) < 1300
