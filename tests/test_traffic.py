"""Fleet use, speeds, forecasts and refresh history over small invented rows with hot groups."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import normalised
from tripmart import jobs
from tripmart.operators import audit, forecast, traffic

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2026, 1, 5, 8)


def test_fleet_use_matches_a_count_per_moment(spark):
    rng = random.Random(2)
    trips = [(START + dt.timedelta(minutes=5 * rng.randrange(200)), rng.randrange(1, 40)) for _ in range(150)]
    trips += [(START, 12)] * 40 + [(START - 2 * HOUR, 24), (START, 12 * 90), (dt.datetime(1969, 12, 31, 23, 30), 7)]
    trips = [(a, a + dt.timedelta(minutes=5 * n)) for a, n in trips]
    got = traffic.fleet_in_use_hourly(spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"))
    at_once, during = Counter(), defaultdict(set)
    for i, (a, b) in enumerate(trips):
        while a < b:  # all times are multiples of five minutes
            at_once[a] += 1
            during[a.replace(minute=0)].add(i)
            a += dt.timedelta(minutes=5)
    want = []
    for hour, ids in during.items():
        counts = [at_once[hour + dt.timedelta(minutes=5 * k)] for k in range(12)]
        want.append((hour, len(ids), max(counts), sum(counts) / 12))
    assert normalised(got.collect()) == normalised(want)


def test_typical_speed_is_the_lower_median_of_a_hot_group(spark):
    rng = random.Random(4)
    speeds = [(1, 8, rng.choice([0.0, 5.0, rng.uniform(0, 90)])) for _ in range(501)] + [(1, 9, 7.0)] + [(2, 8, v) for v in (1.0, 4.0, 16.0, 17.0)]
    rows = [(i, zone, hour, speed) for i, (zone, hour, speed) in enumerate(speeds)]
    frame = spark.createDataFrame(rows, "trip_id long, pickup_location_id int, pickup_hour short, speed_mph double")
    groups = defaultdict(list)
    for zone, hour, speed in speeds:
        groups[zone, hour].append(speed)
    medians = {key: sorted(values)[(len(values) + 1) // 2 - 1] for key, values in groups.items()}
    assert {(r[0], r[1]): r[2] for r in traffic.typical_speeds(frame).collect()} == medians
    odd_ones = {i for i, zone, hour, speed in rows if not medians[zone, hour] / 4 <= speed <= 4 * medians[zone, hour]}
    assert {r.trip_id for r in traffic.speed_outliers(frame, True).collect()} == odd_ones
    assert not odd_ones & {i for i, zone, hour, _ in rows if (zone, hour) == (1, 9) or speeds[i] == (2, 8, 16.0)}


def test_forecast_beats_repeating_the_past_and_ignores_the_future(spark, sf001):
    predicted = {(r.location_id, r.pickup_date): r.predicted_trips for r in jobs.zone_demand_forecast(spark, sf001).collect()}
    actual = {(r.location_id, r.pickup_date): r.total_trips for r in jobs.zone_daily_revenue(spark, sf001).select(
        F.col("pickup_location_id").alias("location_id"), "pickup_date", "total_trips").collect()}
    assert len(predicted) == 265 * 31 and min(predicted.values()) >= 0

    def error(forecast_of) -> float:
        return sum((forecast_of(zone, day) - actual.get((zone, day), 0)) ** 2 for zone, day in predicted) ** 0.5

    def naive(zone: int, day: dt.date) -> int:
        return actual.get((zone, day - dt.timedelta(days=28 if day.day <= 28 else 56)), 0)

    assert error(lambda zone, day: predicted[zone, day]) <= 0.8 * error(naive)


def test_forecast_for_zones_without_any_trips(spark):
    trips = spark.createDataFrame([(1, dt.date(2026, 3, 2))], "pickup_location_id int, pickup_date date")
    zones = spark.createDataFrame([(1,), (2,)], "location_id int")
    days = dt.date(2026, 1, 1), dt.date(2026, 3, 1), dt.date(2026, 3, 8)
    rows = forecast.zone_demand_forecast(trips, zones, *days, zones_small=True).collect()
    assert len(rows) == 14 and {r.predicted_trips for r in rows} == {0.0}


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_refreshes_span_blocks_of_the_log(spark, monkeypatch, block):
    monkeypatch.setattr(audit, "RUNS_PER_BLOCK", block)
    monkeypatch.setattr(audit, "SECONDS_PER_BLOCK", block)
    steps = ["gold_mart", "bronze_load", "silver_transform", "bronze_load", "silver_transform", "gold_mart", "bronze_load", "bronze_load"]
    status = ["failed", "success", "failed", "success", "success", "success", "success", "failed"]
    log = [(i + 1, step, of, START + dt.timedelta(seconds=i), None) for i, (step, of) in enumerate(zip(steps, status))]
    frame = spark.createDataFrame(log, "run_id long, step_name string, status string, run_time timestamp_ntz, error_message string")
    got = sorted((r.first_run_id, r.attempts, r.outcome, r.failed_step, r.recovered_at) for r in audit.refresh_history(frame).collect())
    published = START + dt.timedelta(seconds=5)
    assert got == [
        (1, 1, "failed", "gold_mart", published), (2, 2, "failed", "silver_transform", published), (4, 3, "published", None, None),
        (7, 1, "unfinished", None, None), (8, 1, "failed", "bronze_load", None),
    ]
