"""Shared rides across midnight on a busy route, and route counts of spans from stored sketches."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tripmart import jobs
from tripmart.operators import routes as rt
from tripmart.operators.routes import SAME_TRIP, shared_ride_potential
from tripmart.plans.tables import LEGACY_TRIPS, TRIPS, SourceTables


def test_pairs_of_close_pickups(spark):
    rng = random.Random(8)
    start = dt.datetime(2026, 1, 1)
    trips = [(1, start + dt.timedelta(minutes=rng.choice([rng.randrange(6000), 1435 + 5 * i])), 2.0, 1 if i % 3 else 2) for i in range(900)]
    trips += [trips[0]] * 3 + [(None, start, None, 3)] * 2
    rows = [(v, t, t + dt.timedelta(minutes=9), d, zone, 7) for v, t, d, zone in trips]
    kinds = ["int", "timestamp_ntz", "timestamp_ntz", "double", "int", "int"]
    got = shared_ride_potential(spark.createDataFrame(rows, ", ".join(map(" ".join, zip(SAME_TRIP, kinds)))))
    want = {}
    for zone in (1, 2, 3):
        times = sorted(row[1] for row in set(rows) if row[4] == zone)
        pairs, at = 0, 0
        while at + 1 < len(times):  # pairing from the left is best
            close = times[at + 1] - times[at] <= dt.timedelta(minutes=5)
            pairs, at = pairs + close, at + 1 + close
        want[zone] = (len(times), pairs)
    assert {r.pickup_location_id: (r.total_trips, r.shared_rides) for r in got.collect()} == want


def test_tasks_grow_in_number_with_the_trips(spark, monkeypatch):
    monkeypatch.setattr(rt, "TRIPS_A_TASK", 100, raising=False)
    start = dt.datetime(2026, 1, 1)
    # 700 trips an hour apart, each sent twice, and one five minutes after the first
    times = [start + dt.timedelta(hours=i // 2) for i in range(1400)] + [start + dt.timedelta(minutes=5)]
    rows = [(1, t, t + dt.timedelta(minutes=9), 2.0, 7, 8) for t in times]
    kinds = ["int", "timestamp_ntz", "timestamp_ntz", "double", "int", "int"]
    got = shared_ride_potential(spark.createDataFrame(rows, ", ".join(map(" ".join, zip(SAME_TRIP, kinds)))))
    assert [(r.total_trips, r.shared_rides) for r in got.collect()] == [(701, 1)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert dealt and all(", 15)" in line for line in dealt)


def test_route_counts_are_within_five_percent(spark, sf001):
    got = jobs.distinct_routes_by_span(spark, sf001).collect()
    trips = SourceTables(spark, sf001).silver((LEGACY_TRIPS, TRIPS), with_ids=False)
    routes: dict[dt.date, Counter] = {}
    for day, *route in trips.select("pickup_date", "pickup_location_id", "dropoff_location_id").collect():
        routes.setdefault(day, Counter())[tuple(route)] += 1
    assert len(got) == 3 * len(routes)
    for row in got:
        days = [routes.get(row.span_end - dt.timedelta(days=n), {}) for n in range(row.span_days)]
        assert row.total_trips == sum(sum(day.values()) for day in days)
        exact = len(set().union(*days))
        assert abs(row.distinct_routes - exact) <= 0.05 * exact
