"""Every layer and report on the hand-built edge-case trips, against hand-derived results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.edge_fixture import write_fixture
from tripmart.operators import gold as gd
from tripmart.operators import quality as qa
from tripmart.operators import reports as rp
from tripmart.operators import silver as sv
from tripmart.sources import trips as tr
from tripmart.sources import zones as zn

D = Decimal


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    trips_path, zones_path = write_fixture(spark, folder)
    bronze = tr.bronze_trips([tr.read_trip_source(spark, trips_path)]).cache()
    zones = sv.silver_zones(zn.conform_zones(zn.read_zone_lookup(spark, zones_path))).cache()
    silver = sv.silver_trips(bronze, zones).cache()
    yield {"bronze": bronze, "zones": zones, "silver": silver}
    for df in (silver, zones, bronze):
        df.unpersist()


def by_id(df, col):
    return {r["trip_id"]: r[col] for r in df.select("trip_id", col).collect()}


def test_zone_tokens_become_null(layers):
    z = {r["location_id"]: r for r in layers["zones"].collect()}
    assert z[8]["borough"] is None and z[8]["service_zone"] is None and z[8]["zone"] == "Outer"
    assert z[9]["zone"] is None
    assert len(z) == 9


def test_bronze_ids_and_coercions(layers):
    b = {r["trip_id"]: r for r in layers["bronze"].collect()}
    assert sorted(b) == list(range(1, 22))
    assert b[2]["passenger_count"] == 1  # 1.9 truncated toward zero
    assert b[3]["passenger_count"] is None  # NaN becomes NULL before the cast
    assert b[18]["trip_distance"] is None
    assert b[7]["payment_type"] is None


def test_cleaned_issues_and_lost(layers):
    silver_ids = sorted(r["trip_id"] for r in layers["silver"].select("trip_id").collect())
    assert silver_ids == list(range(1, 14))
    issues = sorted(tuple(r) for r in qa.quality_issues(layers["bronze"]).collect())
    assert issues == [
        (1, 14, "duration invalid"),
        (2, 15, "duration invalid"),
        (3, 15, "distance invalid"),
        (4, 16, "distance invalid"),
        (5, 20, "distance invalid"),
    ]
    lost = sorted(r["trip_id"] for r in qa.lost_trips(layers["bronze"], layers["zones"]).collect())
    assert lost == [17, 18, 19, 21]


def test_time_features(layers):
    s = layers["silver"]
    periods = by_id(s, "time_period")
    assert [periods[i] for i in range(1, 14)] == [
        "Night", "Late Night", "Late Night", "Morning", "Morning Rush", "Morning Rush", "Morning",
        "Afternoon", "Afternoon", "Evening Rush", "Evening Rush", "Night", "Night",
    ]
    names = by_id(s, "pickup_day_name")
    assert names[1] == "Wednesday"
    assert all(names[i] == "Friday" for i in range(2, 8))
    assert all(names[i] == "Saturday" for i in range(8, 11))
    assert all(names[i] == "Sunday" for i in range(11, 14))
    weekend = by_id(s, "is_weekend")
    assert [i for i in range(1, 14) if weekend[i]] == list(range(8, 14))


def test_rounding(layers):
    s = layers["silver"]
    durations = by_id(s, "trip_duration_minutes")
    assert [durations[i] for i in range(1, 14)] == [
        D(x) for x in ["20.00", "10.00", "0.02", "15.00", "15.00", "30.00", "10.00", "5.00", "25.00", "12.00", "20.00", "40.00", "6.00"]
    ]
    dist = by_id(s, "trip_distance")
    assert dist[2] == D("1.001") and dist[3] == D("0.000")
    total = by_id(s, "total_amount")
    assert total[2] == D("1.01")
    assert by_id(s, "fare_amount")[2] == D("1.01")


def test_labels(layers):
    s = layers["silver"]
    labels = by_id(s, "store_and_fwd_label")
    assert {i for i in labels if labels[i] == "Store and Forward"} == {2, 3}
    assert {i for i in labels if labels[i] == "Unknown"} == {4, 5}
    pay = by_id(s, "payment_type_label")
    assert pay[7] == "Unknown / Not Recorded" and pay[6] == "Unknown / Not Recorded"
    assert pay[5] == "Unknown" and pay[4] == "Dispute" and pay[3] == "No Charge"


def test_daily_summary(layers):
    rows = {r["pickup_date"]: r for r in gd.daily_trip_summary(layers["silver"]).collect()}
    got = {(d, r["total_trips"], r["total_revenue"]) for d, r in rows.items()}
    assert got == {
        (dt.date(2025, 12, 31), 1, D("12.00")),
        (dt.date(2026, 1, 2), 6, D("58.01")),
        (dt.date(2026, 1, 3), 3, D("30.00")),
        (dt.date(2026, 1, 4), 3, D("97.00")),
    }


def test_zone_performance(layers):
    got = {
        (r["location_id"], r["total_pickup_trips"], r["total_dropoff_trips"], r["total_revenue"])
        for r in gd.zone_performance(layers["silver"]).collect()
    }
    assert got == {
        (1, 3, 7, D("18.01")), (2, 2, 2, D("12.00")), (3, 2, 1, D("40.00")), (4, 2, 1, D("30.00")),
        (5, 1, None, None), (6, 1, None, D("35.00")), (8, 1, 1, D("50.00")), (9, 1, None, D("12.00")),
    }


def test_q1_q2(layers):
    s = layers["silver"]
    assert rp.valid_trip_count(s).first()["total_valid_trips"] == 12
    r = rp.revenue_summary(s).first()
    assert r["total_revenue"] == D("197.01")
    assert r["avg_revenue"] == pytest.approx(16.4175, abs=1e-9)
    assert r["avg_fare"] == pytest.approx(14.6675, abs=1e-9)
    assert r["avg_tip"] == pytest.approx(1.75, abs=1e-9)


def test_q3_payment_mix_order(layers):
    rows = [tuple(r) for r in rp.payment_mix(layers["silver"]).collect()]
    assert rows[:3] == [("Credit Card", 5), ("Cash", 3), ("Unknown / Not Recorded", 2)]
    assert sorted(rows[3:]) == [("Dispute", 1), ("No Charge", 1), ("Unknown", 1)]


def test_q4_q5_top_zones(layers):
    s = layers["silver"]
    assert [tuple(r) for r in rp.top_zones_by_revenue(s).collect()] == [
        ("Elm", None), ("Alder", D("53.01")), ("Outer", D("50.00")), ("Cedar", D("40.00")), ("Dune", D("30.00"))
    ]
    perf = gd.zone_performance(s)
    assert [tuple(r) for r in rp.top_zones_by_trips(perf).collect()] == [
        ("Alder", 3), ("Birch", 2), ("Cedar", 2), ("Dune", 2), ("Elm", 1)
    ]


def test_q6_time_periods(layers):
    rows = [tuple(r) for r in rp.time_period_summary(layers["silver"]).collect()]
    expected = [
        ("Night", 3, D("74.00"), 22.0), ("Morning Rush", 2, D("50.00"), 22.5), ("Evening Rush", 2, D("35.00"), 16.0),
        ("Afternoon", 2, D("30.00"), 15.0), ("Late Night", 2, D("6.01"), 5.01), ("Morning", 2, D("2.00"), 12.5),
    ]
    assert [r[:3] for r in rows] == [e[:3] for e in expected]
    assert [r[3] for r in rows] == pytest.approx([e[3] for e in expected], abs=1e-9)


def test_q7_unusual_days(layers):
    rows = rp.unusual_days(gd.daily_trip_summary(layers["silver"])).collect()
    assert {r["pickup_date"] for r in rows} == {dt.date(2025, 12, 31), dt.date(2026, 1, 2)}
    assert all(r["average_trip"] == pytest.approx(3.25) for r in rows)


def test_q8_above_zone_mean(layers):
    rows = rp.above_zone_mean(layers["silver"]).collect()
    assert [r["trip_id"] for r in rows] == [6, 9, 1]


def test_q9_to_q12_ranks(layers):
    perf = gd.zone_performance(layers["silver"])
    ranks = sorted(
        ((r["revenue_rank"], r["zone"], r["total_revenue"]) for r in rp.zone_revenue_rank(perf).collect()),
        key=lambda t: (t[0], str(t[1])),
    )
    assert [r[0] for r in ranks] == [1, 2, 3, 4, 5, 6, 7, 7]
    assert ranks[0][1] == "Elm" and ranks[0][2] is None
    in_borough = rp.zone_rank_in_borough(perf).collect()
    by_borough: dict = {}
    for r in in_borough:
        by_borough.setdefault(r["borough"], []).append(r["borough_rank"])
    assert sorted(by_borough["North"]) == [1, 2, 2, 2, 5]
    assert sorted(by_borough["South"]) == [1, 1]
    assert by_borough[None] == [1]
    top = rp.top_zones_per_borough(perf).collect()
    assert len(top) == 7
    assert sorted(str(r["borough"]) for r in top) == ["None", "North", "North", "North", "North", "South", "South"]


def test_q11_day_over_day(layers):
    rows = rp.revenue_day_over_day(gd.daily_trip_summary(layers["silver"])).collect()
    assert [r["selisih_perbandingan_revenue"] for r in rows] == [None, D("46.01"), D("-28.01"), D("67.00")]
    assert [r["pickup_date"] for r in rows] == sorted(r["pickup_date"] for r in rows)
