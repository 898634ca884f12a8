"""Rounding of amounts, distances and durations against exact decimal arithmetic in Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import features as fx


def _half_up(x: float, places: str) -> Decimal:
    """Round half away from zero, starting from the shortest decimal form of the double."""
    return Decimal(repr(x)).quantize(Decimal(places), rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module")
def doubles():
    rnd = random.Random(11)
    values = [0.0, -0.0, 1.005, -1.005, 2.675, 0.0004, 0.0005, -0.0005, 999999999999.994, 1e-7, 12.345]
    for _ in range(20000):
        kind = rnd.randrange(4)
        if kind == 0:
            values.append(rnd.uniform(-1e6, 1e6))
        elif kind == 1:
            values.append(round(rnd.uniform(-1e5, 1e5), 3))
        elif kind == 2:
            values.append(rnd.randint(-10**9, 10**9) / 1000 + 0.005)
        else:
            values.append(float(f"{rnd.randint(0, 10**6)}.{rnd.randint(0, 999):03d}5"))
    return values


def test_money_and_distance_rounding(spark, doubles):
    df = spark.createDataFrame([(v,) for v in doubles], T.StructType([T.StructField("x", T.DoubleType())]))
    distance = F.when(F.abs("x") < 1e8, fx.round_distance("x"))
    rows = df.select("x", fx.round_money("x").alias("m"), distance.alias("d")).collect()
    for r in rows:
        assert r["m"] == _half_up(r["x"], "0.01"), r["x"]
        if abs(r["x"]) < 1e8:
            assert r["d"] == _half_up(r["x"], "0.001"), r["x"]


def test_amount_that_rounds_to_1e12_fails(spark):
    df = spark.createDataFrame([(999999999999.995,)], "x double")
    with pytest.raises(Exception, match="1e12"):
        df.select(fx.round_money("x")).collect()


def test_infinite_amount_fails(spark):
    df = spark.createDataFrame([(float("inf"),)], "x double")
    with pytest.raises(Exception, match="infinite"):
        df.select(fx.round_money("x")).collect()


def test_durations_are_exact(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 8, 0, 0, 0)
    pairs = []
    for _ in range(5000):
        start = base + dt.timedelta(microseconds=rnd.randint(0, 10**11))
        pairs.append((start, start + dt.timedelta(microseconds=rnd.choice([rnd.randint(1, 10**10), 300000 * rnd.randint(1, 1000)]))))
    schema = T.StructType([T.StructField("pu", T.TimestampNTZType()), T.StructField("do", T.TimestampNTZType())])
    rows = spark.createDataFrame(pairs, schema).select(
        "pu", "do", fx.trip_duration_minutes(F.col("pu"), F.col("do")).alias("m")
    ).collect()
    for r in rows:
        micros = (r["do"] - r["pu"]) // dt.timedelta(microseconds=1)
        exact = (Decimal(micros) / Decimal(60_000_000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r["m"] == exact


def test_durations_ignore_daylight_saving_in_any_session_zone(spark):
    schema = T.StructType([T.StructField("pu", T.TimestampNTZType()), T.StructField("do", T.TimestampNTZType())])
    rows = [
        (dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30)),
        (dt.datetime(2025, 11, 2, 0, 30), dt.datetime(2025, 11, 2, 2, 30)),
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame(rows, schema).select(
            fx.trip_duration_minutes("pu", "do").alias("m"), fx.pickup_hour("pu").alias("h")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r["m"] for r in got] == [Decimal("120.00"), Decimal("120.00")]
    assert [r["h"] for r in got] == [1, 0]
