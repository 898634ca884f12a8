"""Estimating a trip's total amount from distance, duration, time, zones and codes.

A linear model with Huber loss is fitted by Spark ML (L-BFGS, one distributed pass per
iteration): keyed-in amounts that are off by orders of magnitude would pull a least-squares
fit, while the Huber loss treats them as outliers. Categorical codes are one-hot encoded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORICAL = [
    "ratecode_code", "hour_code", "payment_type_label", "weekend_code", "pickup_zone_code", "dropoff_zone_code"
]
NUMERIC = ["distance", "duration", "distance_x_duration", "card_distance", "card_duration"]

# Distances that would take a higher speed are meter errors and count as far as this allows.
FASTEST_MILES_A_MINUTE = 2.0

# Training trips that one task keeps, about 150 bytes each.
TRIPS_A_TASK = 1 << 18


def _flattened(value: Column, scale: float) -> Column:
    """About the value itself well below the scale, and its logarithm far above: a meter left
    running for days doesn't cost in proportion."""
    return scale * F.log1p(value / scale)


def model_frame(trips: DataFrame) -> DataFrame:
    """Features and label of cleaned trips with a known rounded total amount."""
    minutes = F.col("trip_duration_minutes").cast("double")
    reachable = F.least(F.col("trip_distance").cast("double"), minutes * FASTEST_MILES_A_MINUTE)
    d, m = _flattened(reachable, 50.0), _flattened(minutes, 60.0)
    return trips.where(F.col("total_amount").isNotNull()).select(
        "trip_id",
        "pickup_datetime",
        d.alias("distance"),
        m.alias("duration"),
        (d * m).alias("distance_x_duration"),
        # Card tips grow with the fare, so distance and duration weigh more on card trips.
        F.when(F.col("payment_type_label") == "Credit Card", d).otherwise(0.0).alias("card_distance"),
        F.when(F.col("payment_type_label") == "Credit Card", m).otherwise(0.0).alias("card_duration"),
        F.coalesce(F.col("ratecode_id").cast("string"), F.lit("none")).alias("ratecode_code"),
        F.col("pickup_hour").cast("string").alias("hour_code"),
        F.col("is_weekend").cast("string").alias("weekend_code"),
        F.col("pickup_location_id").cast("string").alias("pickup_zone_code"),
        F.col("dropoff_location_id").cast("string").alias("dropoff_zone_code"),
        "payment_type_label",
        F.col("total_amount").cast("double").alias("label"),
    )


def fare_pipeline(max_iter: int = 100, reg_param: float = 1e-4) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    regression = LinearRegression(loss="huber", maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, regression])


def fit_fare_model(train: DataFrame) -> PipelineModel:
    """Fit the pipeline. The regression keeps its rows in memory and reads them in each iteration,
    so they are dealt out to as many tasks as their number asks for."""
    *encoding, regression = fare_pipeline().getStages()
    encoder = Pipeline(stages=encoding).fit(train)
    dealt = encoder.transform(train).repartition(1 + train.count() // TRIPS_A_TASK, "trip_id")
    return PipelineModel([*encoder.stages, regression.fit(dealt)])


def predict_totals(model: PipelineModel, frame: DataFrame) -> DataFrame:
    return model.transform(frame).select("trip_id", F.col("prediction").alias("predicted_total"))


def fare_estimate(
    trips: DataFrame,
    train_start: dt.date = dt.date(2026, 1, 1),
    test_start: dt.date = dt.date(2026, 3, 1),
    test_end: dt.date = dt.date(2026, 4, 1),
) -> DataFrame:
    """Fit on pickups in [train_start, test_start) and predict every trip in [test_start, test_end)."""
    frame = model_frame(trips)
    pu = F.col("pickup_datetime")
    start, mid, end = (F.lit(x).cast("timestamp_ntz") for x in (train_start, test_start, test_end))
    train = frame.where((pu >= start) & (pu < mid))
    test = frame.where((pu >= mid) & (pu < end))
    return predict_totals(fit_fare_model(train), test)


def evaluate(
    predictions: DataFrame,
    trips: DataFrame,
    train_start: dt.date = dt.date(2026, 1, 1),
    test_start: dt.date = dt.date(2026, 3, 1),
) -> DataFrame:
    """Held-out accuracy: mean absolute error of the predictions and of predicting the
    training median for every test trip, overall and over trips whose amount lies within the
    training labels' 0.1st-99.9th percentiles (excluding keyed-in amounts off by magnitudes)."""
    frame = model_frame(trips)
    pu = F.col("pickup_datetime")
    train = frame.where((pu >= F.lit(train_start).cast("timestamp_ntz")) & (pu < F.lit(test_start).cast("timestamp_ntz")))
    q = train.agg(F.percentile_approx("label", [0.001, 0.5, 0.999], 100_000)).scalar()
    scored = predictions.join(frame.select("trip_id", "label"), "trip_id")
    ordinary = F.col("label").between(q[0], q[2])
    model_err = F.abs(F.col("predicted_total") - F.col("label"))
    base_err = F.abs(q[1] - F.col("label"))
    return scored.agg(
        F.count(F.lit(1)).alias("test_trips"),
        F.avg(model_err).alias("model_mae"),
        F.avg(base_err).alias("baseline_mae"),
        F.avg(F.when(ordinary, model_err)).alias("model_mae_ordinary"),
        F.avg(F.when(ordinary, base_err)).alias("baseline_mae_ordinary"),
    )
