"""Column-level building blocks: derived trip features, rounding rules and exact means."""

from tripmart.functions.aggregates import exact_sum, mean
from tripmart.functions.features import (
    is_weekend,
    nan_to_null,
    payment_type_id,
    payment_type_label,
    pickup_date,
    pickup_day_name,
    pickup_hour,
    round_distance,
    round_money,
    store_and_fwd_label,
    time_period,
    trip_duration_minutes,
    zone_text,
)

__all__ = [
    "exact_sum",
    "is_weekend",
    "mean",
    "nan_to_null",
    "payment_type_id",
    "payment_type_label",
    "pickup_date",
    "pickup_day_name",
    "pickup_hour",
    "round_distance",
    "round_money",
    "store_and_fwd_label",
    "time_period",
    "trip_duration_minutes",
    "zone_text",
]
