"""Derived trip columns, written as Column expressions so they stay inside whole-stage codegen.

Rounding follows the stored fixed-point types: a double is taken at its shortest round-trip
decimal form and rounded half away from zero (Spark's double-to-decimal cast does exactly that).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import (
    MISSING_VALUE_TOKENS,
    PAYMENT_TYPE_LABELS,
    PAYMENT_TYPE_OTHER,
    STORE_AND_FWD_LABELS,
    STORE_AND_FWD_OTHER,
    TIME_PERIOD_OTHER,
    TIME_PERIODS,
)

MONEY_TYPE = "decimal(14,2)"
DISTANCE_TYPE = "decimal(12,3)"
DURATION_TYPE = "decimal(12,2)"
# Smallest magnitude whose rounding to cents reaches 1e12, which decimal(14,2) cannot hold.
# Comparing the double itself is exact: the double nearest this literal is the one whose
# shortest decimal form is the literal, and infinities compare above it.
MONEY_LIMIT = 999_999_999_999.995
MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A floating NaN becomes NULL; other values, NULL included, pass through."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def zone_text(c: Column | str) -> Column:
    """Zone lookup text as the published file is read: exact missing-value tokens become NULL.

    Matching is exact (no trimming, case as is), so ' N/A' stays text.
    """
    c = _col(c)
    return F.when(c.isin(MISSING_VALUE_TOKENS), F.lit(None).cast("string")).otherwise(c)


def pickup_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return _col(ts).cast("date")


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23, as a small integer."""
    return F.hour(_col(ts)).cast("smallint")


def pickup_day_name(ts: Column | str) -> Column:
    """Full English day name, capitalised and unpadded ('Monday' ... 'Sunday')."""
    return F.date_format(_col(ts), "EEEE")


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday, false otherwise (also for a NULL timestamp)."""
    return F.coalesce(F.dayofweek(_col(ts)).isin(1, 7), F.lit(False))


def time_period(hour: Column | str) -> Column:
    """Time-of-day period of an hour; every hour is in exactly one, and NULL is Night."""
    hour = _col(hour)
    labels = [F.when(hour.isin(hours), F.lit(label)) for label, hours in TIME_PERIODS.items()]
    return F.coalesce(*labels, F.lit(TIME_PERIOD_OTHER))


def trip_duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Exact wall-clock minutes between two zone-less timestamps, rounded to 2 places.

    The microsecond difference is divided as a decimal, so no binary fraction is involved;
    the nearest rounding boundary is at least 1/60,000,000 away from any quotient, so the
    intermediate scale cannot move a result across it.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(pickup), _col(dropoff))
    return (micros.cast("decimal(20,0)") / F.lit(MICROS_PER_MINUTE)).cast(DURATION_TYPE)


def round_distance(c: Column | str) -> Column:
    """Distance in miles rounded to 3 places (0.0004 gives 0.000)."""
    return _col(c).cast(DISTANCE_TYPE)


def round_money(c: Column | str, name: str | None = None) -> Column:
    """An amount rounded to cents as decimal(14,2).

    The job fails, rather than storing NULL or a wrapped value, when the amount is infinite or
    its rounded magnitude reaches 1e12. The check is one comparison, which keeps the generated
    code of a projection over many amounts small enough to be compiled.
    """
    c = _col(c)
    label = name or "amount"
    too_large = F.abs(c) >= F.lit(MONEY_LIMIT)
    return (
        F.when(too_large, F.raise_error(F.lit(f"{label} is infinite or reaches 1e12 when rounded to cents")))
        .otherwise(c)
        .cast(MONEY_TYPE)
    )


def store_and_fwd_label(flag: Column | str) -> Column:
    """Readable store-and-forward label of the trimmed flag; case matters, NULL is Unknown."""
    trimmed = F.trim(_col(flag))
    expr = None
    for code, label in STORE_AND_FWD_LABELS.items():
        cond = trimmed == F.lit(code)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(STORE_AND_FWD_OTHER)


def payment_type_id(code: Column | str) -> Column:
    """Payment code as a small integer; a code outside the small-integer range fails the job."""
    code = _col(code)
    out_of_range = code.isNotNull() & ~code.between(-32768, 32767)
    return F.when(out_of_range, F.raise_error(F.lit("payment_type outside the small-integer range"))).otherwise(
        code
    ).cast("smallint")


def payment_type_label(code: Column | str) -> Column:
    """Readable label of a payment code; unknown codes and NULL share one label."""
    code = _col(code)
    expr = None
    for value, label in PAYMENT_TYPE_LABELS.items():
        cond = code == F.lit(value)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(PAYMENT_TYPE_OTHER)
