"""Matching the reversals of a correction file with the trips that they cancel.

Trips and corrections are in the layout in which they were delivered, with the file and row
position of each record. Records are told apart by these positions, and compared by digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.features import nan_to_null, round_money
from tripmart.operators.quality import cleaned_flag, row_digest, with_known_zones
from tripmart.schemas import MONEY_COLUMNS, TRIP_SOURCE_RENAMES
from tripmart.sources.trips import FILE_COL, LINEAGE_COLUMNS, ROW_COL, conform_trips

# Equal records are counted in so many slices, so that no task sorts all copies of one record.
SLICES = 1024
_KEY, _PLACE = ["_h1", "_h2"], [FILE_COL, ROW_COL]


def is_reversal() -> Column:
    """Whether a correction record cancels a trip; any other adds one."""
    total = nan_to_null(F.col("total_amount"))
    return F.coalesce(total < 0, F.lit(False))


def _keyed(records: DataFrame, sign: int) -> DataFrame:
    """The position of each record and a digest of its values, with amounts times the sign.

    Adding zero turns -0 into 0, so that both give one digest.
    """
    columns = sorted(c for c in records.columns if c not in LINEAGE_COLUMNS)
    money = {c for c in columns if TRIP_SOURCE_RENAMES[c] in MONEY_COLUMNS}
    values = [F.col(c) * F.lit(float(sign)) + F.lit(0.0) if c in money else F.col(c) for c in columns]
    return records.select(*_PLACE, row_digest(values).alias("_d")).select(*_PLACE, F.col("_d.h1").alias("_h1"), F.col("_d.h2").alias("_h2"))


def _counted(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("_wanted"))


def _take(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Positions of as many records of each digest as wanted, or of all if there are fewer."""
    candidates = keyed.join(wanted, _KEY).withColumn("_slice", F.pmod(F.xxhash64(*_PLACE), F.lit(SLICES)))
    before = Window.partitionBy(*_KEY).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = candidates.groupBy(*_KEY, "_slice").agg(F.count(F.lit(1)).alias("_rows"), F.first("_wanted").alias("_wanted"))
    quotas = slices.withColumn("_quota", F.col("_wanted") - F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    quotas = quotas.where("_quota > 0").select(*_KEY, "_slice", "_quota")
    in_slice = Window.partitionBy(*_KEY, "_slice").orderBy(*_PLACE)
    ranked = candidates.drop("_wanted").join(quotas, [*_KEY, "_slice"]).withColumn("_rank", F.row_number().over(in_slice))
    return ranked.where("_rank <= _quota").select(*_PLACE)


def match_reversals(trips: DataFrame, reversals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trips that reversals don't cancel, and the reversals that cancel nothing.

    A reversal cancels one trip with the opposite amounts and otherwise equal values, where NULL
    equals NULL, NaN equals NaN and 0 equals -0. Each record is used once, and as many reversals
    as possible cancel a trip. Only digests and positions move until the cancelled trips, no more
    than there are reversals, are known.
    """
    sent, reversed_ = _keyed(trips, 1), _keyed(reversals, -1)
    affected = sent.join(reversed_.select(*_KEY).distinct(), _KEY, "left_semi")
    cancelled, used = _take(sent, _counted(reversed_)), _take(reversed_, _counted(affected))
    return trips.join(cancelled, _PLACE, "left_anti"), reversals.join(used, _PLACE, "left_anti")


def _per_day(records: DataFrame, zones: DataFrame, lookup_small: bool | None, prefix: str) -> DataFrame:
    bronze = conform_trips(records)
    amount = F.when(cleaned_flag(), round_money("total_amount", "total_amount"))
    return with_known_zones(bronze, zones, lookup_small).groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date")).agg(
        F.count_if(cleaned_flag()).alias(f"{prefix}_trips"), F.sum(amount).cast("decimal(24,2)").alias(f"{prefix}_revenue")
    )


def daily_changes(
    old: DataFrame, new: DataFrame, unmatched: DataFrame, zones: DataFrame, lookup_small: bool | None = None
) -> DataFrame:
    """Cleaned trips and revenue per pickup date before and after corrections, and the reversals
    that cancelled nothing. Dates on which only uncleaned records lie have zero trips."""
    alone = unmatched.groupBy(F.col("tpep_pickup_datetime").cast("date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("unmatched_reversals")
    )
    parts = _per_day(old, zones, lookup_small, "old").unionByName(
        _per_day(new, zones, lookup_small, "new"), allowMissingColumns=True
    ).unionByName(alone, allowMissingColumns=True)
    total = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("old_trips", "new_trips", "unmatched_reversals")}
    revenue = {c: F.sum(c).cast("decimal(24,2)").alias(c) for c in ("old_revenue", "new_revenue")}
    return parts.groupBy("pickup_date").agg(
        total["old_trips"], revenue["old_revenue"], total["new_trips"], revenue["new_revenue"], total["unmatched_reversals"]
    )
