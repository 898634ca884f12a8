"""Data-quality rules and checks over bronze trips, the zone lookup and the audit log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.features import round_money
from tripmart.operators.ids import DEFAULT_BUCKET_SIZE, number_by_group_then_key
from tripmart.operators.joins import fits_broadcast, maybe_broadcast
from tripmart.operators.silver import valid_trip_condition
from tripmart.schemas import AUDIT_STATUSES, DISTANCE_INVALID, DURATION_INVALID, MONEY_COLUMNS

ISSUE_ORDER = [DURATION_INVALID, DISTANCE_INVALID]


def duration_issue() -> Column:
    """Pickup at or after drop-off, both known."""
    return F.col("pickup_datetime") >= F.col("dropoff_datetime")


def distance_issue() -> Column:
    """A known distance that is zero or negative."""
    return F.col("trip_distance") <= 0


def quality_issues(bronze: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """One row per (bronze trip, broken rule) with dense issue ids.

    Each row yields zero, one or two rule labels. Ids number all duration issues first, then
    all distance issues, each in trip id order.
    """
    labels = F.array_compact(
        F.array(
            F.when(duration_issue(), F.lit(DURATION_INVALID)),
            F.when(distance_issue(), F.lit(DISTANCE_INVALID)),
        )
    )
    rows = bronze.where(duration_issue() | distance_issue()).select(
        "trip_id", F.explode(labels).alias("error_type")
    )
    numbered = number_by_group_then_key(rows, "error_type", ISSUE_ORDER, "trip_id", "issue_id", bucket_size)
    return numbered.select("issue_id", "trip_id", "error_type")


def with_known_zones(bronze: DataFrame, zones: DataFrame, lookup_small: bool | None) -> DataFrame:
    """Bronze with boolean columns telling whether each zone id is in the lookup."""
    if lookup_small is None:
        lookup_small = fits_broadcast(zones)
    ids = zones.select("location_id").where(F.col("location_id").isNotNull())
    out = bronze
    for role in ("pickup", "dropoff"):
        known = ids.select(
            F.col("location_id").alias(f"{role}_location_id"), F.lit(True).alias(f"_{role}_known")
        )
        out = out.join(maybe_broadcast(known, lookup_small), f"{role}_location_id", "left")
    return out.withColumns(
        {
            "_pickup_known": F.coalesce(F.col("_pickup_known"), F.lit(False)),
            "_dropoff_known": F.coalesce(F.col("_dropoff_known"), F.lit(False)),
        }
    )


def cleaned_flag() -> Column:
    """Whether a bronze row (with zone flags) is a cleaned trip."""
    return F.coalesce(valid_trip_condition(), F.lit(False)) & F.col("_pickup_known") & F.col("_dropoff_known")


def lost_trips(bronze: DataFrame, zones: DataFrame, lookup_small: bool | None = None) -> DataFrame:
    """Bronze trips that are neither cleaned nor recorded as an issue, in one pass."""
    flagged = with_known_zones(bronze, zones, lookup_small)
    has_issue = F.coalesce(duration_issue(), F.lit(False)) | F.coalesce(distance_issue(), F.lit(False))
    return flagged.where(~cleaned_flag() & ~has_issue).select(
        "trip_id",
        F.col("pickup_datetime").alias("tpep_pickup_datetime"),
        F.col("pickup_location_id").alias("PULocationID"),
        F.col("dropoff_location_id").alias("DOLocationID"),
    )


def quality_issue_daily_counts(bronze: DataFrame) -> DataFrame:
    """Per calendar pickup date: rows, rule breaks per rule and rows with any break."""
    dur = F.coalesce(duration_issue(), F.lit(False))
    dist = F.coalesce(distance_issue(), F.lit(False))
    return bronze.groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(dur).alias("duration_issues"),
        F.count_if(dist).alias("distance_issues"),
        F.count_if(dur | dist).alias("trips_with_issue"),
    )


def trips_outside_period(
    bronze: DataFrame,
    zones: DataFrame,
    period_start: dt.date,
    period_end: dt.date,
    lookup_small: bool | None = None,
) -> DataFrame:
    """Per pickup date outside [period_start, period_end): raw rows and cleaned trips."""
    day = F.col("pickup_datetime").cast("date")
    outside = bronze.where((day < F.lit(period_start)) | (day >= F.lit(period_end)))
    flagged = with_known_zones(outside, zones, lookup_small)
    return flagged.groupBy(day.alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(cleaned_flag()).alias("cleaned_trips")
    )


def unknown_zone_ids(bronze: DataFrame, zones: DataFrame, lookup_small: bool | None = None) -> DataFrame:
    """Trip zone ids (pickup and drop-off roles, NULL included) that the lookup lacks.

    Both roles come from one scan; counts are combined per task before the shuffle, so the
    shuffled data is one row per distinct id and task.
    """
    if lookup_small is None:
        lookup_small = fits_broadcast(zones)
    roles = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
        )
    )
    counts = (
        bronze.select(roles.alias("r"))
        .select("r.role", "r.location_id")
        .groupBy("role", "location_id")
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    ids = zones.select("location_id").where(F.col("location_id").isNotNull())
    return counts.join(maybe_broadcast(ids, lookup_small), "location_id", "left_anti").select(
        "role", "location_id", "raw_rows"
    )


def row_digest(columns: Sequence[Column]) -> Column:
    """128 bits that stand for a row's values in these columns.

    Equal rows (NULL equal to NULL, NaN to NaN) have equal digests; two different rows share
    one with a probability of about 2^-128. Hashes pass over NULLs, so each value is followed
    by whether it is one, which tells (NULL, 1) from (1, NULL).
    """
    marked = [part for c in columns for part in (c, c.isNull())]
    return F.struct(*[F.xxhash64(F.lit(seed), *marked).alias(f"h{seed}") for seed in (1, 2)])


def repeated_trip_records(raw_with_ids: DataFrame, id_col: str = "trip_id") -> DataFrame:
    """Sets of trip records identical in every source column (NULL equals NULL, NaN equals NaN).

    Records are grouped by a digest of their values, so only digests, ids and the two reported
    values move. Copies are counted per task first, so a set of copies holding a large share
    of all rows still costs one partial row per task.
    """
    values = [F.col(f"`{c}`") for c in raw_with_ids.columns if c != id_col]
    shared = ["tpep_pickup_datetime", "total_amount"]
    groups = raw_with_ids.select(id_col, *shared, row_digest(values).alias("_row")).groupBy("_row.h1", "_row.h2").agg(
        F.min(id_col).alias("first_trip_id"), F.count(F.lit(1)).alias("copies"), *[F.min(c).alias(c) for c in shared]
    )
    return groups.where(F.col("copies") >= 2).select("first_trip_id", "copies", *shared)


def check_constraints(raw_zones: DataFrame, audit: DataFrame) -> DataFrame:
    """Violations of the key and status rules of the zone lookup and the audit log.

    Six rows, one per rule, each a count (0 when clean). Zone ids are compared as the numbers
    they are stored as, so text ids 1 and 01 are a repeated id.
    """
    return zone_violations(raw_zones).unionByName(audit_violations(audit))


def _stack(df: DataFrame, rules: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in rules)
    return df.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, violations)")


def zone_violations(raw_zones: DataFrame) -> DataFrame:
    """Violations of the two rules of the zone lookup's ids."""
    zone_id = F.col("LocationID").try_cast("int")
    zone_keys = raw_zones.groupBy(zone_id.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    zone_stats = zone_keys.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("zone_id_null"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("zone_id_repeated"),
    )
    return _stack(zone_stats, ["zone_id_null", "zone_id_repeated"])


def audit_violations(audit: DataFrame) -> DataFrame:
    """Violations of the four rules of the audit log."""
    run_keys = audit.groupBy(F.col("run_id").alias("k")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(
            F.col("step_name").isNull() | F.col("status").isNull() | F.col("run_time").isNull()
        ).alias("req_null"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(AUDIT_STATUSES)).alias("bad_status"),
    )
    run_stats = run_keys.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("run_id_null"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("run_id_repeated"),
        F.coalesce(F.sum("req_null"), F.lit(0)).alias("run_required_null"),
        F.coalesce(F.sum("bad_status"), F.lit(0)).alias("run_status_invalid"),
    )
    return _stack(run_stats, ["run_id_null", "run_id_repeated", "run_required_null", "run_status_invalid"])


class ConstraintViolation(RuntimeError):
    """A stored table would break one of its key or status rules."""


def _refuse(violations: DataFrame, what: str) -> None:
    broken = violations.where("violations > 0").collect()  # at most one row per rule
    if broken:
        shown = ", ".join(f"{r['rule']} ({r['violations']})" for r in broken)
        raise ConstraintViolation(f"{what} breaks rules: {shown}")


def assert_constraints(raw_zones: DataFrame, audit: DataFrame) -> None:
    """Fail when any rule of check_constraints has a violation."""
    _refuse(check_constraints(raw_zones, audit), "the zone lookup (LocationID) or the audit log")


def assert_audit_rules(audit: DataFrame) -> None:
    """Fail when the audit log breaks one of its rules."""
    _refuse(audit_violations(audit), "the audit log")


def trip_reversals(bronze: DataFrame) -> DataFrame:
    """Per pickup date: reversal records, how many cancel an original record, and the amount
    they cancel.

    A reversal has a negative total and no positive amount; an original has a positive total
    and no negative amount. They match when every other column is equal (NULL equal to NULL)
    and every amount has the same magnitude. Matching counts originals and reversals per
    key and pairs them one to one (the smaller count), so no pairs are ever formed and a key
    holding many copies costs one partial row per task. Keys move as digests.
    """
    money = list(MONEY_COLUMNS)
    other = [c for c in bronze.columns if c not in money and c != "trip_id"]
    non_positive = F.lit(True)
    non_negative = F.lit(True)
    for c in money:
        non_positive = non_positive & F.coalesce(F.col(c) <= 0, F.lit(True))
        non_negative = non_negative & F.coalesce(F.col(c) >= 0, F.lit(True))
    reversal = F.coalesce(F.col("total_amount") < 0, F.lit(False)) & non_positive
    original = F.coalesce(F.col("total_amount") > 0, F.lit(False)) & non_negative
    key = row_digest([*[F.col(c) for c in other], *[F.abs(c) for c in money]])
    keyed = bronze.where(reversal | original).select(
        key.alias("_key"), reversal.alias("_reversal"), F.abs("total_amount").alias("total_amount"),
        F.col("pickup_datetime").cast("date").alias("pickup_date"),
    )
    per_key = keyed.groupBy("_key.h1", "_key.h2").agg(
        F.count_if(F.col("_reversal")).alias("_reversals"),
        F.count_if(~F.col("_reversal")).alias("_originals"),
        F.min("pickup_date").alias("pickup_date"),
        F.min("total_amount").alias("total_amount"),
    )
    matched = F.least("_reversals", "_originals")
    return (
        per_key.where(F.col("_reversals") > 0)
        .groupBy("pickup_date")
        .agg(
            F.sum("_reversals").cast("bigint").alias("reversal_rows"),
            F.sum(matched).cast("bigint").alias("matched_reversals"),
            F.sum(matched * round_money(F.col("total_amount"), "total_amount")).cast("decimal(24,2)").alias(
                "reversed_amount"
            ),
        )
    )
