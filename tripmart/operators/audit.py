"""Reports over the refresh audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Consecutive run ids, and seconds of the log, that one task orders.
RUNS_PER_BLOCK = 1 << 20
SECONDS_PER_BLOCK = 7 * 86_400


def audit_step_summary(audit: DataFrame) -> DataFrame:
    """Per layer: attempts, successes, failures, latest attempt and its status, last success
    time (the latest time, since clocks can step back) and failures that carry a message."""
    failed = F.col("status") == "failed"
    return audit.groupBy("step_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(failed).alias("failures"),
        F.max("run_id").alias("last_run_id"),
        F.max_by("status", "run_id").alias("last_status"),
        F.max(F.when(F.col("status") == "success", F.col("run_time"))).alias("last_success_time"),
        F.count_if(failed & F.col("error_message").isNotNull() & (F.col("error_message") != "")).alias(
            "failures_with_message"
        ),
    )


def failed_attempts_report(audit: DataFrame) -> DataFrame:
    """Every failed attempt with the first line and the length of its error message."""
    msg = F.col("error_message")
    return audit.where(F.col("status") == "failed").select(
        "run_id",
        "step_name",
        "run_time",
        F.substring_index(msg, "\n", 1).alias("error_first_line"),
        F.char_length(msg).cast("int").alias("message_chars"),
    )


def audit_daily_outcomes(audit: DataFrame) -> DataFrame:
    """Per calendar day: attempts, failures and whether the gold layer was published."""
    gold_ok = (F.col("step_name") == "gold_mart") & (F.col("status") == "success")
    return audit.groupBy(F.to_date("run_time").alias("run_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.coalesce(F.bool_or(gold_ok), F.lit(False)).alias("gold_published"),
    )


def _micros(time: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def with_refresh_start(audit: DataFrame) -> DataFrame:
    """audit with refresh_start: the latest bronze_load attempt up to each row, in run_id order;
    NULL before the first.

    Since run ids rise, that is a running maximum. Blocks of ids run their own, continued from
    the largest start of the blocks before, so no task orders the whole log.
    """
    start = F.when(F.col("step_name") == "bronze_load", F.col("run_id"))
    rows = audit.withColumns({"_start": start, "_block": F.floor(F.col("run_id") / RUNS_PER_BLOCK)})
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("_block").agg(F.max("_start").alias("_last")).select("_block", F.max("_last").over(before).alias("_carried"))
    within = Window.partitionBy("_block").orderBy("run_id")
    return rows.join(carried, "_block").withColumn(
        "refresh_start", F.coalesce(F.max("_start").over(within), "_carried")
    ).drop("_start", "_block", "_carried")


def next_publication(times: DataFrame, published: DataFrame) -> DataFrame:
    """times (key, finished_at) with recovered_at: the earliest run_time of published strictly later.

    Both lie on one time line, cut into weeks. A row looks ahead within its week, and beyond it
    to the first publication of the weeks that follow.
    """
    events = times.select("key", "finished_at", F.lit(None).cast("timestamp_ntz").alias("_published")).unionAll(
        published.select(F.lit(None).cast("bigint"), "run_time", "run_time")
    ).withColumn("_at", _micros("finished_at")).withColumn("_block", F.floor(F.col("_at") / (SECONDS_PER_BLOCK * 1_000_000)))
    after = Window.orderBy("_block").rowsBetween(1, Window.unboundedFollowing)
    following = events.groupBy("_block").agg(F.min("_published").alias("_first")).select("_block", F.min("_first").over(after).alias("_following"))
    later = Window.partitionBy("_block").orderBy("_at").rangeBetween(1, Window.unboundedFollowing)
    found = events.withColumn("_next", F.min("_published").over(later)).where(F.col("key").isNotNull()).join(following, "_block")
    return found.select("key", F.coalesce("_next", "_following").alias("recovered_at"))


def refresh_history(audit: DataFrame) -> DataFrame:
    """One row per refresh: its attempts, how and when it ended, and when gold was next published.

    A refresh starts at a bronze_load attempt and holds all attempts before the next one, in
    run_id order; attempts before the first bronze_load form a refresh of their own.
    """
    last = F.max_by(F.struct("step_name", "status", "run_time"), "run_id")
    refreshes = with_refresh_start(audit).groupBy("refresh_start").agg(
        F.min("run_id").alias("first_run_id"), F.count(F.lit(1)).alias("attempts"), last.alias("last")
    ).select("first_run_id", "attempts", F.col("last.run_time").alias("finished_at"), "last")
    gold = (F.col("step_name") == "gold_mart") & (F.col("status") == "success")
    outcome = (
        F.when(F.col("last.status") == "failed", "failed")
        .when((F.col("last.step_name") == "gold_mart") & (F.col("last.status") == "success"), "published")
        .otherwise("unfinished")
    )
    ended = refreshes.withColumn("outcome", outcome)
    open_ends = ended.where("outcome != 'published'").select(F.col("first_run_id").alias("key"), "finished_at")
    recovered = next_publication(open_ends, audit.where(gold)).withColumnRenamed("key", "first_run_id")
    return ended.join(recovered, "first_run_id", "left").select(
        "first_run_id", "attempts", "finished_at", "outcome",
        F.when(F.col("outcome") == "failed", F.col("last.step_name")).alias("failed_step"), "recovered_at",
    )
