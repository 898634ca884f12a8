"""Lateness of trip records relative to the newest pickup already delivered.

For each row in arrival order (trip id order), h is the latest pickup among all earlier
rows. A running maximum over the whole table would need one ordered window in one task, so
it is computed as a blocked prefix scan: rows are cut into blocks of consecutive ids, block
maxima are combined over the (small) table of blocks, and each block runs its own window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Consecutive trip ids per block; bounds the rows one window task sorts.
BLOCK_SIZE = 1 << 20
LATE_AFTER_MICROS = 3_600_000_000


def latest_earlier_pickup(
    trips: DataFrame, carried_max: Column | None = None, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add column h: the latest pickup_datetime among rows with a smaller trip_id.

    carried_max is the latest pickup of rows delivered before this DataFrame (for example in
    earlier micro-batches); NULL or None when there are none.
    """
    blocked = trips.withColumn("_blk", F.floor((F.col("trip_id") - 1) / F.lit(block_size)).cast("bigint"))
    block_max = blocked.groupBy("_blk").agg(F.max("pickup_datetime").alias("_bmax"))
    before_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_blk", F.max("_bmax").over(before_blocks).alias("_prefix"))
    within = Window.partitionBy("_blk").orderBy("trip_id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.join(prefix, "_blk", "inner").withColumn(
        "_within", F.max("pickup_datetime").over(within)
    )
    parts = [F.col("_prefix"), F.col("_within")]
    if carried_max is not None:
        parts.append(carried_max)
    # greatest() skips NULLs and is NULL only when every part is NULL.
    return scanned.withColumn("h", F.greatest(*parts)).drop("_blk", "_prefix", "_within")


def late_row_report(trips: DataFrame, carried_max: Column | None = None) -> DataFrame:
    """Per pickup date: rows arriving more than an hour behind the newest earlier pickup,
    and the largest such gap in minutes."""
    scanned = latest_earlier_pickup(trips, carried_max)
    gap = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("h"))
    late = scanned.where(F.col("h").isNotNull() & (gap > F.lit(LATE_AFTER_MICROS)))
    return late.groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(gap.cast("double") / F.lit(60_000_000.0)).alias("max_lateness_minutes"),
    )
