"""Shards that all carry the corpus's mixture of sources: proportional stratified interleaving.

The rows of each source are put in a seeded random order, and row r of n gets the fractional
rank (r - 1 + phase) / n. Sorting all rows by that fraction spreads every source evenly over
the whole order, so any contiguous cut holds each source in its overall proportion.

No step sorts a whole source, or the whole table, in one task: ranks are counted inside
slices of the random order and shifted by the sizes of the slices before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import ranked_within

# Slices of the interleaved order; a task ranks one slice at a time.
INTERLEAVED_SLICES = 4096


def interleave(rows: DataFrame, source: str, order_by: list[str], shards: int, seed: int = 42) -> DataFrame:
    """rows with `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard).

    Shards differ by one row at most. order_by names the columns that tell rows apart; they
    and the seed decide the random order, whatever the partitioning. Rows equal in all of
    them are interchangeable, and each still gets its own slot. A null source is a source of
    its own. Input columns named shard or slot are replaced; an empty table stays empty.
    """
    mixed = ranked_within(rows.drop("shard", "slot").withColumn("_source", F.col(source)), "_source", order_by, seed)
    # A phase for each source, so that sources of a single row don't all meet in the middle.
    phase = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    ranked = (
        mixed.withColumn("_fraction", (F.col("_rank") + phase) / F.col("_total"))
        .withColumn("_bin", F.floor(F.col("_fraction") * INTERLEAVED_SLICES))
        .drop("_total", "_rank")
    )

    earlier = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = ranked.groupBy("_bin").agg(F.count("*").alias("_rows")).select(
        F.col("_bin").alias("_at"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    in_bin = Window.partitionBy("_bin").orderBy("_fraction", "_source", "_key", *order_by)
    placed = (
        ranked.withColumn("_rank", F.row_number().over(in_bin))
        .join(bins, F.col("_bin") == F.col("_at"))
        .withColumn("_position", F.col("_before") + F.col("_rank") - 1)
        .withColumn("shard", F.expr(f"cast(_position * {shards} div _total as int)"))
        # shard s begins at ceil(s * total / shards)
        .withColumn("slot", F.expr(f"_position - (shard * _total + {shards - 1}) div {shards}"))
    )
    return placed.select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot")
