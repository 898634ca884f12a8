"""Dense, repeatable row numbering without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys per numbering bucket. A bucket is numbered inside one window partition, so this bounds
# the rows one task sorts, whatever the skew of the data.
DEFAULT_BUCKET_SIZE = 1 << 20


def number_by_group_then_key(
    df: DataFrame,
    group_col: str,
    group_order: Sequence[str],
    key_col: str,
    id_col: str,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Number rows 1..M ordered by the group's position in group_order, then by key.

    key_col must be a non-negative integer that is unique within a group (such as a dense
    trip id). Rows are split into (group, key range) buckets; each bucket is numbered by a
    window over at most bucket_size keys, and buckets are shifted by the row counts of all
    earlier buckets. The bucket count table is tiny next to the data, and Spark's adaptive
    execution broadcasts it when its measured size allows.

    Rows are dealt out by bucket once; counting and numbering both read that exchange, so df
    is computed once. Spark shares an exchange only between readers of the same columns,
    which is why the count looks at the key. Only the group and key columns are kept.
    """
    order = F.array(*[F.lit(g) for g in group_order])
    tagged = (
        df.select(
            F.array_position(order, F.col(group_col)).cast("int").alias("_grp"),
            F.floor(F.col(key_col) / F.lit(bucket_size)).cast("bigint").alias("_bkt"),
            key_col,
        )
        .where(F.col("_grp").isNotNull() & F.col("_bkt").isNotNull())
        .repartition("_grp", "_bkt")
    )
    counts = tagged.groupBy("_grp", "_bkt").agg(F.count_if(F.col(key_col) >= 0).alias("_n"))
    before = Window.orderBy("_grp", "_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_grp", "_bkt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_grp", "_bkt").orderBy(key_col)
    numbered = tagged.join(offsets, ["_grp", "_bkt"], "inner").withColumn(
        id_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.select(F.get(order, F.col("_grp") - 1).alias(group_col), key_col, id_col)
