"""Small helpers that several operators of this package use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.plans.storage import new_run_folder

ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
# Slices of a group's random order; a task ranks one slice at a time.
SLICE_BITS = 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table (a file or a folder of files) of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """df written once to the cluster's shared folder and read back.

    Later steps start from the files, so neither a lost executor nor a second use computes
    df again.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filtered(documents: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of documents that keep returns, with the columns of documents as they were.

    Columns besides doc_id and text go by a number meanwhile, so that no name clashes with
    one that keep uses.
    """
    names = [c if c in ("doc_id", "text") else f"_other_{i}" for i, c in enumerate(documents.columns)]
    return keep(documents.toDF(*names)).select(*names).toDF(*documents.columns)


def map_column(df: DataFrame, column: str, kind: str, compute: Callable[[Iterator[bytes]], list]) -> DataFrame:
    """df with a binary column replaced by a value computed from it (null: no bytes).

    compute gets the values of one Arrow batch and returns as many of the new kind.
    """
    schema = df.withColumn(column, F.lit(None).cast(kind)).schema
    at = df.columns.index(column)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(value.as_py() or b"" for value in batch.column(at))
            yield batch.set_column(at, column, pa.array(values, ARROW_TYPES[kind]))

    return df.mapInArrow(fill, schema)


def ranked_within(df: DataFrame, group: str, key: list[str], seed: int = 42) -> DataFrame:
    """df with `_rank`, from 0 in a seeded random order within each group, and `_total`, the
    group's number of rows.

    The order follows from the key columns and the seed alone. A group is ranked in slices of
    that order, shifted by the sizes of the slices before, so no task sorts a whole group. A
    null group is a group of its own; rows with equal keys are ranked in any order.
    """
    tagged = df.withColumns({"_group": F.col(group), "_key": F.xxhash64(F.lit(seed), *[F.col(c) for c in key])})
    tagged = tagged.withColumn("_slice", F.shiftright("_key", 64 - SLICE_BITS))
    of_group = Window.partitionBy("_group")
    earlier = of_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = tagged.groupBy("_group", "_slice").agg(F.count("*").alias("_rows")).select(
        F.col("_group").alias("_of"), F.col("_slice").alias("_at"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(of_group).alias("_total"),
    )
    in_slice = Window.partitionBy("_group", "_slice").orderBy("_key", *key)
    return (
        tagged.withColumn("_rank", F.row_number().over(in_slice))
        .join(slices, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_at")))
        .withColumn("_rank", F.col("_before") + F.col("_rank") - 1)
        .drop("_group", "_slice", "_of", "_at", "_before")
    )


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by a key, cut anew so that no key's rows are spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[len(keys) - 1]
        start = pc.index(keys, last).as_py()
        if start or (held and held[-1].column(key)[0] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
