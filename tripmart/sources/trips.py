"""Trip files: read, conform to the bronze layout and number rows in storage order.

Files of different layouts (older and newer file schemas), in one source or several, are read
separately, matched by column name and unioned. Each row keeps its file path and row position
inside the file, which give a stable, dense trip id without any single-task sort.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.features import nan_to_null
from tripmart.operators.joins import maybe_broadcast
from tripmart.schemas import BRONZE_TRIP_COLUMNS, BRONZE_TRIP_FIELDS, TRIP_SOURCE_RENAMES

# A file's entry in the table of offsets, as a broadcast hash relation holds it, and how large
# that table may get.
OFFSET_BYTES = 32
BROADCAST_BYTE_LIMIT = 256 << 20

SOURCE_COL = "_source"
FILE_COL = "_file"
ROW_COL = "_row"
LINEAGE_COLUMNS = [SOURCE_COL, FILE_COL, ROW_COL]


class UnknownColumnError(ValueError):
    """A trip file carries a column that the bronze layout does not know."""


def read_trip_source(
    spark: SparkSession, path: str, source_order: int = 0, glob_filter: str | None = None
) -> DataFrame:
    """Read one trip source: a Parquet file, or a folder or glob of files of any layouts.

    A column that only some files have is NULL for the others. Adds the source's position in
    load order, each row's file path and its 0-based row position in that file. The position
    comes from the Parquet reader, so it is the same whatever the split size or number of tasks.
    """
    reader = spark.read
    if glob_filter:
        reader = reader.option("pathGlobFilter", glob_filter)
    first = reader.parquet(path)
    layouts = [with_lineage(df, source_order) for df in read_layouts(first)]
    combined = layouts[0]
    for other in layouts[1:]:
        combined = combined.unionByName(other, allowMissingColumns=True)
    return combined


def read_layouts(scan: DataFrame) -> list[DataFrame]:
    """The files of a Parquet scan, with all their columns, as one DataFrame per layout.

    Spark merges the schemas of files in a distributed job, but refuses to where a column's
    types clash. The files, in path order, are then halved until each part merges; parts that
    turn out to have the same schema are read together.
    """
    files = [unquote(f) for f in sorted(scan.inputFiles())]
    if len(files) < 2:
        return [scan]
    spark = scan.sparkSession
    by_schema: dict[str, list[str]] = {}
    parts = [files]
    while parts:
        part = parts.pop()
        try:
            schema = spark.read.option("mergeSchema", "true").parquet(*part).schema
        except (PySparkException, Py4JJavaError) as error:
            if len(part) == 1 or "MERGE" not in str(error):
                raise
            parts += [part[: len(part) // 2], part[len(part) // 2 :]]
        else:
            by_schema.setdefault(schema.json(), []).extend(part)
    return [
        spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*part)
        for schema, part in by_schema.items()
    ]


def with_lineage(raw: DataFrame, source_order: int = 0) -> DataFrame:
    """Attach source order, file path and row-in-file position to rows of a file scan."""
    return raw.select(
        *[F.col(f"`{c}`") for c in raw.columns],
        F.lit(source_order).alias(SOURCE_COL),
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )


def bronze_column_map(columns: Sequence[str]) -> tuple[dict[str, str], list[str]]:
    """Map bronze column -> source column for a file's columns; also return unknown columns."""
    mapping: dict[str, str] = {}
    unknown: list[str] = []
    for name in columns:
        if name in LINEAGE_COLUMNS:
            continue
        target = TRIP_SOURCE_RENAMES.get(name)
        if target is None:
            unknown.append(name)
        elif target in mapping:
            raise UnknownColumnError(
                f"columns {mapping[target]!r} and {name!r} both map to bronze column {target!r}"
            )
        else:
            mapping[target] = name
    return mapping, unknown


def conform_trips(raw: DataFrame) -> DataFrame:
    """Conform a trip source to the bronze column names and types.

    Renames by name, fills columns the file lacks with NULL, turns floating NaN into NULL and
    truncates the integer codes toward zero. A column the layout does not know is an error.
    Lineage columns, when present, are kept at the end.
    """
    mapping, unknown = bronze_column_map(raw.columns)
    if unknown:
        raise UnknownColumnError(f"trip file has unknown columns: {sorted(unknown)}")
    types = {f.name: f.dataType for f in raw.schema.fields}
    exprs = []
    for name, target in BRONZE_TRIP_FIELDS:
        source = mapping.get(name)
        if source is None:
            exprs.append(F.lit(None).cast(target).alias(name))
            continue
        c = F.col(f"`{source}`")
        if isinstance(types[source], (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        exprs.append(c.cast(target).alias(name))
    extra = [F.col(c) for c in LINEAGE_COLUMNS if c in raw.columns]
    return raw.select(*exprs, *extra)


def number_rows_in_storage_order(df: DataFrame, id_col: str = "trip_id") -> DataFrame:
    """Number rows 1..N by (source order, file path, row in file), without a global sort.

    Only one row per file is aggregated and ordered; each row then gets its file's offset
    plus its position. Files go by a hash of their path there, so the table of offsets takes
    16 bytes a file and is broadcast up to millions of files; two paths with one hash fail
    the job instead of sharing ids.
    """
    file_key = F.xxhash64(SOURCE_COL, FILE_COL)
    per_file = df.groupBy(SOURCE_COL, FILE_COL).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(SOURCE_COL, FILE_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        file_key.alias("_file_key"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    ).groupBy("_file_key").agg(
        F.when(F.count(F.lit(1)) == 1, F.min("_offset"))
        .otherwise(F.raise_error(F.lit("two trip files have the same path hash"))).alias("_offset")
    )
    small = OFFSET_BYTES * len(df.inputFiles()) <= BROADCAST_BYTE_LIMIT
    joined = df.withColumn("_file_key", file_key).join(maybe_broadcast(offsets, small), "_file_key", "inner")
    keep = [c for c in df.columns if c not in LINEAGE_COLUMNS and c != id_col]
    return joined.select((F.col("_offset") + F.col(ROW_COL) + F.lit(1)).cast("bigint").alias(id_col), *keep)


def bronze_trips(sources: Sequence[DataFrame]) -> DataFrame:
    """Conform every source, union them by name and assign dense trip ids in load order."""
    conformed = [conform_trips(s) for s in sources]
    combined = conformed[0]
    for other in conformed[1:]:
        combined = combined.unionByName(other)
    return number_rows_in_storage_order(combined).select(*BRONZE_TRIP_COLUMNS)


def bronze_rows(sources: Sequence[DataFrame]) -> DataFrame:
    """Conformed bronze rows of every source without trip ids, for reports that aggregate.

    Numbering needs a pass over every file's row count and a join; reports whose result does
    not carry a trip id skip both.
    """
    conformed = [conform_trips(s) for s in sources]
    combined = conformed[0]
    for other in conformed[1:]:
        combined = combined.unionByName(other)
    return combined.drop(*LINEAGE_COLUMNS)


def read_bronze_sources(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read trip sources in load order; each path is one group of like files."""
    return [read_trip_source(spark, p, i) for i, p in enumerate(paths)]
