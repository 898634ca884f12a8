"""The streaming trip source: new Parquet files in a folder, in arrival (path) order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.trips import FILE_COL, LINEAGE_COLUMNS, ROW_COL, SOURCE_COL, read_trip_source

# Files that one micro-batch takes unless told otherwise, so that a backlog comes in pieces.
MAX_FILES_PER_TRIGGER = 64


def read_trip_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Stream trip rows from files landing in folder, with each row's file and position.

    The schema is that of all files already present, whatever their layouts, as Structured
    Streaming requires a fixed schema; files are picked up oldest first. With whole_backlog, one
    batch takes all files that it finds. folder may also be a single file.
    """
    schema = read_trip_source(spark, folder, glob_filter=file_glob).drop(*LINEAGE_COLUMNS).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if not whole_backlog:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or MAX_FILES_PER_TRIGGER)
    # The stream reader takes a plain path for a folder; a pattern may also match a single file.
    path = folder.rstrip("/")
    raw = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    return raw.select(
        *[F.col(f"`{c}`") for c in raw.columns],
        F.lit(0).alias(SOURCE_COL),
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )
