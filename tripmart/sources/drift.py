"""Schema drift between trip files and the bronze trip layout, read from file schemas only."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.schemas import BRONZE_TRIP_FIELDS, TRIP_SOURCE_RENAMES

DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType(), False),
        T.StructField("bronze_column", T.StringType(), True),
        T.StructField("source_column", T.StringType(), True),
        T.StructField("source_type", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
    ]
)


def drift_rows(source_table: str, schema: T.StructType) -> list[tuple]:
    """One row per bronze column (renamed, kept or missing) and per unknown file column."""
    by_target: dict[str, T.StructField] = {}
    rows: list[tuple] = []
    for field in schema.fields:
        target = TRIP_SOURCE_RENAMES.get(field.name)
        if target is None:
            rows.append((source_table, None, field.name, field.dataType.simpleString(), "unknown"))
        else:
            by_target.setdefault(target, field)
    for name, _ in BRONZE_TRIP_FIELDS:
        field = by_target.get(name)
        if field is None:
            rows.append((source_table, name, None, None, "missing"))
        else:
            status = "kept" if field.name == name else "renamed"
            rows.append((source_table, name, field.name, field.dataType.simpleString(), status))
    return rows


def schema_drift_report(spark: SparkSession, sources: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Compare each named trip source's columns with the bronze layout before a load.

    Only schemas are read (from file footers); the report has one row per column.
    """
    rows: list[tuple] = []
    for name, df in sources:
        rows.extend(drift_rows(name, df.schema))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)
