"""Zone lookup: read as its published text file is read, and conform to the zone layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.features import zone_text
from tripmart.schemas import ZONE_SOURCE_RENAMES

# Source columns of the lookup, all read as text so that nothing is re-interpreted.
_CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in ZONE_SOURCE_RENAMES])


def read_zone_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the raw zone lookup from a CSV file with a header, or from Parquet.

    CSV cells are kept as text with empty and quoted-empty cells both read as the empty string,
    so that one missing-value rule (zone_text) applies to every format.
    """
    fmt = fmt or ("csv" if path.lower().endswith((".csv", ".csv.gz", ".txt")) else "parquet")
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("escape", '"')
            .option("multiLine", True)
            .schema(_CSV_SCHEMA)
            .csv(path)
        )
    return spark.read.parquet(path)


def conform_zones(raw: DataFrame) -> DataFrame:
    """Zone lookup in the bronze layout: int id and the three attributes as zone text."""
    present = {c: c for c in raw.columns}
    missing = [c for c in ZONE_SOURCE_RENAMES if c not in present]
    if missing:
        raise ValueError(f"zone lookup lacks columns: {missing}")
    return raw.select(*_zone_columns())


def conform_zone_history(raw: DataFrame) -> DataFrame:
    """Dated zone changes: the conformed zone columns with valid_from and change_id."""
    return raw.select(*_zone_columns(), F.col("valid_from").cast("date"), F.col("change_id").cast("bigint"))


def _zone_columns() -> list[Column]:
    return [
        F.col("LocationID").cast("int").alias("location_id"),
        zone_text(F.col("Borough").cast("string")).alias("borough"),
        zone_text(F.col("Zone").cast("string")).alias("zone"),
        zone_text(F.col("service_zone").cast("string")).alias("service_zone"),
    ]
