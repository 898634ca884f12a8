"""The refresh audit log: one row per attempt at one layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import AUDIT_SCHEMA


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an audit log table and give it the audit layout."""
    raw = spark.read.parquet(path)
    return conform_audit(raw)


def conform_audit(raw: DataFrame) -> DataFrame:
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA.fields])


def empty_audit_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], AUDIT_SCHEMA)
