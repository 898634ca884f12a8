"""The append-only audit log of layer refresh attempts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import AUDIT_SCHEMA
from tripmart.sources.audit import conform_audit

log = logging.getLogger(__name__)
T = TypeVar("T")

SUCCESS = "success"
FAILED = "failed"


class AuditLog:
    """Audit rows under a folder; each attempt appends one file and never rewrites others.

    run_id continues from the largest existing id, which assumes one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_run_id: int | None = None

    def create(self) -> AuditLog:
        """Create the log folder if it is missing (appending no rows changes nothing)."""
        self.spark.createDataFrame([], AUDIT_SCHEMA).write.mode("append").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)

    def adopt(self, existing: DataFrame) -> None:
        """Start this log from an existing audit table, copying its rows unchanged."""
        conform_audit(existing).write.mode("append").parquet(self.path)
        self._last_run_id = None

    def append(self, step: str, status: str, error_message: str | None = None) -> int:
        """Append one attempt stamped with the session's local time; return its run_id."""
        if self._last_run_id is None:
            self._last_run_id = self.read().agg(F.max("run_id")).first()[0] or 0
        top = self._last_run_id
        row = self.spark.range(1).select(
            F.lit(top + 1).cast("bigint").alias("run_id"),
            F.lit(step).alias("step_name"),
            F.lit(status).alias("status"),
            F.localtimestamp().alias("run_time"),
            F.lit(error_message).cast("string").alias("error_message"),
        )
        row.coalesce(1).write.mode("append").parquet(self.path)
        self._last_run_id = top + 1
        return top + 1

    def record(self, step: str, action: Callable[[], T]) -> T:
        """Run a layer and append its outcome; a failure is recorded, then re-raised.

        If recording a failure itself fails, the layer's original error is still raised.
        """
        try:
            result = action()
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}".strip() or type(exc).__name__
            try:
                self.append(step, FAILED, message)
            except Exception:
                log.exception("could not record failure of %s", step)
            raise
        self.append(step, SUCCESS, None)
        return result
