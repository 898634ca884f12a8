"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is shipped whole to every task. Zone lookups hold a few
# hundred rows; the limit keeps a broadcast well under executor memory even for wide rows.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether a lookup side is small enough to broadcast, measured by counting its rows.

    Counting a lookup table is a cheap job; only at most max_rows + 1 rows are looked at.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast when the side was proven small; otherwise leave the choice to Spark,
    which falls back to a shuffled join with adaptive skew splitting."""
    return F.broadcast(df) if small else df
