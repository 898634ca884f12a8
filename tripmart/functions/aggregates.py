"""Aggregate expressions with exact, partition-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Sum of a fixed-point column: exact, NULL when every value is NULL."""
    return F.sum(_col(c))


def mean(c: Column | str) -> Column:
    """Mean over non-NULL values as a double: the exact sum divided by the count.

    Because the sum is exact before the single division, the result does not depend on how
    rows are split across partitions. NULL when there are no values.
    """
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))
