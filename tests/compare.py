"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


def duckdb_over_folder(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder, named after it."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()))
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, label: str) -> None:
    s, d = normalised(spark_rows), normalised(duck_rows)
    if s != d:
        only_s = [r for r in s if r not in set(d)][:5]
        only_d = [r for r in d if r not in set(s)][:5]
        raise AssertionError(f"{label}: {len(s)} Spark rows vs {len(d)} reference rows; "
                             f"Spark only {only_s}; reference only {only_d}")
