"""Results of Spark and of reference SQL in DuckDB as rows that can be compared."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "ratings", "rating_lines", "item_catalog", "item_vectors", "user_vectors", "published_lists",
    "rating_docs", "doc_requests", "doc_payloads",
]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def as_rows(pdf) -> list[tuple]:
    rows = [tuple(norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def rows_of(df) -> list[tuple]:
    """A Spark result as sorted, normalised tuples."""
    return as_rows(df.toPandas())
