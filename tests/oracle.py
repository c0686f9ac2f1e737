"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType

TABLES = ("ledger_lines", "operator_registry", "ledger_archives", "listing_pages", "landed_files")


def duckdb_rows(folder: str, sql: str, columns, date_columns) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    outer = ", ".join(
        f"strftime(\"{c}\", '%Y-%m-%d') AS \"{c}\"" if c in date_columns else f'"{c}"' for c in columns
    )
    return con.execute(f"SELECT {outer} FROM ({sql}) AS q").fetchall()


def spark_rows(df: DataFrame) -> list[tuple]:
    projected = df.select(
        *[
            F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, DateType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    return [tuple(r) for r in projected.collect()]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 3) if math.isfinite(v) else str(v))
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(_norm(x))) for x in row)


def _close(a, b, rel=1e-9, abs_tol=0.011):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "asDict"):
        a = tuple(a)
    if hasattr(b, "asDict"):
        b = tuple(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert the DataFrame equals the SQL result as a multiset (or in order)."""
    columns = df.columns
    dates = {f.name for f in df.schema.fields if isinstance(f.dataType, DateType)}
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    got = spark_rows(df)
    want = duckdb_rows(folder, sql, columns, dates)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i}: {g} != {w} (doubles: {sorted(doubles)})"
    return len(got)
