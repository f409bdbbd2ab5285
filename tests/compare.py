"""Compare a Spark job's rows with DuckDB rows of the same query, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

from ledgerlens.sources.tables import RAW_TABLES


def normalize(value):
    """A hashable, engine-neutral form of one value; floats keep 9 significant digits."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, int) and not isinstance(value, bool):
        return Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _without_floats(value):
    if isinstance(value, tuple):
        return tuple(_without_floats(v) for v in value)
    return None if isinstance(value, float) else value


def _floats(value):
    if isinstance(value, tuple):
        return [f for v in value for f in _floats(v)]
    return [value] if isinstance(value, float) else []


def _key(row):
    return repr(_without_floats(row)) + repr(row)


def _close(a, b) -> bool:
    if _without_floats(a) != _without_floats(b):
        return False
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(_floats(a), _floats(b)))


def _exact(value):
    """Like normalize, but floats kept whole for a tolerance comparison."""
    if isinstance(value, Row):
        return tuple(_exact(v) for v in value)
    if isinstance(value, dict):
        return tuple(_exact(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_exact(v) for v in value)
    if isinstance(value, float):
        return value
    return normalize(value)


def diff(spark_df: DataFrame, sql: str, data_dir: str, ordered: bool = False) -> str | None:
    """None when both engines give the same rows (and column names), else a short report.

    Rows are paired by their non-float values; floats must agree to a
    relative 1e-9, since the engines sum doubles in different orders.
    """
    expected_cols, expected = duckdb_rows(sql, data_dir)
    actual_cols = spark_df.columns
    actual = spark_df.collect()
    if [c.lower() for c in actual_cols] != [c.lower() for c in expected_cols]:
        return f"columns differ: spark {actual_cols} vs sql {expected_cols}"
    a = [_exact(tuple(r)) for r in actual]
    e = [_exact(tuple(r)) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    if len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)):
        return None
    only_a = [r for r in a if not any(_close(r, x) for x in e)][:3]
    only_e = [r for r in e if not any(_close(r, x) for x in a)][:3]
    return f"rows differ: spark {len(a)} vs sql {len(e)}; only spark {only_a}; only sql {only_e}"
