"""Comparison of a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("weekly_sellout", "promo_weekly", "product_master", "region_master", "price_quotes",
          "upload_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, folder: str, sql: str, digits: int = 6,
                     ordered: bool = False, rel_tol: float = 1e-9) -> int:
    """Asserts that ``df`` and the SQL return the same rows (as a multiset unless ``ordered``).

    Rows are sorted on a key with doubles rounded to ``digits`` significant places, then
    compared pair by pair with a relative tolerance, which absorbs the different summation
    orders of the two engines (also where a value lies on a rounding boundary).
    """
    got_cols, got = spark_rows(df)
    want_cols, want = duckdb_rows(folder, sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"

    def key(row):
        return repr(tuple(_rel(v, digits) for v in row))

    if not ordered:
        got = sorted(got, key=key)
        want = sorted(want, key=key)
    for g, w in zip(got, want):
        assert _close(g, w, rel_tol), f"Spark row {g} differs from SQL row {w}"
    return len(got)


def _close(a, b, rel_tol: float) -> bool:
    if hasattr(a, "asDict"):
        a = a.asDict()
    if hasattr(b, "asDict"):
        b = b.asDict()
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel_tol) for k in a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel_tol) for x, y in zip(a, b))
    return a == b


def _rel(value, digits: int):
    if isinstance(value, float) and not math.isnan(value) and value != 0 and math.isfinite(value):
        magnitude = math.floor(math.log10(abs(value)))
        return round(value, digits - 1 - magnitude) + 0.0
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, (list, tuple)):
        return tuple(_rel(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _rel(v, digits)) for k, v in value.items()))
    return _norm(value, digits)
