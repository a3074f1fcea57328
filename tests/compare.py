"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import math

import duckdb

RAW = ("volumetrics", "ngl_volumes", "completions", "field_codes", "formations",
       "market_prices", "par_prices")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "NaN")
        return (1, float(f"{v:.6g}"))
    if v is None:
        return (0, "")
    if hasattr(v, "isoformat"):
        return (2, v.isoformat())
    return (2, str(v))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(float(b)):
            return math.isnan(a) and math.isnan(float(b))
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a == b
    return a == b


def diff(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9
         ) -> list[tuple[tuple | None, tuple | None]]:
    """Pairs of differing rows after sorting both sides; empty when they agree.

    Doubles agree within a relative tolerance, which absorbs summation-order noise.
    """
    a = sorted(spark_rows, key=lambda r: tuple(_key(v) for v in r))
    b = sorted(duck_rows, key=lambda r: tuple(_key(v) for v in r))
    out = []
    for i in range(max(len(a), len(b))):
        ra = a[i] if i < len(a) else None
        rb = b[i] if i < len(b) else None
        if ra is None or rb is None or len(ra) != len(rb) or not all(
                _close(x, y, rel) for x, y in zip(ra, rb)):
            out.append((ra, rb))
    return out
