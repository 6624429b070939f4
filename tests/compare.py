"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLE_NAMES = ("readings", "car_passes", "camera_export", "sensor_log", "text_lines", "frames", "speed_board")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("t", v.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", ts.value // 1000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    return ("s", str(v))


def _rows(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((k[0], round(k[1], 6)) if k[0] == "f" else k for k in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "i" and b[0] == "f" or a[0] == "f" and b[0] == "i":
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (floats within 1e-9 relative), else a short report."""
    cols, expected = duck_rows(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = sorted(_rows(spark_rows(spark_df)), key=_sort_key)
    want = sorted(_rows(expected), key=_sort_key)
    if len(got) != len(want):
        return f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"spark={g} sql={w}" for g, w in bad[:limit])
    return None
