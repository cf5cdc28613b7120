"""Order-insensitive comparison of a Spark result with a DuckDB result, as Python rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows, digits: int) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_df, duck_cursor, digits: int = 9) -> None:
    """Same column names and the same multiset of rows, floats compared to ``digits`` places."""
    duck_cols = [d[0] for d in duck_cursor.description]
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    a = normalize(spark_df.collect(), digits)
    b = normalize(duck_cursor.fetchall(), digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
