"""Order-insensitive comparison of small result tables."""

from __future__ import annotations

import math

import pandas as pd


def _cell(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "year") and hasattr(b, "year"):
        dates_only = not hasattr(a, "hour") or not hasattr(b, "hour")
        return str(a)[:26] == str(b)[:26] or (dates_only and str(a)[:10] == str(b)[:10])
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, b = rows(actual), rows(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert all(_same(u, v, rel) for u, v in zip(x, y)), f"{x} != {y}"
