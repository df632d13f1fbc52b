"""Result comparison for the tests: rows as multisets, numbers with a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__ if v is not None else ""), str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list, expected: list, columns: list[str]) -> None:
    """Both lists of tuples hold the same rows, ignoring order."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(a) == len(e), f"row count differs: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y) for x, y in zip(ra, re_)), f"rows differ for {columns}:\n  spark:  {ra}\n  duckdb: {re_}"
