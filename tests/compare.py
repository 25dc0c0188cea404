"""Row comparison helpers for tests: multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 4) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in row) for row in rows)


def diff(left, right, digits: int = 4, show: int = 5) -> str:
    a, b = normalize(left, digits), normalize(right, digits)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"{sum(only_a.values())} rows only left, e.g. {list(only_a)[:show]}\n"
            f"{sum(only_b.values())} rows only right, e.g. {list(only_b)[:show]}")
