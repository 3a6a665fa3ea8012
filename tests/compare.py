"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if hasattr(v, "item") and not isinstance(v, (dt.date, dt.datetime)):
        v = v.item()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, bool):
            out.append((1, str(x)))
        elif isinstance(x, (int, float)):
            out.append((2, round(float(x), 4)))
        else:
            out.append((3, str(x)))
    return tuple(out)


def _close(a, b, rounded: bool) -> bool:
    if a == b:
        return True
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        a, b = float(a), float(b)
        if math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
            return True
        # A rounded value may differ by one unit in its last place at a halfway point.
        if not rounded:
            return False
        places = 1 if abs(round(a, 1) - a) < 1e-9 else 2
        return abs(round(a, places) - a) < 1e-9 and abs(a - b) <= 10**-places + 1e-9
    return False


def mismatches(actual, expected, rounded: bool = False) -> list:
    """Rows that differ after sorting both sides; empty when they agree."""
    a = sorted(normalize(actual), key=_sort_key)
    b = sorted(normalize(expected), key=_sort_key)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v, rounded) for u, v in zip(x, y)):
            bad.append((x, y))
    return bad
