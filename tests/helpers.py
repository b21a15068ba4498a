from __future__ import annotations

import math
from collections import Counter


def norm(v):
    """Comparable form of a value: NaN equal to NaN, rows, structs and lists normalized recursively."""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows) -> Counter:
    return Counter(norm(tuple(r)) for r in rows)
