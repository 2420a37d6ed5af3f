"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def diff(a: list[tuple], b: list[tuple], n: int = 5) -> str:
    sa, sb = set(a), set(b)
    return f"only left: {sorted(sa - sb, key=repr)[:n]}\nonly right: {sorted(sb - sa, key=repr)[:n]}"
