"""Engine-neutral row comparison for checking Spark results against SQL."""

from __future__ import annotations

import datetime
import decimal
import math


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows) -> list:
    """Rows as sortable, engine-neutral tuples (ISO times, rounded floats)."""
    return sorted((tuple(_value(x) for x in row) for row in rows), key=repr)


def assert_same_rows(spark_df, duck_rows):
    """Compare a Spark result with rows from another engine, ignoring order."""
    a = normalized(spark_df.collect())
    b = normalized(duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        sa, sb = set(map(repr, a)), set(map(repr, b))
        raise AssertionError(f"spark only: {sorted(sa - sb)[:3]}\nsql only: {sorted(sb - sa)[:3]}")
