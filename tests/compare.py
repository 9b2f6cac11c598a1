"""Row-set comparison of a Spark result with a reference result."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _rel_close(a, b, rel):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_rows, ref_rows, columns, rel=1e-7):
    """Same multiset of rows, floats compared with a relative tolerance.

    Rows are matched after sorting by their non-float values and then floats
    rounded to 6 significant places, so near-equal floats pair up.
    """
    assert len(spark_rows) == len(ref_rows), f"row count {len(spark_rows)} != {len(ref_rows)}"

    def key(row):
        out = []
        for v in row:
            if isinstance(v, float) and not math.isnan(v):
                out.append((1, float(f"{v:.6g}")))
            elif v is None or (isinstance(v, float) and math.isnan(v)):
                out.append((0, 0))
            else:
                out.append((2, str(_norm(v, 9))))
        return out

    a = sorted((tuple(_norm(v, 12) for v in r) for r in spark_rows), key=key)
    b = sorted((tuple(_norm(v, 12) for v in r) for r in ref_rows), key=key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, tuple) or isinstance(y, tuple):
                assert Counter(x or ()) == Counter(y or ()), f"{c}: {x} != {y} in {ra} / {rb}"
                continue
            assert _rel_close(x, y, rel), f"{c}: {x!r} != {y!r}\n spark {ra}\n ref   {rb}"
