"""Row-set comparison of Spark results with reference SQL results."""

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    return value


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= (tol or 1e-9) * max(1.0, abs(float(b)))
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return abs(Decimal(a) - Decimal(b)) <= Decimal(str(tol or 0))
    if isinstance(a, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rel, key, tolerance=None):
    """Both sides hold the same rows, matched by ``key`` columns, values within tolerance."""
    tolerance = tolerance or {}
    cols = spark_df.columns
    got = [dict(zip(cols, [_norm(v) for v in r])) for r in spark_df.collect()]
    names = [d[0] for d in duck_rel.description]
    want = [dict(zip(names, [_norm(v) for v in r])) for r in duck_rel.fetchall()]
    assert sorted(names) == sorted(cols), (names, cols)
    k = lambda r: tuple(r[c] for c in key)
    got_by, want_by = {k(r): r for r in got}, {k(r): r for r in want}
    assert len(got_by) == len(got), "duplicate keys in result"
    missing = set(want_by) - set(got_by)
    extra = set(got_by) - set(want_by)
    assert not missing and not extra, (sorted(missing)[:5], sorted(extra)[:5])
    bad = []
    for kv, w in want_by.items():
        g = got_by[kv]
        for c in cols:
            if not _close(g[c], w[c], tolerance.get(c)):
                bad.append((kv, c, g[c], w[c]))
    assert not bad, bad[:10]
    return len(got)
