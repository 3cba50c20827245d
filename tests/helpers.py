import datetime
import decimal
import math


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rounded(v):
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return round(v, 6) if isinstance(v, float) and math.isfinite(v) else v


def rows(collected):
    return sorted((tuple(norm(x) for x in r) for r in collected), key=lambda r: repr(_rounded(r)))


def close(a, b):
    """Equal, with floats compared to nine digits."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


def differences(got, expected):
    """Rows of two results that don't match, in sorted order."""
    a, b = rows(got), rows(expected)
    return [(x, y) for x, y in zip(a, b) if not close(x, y)] or ([(len(a), len(b))] if len(a) != len(b) else [])
