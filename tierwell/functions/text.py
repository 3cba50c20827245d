"""Text helpers built from Spark SQL functions (JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Python's str.split() and str.strip() see it.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def squeeze_ws(col: Column) -> Column:
    """Strip edge white space and turn inner runs of it into one space."""
    return F.regexp_replace(strip_ws(col), rf"{_WS}+", " ")
