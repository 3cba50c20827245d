"""Latest row per key and greatest version per key.

The pick of one row per key is an aggregate, ``max(struct(order..., payload...))``,
rather than a ranking window: the aggregate is combined map-side, so a key that
holds a large share of all rows (a walk-in customer, say) is reduced inside each
input task instead of being funnelled whole into one task. Struct comparison is
field by field with NULL lowest, strings by code point, numbers and dates by
value, which is exactly the tiebreak the layers need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PICK = "__latest"
_MAXV = "__max_version"


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def as_list(value: str | Sequence[str] | None) -> list[str]:
    if value is None:
        return []
    if isinstance(value, str):
        return [value]
    return list(value)


def order_columns(df: DataFrame, keys: Sequence[str], version_col: str,
                  tiebreak: Sequence[str] = ()) -> list[str]:
    """Version, then tiebreak columns, then every other orderable column in table
    order: a total order on distinct rows of one key."""
    keys = as_list(keys)
    tiebreak = as_list(tiebreak)
    head = [version_col, *tiebreak]
    rest = [f.name for f in df.schema.fields
            if f.name not in head and f.name not in keys and _orderable(f.dataType)]
    return head + rest


def keyed_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Rows that can take part in a keyed load: non-NULL key parts and version."""
    cond = F.col(version_col).isNotNull()
    for k in as_list(keys):
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def latest_per_key(df: DataFrame, keys: str | Sequence[str], version_col: str,
                   ties: str = "first", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keep the rows at each key's greatest version.

    Rows with a NULL key part or a NULL version are dropped first. ``ties='all'``
    keeps every row at the greatest version, repeats included (a max-per-key
    aggregate joined back on key and version, so that the rows of a large key are
    spread by version and AQE can split what is left of it);
    ``ties='first'`` keeps one row per key, the greatest by version, then
    ``tiebreak``, then the remaining columns in table order.
    """
    keys = as_list(keys)
    live = keyed_rows(df, keys, version_col)
    if ties == "all":
        best = live.groupBy(*keys).agg(F.max(version_col).alias(_MAXV)).withColumnRenamed(_MAXV, version_col)
        return live.join(best, on=[*keys, version_col], how="left_semi").select(*df.columns)
    if ties != "first":
        raise ValueError("ties must be 'first' or 'all'")
    order = order_columns(df, keys, version_col, tiebreak)
    payload = [c for c in df.columns if c not in order and c not in keys]
    picked = live.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order + payload])).alias(_PICK))
    return picked.select(*[F.col(k) if k in keys else F.col(f"{_PICK}.{k}").alias(k)
                           for k in df.columns])


def max_version_per_key(df: DataFrame, keys: str | Sequence[str], version_col: str,
                        count_col: str | None = "row_count") -> DataFrame:
    """Greatest non-NULL version for each non-NULL key, with the key's row count."""
    keys = as_list(keys)
    live = df
    for k in keys:
        live = live.filter(F.col(k).isNotNull())
    aggs = [F.max(version_col).alias(f"max_{version_col}")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return live.groupBy(*keys).agg(*aggs)
