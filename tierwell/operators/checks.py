"""Key checks: declared keys are not enforced by Parquet, so they are verified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwell.operators.latest import as_list


def primary_key_check(df: DataFrame, keys: str | Sequence[str],
                      distinct_rows: bool = True) -> DataFrame:
    """Key values that occur more than once or have a NULL part, with counts.

    NULLs group together like a value. ``row_count`` counts the rows with that
    key; ``distinct_rows`` counts distinct full rows among them, so
    ``distinct_rows > 1`` is a conflict and ``row_count > distinct_rows`` a
    repeated row. Distinct rows are counted after a first aggregation on
    (key, row hash), so no group's rows are collected in one place.
    """
    keys = as_list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    if not distinct_rows:
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                       F.max(any_null).alias("__null"))
        return counted.filter((F.col("row_count") > 1) | F.col("__null")).drop("__null")
    # Pass 1: one row per distinct full row (value-exact, map-side combined).
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    counted = per_row.groupBy(*keys).agg(
        F.sum("__n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    nulls = F.lit(False)
    for k in keys:
        nulls = nulls | F.col(k).isNull()
    return counted.filter((F.col("row_count") > 1) | nulls).select(
        *keys, F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def foreign_key_check(child: DataFrame, parent: DataFrame,
                      on: str | Sequence[str] | dict[str, str]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row.

    ``on`` names the shared columns, or maps child columns to parent columns.
    A left-anti join against the parent's distinct keys; AQE broadcasts the key
    side when it is small, otherwise both sides shuffle on the key.
    """
    if isinstance(on, dict):
        pairs = list(on.items())
    else:
        pairs = [(c, c) for c in as_list(on)]
    pkeys = parent.select(*[F.col(p).alias(f"__fk{i}") for i, (_, p) in enumerate(pairs)]).distinct()
    live = child
    for c, _ in pairs:
        live = live.filter(F.col(c).isNotNull())
    cond = None
    for i, (c, _) in enumerate(pairs):
        term = live[c] == pkeys[f"__fk{i}"]
        cond = term if cond is None else cond & term
    return live.join(pkeys, cond, "left_anti")
