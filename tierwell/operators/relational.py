"""Filters, control lookups, distinct projections and ordered string aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def predicate_filter(df: DataFrame, equals: Mapping[str, Any] | None = None,
                     isin: Mapping[str, Sequence[Any]] | None = None) -> DataFrame:
    """Keep rows matching every ``column = value`` and ``column IN (values)`` test.

    Values are compared exactly as stored, and NULL never matches. The conjunction
    is one filter, which Catalyst pushes into the Parquet scan.
    """
    cond: Column = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (isin or {}).items():
        cond = cond & F.col(c).isin(list(vs))
    return df.filter(cond)


def control_entries(control: DataFrame) -> list[dict[str, Any]]:
    """Collect the (fixed-size) control table with normalised table names.

    ``table_name`` is trimmed and lower-cased; ``primary_key`` and
    ``table_creation`` are kept as stored.
    """
    rows = control.select(
        F.lower(F.trim("table_name")).alias("table_name"),
        F.col("primary_key"),
        F.col("table_creation"),
    ).collect()
    return [r.asDict() for r in rows]


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def grouped_listagg(df: DataFrame, keys: Sequence[str], item: Column | str,
                    order_by: Sequence[Column | str], sep: str = ", ",
                    alias: str = "items") -> DataFrame:
    """Join a per-row label into one string per group, in ``order_by`` order.

    Built as a sorted ``collect_list`` of (order, item) structs, so the labels of
    a group travel as one aggregate after a map-side partial collection.
    """
    item_col = F.col(item) if isinstance(item, str) else item
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order_by]
    packed = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order_cols)], item_col.alias("item"))
    agg = df.groupBy(*keys).agg(F.array_sort(F.collect_list(packed)).alias("__items"))
    return agg.select(*keys, F.array_join(F.transform("__items", lambda x: x["item"]), sep).alias(alias),
                      F.size("__items").cast("bigint").alias("item_count"))
