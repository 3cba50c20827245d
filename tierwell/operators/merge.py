"""Upserts of a keyed snapshot into a keyed table, and the audit flags they stamp.

Plain Parquet has no ``MERGE``; an upsert is computed as a DataFrame and written
as the table's next version. Both sides must be unique on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwell.operators.latest import as_list, order_columns

_PICK = "__pick"


class MergeError(ValueError):
    """The source cannot be merged into the target."""


def _check_columns(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> list[str]:
    tcols = {c.lower(): c for c in target.columns}
    extra = [c for c in source.columns if c.lower() not in tcols]
    if extra:
        raise MergeError(f"source columns not in target: {', '.join(extra)}")
    missing_keys = [k for k in keys if k.lower() not in tcols or k not in source.columns]
    if missing_keys:
        raise MergeError(f"key columns missing: {', '.join(missing_keys)}")
    # Columns the target has and the source lacks survive updates.
    scols = {c.lower() for c in source.columns}
    return [c for c in target.columns if c.lower() not in scols]


def require_unique(df: DataFrame, keys: Sequence[str], side: str) -> None:
    """Raise :class:`MergeError` when a key value occurs twice in ``df``."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).limit(1).collect()
    if dup:
        raise MergeError(f"duplicate key in {side}: {tuple(dup[0][k] for k in keys)}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str],
                 newer_col: str | None = None, tiebreak: Sequence[str] = (),
                 check_keys: bool = False) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``.

    By default a matched key takes the source row in full, even when it is older
    or holds NULLs; new keys are inserted; target-only keys are kept; nothing is
    deleted. Columns only the target has keep their value on update and are NULL
    on insert. A source column the target lacks is an error.

    With ``newer_col`` a matched row is replaced only when the source row is
    greater in the order (``newer_col``, ``tiebreak``, other columns in table
    order); equal or older rows leave the target row in place. That makes the
    merge order-independent and idempotent: any split of the deliveries, merged
    in any order and any number of times, gives the same table.

    With ``check_keys`` both sides are first checked for duplicate keys (one
    aggregate each), and a duplicate raises :class:`MergeError`.
    """
    keys = as_list(keys)
    carried = _check_columns(target, source, keys)
    if check_keys:
        require_unique(target, keys, "target")
        require_unique(source, keys, "source")
    src = source.select(*[c for c in target.columns if c in source.columns])
    if newer_col is None:
        kept = target.join(src.select(*keys), on=keys, how="left_anti")
        if carried:
            src = src.join(target.select(*keys, *carried), on=keys, how="left")
        return kept.unionByName(src, allowMissingColumns=True).select(*target.columns)
    if carried:
        # Carry target-only values across, then compare whole rows.
        src = src.join(target.select(*keys, *carried), on=keys, how="left")
    src = src.select(*target.columns)
    # Only rows whose key is delivered are compared; the rest of the target passes
    # through, so a small delivery is broadcast and the target isn't shuffled.
    delivered = src.select(*keys)
    both = target.join(delivered, on=keys, how="left_semi").select(*target.columns).unionByName(src)
    order = order_columns(both.select(*[c for c in target.columns if c not in carried]),
                          keys, newer_col, tiebreak)
    payload = [c for c in target.columns if c not in order and c not in keys]
    picked = both.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order + payload])).alias(_PICK))
    picked = picked.select(*[F.col(k) if k in keys else F.col(f"{_PICK}.{k}").alias(k)
                             for k in target.columns])
    kept = target.join(delivered, on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(picked)


def audit_flags(target: DataFrame, source: DataFrame, keys: str | Sequence[str],
                insert_col: str = "insert_flag",
                transferred_col: str = "is_data_transferred") -> DataFrame:
    """Upsert with the default rules and stamp the two audit columns.

    ``insert_col`` is true exactly for the keys this merge inserted. ``transferred_col``
    becomes false for an inserted key or a matched key whose values changed
    (compared NULL-safely); an unchanged matched key and an untouched target key
    keep the target's value (NULL in the target counts as not transferred).
    """
    keys = as_list(keys)
    data_cols = [c for c in target.columns if c not in (insert_col, transferred_col)]
    tgt = target
    for c in (insert_col, transferred_col):
        if c not in tgt.columns:
            tgt = tgt.withColumn(c, F.lit(None).cast("boolean"))
    _check_columns(tgt.select(*data_cols), source, keys)
    src = source.select(*[c for c in data_cols if c in source.columns])
    value_cols = [c for c in src.columns if c not in keys]
    delivered = src.select(*keys)
    kept = tgt.join(delivered, on=keys, how="left_anti").select(
        *data_cols, F.lit(False).alias(insert_col),
        F.coalesce(F.col(transferred_col), F.lit(False)).alias(transferred_col))
    # The target's rows of delivered keys, next to the delivered values.
    old = tgt.join(delivered, on=keys, how="left_semi").select(
        *keys, *[F.col(c).alias(f"t__{c}") for c in data_cols if c not in keys],
        F.col(transferred_col).alias("t__tr"), F.lit(True).alias("t__here"))
    matched = F.col("t__here").isNotNull()
    changed = F.lit(False)
    for c in value_cols:
        changed = changed | ~F.col(f"t__{c}").eqNullSafe(F.col(c))
    merged = src.join(old, on=keys, how="left").select(
        *[F.col(c) if c in src.columns else F.col(f"t__{c}").alias(c) for c in data_cols],
        (~matched).alias(insert_col),
        F.when(~matched | changed, F.lit(False))
        .otherwise(F.coalesce(F.col("t__tr"), F.lit(False))).alias(transferred_col))
    return kept.unionByName(merged)
