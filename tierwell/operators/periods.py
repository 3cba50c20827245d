"""Periods of equal values in ordered rows, also of keys too large for one task.

Rows are dealt out in ranges of (key, order). Each range is compared within
itself; a row at its edge is compared with the last row before the range, or the
first behind it, of which there is one for each range. A key that holds a large
share of all rows is thus spread over as many tasks as it fills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwell.session import checkpoint_root

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
CURRENT = "is_current"


def _edges(rows: DataFrame, pick, shift) -> DataFrame:
    """For each range, the nearest row beyond its edge as ``__beyond``."""
    own = rows.groupBy("__range").agg(pick("__row").alias("__own"))
    # One row a range: this window is as small as the number of tasks.
    return own.select(F.col("__range").alias("__r"), shift("__own").over(Window.orderBy("__range")).alias("__beyond"))


def value_periods(rows: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """One row for each period in which ``values`` of a key stayed the same.

    ``rows`` holds each pair of ``key`` and ``at`` once, neither of them NULL.
    Neighbours in the order of ``at`` with equal values, NULL equal to NULL, form one
    period. Returns the key, ``valid_from`` (the period's first ``at``), ``valid_to``
    (that of the key's next period, NULL for the last), ``is_current`` and the values.
    """
    checkpoint_root(rows.sparkSession)
    row = F.struct(F.col(key).alias("k"), F.col(at).alias("at"), F.struct(*values).alias("v"))
    dealt = (rows.select(row.alias("__row")).repartitionByRange("__row.k", "__row.at")
             .withColumn("__range", F.spark_partition_id()).checkpoint())
    within = Window.partitionBy("__range").orderBy("__row.k", "__row.at")

    before = F.coalesce(F.lag("__row").over(within), F.col("__beyond"))
    same = before["k"].eqNullSafe(F.col("__row.k")) & before["v"].eqNullSafe(F.col("__row.v"))
    starts = (dealt.join(F.broadcast(_edges(dealt, F.max, F.lag)), F.col("__range") == F.col("__r"))
              .withColumn("__same", same).where(~F.col("__same")).select("__row", "__range").checkpoint())

    after = F.coalesce(F.lead("__row").over(within), F.col("__beyond"))
    ends = (starts.join(F.broadcast(_edges(starts, F.min, F.lead)), F.col("__range") == F.col("__r"))
            .withColumn(VALID_TO, F.when(after["k"] == F.col("__row.k"), after["at"])))
    return ends.select(F.col("__row.k").alias(key), F.col("__row.at").alias(VALID_FROM), VALID_TO,
                       F.col(VALID_TO).isNull().alias(CURRENT), "__row.v.*")
