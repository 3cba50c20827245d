"""The last value before each of many ordered rows, also of keys too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwell.session import checkpoint_root


def last_before(rows: DataFrame, order: Sequence[str], value: str, alias: str) -> DataFrame:
    """``rows`` with the last ``value`` that isn't NULL among the rows before each one, as ``alias``.

    ``order`` must tell rows with a value apart; NULLs come first. Rows are dealt out in
    ranges of it, and each range starts with what the ones before it leave, so no key has to
    fit into one task. Values are carried from one key to the next: let them name their key.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint()
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    own = dealt.groupBy("__range").agg(F.max_by(value, place).alias("__own"))
    # One row a range: this window is as small as the number of tasks.
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    left = own.select(F.col("__range").alias("__r"), F.last("__own", True).over(earlier).alias("__left"))
    within = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(F.broadcast(left), F.col("__range") == F.col("__r"))
            .withColumn(alias, F.coalesce(F.last(value, True).over(within), "__left")).drop("__range", "__r", "__left"))
