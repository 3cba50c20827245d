"""Structured Streaming loads: raw files arrive in a folder and are upserted
into bronze (and on into silver) one micro-batch at a time.

``foreachBatch`` gives at-least-once delivery, so every step is written to be
safe to repeat: a micro-batch is reduced to one row per key and merged with the
version guard, which replaces a stored row only with a newer one. A replayed
batch, a file delivered twice or a late file therefore changes nothing that it
should not, and no watermark is needed. The checkpoint records which files are
done, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierwell.operators.conversation import response_blocks
from tierwell.plans.bronze import TIEBREAK, VERSION_COL, snapshot, upsert_table
from tierwell.plans.incremental import deliver
from tierwell.plans.silver import TargetSpec
from tierwell.sources.tables import Warehouse

DAY_COL = "received_day"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` with a declared schema.

    All waiting files form one micro-batch, so a table is rewritten once for them,
    unless ``max_files_per_trigger`` limits their number."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         name: str | None, wait: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    if wait:
        query.awaitTermination()
    return query


def stream_to_bronze(spark: SparkSession, source: str, schema: T.StructType, key: str,
                     warehouse: Warehouse, table: str, checkpoint: str,
                     version_col: str = VERSION_COL, tiebreak: Sequence[str] = TIEBREAK,
                     wait: bool = True) -> StreamingQuery:
    """Upsert arriving raw rows into ``bronze.table`` with the version guard."""
    def handle(batch: DataFrame, epoch: int) -> None:
        upsert_table(warehouse, "bronze", table, snapshot(batch, key, version_col, tiebreak), key,
                     newer_col=version_col, tiebreak=tiebreak)
        for layer, name in (("bronze", table), ("staging", f"{table}_delivery")):
            warehouse.remove_old_versions(layer, name)

    return _run(file_stream(spark, source, schema), handle, checkpoint, None, wait)


def stream_to_silver(spark: SparkSession, source: str, schema: T.StructType, key: str,
                     warehouse: Warehouse, table: str, specs: Sequence[TargetSpec],
                     checkpoint: str, version_col: str = VERSION_COL,
                     tiebreak: Sequence[str] = TIEBREAK, wait: bool = True) -> StreamingQuery:
    """Upsert arriving raw rows into bronze with the version guard, then bring the
    parent's silver dimensions and facts up to date from what changed there."""
    def handle(batch: DataFrame, epoch: int) -> None:
        deliver(warehouse, table, batch, [key], specs, version_col, tiebreak)
        for layer in ("bronze", "silver", "silver_latest", "silver_source", "staging"):
            warehouse.remove_old_versions(layer)

    return _run(file_stream(spark, source, schema), handle, checkpoint, None, wait)


def stream_reply_blocks(spark: SparkSession, source: str, schema: T.StructType,
                        warehouse: Warehouse, table: str, checkpoint: str,
                        wait: bool = True) -> StreamingQuery:
    """Flatten arriving service replies and append them to ``output.table``,
    each (reply_id, block_index) once even when a file or batch is replayed.

    The output is partitioned by the reply's receive day; a micro-batch is
    compared only with the partitions of the days it holds (partition pruning),
    so a replayed old file reads its own days, not the whole table. Read the
    table with :func:`read_reply_blocks`.
    """
    keys = ["reply_id", "block_index"]

    def handle(batch: DataFrame, epoch: int) -> None:
        blocks = (response_blocks(batch, carry=["received_at"])
                  .withColumn(DAY_COL, F.to_date("received_at")).drop("received_at")
                  .dropDuplicates(keys))
        if warehouse.exists("output", table):
            days = [r[0] for r in blocks.select(DAY_COL).distinct().collect()]
            seen = (warehouse.read("output", table).filter(F.col(DAY_COL).isin(days))
                    .select(*keys))
            blocks = blocks.join(seen, keys, "left_anti")
        warehouse.write(blocks, "output", table, mode="append", partition_by=[DAY_COL])

    return _run(file_stream(spark, source, schema), handle, checkpoint, None, wait)


def read_reply_blocks(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.read("output", table).drop(DAY_COL)
