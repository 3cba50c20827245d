"""Corrections of a loaded warehouse: deliveries backed out, personal data erased."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.plans.bronze import BATCH_COL, RAW_KEYS, snapshot, staged
from tierwell.plans.incremental import deliver, follow_bronze
from tierwell.plans.silver import Parent, TargetSpec, read_mapping
from tierwell.session import run_folder
from tierwell.sources.tables import Warehouse, read_table

# The deliveries of one week that turned out to be faulty.
FAULTY_DELIVERIES = range(500, 507)
BACKED_OUT = "backed_out"

# Customers without a sale since then lose their name and phone number.
LAST_SALE_BEFORE = "2025-01-01"
PERSONAL_COLUMNS = ("customer_name", "phone_number")


def accepted_rows(warehouse: Warehouse, table: str, raw: DataFrame) -> DataFrame:
    """Raw rows without those of deliveries that were backed out of ``table``."""
    if not warehouse.exists(BACKED_OUT, table):
        return raw
    return raw.join(F.broadcast(warehouse.read(BACKED_OUT, table)), BATCH_COL, "left_anti").select(*raw.columns)


def back_out(warehouse: Warehouse, table: str, raw: DataFrame, key: str, deliveries: Sequence[int],
             specs: Sequence[TargetSpec]) -> DataFrame:
    """Take deliveries out of a written bronze table and its silver targets.

    Bronze rows that came from them give way to the best version among the other raw
    rows, or go if there is none; silver follows from what changed. The delivery
    numbers are remembered, and :func:`accepted_rows` keeps later loads from taking
    their rows up again. Returns what happened to each row backed out.
    """
    known = {r[0] for r in warehouse.read(BACKED_OUT, table).collect()} if warehouse.exists(BACKED_OUT, table) else set()
    warehouse.write(warehouse.spark.createDataFrame([(b,) for b in sorted(known.union(deliveries))], f"{BATCH_COL} int"), BACKED_OUT, table)
    bronze = warehouse.read("bronze", table)
    faulty = staged(warehouse, bronze.where(F.col(BATCH_COL).isin(*deliveries)), table)
    left = accepted_rows(warehouse, table, raw).join(faulty.select(key), key, "left_semi").select(*raw.columns)
    restored = staged(warehouse, snapshot(left, key), table)
    if not faulty.isEmpty():
        kept = bronze.join(faulty.select(key), key, "left_anti").select(*bronze.columns)
        warehouse.write(kept.unionByName(restored), "bronze", table)
        follow_bronze(warehouse, Parent(table, warehouse.read("bronze", table), [key]), specs, faulty.select(key))
    after = restored.select(key, F.col(BATCH_COL).alias("batch_after"), F.col("amount").alias("amount_after"))
    return (faulty.select(key, F.col(BATCH_COL).alias("batch_before"), F.col("amount").alias("amount_before")).join(after, key, "left")
            .select(key, F.when(F.col("batch_after").isNull(), "removed").otherwise("restored").alias("action"),
                    "batch_before", "batch_after", "amount_before", "amount_after"))


def delivery_backout_run(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of a faulty week backed out of bronze and silver."""
    wh = Warehouse(spark, run_folder(spark, "backout"))
    raw, key = read_table(spark, folder, "raw_sales"), RAW_KEYS["raw_sales"]
    specs = read_mapping(read_table(spark, folder, "column_mapping"))
    deliver(wh, "raw_sales", raw, [key], specs)
    return back_out(wh, "raw_sales", raw, key, FAULTY_DELIVERIES, specs)


def erase(warehouse: Warehouse, table: str, key: str, owner: str, erased: DataFrame, columns: Sequence[str],
          specs: Sequence[TargetSpec]) -> None:
    """Set ``columns`` to NULL for the ``erased`` owners in the raw, bronze and silver tables.

    Every row stays, in raw the superseded versions too. Silver follows from what changed in
    bronze. Afterwards only the current version of each table is left on disk, and no staged delivery.
    Owners are compared exactly.
    """
    gone = staged(warehouse, erased.select(F.col(owner).alias("__owner")).where("__owner IS NOT NULL").distinct(), f"{table}_erased")
    held = F.lit(False)
    for column in columns:
        held = held | F.col(column).isNotNull()
    for layer in ("raw", "bronze"):
        rows = warehouse.read(layer, table)
        marked = rows.join(gone, F.col(owner) == F.col("__owner"), "left")
        changed = marked.where(F.col("__owner").isNotNull() & held)
        if changed.isEmpty():
            continue
        if layer == "bronze":
            changed = staged(warehouse, changed.select(key), f"{table}_erased_rows")
        warehouse.write(marked.select(*(F.when(F.col("__owner").isNull(), F.col(c)).alias(c) if c in columns else c for c in rows.columns)),
                        layer, table)
        if layer == "bronze":
            follow_bronze(warehouse, Parent(table, warehouse.read("bronze", table), [key]), specs, changed)
    for layer in ("raw", "bronze", "silver", "silver_latest"):
        warehouse.remove_old_versions(layer, keep=1)
    warehouse.remove_old_versions("staging", keep=0)


def customer_erasure_run(spark: SparkSession, folder: str) -> DataFrame:
    """Names and phone numbers of long inactive customers erased from every layer."""
    wh = Warehouse(spark, run_folder(spark, "erasure"))
    key = RAW_KEYS["raw_sales"]
    specs = read_mapping(read_table(spark, folder, "column_mapping"))
    wh.write(read_table(spark, folder, "raw_sales"), "raw", "raw_sales")
    raw = wh.read("raw", "raw_sales")
    deliver(wh, "raw_sales", raw, [key], specs)
    inactive = raw.groupBy("customer_id").agg(F.max("transaction_date").alias("last")).where(F.col("last") < LAST_SALE_BEFORE)
    erase(wh, "raw_sales", key, "customer_id", inactive, PERSONAL_COLUMNS, specs)
    return wh.read("bronze", "raw_sales")
