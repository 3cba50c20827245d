"""Validation jobs over the raw layer and the metadata tables.

They answer the questions a load raises before and after it runs: which keys
repeat or tie, which rows the bronze load drops and why, how late deliveries
arrive, and what the catalog says each table looks like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwell.functions.text import strip_ws
from tierwell.operators.checks import foreign_key_check, primary_key_check
from tierwell.operators.latest import keyed_rows, max_version_per_key, order_columns
from tierwell.operators.profile import approx_distinct
from tierwell.operators.relational import grouped_listagg, predicate_filter
from tierwell.plans.bronze import BATCH_COL, RAW_KEYS, SECOND_DELIVERY_BATCH, TIEBREAK, VERSION_COL
from tierwell.session import run_folder
from tierwell.sources.tables import Warehouse, read_table, typed_load

# Insert days are counted in whole days from this instant, the start of the delivery calendar.
DELIVERY_EPOCH = "2024-01-01"


def pk_check_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, tied and repeated (transaction_id, date_inserted) version keys."""
    return primary_key_check(read_table(spark, folder, "raw_sales"),
                             ["transaction_id", VERSION_COL])


def pk_check_chat_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL (conv_id, turn) pairs of the chat log."""
    return primary_key_check(read_table(spark, folder, "chat_messages"), ["conv_id", "turn"])


def fk_check_search_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Search requests naming a conversation that the chat log lacks."""
    child = read_table(spark, folder, "search_requests", ["request_id", "conv_id"])
    parent = read_table(spark, folder, "chat_messages", ["conv_id"])
    return foreign_key_check(child, parent, "conv_id")


def max_version_per_key_readings(spark: SparkSession, folder: str) -> DataFrame:
    return max_version_per_key(read_table(spark, folder, "raw_readings"), "reading_id", VERSION_COL)


def quality_summary(df: DataFrame, table_name: str, key: str,
                    version_col: str = VERSION_COL) -> DataFrame:
    """One validation row for a raw table.

    One chain of aggregations reads the table once and reduces it step by step:
    to distinct rows, versions of a key, keys and the totals.
    """
    k, v = F.col(key), F.col(version_col)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_version = per_row.groupBy(key, version_col).agg(
        F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__d"))
    per_key = per_version.groupBy(key).agg(
        F.sum("__n").alias("__n"), F.sum("__d").alias("__d"),
        F.sum(F.when(v.isNull(), F.col("__n")).otherwise(0)).alias("__unversioned"),
        F.max(F.when(v.isNotNull(), F.struct(v.alias("version"), F.col("__d").alias("rows")))).alias("__last"))
    totals = per_key.agg(
        F.sum("__n").alias("row_count"),
        F.sum("__d").alias("distinct_rows"),
        F.sum(F.when(k.isNull(), F.col("__n"))).alias("null_keys"),
        F.sum("__unversioned").alias("null_versions"),
        F.count(k).alias("keys"),
        F.sum(F.when(k.isNotNull() & (F.col("__last.rows") > 1), 1)).alias("tied_keys"))
    return totals.select(F.lit(table_name).alias("table_name"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in totals.columns])


def raw_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    parts = [quality_summary(read_table(spark, folder, name), name, key)
             for name, key in RAW_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insert_day(version: Column) -> Column:
    """Whole days from the delivery epoch to ``version``, rounded down."""
    return F.datediff(F.to_date(version), F.lit(DELIVERY_EPOCH).cast("date"))


def late_rows(df: DataFrame, table_name: str) -> DataFrame:
    late = F.col(BATCH_COL) > insert_day(F.col(VERSION_COL))
    return (df.groupBy(BATCH_COL)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"))
            .select(F.lit(table_name).alias("table_name"), BATCH_COL, "row_count", "late_rows"))


def raw_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and delivery, how many rows arrived after their insert day."""
    out = None
    for name in RAW_KEYS:
        part = late_rows(read_table(spark, folder, name, [BATCH_COL, VERSION_COL]), name)
        out = part if out is None else out.unionByName(part)
    return out


def rejected_rows(raw: DataFrame, key: str, version_col: str = VERSION_COL) -> DataFrame:
    """Every raw row the bronze snapshot does not keep, with its reason.

    The versions of a key are ranked in the order the snapshot picks by, which keeps the
    first, so the result plus the snapshot is the raw table as a multiset. Each row is
    shuffled once; rows that can't be loaded are not shuffled at all.
    """
    k, v = F.col(key), F.col(version_col)
    unloadable = (raw.where(k.isNull() | v.isNull())
                  .select(*raw.columns, F.when(k.isNull(), "null_key").otherwise("null_version").alias("reason")))
    order = order_columns(raw, [key], version_col, TIEBREAK)
    best_first = Window.partitionBy(key).orderBy(*(F.col(c).desc() for c in order))
    kept = F.first(F.struct(*order)).over(best_first)
    ranked = keyed_rows(raw, [key], version_col).select(*raw.columns, F.row_number().over(best_first).alias("__rank"), kept.alias("__kept"))
    reason = (F.when(F.struct(*order) == F.col("__kept"), "repeat")
              .when(v == F.col(f"__kept.{version_col}"), "tie_lost")
              .otherwise("superseded"))
    return ranked.where("__rank > 1").select(*raw.columns, reason.alias("reason")).unionByName(unloadable)


def bronze_sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of the raw sales rows the bronze load drops."""
    wh = Warehouse(spark, run_folder(spark, "sales_rejects"))
    raw = read_table(spark, folder, "raw_sales")
    wh.write(rejected_rows(raw, RAW_KEYS["raw_sales"]), "quarantine", "raw_sales")
    return wh.read("quarantine", "raw_sales")


def catalog_column_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each cataloged table's columns with types as one ordered list, the text a
    table-creation statement is built from (TEXT is written VARCHAR)."""
    cat = read_table(spark, folder, "column_catalog")
    item = F.concat(F.col("column_name"), F.lit(" "),
                    F.when(F.col("data_type") == "TEXT", F.lit("VARCHAR")).otherwise(F.col("data_type")))
    lists = grouped_listagg(cat, ["table_schema", "table_name"], item,
                            [F.col("ordinal_position"), F.col("column_name")],
                            alias="columns_with_types")
    return lists.withColumnRenamed("item_count", "column_count")


def typed_load_sales_append(spark: SparkSession, folder: str) -> DataFrame:
    """Replace-write the first sales delivery to a table of declared schema,
    append the rest and read the table back."""
    wh = Warehouse(spark, run_folder(spark, "typed_sales"))
    raw = read_table(spark, folder, "raw_sales")
    schema = raw.schema
    typed_load(wh, raw.filter(F.col(BATCH_COL) < SECOND_DELIVERY_BATCH), "raw", "sales", schema,
               mode="overwrite")
    rest = raw.filter(~(F.col(BATCH_COL) < SECOND_DELIVERY_BATCH) | F.col(BATCH_COL).isNull())
    return typed_load(wh, rest, "raw", "sales", schema, mode="append")


# Machine types and status of the readings filter, compared exactly as stored.
FILTER_MACHINE_TYPES = ("Stamping Press", "Spot Welder")
FILTER_STATUS = "Down"


def readings_predicate_filter(spark: SparkSession, folder: str) -> DataFrame:
    return predicate_filter(read_table(spark, folder, "raw_readings"),
                            equals={"status": FILTER_STATUS},
                            isin={"machine_type": FILTER_MACHINE_TYPES})


def distinct_customers_per_state_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per normalised state from HLL sketches
    (about 1% relative error), merged map-side like any aggregate."""
    sales = read_table(spark, folder, "raw_sales", ["state", "customer_id"])
    return (sales.filter(F.col("state").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy(F.upper(strip_ws(F.col("state"))).alias("state"))
            .agg(approx_distinct(F.col("customer_id"), 0.01).alias("customers")))


# Reference SQL (DuckDB) for the validation jobs.
SALES_VERSION_KEY_CHECK_SQL = """
SELECT transaction_id, date_inserted, count(*) AS row_count,
       count(DISTINCT raw_sales) AS distinct_rows
FROM raw_sales GROUP BY ALL
HAVING count(*) > 1 OR transaction_id IS NULL OR date_inserted IS NULL
"""

MISSING_CONVERSATIONS_SQL = """
SELECT request_id, conv_id FROM search_requests
WHERE conv_id IS NOT NULL
  AND conv_id NOT IN (SELECT conv_id FROM chat_messages WHERE conv_id IS NOT NULL)
"""

READINGS_MAX_VERSION_SQL = """
SELECT reading_id, max(date_inserted) AS max_date_inserted, count(*) AS row_count
FROM raw_readings WHERE reading_id IS NOT NULL GROUP BY reading_id
"""

LATE_ROWS_SQL = """
SELECT 'raw_sales' AS table_name, batch_no, count(*) AS row_count,
       count(*) FILTER (WHERE batch_no > date_diff('day', DATE '2024-01-01', date_inserted::DATE)) AS late_rows
FROM raw_sales GROUP BY batch_no
UNION ALL
SELECT 'raw_weather', batch_no, count(*),
       count(*) FILTER (WHERE batch_no > date_diff('day', DATE '2024-01-01', date_inserted::DATE))
FROM raw_weather GROUP BY batch_no
UNION ALL
SELECT 'raw_readings', batch_no, count(*),
       count(*) FILTER (WHERE batch_no > date_diff('day', DATE '2024-01-01', date_inserted::DATE))
FROM raw_readings GROUP BY batch_no
"""

CATALOG_LISTS_SQL = """
SELECT table_schema, table_name,
       string_agg(column_name || ' ' || CASE WHEN data_type = 'TEXT' THEN 'VARCHAR' ELSE data_type END,
                  ', ' ORDER BY ordinal_position, column_name) AS columns_with_types,
       count(*) AS column_count
FROM column_catalog GROUP BY table_schema, table_name
"""

READINGS_FILTER_SQL = """
SELECT * FROM raw_readings
WHERE status = 'Down' AND machine_type IN ('Stamping Press', 'Spot Welder')
"""

SALES_TYPED_APPEND_SQL = "SELECT * FROM raw_sales"
