"""Sales over time: how customers changed, and how deliveries restate reported months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwell.operators.latest import keyed_rows, latest_per_key, order_columns
from tierwell.operators.periods import value_periods
from tierwell.operators.relational import distinct_values
from tierwell.plans.bronze import BATCH_COL, RAW_KEYS, SALES_SNAPSHOT_SQL, TIEBREAK, VERSION_COL
from tierwell.sources.tables import read_table

CUSTOMER_VALUES = ("customer_name", "phone_number", "state")
# Deliveries are numbered by the days since then.
FIRST_DELIVERY_DAY = "2024-01-01"


def customer_history(sales: DataFrame) -> DataFrame:
    """One row per period in which a customer's name, phone number and state stayed the same.

    Of a customer's rows with one insert time the one delivered last counts, then the
    greatest transaction. Late rows take their place by insert time.
    """
    live = keyed_rows(sales, [RAW_KEYS["raw_sales"], "customer_id"], VERSION_COL)
    counted = latest_per_key(live, ["customer_id", VERSION_COL], BATCH_COL, tiebreak=[RAW_KEYS["raw_sales"]])
    return value_periods(counted.withColumn("state", F.upper("state")), "customer_id", VERSION_COL, CUSTOMER_VALUES)


def silver_dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with its history."""
    return customer_history(read_table(spark, folder, "raw_sales"))


def _month_of_arrival() -> Column:
    return F.trunc(F.date_add(F.lit(FIRST_DELIVERY_DAY).cast("date"), F.col(BATCH_COL)), "month")


def restatements(sales: DataFrame) -> DataFrame:
    """Revenue and transactions of each sales month as known at the end of each month with a delivery.

    A transaction's best version by the end of a month replaces the one before: the
    old figures are taken off its month and the new ones added. Running sums of these
    signed changes give every snapshot without building any. Only the list of months
    with deliveries passes through the driver.
    """
    key = RAW_KEYS["raw_sales"]
    arrived = sales.withColumn("known_month", _month_of_arrival())
    months = sorted(r[0] for r in distinct_values(arrived, ["known_month"]).collect())
    version = F.struct(*order_columns(sales, [key], VERSION_COL, TIEBREAK))
    best = keyed_rows(arrived, [key], VERSION_COL).groupBy(key, "known_month").agg(F.max(version).alias("v"))
    # At most one row a month for each transaction.
    so_far = Window.partitionBy(key).orderBy("known_month")
    known = (best.withColumn("v", F.max("v").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("old", F.lag("v").over(so_far)).where(~F.col("v").eqNullSafe(F.col("old"))))
    signed = F.array(F.struct(F.col("v").alias("row"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("row"), F.lit(-1).alias("sign")))
    amount = F.col("c.row.amount")
    changes = (known.select("known_month", F.explode(signed).alias("c")).where("c.row IS NOT NULL")
               .groupBy("known_month", F.trunc("c.row.transaction_date", "month").alias("sales_month"))
               .agg(F.sum(F.when(F.col("c.sign") > 0, amount).otherwise(-amount)).alias("amount"),
                    F.sum(F.when(amount.isNotNull(), F.col("c.sign"))).alias("amounts"), F.sum("c.sign").alias("rows")))
    by_month = Window.partitionBy("sales_month").orderBy("known_month")
    total = lambda column: F.coalesce(F.sum(column).over(by_month), F.lit(0))
    until = F.lead("known_month").over(by_month)
    held = F.filter(F.array(*map(F.lit, months)), lambda m: (m >= F.col("known_month")) & (F.col("until").isNull() | (m < F.col("until"))))
    return (changes.select("known_month", "sales_month", total("amount").alias("amount"), total("amounts").alias("amounts"),
                           total("rows").alias("transactions"), until.alias("until"))
            .where("transactions > 0").withColumn("known_month", F.explode(held))
            .select("known_month", "sales_month", F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(22,2)").alias("revenue"),
                    "transactions"))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How late and corrected deliveries restate months already reported."""
    return restatements(read_table(spark, folder, "raw_sales"))


# Reference SQL (DuckDB).
CUSTOMER_HISTORY_SQL = """
WITH counted AS (
  SELECT customer_id, date_inserted, customer_name, phone_number, upper(state) AS state FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_inserted
      ORDER BY batch_no DESC, transaction_id DESC, product_id DESC NULLS LAST, customer_name DESC NULLS LAST,
               phone_number DESC NULLS LAST, state DESC NULLS LAST) AS rn
    FROM raw_sales WHERE transaction_id IS NOT NULL AND date_inserted IS NOT NULL)
  WHERE rn = 1),
starts AS (
  SELECT * FROM (
    SELECT *, lag((customer_name, phone_number, state)) OVER w AS before, row_number() OVER w AS n
    FROM counted WINDOW w AS (PARTITION BY customer_id ORDER BY date_inserted))
  WHERE n = 1 OR (customer_name, phone_number, state) IS DISTINCT FROM before)
SELECT customer_id, date_inserted AS valid_from,
       lead(date_inserted) OVER (PARTITION BY customer_id ORDER BY date_inserted) AS valid_to,
       lead(date_inserted) OVER (PARTITION BY customer_id ORDER BY date_inserted) IS NULL AS is_current,
       customer_name, phone_number, state
FROM starts
"""

# Every month's snapshot is built anew.
RESTATEMENTS_SQL = """
WITH raw AS (SELECT *, date_trunc('month', DATE '2024-01-01' + batch_no)::DATE AS arrived FROM raw_sales),
copies AS (
  SELECT m.known_month AS known_month, raw.* EXCLUDE (arrived)
  FROM (SELECT DISTINCT arrived AS known_month FROM raw) m JOIN raw ON raw.arrived <= m.known_month)
SELECT known_month, date_trunc('month', transaction_date)::DATE AS sales_month, sum(amount) AS revenue,
       count(*) AS transactions
FROM (""" + SALES_SNAPSHOT_SQL.replace("FROM raw_sales", "FROM copies").replace(
    "PARTITION BY transaction_id", "PARTITION BY known_month, transaction_id") + """)
GROUP BY ALL
"""
