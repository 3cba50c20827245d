"""Customer periods and restated months on sales made up for the test."""

import random
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tierwell.operators.latest import latest_per_key
from tierwell.operators.periods import value_periods
from tierwell.plans import history, silver

SALES = ("transaction_id long, product_id string, customer_id string, customer_name string, phone_number string, state string, "
         "transaction_date date, amount decimal(12,2), date_inserted timestamp_ntz, batch_no int")


@contextmanager
def settings(spark, **values):
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def sale(number, customer="A", name="Ann", phone="1", state="x", day=date(2024, 1, 5), amount="1.00", at=0, batch=0, product="P"):
    return (number, product, customer, name, phone, state, day, amount and Decimal(amount), None if at is None else
            datetime(2024, 1, 1) + timedelta(days=at), batch)


def test_periods_of_a_large_key_continue_over_ranges(spark):
    rnd = random.Random(4)
    rows = [("walk-in", at, rnd.choice([None, "a", "a", "a", "b"])) for at in range(600)]
    rows += [(f"k{i}", at, "same") for i in range(40) for at in range(3)]
    expected, last = [], {}
    for key, at, value in sorted(rows):
        if key in last and last[key][-1] == value:
            continue
        if key in last:
            last[key][2], last[key][3] = at, False
        last[key] = [key, at, None, True, value]
        expected.append(last[key])
    table = spark.createDataFrame(rows, "k string, at int, v string").repartition(5)
    with settings(spark, **{"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert sorted(map(list, value_periods(table, "k", "at", ["v"]).collect())) == expected
    assert value_periods(table.limit(0), "k", "at", ["v"]).count() == 0


def test_late_rows_take_their_place_in_the_history(spark):
    rows = [sale(1, at=1, batch=1), sale(2, at=9, batch=9, phone="2"), sale(3, at=5, batch=12, state="X"), sale(4, at=7, batch=13, phone=None),
            sale(5, at=9, batch=8, phone="3"), sale(5, at=9, batch=8, phone="3"), sale(None, at=3), sale(6, at=None), sale(7, customer="B", at=2)]
    found = history.customer_history(spark.createDataFrame(rows, SALES)).orderBy("customer_id", "valid_from").collect()
    assert [(r.customer_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.phone_number, r.state) for r in found] == [
        ("A", 2, 8, False, "1", "X"), ("A", 8, 10, False, None, "X"), ("A", 10, None, True, "2", "X"), ("B", 3, None, True, "1", "X")]


def test_restated_months(spark):
    rows = [sale(1, amount="10.00", at=1, batch=1), sale(1, amount="4.00", at=40, batch=40),  # corrected in February
            sale(2, amount="5.00", at=2, batch=65),  # arrives in March only
            sale(3, amount=None, at=3, batch=3, day=date(2024, 2, 1)), sale(1, amount="99.00", at=0, batch=70),  # older than what is known
            sale(3, amount="7.00", at=80, batch=130, day=date(2024, 1, 31)),  # moves to another month in May
            sale(None, batch=170)]  # only says that June had a delivery
    found = history.restatements(spark.createDataFrame(rows, SALES)).orderBy("known_month", "sales_month").collect()
    assert [(r.known_month.month, r.sales_month.month, r.revenue and float(r.revenue), r.transactions) for r in found] == [
        (1, 1, 10.0, 1), (1, 2, None, 1), (2, 1, 4.0, 1), (2, 2, None, 1), (3, 1, 9.0, 2), (3, 2, None, 1), (5, 1, 16.0, 3), (6, 1, 16.0, 3)]


@pytest.mark.parametrize("job", ["fact", "ties"])
def test_a_key_with_half_of_all_rows_is_split(spark, job):
    """The executed plan must show a skew join."""
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("customer_id"), F.col("id").alias("transaction_id"),
        F.sha2(F.col("id").cast("string"), 512).alias("name")).withColumn("date_inserted", F.length("name"))
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
                            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}):
        if job == "fact":
            columns = [silver.ColumnSpec(c, c == "transaction_id") for c in ("transaction_id", "customer_id", "name")]
            dim = silver.TargetSpec("raw", "dim_customer", [silver.ColumnSpec("customer_id", True)])
            keys = rows.select("customer_id").distinct().checkpoint()
            out, _ = silver.fact_load(silver.Parent("raw", rows, ["transaction_id"]), silver.TargetSpec("raw", "fct_sales", columns),
                                      {"dim_customer": (dim, keys)})
        else:
            out = latest_per_key(rows, "customer_id", "date_inserted", ties="all")
        out.write.format("noop").mode("overwrite").save()
        assert out.count() == 400_000
        out = out.select(F.max(F.struct(*out.columns)))
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
