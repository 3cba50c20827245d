"""Deliveries backed out, customers erased and accounts linked, on rows made up for the test."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tierwell.plans import accounts, silver

SALES = ("transaction_id long, product_id string, customer_id string, customer_name string, phone_number string, state string, "
         "product_name string, product_description string, transaction_date date, quantity int, amount int, date_inserted timestamp_ntz, batch_no int")


def sale(number, customer, version, batch, name=None, product="P1", day=date(2024, 5, 1)):
    return (number, product, customer, name or f"{customer} {version}", f"555 {batch}", "x", f"{product} {version}", None, day, 1, version,
            datetime(2024, 1, version), batch)


@pytest.fixture(scope="module")
def specs(spark, sf001):
    return silver.read_mapping(spark.read.parquet(f"{sf001}/column_mapping.parquet"))


def test_accounts_linked_over_many_steps(spark):
    rnd = random.Random(3)
    rows = [(f"c{i:03}", f"555000{i + k:04}") for i in range(0, 60) for k in (0, 1)]  # one chain
    rows += [(f"d{rnd.randrange(80):03}", f"+1 (777) {rnd.randrange(90):03}-0000") for _ in range(90)]
    rows += [("e1", "1-999-888-7777"), ("e0", "999.888.7777"), ("e0", "9998887777"), ("f", None), ("f", "12345"), ("g", "12345")]
    rnd.shuffle(rows)
    number = lambda p: "".join(c for c in p or "" if c.isdigit())[-10:]
    numbers, least = {}, {c: c for c, _ in rows}
    for c, p in rows:
        numbers.setdefault(c, set()).update({number(p)} if len(number(p)) == 10 else set())
    for _ in rows:
        for c in least:
            least[c] = min(least[d] for d in least if d == c or numbers[c] & numbers[d])
    expected = {c: (least[c], sum(least[d] == least[c] for d in least), len(numbers[c])) for c in least}
    found = accounts.customer_accounts(spark.createDataFrame(rows, "customer_id string, phone_number string")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
