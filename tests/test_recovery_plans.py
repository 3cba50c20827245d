"""Recovery after a failed transfer, plan shape of the keyed pick, and fact row counts."""

import pytest

from tierwell.plans import  silver


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_dimension_orphans(spark, sf001):
    out = {(r.fact_table, r.dimension_table): (r.fact_rows, r.orphan_rows)
           for r in silver.fact_dimension_orphans(spark, sf001).collect()}
    assert set(out) == {("fct_transactions", "dim_customer"), ("fct_transactions", "dim_product"),
                        ("fct_weather", "dim_weather_details"), ("fct_weather", "dim_weather_severity"),
                        ("fct_readings", "dim_machine")}
    assert all(orphans == 0 for _, orphans in out.values())
