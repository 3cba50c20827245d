"""Key checks and column profiles on small rows built here."""

import numpy as np

from tierwell.operators.checks import foreign_key_check, primary_key_check
from tierwell.operators.relational import grouped_listagg, predicate_filter
from tierwell.plans.quality import quality_summary
from tierwell.sources.tables import Warehouse


def test_primary_key_check(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")], "k int, v string")
    out = {r.k: (r.row_count, r.distinct_rows) for r in primary_key_check(df, "k").collect()}
    assert out == {1: (2, 1), 2: (2, 2), None: (1, 1)}


def test_foreign_key_check(spark):
    child = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, ref int")
    parent = spark.createDataFrame([(10,)], "ref int")
    assert [r.id for r in foreign_key_check(child, parent, "ref").collect()] == [2]


def test_filters_and_listagg(spark):
    df = spark.createDataFrame([("A", "x", 2), ("a", "x", 1), ("A", "y", 3), (None, "x", 4)], "c string, d string, n int")
    assert predicate_filter(df, {"c": "A"}, {"d": ["x", "z"]}).count() == 1
    agg = grouped_listagg(df.filter("c is not null"), ["d"], "c", ["n"], sep="|").collect()
    assert {r.d: r["items"] for r in agg} == {"x": "a|A", "y": "A"}


def test_quality_summary(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (2, 1, "d"), (2, 1, "e"), (2, 3, "f"), (3, None, "g"),
         (None, 1, "h"), (None, 1, "i")], "k int, version int, v string")
    got = quality_summary(df, "t", "k", "version").first()
    assert tuple(got) == ("t", 10, 9, 2, 1, 3, 1)
    assert tuple(quality_summary(df.limit(0), "t", "k", "version").first()) == ("t", 0, 0, 0, 0, 0, 0)


def test_old_versions_are_removed_but_not_those_of_others(spark, tmp_path):
    first, later = Warehouse(spark, str(tmp_path)), Warehouse(spark, str(tmp_path))
    first.write(spark.range(1), "bronze", "t")
    for n in range(2, 6):
        later.write(spark.range(n), "bronze", "t")
        later.remove_old_versions("bronze", "t")
    assert sorted(p.name for p in (tmp_path / "bronze" / "t").iterdir()) == ["v000001", "v000004", "v000005"]
    assert later.read("bronze", "t").count() == 5


def test_rejected_rows_are_shuffled_once(spark):
    from tierwell.plans.quality import rejected_rows
    raw = spark.createDataFrame(
        [(1, "kept", 2, 1), (1, "kept", 2, 1), (1, "kept", 2, 1), (1, "a", 2, 1), (1, "z", 1, 9), (2, None, 1, 1), (2, None, 1, 1),
         (None, "x", 1, 1), (None, "x", None, 1), (3, "y", None, 1), (3, "y", None, 1)], "id int, value string, date_inserted int, batch_no int")
    found = rejected_rows(raw, "id")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.reason, r.id, r.value) for r in found.collect() if r.id) == [
        ("null_version", 3, "y"), ("null_version", 3, "y"), ("repeat", 1, "kept"), ("repeat", 1, "kept"), ("repeat", 2, None),
        ("superseded", 1, "z"), ("tie_lost", 1, "a")]
    assert found.where("reason = 'null_key'").count() == 2 and found.count() == 9
