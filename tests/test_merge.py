"""Latest-per-key and upsert rules on small rows built here."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tierwell.operators.latest import latest_per_key
from tierwell.operators.merge import MergeError, audit_flags, merge_upsert

SCHEMA = "k int, v int, val string"


def as_set(df):
    return sorted((r.k, r.v, r.val) for r in df.collect())


def test_edge_cases(spark):
    bronze = spark.createDataFrame([(1, 1, "a"), (3, 1, "e"), (4, 1, "f"), (5, 9, "g")], SCHEMA)
    raw = spark.createDataFrame(
        [(1, 2, "b"), (1, 3, "c"), (2, 1, "d"), (4, 2, None), (5, 2, "h"), (6, None, "i"),
         (None, 1, "j"), (7, 4, "k"), (7, 4, "m")], SCHEMA)
    snap = latest_per_key(raw, "k", "v", ties="first", tiebreak=("val",))
    merged = merge_upsert(bronze, snap, "k")
    assert as_set(merged) == [(1, 3, "c"), (2, 1, "d"), (3, 1, "e"), (4, 2, None), (5, 2, "h"),
                              (7, 4, "m")]
    guarded = merge_upsert(bronze, snap, "k", newer_col="v")
    assert (5, 9, "g") in as_set(guarded)


def test_all_ties_keeps_every_tied_row(spark):
    raw = spark.createDataFrame([(7, 4, "k"), (7, 4, "m"), (7, 4, "m"), (7, 3, "z")], SCHEMA)
    assert as_set(latest_per_key(raw, "k", "v", ties="all")) == [(7, 4, "k"), (7, 4, "m"), (7, 4, "m")]


def test_source_column_missing_from_target_fails(spark):
    target = spark.createDataFrame([(1, 1)], "k int, v int")
    source = spark.createDataFrame([(1, 2, "x")], SCHEMA)
    try:
        merge_upsert(target, source, "k")
    except MergeError as exc:
        assert "val" in str(exc)
    else:
        raise AssertionError("expected a MergeError")


def test_target_only_column_survives_update(spark):
    target = spark.createDataFrame([(1, 1, "a", "keep")], "k int, v int, val string, extra string")
    source = spark.createDataFrame([(1, 2, "b"), (2, 1, "c")], SCHEMA)
    out = sorted(tuple(r) for r in merge_upsert(target, source, "k").collect())
    assert out == [(1, 2, "b", "keep"), (2, 1, "c", None)]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], SCHEMA)
    source = spark.createDataFrame([(2, 0, "older"), (3, 1, "c")], SCHEMA)
    once = merge_upsert(target, source, "k")
    twice = merge_upsert(once, source, "k")
    assert as_set(once) == as_set(twice)


def test_audit_flags(spark):
    target = spark.createDataFrame([(1, 1, "a", True, True), (2, 1, "b", True, True)],
                                   "k int, v int, val string, insert_flag boolean, is_data_transferred boolean")
    source = spark.createDataFrame([(1, 1, "a"), (2, 2, "B"), (3, 1, "c")], SCHEMA)
    out = {r.k: (r.insert_flag, r.is_data_transferred) for r in audit_flags(target, source, "k").collect()}
    assert out == {1: (False, True), 2: (False, False), 3: (True, False)}


rows_strategy = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 5), st.sampled_from(["a", "b", None])),
                         min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 3))
def test_guarded_merge_is_order_independent(spark, data, split):
    raw = spark.createDataFrame(data, SCHEMA)
    expected = as_set(latest_per_key(raw, "k", "v"))
    parts = [data[i::split] for i in range(split)]
    for order in (parts, list(reversed(parts))):
        acc = spark.createDataFrame([], SCHEMA)
        for part in order + order[:1]:
            if part:
                acc = merge_upsert(acc, latest_per_key(spark.createDataFrame(part, SCHEMA), "k", "v"),
                                   "k", newer_col="v")
        acc = spark.createDataFrame(acc.collect(), SCHEMA)
        assert as_set(acc) == expected


def test_duplicate_key_is_rejected_when_checked(spark):
    target = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    raw = spark.createDataFrame([(7, 4, "k"), (7, 4, "m")], SCHEMA)
    tied = latest_per_key(raw, "k", "v", ties="all")
    try:
        merge_upsert(target, tied, "k", check_keys=True)
    except MergeError as exc:
        assert "duplicate key in source" in str(exc)
    else:
        raise AssertionError("expected a MergeError")
    first = latest_per_key(raw, "k", "v", ties="first", tiebreak=("val",))
    assert as_set(merge_upsert(target, first, "k", check_keys=True)) == [(1, 1, "a"), (7, 4, "m")]


@settings(max_examples=15, deadline=None)
@given(rows_strategy, rows_strategy)
def test_upsert_keys_are_the_union_of_both_sides(spark, old, new):
    target = latest_per_key(spark.createDataFrame(old, SCHEMA), "k", "v")
    source = latest_per_key(spark.createDataFrame(new, SCHEMA), "k", "v")
    merged = merge_upsert(target, source, "k").collect()
    keys = [r.k for r in merged]
    assert len(keys) == len(set(keys))
    assert set(keys) == {r.k for r in target.collect()} | {r.k for r in source.collect()}
    by_key = {r.k: (r.v, r.val) for r in merged}
    for r in source.collect():
        assert by_key[r.k] == (r.v, r.val)


def test_small_delivery_leaves_the_target_unshuffled(spark, tmp_path):
    spark.range(200_000).selectExpr("cast(id as int) k", "1 v", "'a' val").write.parquet(f"{tmp_path}/t")
    spark.createDataFrame([(5, 2, "b"), (-1, 1, "c")], SCHEMA).write.parquet(f"{tmp_path}/s")
    target, source = spark.read.parquet(f"{tmp_path}/t"), spark.read.parquet(f"{tmp_path}/s")
    for merged in (merge_upsert(target, source, "k", newer_col="v"), audit_flags(target, source, "k")):
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2
        assert merged.count() == 200_001
