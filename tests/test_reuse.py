"""Questions, replies and results made up for the test."""

import json
import random
from datetime import datetime, timedelta

import pytest

from tierwell.operators.carried import last_before
from tierwell.plans import reuse


def test_values_are_carried_over_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aab"), i, i if rng.random() < 0.05 else None) for i in range(400)]
    found = last_before(spark.createDataFrame(rows, "k string, at int, v int"), ["k", "at"], "v", "last").orderBy("k", "at").collect()
    last = None
    assert len(found) == len(rows)
    for r in found:
        assert r["last"] == last
        last = r.v if r.v is not None else last


def expected_answers(asked, replies, working):
    """Every question against every reply."""
    norm = lambda q: None if q is None else " ".join(q.split()).lower()
    texts = {(c, t): norm(q) for c, t, q, _ in asked}
    for c, t, q, sent in asked:
        best = None
        for reply_id, rc, rt, status, statements, received in replies:
            owner = (rc, rt - 1)
            statement = next((s for s in statements if s in working), None)
            if (status < 400 and statement and owner != (c, t) and texts.get(owner) is not None and texts[owner] == norm(q)
                    and received < sent):
                best = max(best or (received, reply_id, statement), (received, reply_id, statement))
        yield c, t, q, sent, best and best[2], best and best[0]


def test_newest_earlier_answer_of_another_equal_question(spark):
    rng = random.Random(5)
    start = datetime(2025, 1, 1)
    moment = lambda: start + timedelta(minutes=rng.randrange(60))
    texts = ["Units per day", " units  PER day ", "UNITS per day", "defects", None, "", "é a", "É a"]
    asked = [(c, t, rng.choice(texts[:3] if c % 3 else texts), moment()) for c in range(60) for t in (0, 2)]
    # Some replies are logged before their own question was sent, and many at the same moment.
    replies = [(i, rng.randrange(62), rng.choice((1, 3)), rng.choice((200, 200, 200, 500)),
                [rng.choice(("good", "fine", "bad")) for _ in range(rng.randrange(3))], moment()) for i in range(200)]
    body = lambda found: json.dumps({"message": {"content": [{"type": "sql", "statement": s} for s in found]}})
    found = reuse.reused_answers(
        spark.createDataFrame(asked, "conv_id long, turn int, question string, sent_at timestamp_ntz"),
        spark.createDataFrame([(i, c, t, s, body(x), r) for i, c, t, s, x, r in replies],
                              "reply_id long, conv_id long, turn int, status int, body string, received_at timestamp_ntz"),
        spark.createDataFrame([("good", "ok"), ("fine", "ok"), ("bad", "empty")], "statement string, outcome string"))
    expected = list(expected_answers(asked, replies, {"good", "fine"}))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected
    assert any(r[4] for r in expected) and not all(r[4] for r in expected)


E = 1e-13


@pytest.mark.parametrize("ddl, before, after, changed", [
    ("a int, b string", [(1, "x"), (2, None), (2, None)], [(2, None), (1, "x"), (2, None)], False),
    ("a int, b string", [(1, "x"), (1, "x"), (2, None)], [(2, None), (1, "x"), (2, None)], True),
    ("a string", [(None,)], [("",)], True),
    ("a int, x double", [(1, 0.3), (2, 5.0)], [(2, 5.0), (1, 0.3 + E)], False),
    ("a int, x double", [(1, 0.3), (2, 5.0)], [(1, 5.0), (2, 0.3)], True),
    ("x double, y double", [(1.0, 5.0), (1.0 + E, 7.0)], [(1.0 + E, 5.0), (1.0, 7.0)], False),
    ("x double, y double", [(1.0, 5.0), (2.0, 7.0)], [(1.0, 7.0), (2.0, 5.0)], True),
    ("x double", [(0.0,), (None,), (float("nan"),), (float("inf"),)], [(float("nan"),), (float("inf"),), (-0.0,), (None,)], False),
    ("x double", [(float("-inf"),)], [(float("inf"),)], True),
    ("x double", [(0.0,)], [(1e-300,)], True), ("x double", [(1.0,)], [(1.00000001,)], True), ("x double", [(None,)], [(0.0,)], True)])
def test_results_hold_the_same_rows(spark, ddl, before, after, changed):
    found = reuse.changed_results({"q": spark.createDataFrame(before, ddl), "other": spark.range(3)},
                                  {"q": spark.createDataFrame(after, ddl), "other": spark.range(3)})
    assert found == ({"q"} if changed else set())


def test_staleness_by_outcome(spark):
    state = lambda rows, **results: (spark.createDataFrame(rows, "statement string, outcome string, row_count long"), results)
    before = state([("gone", "ok", 1), ("fails", "error", None), ("broke", "ok", 1), ("none", "empty", 0), ("drop", "refused", None), ("one", "ok", 1)],
                   gone=spark.range(1), broke=spark.range(1), one=spark.range(1))
    after = state([("gone", "empty", 0), ("fails", "error", None), ("broke", "error", None), ("none", "empty", 0), ("drop", "refused", None), ("one", "ok", 1)],
                  one=spark.range(1, 2))
    found = {r.statement: tuple(r)[1:] for r in reuse.stale_answers(spark, before, after).collect()}
    assert found == {"gone": (1, 0, True), "fails": (None, None, False), "broke": (1, None, True), "none": (0, 0, False), "one": (1, 1, True)}


def test_stored_answers(spark, sf001):
    stale = reuse.stale_cached_answers(spark, sf001).collect()
    assert {r.stale for r in stale} == {True, False} and all(r.conversations for r in stale)
    again = reuse.question_answer_reuse(spark, sf001).collect()
    assert len({(r.conv_id, r.turn) for r in again}) == len(again)
    assert any(r.statement for r in again) and all(r.answered_at is None or r.answered_at < r.sent_at for r in again)
