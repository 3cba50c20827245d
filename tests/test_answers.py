"""Questions, replies and votes made up for the test."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tierwell.plans import answers, intents

MESSAGES = ("conv_id long, turn int, role string, sent_at timestamp_ntz, "
            "content array<struct<type string, text string, suggestions array<string>, statement string>>")


def asked(spark, *rows):
    return spark.createDataFrame([(c, t, q, datetime(2024, m, 3)) for c, t, q, m in rows], "conv_id long, turn int, question string, sent_at timestamp_ntz")


def replies(spark, *rows):
    body = lambda *statements: json.dumps({"request_id": "r", "message": {"content": [{"type": "sql", "statement": s} for s in statements]}})
    return spark.createDataFrame([(i, c, t, status, body(*found) if isinstance(found, tuple) else found, datetime(2024, 1, 1))
                                  for i, (c, t, status, found) in enumerate(rows)],
                                 "reply_id long, conv_id long, turn int, status int, body string, received_at timestamp_ntz")


@pytest.mark.parametrize("text, found", [
    ("Did BORE MILL 7 fail in May 2024-08?", {("m", "bore mill"), ("number", "7"), ("number", "5"), ("number", "2024"), ("number", "8")}),
    ("bore millers, mayor, B52, 52nd and 007 of 000", {("number", "7"), ("number", "0")}),
    ("(Mill)(bore)", {("m", "mill"), ("p", "(bore)")}), ("a*b x\\Ey ***", {("p", "x\\ey"), ("p", "***"), ("m", "a*b")}), ("éMill Millé", set()), (None, set())])
def test_conditions_stand_between_word_borders(spark, text, found):
    names = spark.createDataFrame([("m", "Bore Mill "), ("m", "mill"), ("p", "(Bore)"), ("p", "x\\Ey"), ("p", "***"), ("m", "A*b"), ("m", " "), ("p", None)],
                                  "kind string, value string")
    rows = answers.conditions(spark.createDataFrame([(text,), (text,)], "text string"), names).collect()
    expected = found | ({("m", "mill")} if text and "BORE MILL" in text else set())
    assert sorted((r.kind, r.value) for r in rows) == sorted(expected)


def test_audit_has_a_row_for_each_statement_and_condition(spark):
    names = spark.createDataFrame([("machine_type", "Lathe")], "kind string, value string")
    questions = asked(spark, (1, 0, "Lathe in june", 1), (1, 2, "nothing", 1), (2, 0, "Lathe", 1), (3, 0, None, 1))
    logged = replies(spark, (1, 1, 200, ("WHERE m = 'LATHE'", "month = 06")), (1, 1, 200, ("month = 06",)), (1, 3, 200, ("lathe",)),
                     (2, 1, 500, ("lathe",)), (2, 1, 200, "{\"broken"), (3, 1, 200, ("lathe",)))
    found = {tuple(r) for r in answers.condition_audit(questions, logged, names).collect()}
    assert found == {(1, 0, "WHERE m = 'LATHE'", "machine_type", "lathe", True), (1, 0, "WHERE m = 'LATHE'", "number", "6", False),
                     (1, 0, "month = 06", "machine_type", "lathe", False), (1, 0, "month = 06", "number", "6", True)}


def test_each_question_counts_once_in_the_funnel(spark):
    questions = asked(spark, (1, 0, "a", 1), (1, 2, "b", 1), (2, 0, "c", 1), (3, 0, "d", 1), (4, 0, "e", 1), (5, 0, "f", 2))
    logged = replies(spark, (1, 1, 200, ("good", "bad")), (1, 1, 200, ("good",)), (1, 3, 500, "{}"), (2, 1, 200, ("bad",)), (3, 1, 200, "{}"),
                     (3, 1, 404, ("good",)), (4, 1, 200, "{\"cut"), (9, 1, 200, ("good",)))
    outcomes = spark.createDataFrame([("good", "ok"), ("bad", "error")], "statement string, outcome string")
    rows = answers.funnel(questions, logged, outcomes).orderBy("month").collect()
    assert [tuple(r)[1:] for r in rows] == [(5, 5, 3, 2, 1), (1, 0, 0, 0, 0)]


def test_chart_by_wording_and_columns(spark):
    texts = ["Correlation trend", "TRENDS of x", "spread breakdown", "proportional", "sales", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, q string")
    assert [r.c for r in df.orderBy("i").select(answers.chart_type(F.col("q")).alias("c")).collect()] == [
        "scatter", "line", "histogram", "pie", "bar", "bar"]
    axes = lambda ddl: answers.chart_axes(spark.createDataFrame([], ddl))
    assert axes("a int, b string") == ("b", "a") and axes("a int, b int, c int") == ("a", "b")
    assert axes("a string, b string") == ("a", "b") and axes("a int") is None


def test_stored_answers(spark, sf001):
    steps = ["questions", "replied", "answered", "proposed", "returned_rows"]
    rows = answers.answer_funnel_by_month(spark, sf001).collect()
    assert rows and all(r[a] >= r[b] for r in rows for a, b in zip(steps, steps[1:]))
    charts = answers.answer_chart_choice(spark, sf001).collect()
    assert charts and all(r.x_column != r.y_column for r in charts)
    assert len({(r.conv_id, r.turn) for r in charts}) <= sum(r.returned_rows for r in rows)
    audit = answers.sql_condition_audit(spark, sf001).collect()
    assert {r.kind for r in audit} == {"machine_type", "product_type", "number"} and {r.covered for r in audit} == {True, False}


def test_latest_votes_and_strict_majority(spark):
    content = lambda text: [("text", text, None, None)]
    msgs = spark.createDataFrame([(1, t, "user" if t % 2 == 0 else "analyst", datetime(2025, 6 + (t > 2), 30 if t < 4 else 1), content(f" q{t} "))
                                  for t in range(9)], MESSAGES)
    day = lambda n: datetime(2025, 8, n)
    votes = spark.createDataFrame([
        (1, 1, 0, "A", "Data ", day(1)), (2, 1, 0, "B", "action", day(1)), (3, 1, 0, "B", " DATA", day(2)),
        (4, 1, 2, "A", "data", day(1)), (5, 1, 2, "B", "action", day(1)),  # no majority
        (6, 1, 4, "A", "data", day(1)), (7, 1, 4, "A", None, day(2)), (8, 1, 4, "B", "suggestion", day(1)),  # A's last vote is void
        (9, 1, 6, "A", "data", day(3)), (10, 1, 6, "A", "action", day(3)), (11, 1, 1, "A", "data", day(1)), (12, 7, 0, "A", "data", day(1))],
        "vote_id long, conv_id long, turn int, annotator string, intent string, voted_at timestamp")
    found = intents.intent_labels(msgs, votes).orderBy("turn").collect()
    assert [tuple(r)[1:] for r in found] == [(0, "q0", "data", 2, False), (2, "q2", None, 2, False), (4, "q4", "suggestion", 1, True),
                                             (6, "q6", "action", 1, True), (8, "q8", None, 0, True)]


def test_held_out_questions_get_their_intent(spark, data_root):
    rows = intents.question_intent_evaluation(spark, f"{data_root}/sf0.1").collect()
    right = {(r.conv_id, r.turn): r.intent == r.predicted for r in rows}
    assert sum(right.values()) / len(rows) >= 0.95
    for intent in intents.INTENTS:
        mine = [right[r.conv_id, r.turn] for r in rows if r.intent == intent]
        assert sum(mine) / len(mine) >= 0.7
    same = {}
    for r in rows:
        assert same.setdefault(r.question.strip().lower(), r.predicted) == r.predicted


def test_questions_with_few_labels(spark):
    learn = lambda *rows: intents.train_intents(spark.createDataFrame(rows, "question string, intent string"))
    new = spark.createDataFrame([("Turn off machine 54 now",), ("Can you suggest what to check next?",), ("Show total units",), (None,)], "question string")
    predict = lambda model: [r.predicted for r in model(new).collect()]
    assert predict(intents.train_intents(spark.createDataFrame([], "question string, intent string"))) == [None] * 4
    assert predict(learn(("units", "data"))) == ["data"] * 4
    found = predict(learn(("turn off the press now", "action"), ("please suggest a check", "suggestion"), ("show units", "data"), ("show total defects", "data")))
    assert found[:3] == ["action", "suggestion", "data"]
