"""Assistant stand-ins on questions written here."""

import json
from datetime import datetime

from tierwell.plans.assistant import (
    chart_standin,
    condense_standin,
    remembered_statements,
    rewrite_standin,
    sql_statements,
)


def test_rewrite_and_condense():
    assert rewrite_standin("p", {"question": "  what is the defect rate  by product type "}) == \
        "What is the defect rate by product type?"
    assert condense_standin("p", {"question": "and pressure?", "history": "user: Trend of daily vibration for Bore Mill"}) \
        == "pressure trend daily vibration bore mill"


def test_questions_get_the_newest_sql_of_an_equal_one(spark):
    text = lambda q: [("text", q, None, None)]
    msgs = spark.createDataFrame([(c, t, "user", text(q)) for c, t, q in (
        (1, 0, " total  units "), (2, 0, "Total units?"), (3, 0, "TOTAL UNITS."), (4, 0, "defects"), (5, 0, None), (6, 0, "power"))],
        "conv_id long, turn int, role string, content array<struct<type string, text string, suggestions array<string>, statement string>>")
    body = lambda *sql: json.dumps({"message": {"content": [{"type": "sql", "statement": s} for s in sql]}})
    replies = spark.createDataFrame([
        (1, 1, 1, 200, body("old"), datetime(2024, 1, 1)), (2, 2, 1, 200, body("new", "second"), datetime(2024, 1, 2)),
        (3, 4, 1, 500, body("failed"), datetime(2024, 1, 3)), (4, 6, 1, 200, body("power"), datetime(2024, 1, 3))],
        "reply_id long, conv_id long, turn int, status int, body string, received_at timestamp")
    found = {r.conv_id: (r.statement, r.error) for r in remembered_statements(msgs, replies).collect()}
    assert found == {1: ("new", None), 2: ("new", None), 3: ("new", None), 4: (None, "never_answered"), 5: (None, "null_prompt"), 6: ("power", None)}
    own = {r.conv_id: r.statement for r in sql_statements(msgs, lambda prompt, row: f"SELECT '{row['rewritten']}'").collect()}
    assert own[4] == "SELECT 'Defects?'" and len(own) == 6


def test_chart_standin():
    profile = [{"column_position": 1, "column_name": "day", "kind": "temporal"},
               {"column_position": 2, "column_name": "units", "kind": "numeric", "min_value": 1.0,
                "max_value": 9.0, "median": 4.0, "non_null": 3}]
    advice = json.loads(chart_standin("p", {"profile": json.dumps(profile)}))
    assert advice["chartType"] == "line" and advice["xAxis"]["column"] == "day"
    assert advice["yAxis"]["column"] == "units"
