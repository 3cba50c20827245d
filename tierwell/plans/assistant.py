"""The question-answering assistant as table jobs: rewrite, condense, classify,
translate to SQL, run, profile and advise a chart, for a whole table of
questions at once.

Each model step is :func:`batch_complete` over a prompt column, so any text
function (a client for a hosted model, a local model) can be passed in. The
registered jobs use deterministic rule-based stand-ins, so they run offline and
give the same answer every time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.operators.conversation import batch_complete, history_window, prompt_column, reply_blocks_of_kind
from tierwell.plans.chat import HISTORY_TURNS, messages, rewrite_prompts, user_question
from tierwell.plans.intents import question_intent_classify
from tierwell.plans.statements import result_profiles, silver_views, statement_outcomes
from tierwell.session import checkpoint_root
from tierwell.sources.tables import read_table

TextFn = Callable[[str | None, Mapping[str, Any]], str]

CONDENSE_TEMPLATE = ("History:\n{history}\nQuestion: {question}\n"
                     "Condense the question and the history into one standalone search query.")
SQL_TEMPLATE = ("Tables: fct_readings(reading_id, machine_id, ts, machine_type, product_id, product_type, "
                "temperature, vibration, power_kw, pressure, humidity, units, defects, status, downtime_min), "
                "dim_machine(machine_id, machine_type)\nHistory:\n{history}\nQuestion: {rewritten}\n"
                "Write one SQL query that answers the question.")
CHART_TEMPLATE = ("Result columns: {profile}\nRecommend a chart as JSON with chartType, xAxis, yAxis "
                  "and insights.")

CHART_SCHEMA = ("chartType string, xAxis struct<column string, label string>, "
                "yAxis struct<column string, label string>, insights string")

# Words that carry no search meaning (English function words of short questions).
STOPWORDS = frozenset(
    "a an and are as at be by did do does for from had has have how i in is it its me of on or "
    "over per show than that the their them then there these they this those to was were what "
    "when where which who why will with".split())


def rewrite_standin(prompt: str | None, row: Mapping[str, Any]) -> str:
    """Rewrite the question as one plain sentence ending in '?'."""
    if prompt is None or not row.get("question"):
        raise ValueError("null_prompt")
    text = " ".join(row["question"].split())
    text = text.rstrip("?.! ")
    return text[:1].upper() + text[1:] + "?"


def keywords(text: str) -> list[str]:
    return [w for w in re.findall(r"[^\W_]+", text.lower()) if w not in STOPWORDS]


def condense_standin(prompt: str | None, row: Mapping[str, Any]) -> str:
    """The question's content words; a short follow-up borrows the words of the
    latest earlier user question."""
    if prompt is None:
        raise ValueError("null_prompt")
    words = keywords(row["question"] or "")
    if len(words) < 3:
        users = [ln[len("user: "):] for ln in (row.get("history") or "").split("\n")
                 if ln.startswith("user: ")]
        if users:
            extra = keywords(users[-1].split("\n Inferred question:")[0])
            words = words + [w for w in extra if w not in words]
    if not words:
        raise ValueError("empty_query")
    return " ".join(words)


def _label(column: Mapping[str, Any]) -> str:
    return column["column_name"].replace("_", " ")


def chart_standin(prompt: str | None, row: Mapping[str, Any]) -> str:
    """Chart advice from a result's column profile: a temporal x gives a line,
    a categorical x a bar, two numeric columns a scatter."""
    if prompt is None:
        raise ValueError("null_prompt")
    cols = sorted(json.loads(row["profile"]), key=lambda c: c["column_position"])
    temporal = [c for c in cols if c["kind"] == "temporal"]
    categorical = [c for c in cols if c["kind"] == "categorical"]
    numeric = [c for c in cols if c["kind"] == "numeric"]
    if temporal and numeric:
        x, y, kind = temporal[0], numeric[0], "line"
    elif categorical and numeric:
        x, y, kind = categorical[0], numeric[0], "bar"
    elif len(numeric) >= 2:
        x, y, kind = numeric[0], numeric[1], "scatter"
    elif numeric:
        x, y, kind = numeric[0], numeric[0], "histogram"
    else:
        x, y, kind = cols[0], cols[0], "table"
    insight = f"{len(cols)} columns"
    if y.get("min_value") is not None:
        insight = (f"{_label(y)} ranges from {y['min_value']:.4g} to {y['max_value']:.4g} "
                   f"(median {y['median']:.4g}) over {y['non_null']} rows")
    return json.dumps({"chartType": kind, "xAxis": {"column": x["column_name"], "label": _label(x)},
                       "yAxis": {"column": y["column_name"], "label": _label(y)}, "insights": insight})


def rewritten_questions(msgs: DataFrame, fn: TextFn = rewrite_standin) -> DataFrame:
    prompts = rewrite_prompts(msgs)
    out = batch_complete(prompts, "prompt", fn, keep=("conv_id", "turn", "question"),
                         context=("question",))
    return out.withColumnRenamed("completion", "rewritten")


def question_rewrite_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every user question rewritten into one plain data question."""
    return rewritten_questions(messages(spark, folder))


def condensed_queries(msgs: DataFrame, fn: TextFn = condense_standin) -> DataFrame:
    hist = history_window(msgs, n=HISTORY_TURNS)
    users = (msgs.filter(F.col("role") == "user")
             .select("conv_id", "turn", user_question(F.col("content")).alias("question"))
             .join(hist, ["conv_id", "turn"]))
    prompts = prompt_column(users, CONDENSE_TEMPLATE, {"history": "history", "question": "question"})
    out = batch_complete(prompts, "prompt", fn, keep=("conv_id", "turn", "question"),
                         context=("question", "history"))
    return out.withColumnRenamed("completion", "search_query")


def history_condense_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each question and its recent history condensed into one search query."""
    return condensed_queries(messages(spark, folder))


def sql_statements(msgs: DataFrame, fn: TextFn, rewrite: TextFn = rewrite_standin) -> DataFrame:
    """Each rewritten question with its history translated by ``fn``, such as a client of a text-to-SQL service."""
    hist = history_window(msgs, n=HISTORY_TURNS)
    rewritten = rewritten_questions(msgs, rewrite).select("conv_id", "turn", "question", "rewritten")
    prompts = prompt_column(rewritten.join(hist, ["conv_id", "turn"]), SQL_TEMPLATE,
                            {"history": "history", "rewritten": "rewritten"})
    out = batch_complete(prompts, "prompt", fn, keep=("conv_id", "turn", "question", "rewritten"),
                         context=("rewritten",))
    return out.withColumnRenamed("completion", "statement")


def remembered_statements(msgs: DataFrame, replies: DataFrame, rewrite: TextFn = rewrite_standin) -> DataFrame:
    """Each rewritten question with the newest SQL that the service gave for an equal one.

    Questions are equal if they are after rewriting, whatever their case. Those that the
    service never answered with SQL have the error ``never_answered``.
    """
    questions = rewritten_questions(msgs, rewrite).select("conv_id", "turn", "question", "rewritten", "error")
    answers = reply_blocks_of_kind(replies, "sql").where("b.statement IS NOT NULL").groupBy(
        "conv_id", (F.col("turn") - 1).alias("turn")).agg(
        F.max(F.struct("received_at", "reply_id", -F.col("block_index"), "b.statement")).alias("answer"))
    known = (questions.join(answers, ["conv_id", "turn"]).groupBy(F.lower("rewritten").alias("__asked"))
             .agg(F.max("answer").alias("answer")))
    found = questions.join(known, F.lower("rewritten") == F.col("__asked"), "left")
    statement = F.col("answer.statement")
    return found.select("conv_id", "turn", "question", "rewritten", statement.alias("statement"),
                        F.coalesce("error", F.when(statement.isNull(), "never_answered")).alias("error"))


def _statements(spark: SparkSession, folder: str) -> DataFrame:
    return remembered_statements(messages(spark, folder), read_table(spark, folder, "service_replies"))


def text_to_sql_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each rewritten question translated into one SQL statement from what the service answered before."""
    return _statements(spark, folder)


def _profile_json(profiles: DataFrame) -> DataFrame:
    """One JSON array of column profiles per statement (a handful of columns each)."""
    cols = F.struct("column_position", "column_name", "kind", "non_null", "nulls", "distinct_count",
                    "min_value", "max_value", "q1", "median", "q3")
    return profiles.groupBy("statement").agg(F.to_json(F.collect_list(cols)).alias("profile"))


def chart_advice(profiles: DataFrame, fn: TextFn = chart_standin) -> DataFrame:
    prompts = prompt_column(_profile_json(profiles), CHART_TEMPLATE, {"profile": "profile"})
    out = batch_complete(prompts, "prompt", fn, keep=("statement",), context=("profile",),
                         schema=CHART_SCHEMA)
    return out.select("statement", F.col("completion").alias("advice"),
                      F.col("parsed.chartType").alias("chart_type"),
                      F.col("parsed.xAxis.column").alias("x_column"),
                      F.col("parsed.yAxis.column").alias("y_column"),
                      F.col("parsed.insights").alias("insights"), "error")


def _run_statements(spark: SparkSession, folder: str, stmts: DataFrame):
    texts = sorted(r["statement"] for r in stmts.filter(F.col("statement").isNotNull())
                   .select("statement").distinct().collect())
    silver_views(spark, folder, texts)
    return statement_outcomes(spark, texts)


def chart_advice_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chart type, axes and insights for every result of the translated questions."""
    # Used twice (statement texts, then results), so the translation runs once.
    checkpoint_root(spark)
    stmts = _statements(spark, folder).checkpoint()
    _, ok = _run_statements(spark, folder, stmts)
    profiles = result_profiles(ok)
    if profiles is None:
        return spark.createDataFrame([], "statement string, advice string, chart_type string, "
                                         "x_column string, y_column string, insights string, error string")
    return chart_advice(profiles)


def question_answer_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every user question answered end to end: intent, rewrite, SQL, outcome,
    result size and chart advice."""
    # Used twice (statement texts, then the answer rows), so the translation runs once.
    checkpoint_root(spark)
    stmts = _statements(spark, folder).checkpoint()
    outcomes, ok = _run_statements(spark, folder, stmts)
    profiles = result_profiles(ok)
    intents = question_intent_classify(spark, folder).select("conv_id", "turn", "intent")
    out = (stmts.select("conv_id", "turn", "question", "rewritten", "statement",
                        F.col("error").alias("sql_error"))
           .join(intents, ["conv_id", "turn"], "left")
           .join(outcomes, "statement", "left"))
    if profiles is not None:
        out = out.join(chart_advice(profiles).select("statement", "chart_type", "advice"),
                       "statement", "left")
    else:
        out = out.withColumn("chart_type", F.lit(None).cast("string")) \
            .withColumn("advice", F.lit(None).cast("string"))
    return out.select("conv_id", "turn", "question", "intent", "rewritten", "statement", "sql_error",
                      "outcome", "row_count", "chart_type", "advice")
