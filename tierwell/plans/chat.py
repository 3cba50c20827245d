"""Jobs over the question-answering chat logs: histories and prompts for the
models, flattened service replies, and statistics of the conversation."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.functions.text import squeeze_ws, strip_ws
from tierwell.operators.conversation import (
    batch_complete,
    distinct_messages,
    first_text,
    history_window,
    prompt_column,
    reply_blocks_of_kind,
    response_blocks,
)
from tierwell.sources.tables import read_table

# The user's text carries the service's reading of the question after this marker.
INFERRED_MARKER = "\n Inferred question:"

# Template of the question-rewriting prompt.
REWRITE_TEMPLATE = "History:\n{history}\nQuestion: {question}\nRewrite the question as one sentence."

HISTORY_TURNS = 5


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_messages(read_table(spark, folder, "chat_messages"))


def history_window_last5(spark: SparkSession, folder: str) -> DataFrame:
    return history_window(messages(spark, folder), n=HISTORY_TURNS)


def history_window_full(spark: SparkSession, folder: str) -> DataFrame:
    return history_window(messages(spark, folder), n=None)


def user_question(content) -> F.Column:
    """The user's own question: the first text block up to the inferred-question
    marker, edge white space removed."""
    return strip_ws(F.substring_index(first_text(content), INFERRED_MARKER, 1))


def rewrite_prompts(msgs: DataFrame, n: int = HISTORY_TURNS) -> DataFrame:
    hist = history_window(msgs, n=n)
    users = (msgs.filter(F.col("role") == "user")
             .select("conv_id", "turn", user_question(F.col("content")).alias("question")))
    joined = users.join(hist, ["conv_id", "turn"])
    return prompt_column(joined, REWRITE_TEMPLATE,
                         {"history": "history", "question": "question"}).select(
        "conv_id", "turn", "question", "prompt")


def prompt_rewrite_questions(spark: SparkSession, folder: str) -> DataFrame:
    return rewrite_prompts(messages(spark, folder))


def reply_blocks_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return response_blocks(read_table(spark, folder, "service_replies"))


# Longest prompt, in code points, that the stand-in text function accepts.
STANDIN_MAX_PROMPT = 1000


def upper_case_standin(prompt: str | None, row: Mapping[str, Any]) -> str:
    """A deterministic stand-in for a language model: the question in upper case."""
    if prompt is None:
        raise ValueError("null_prompt")
    if len(prompt) > STANDIN_MAX_PROMPT:
        raise ValueError("too_long")
    return row["question"].upper()


def batch_complete_standin(spark: SparkSession, folder: str) -> DataFrame:
    prompts = rewrite_prompts(messages(spark, folder))
    return batch_complete(prompts, "prompt", upper_case_standin, keep=("conv_id", "turn"),
                          context=("question",))


def _block_count(kind: str):
    return F.size(F.filter("content", lambda b: b["type"] == kind))


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per conversation: messages by role, SQL and suggestion blocks, failed
    replies and first and last message times."""
    msgs = messages(spark, folder)
    per_conv = msgs.groupBy("conv_id").agg(
        F.count_distinct("turn").alias("messages"),
        F.count(F.when(F.col("role") == "user", 1)).alias("user_messages"),
        F.count(F.when(F.col("role") == "analyst", 1)).alias("analyst_messages"),
        F.sum(_block_count("sql")).cast("bigint").alias("sql_blocks"),
        F.sum(_block_count("suggestions")).cast("bigint").alias("suggestion_blocks"),
        F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at"))
    errors = (read_table(spark, folder, "service_replies", ["conv_id", "turn", "status"])
              .filter(F.col("status") >= 400).groupBy("conv_id")
              .agg(F.count_distinct("turn").alias("error_replies")))
    return (per_conv.join(errors, "conv_id", "left")
            .select("conv_id", "messages", "user_messages", "analyst_messages", "sql_blocks",
                    "suggestion_blocks",
                    F.coalesce("error_replies", F.lit(0)).cast("bigint").alias("error_replies"),
                    "first_at", "last_at"))


def reply_errors_by_code(spark: SparkSession, folder: str) -> DataFrame:
    replies = read_table(spark, folder, "service_replies", ["received_at", "status", "conv_id", "turn"])
    return (replies.groupBy(F.trunc("received_at", "month").alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.count_distinct("conv_id", "turn").alias("turns")))


def reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Milliseconds from each question to the first reply for it, and attempts."""
    replies = read_table(spark, folder, "service_replies", ["conv_id", "turn", "received_at"])
    per_turn = replies.groupBy("conv_id", "turn").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("received_at").alias("__first"))
    asked = (read_table(spark, folder, "chat_messages", ["conv_id", "turn", "sent_at"])
             .groupBy("conv_id", "turn").agg(F.min("sent_at").alias("sent_at"))
             .select("conv_id", (F.col("turn") + 1).alias("turn"), "sent_at"))
    j = per_turn.join(asked, ["conv_id", "turn"], "left")
    micros = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("__first"))
    return j.select("conv_id", "turn", "attempts",
                    F.floor(micros / F.lit(1000)).cast("bigint").alias("latency_ms"))


def statement_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """How often each exact SQL statement recurs across service replies."""
    sql = reply_blocks_of_kind(read_table(spark, folder, "service_replies"), "sql")
    return (sql.filter(F.col("b.statement").isNotNull())
            .groupBy(F.col("b.statement").alias("statement"))
            .agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("conv_id").alias("conversations"),
                 F.min("received_at").alias("first_seen")))


def normalize_suggestion(col) -> F.Column:
    return F.lower(squeeze_ws(col))


def suggestion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each suggested follow-up question, ignoring case and spacing."""
    blocks = reply_blocks_of_kind(read_table(spark, folder, "service_replies"), "suggestions")
    items = blocks.select(F.explode("b.suggestions").alias("s")).filter(F.col("s").isNotNull())
    return (items.groupBy(normalize_suggestion(F.col("s")).alias("suggestion"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


# Reference SQL (DuckDB) for the chat statistics.
REPLIES_BY_MONTH_STATUS_SQL = """
SELECT date_trunc('month', received_at)::DATE AS month, status, count(*) AS replies,
       count(DISTINCT (conv_id, turn)) AS turns
FROM service_replies GROUP BY ALL
"""

REPLY_LATENCY_SQL = """
SELECT r.conv_id, r.turn, count(*) AS attempts,
       floor(date_diff('microsecond', any_value(m.sent_at), min(r.received_at)) / 1000)::BIGINT AS latency_ms
FROM service_replies r
LEFT JOIN (SELECT DISTINCT conv_id, turn, sent_at FROM chat_messages) m
  ON m.conv_id = r.conv_id AND m.turn = r.turn - 1
GROUP BY ALL
"""

HISTORY_LAST5_SQL = """
SELECT conv_id, turn, coalesce(array_to_string(h, chr(10)), '') AS history,
       coalesce(len(h), 0)::INT AS history_count
FROM (SELECT conv_id, turn,
             list(role || ': ' || array_to_string(list_transform(
                    list_filter(content, lambda b: b.type = 'text'), lambda b: b.text), ' '))
               OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS h
      FROM (SELECT DISTINCT * FROM chat_messages))
"""

HISTORY_FULL_SQL = HISTORY_LAST5_SQL.replace("5 PRECEDING", "UNBOUNDED PRECEDING")
