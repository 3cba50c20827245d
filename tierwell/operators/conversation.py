"""Conversation logs as tables: history windows, prompt filling, service-reply
flattening and batched calls of a text function.

A message is ``(conv_id, turn, role, content)`` where ``content`` is an array of
blocks ``struct<type, text, suggestions, statement>``. Everything but
:func:`batch_complete` is built from Spark SQL functions; that one hands each
Arrow batch of prompts to a caller-supplied Python function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.session import ship_code

BLOCKS = "array<struct<type string, text string, suggestions array<string>, statement string>>"
BLOCK_KINDS = ("text", "suggestions", "sql")

REPLY_BLOCKS_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("block_index", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("suggestions", T.ArrayType(T.StringType())),
    T.StructField("statement", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("error_code", T.StringType()),
])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Messages with identical logged copies counted once."""
    return messages.distinct()


def block_text(content: Column) -> Column:
    """The texts of a message's ``text`` blocks in block order, joined by a space."""
    texts = F.transform(F.filter(content, lambda b: b["type"] == "text"), lambda b: b["text"])
    return F.array_join(texts, " ")


def history_entry(role: Column, content: Column) -> Column:
    return F.concat(role, F.lit(": "), block_text(content))


def history_window(messages: DataFrame, n: int | None = 5,
                   conv: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Attach the previous ``n`` messages (all earlier ones when ``n`` is None)
    of the same conversation to every message.

    ``history`` joins the entries ``role: text`` by line feeds (empty when
    there are none); ``history_count`` counts them. The window is partitioned
    by conversation, so each conversation is one sorted run in one task.
    """
    lower = Window.unboundedPreceding if n is None else -n
    w = Window.partitionBy(conv).orderBy(turn).rowsBetween(lower, -1)
    entries = F.collect_list(history_entry(F.col("role"), F.col("content"))).over(w)
    return (messages.withColumn("__h", entries)
            .select(conv, turn, F.array_join("__h", "\n").alias("history"),
                    F.size("__h").cast("int").alias("history_count")))


def first_text(content: Column) -> Column:
    """Text of the first ``text`` block, NULL when there is none."""
    return F.try_element_at(F.filter(content, lambda b: b["type"] == "text"), F.lit(1))["text"]


def prompt_column(df: DataFrame, template: str, fields: Mapping[str, Column | str],
                  alias: str = "prompt") -> DataFrame:
    """Fill ``template`` for every row. Placeholders are ``{name}``; each maps to
    a column. A NULL field gives a NULL prompt."""
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        value = fields[rest[start + 1:end]]
        parts.append(F.col(value) if isinstance(value, str) else value)
        rest = rest[end + 1:]
    return df.withColumn(alias, F.concat(*parts))


def response_blocks(replies: DataFrame, id_col: str = "reply_id", status_col: str = "status",
                    body_col: str = "body", carry: Sequence[str] = ()) -> DataFrame:
    """Flatten raw service replies into ordered block rows.

    A success reply (status < 400) that parses gives one row per ``text``,
    ``suggestions`` or ``sql`` element of ``message.content``; ``block_index``
    is the element's position, so skipped unknown types leave gaps. An error
    reply that parses gives one ``error`` row with the message and error code; a
    body that does not parse gives one ``invalid`` row. ``carry`` columns of the
    reply are appended to each of its rows.
    """
    carry = list(carry)
    v = F.try_parse_json(F.col(body_col))
    parsed = replies.select(
        F.col(id_col).alias("reply_id"), F.col(status_col).alias("__status"),
        v.isNotNull().alias("__ok"),
        F.try_variant_get(v, "$.message.content", BLOCKS).alias("__blocks"),
        F.try_variant_get(v, "$.request_id", "string").alias("request_id"),
        F.try_variant_get(v, "$.error_code", "string").alias("error_code"),
        F.try_variant_get(v, "$.message", "string").alias("__message"), *carry)
    ok = parsed.filter(F.col("__ok") & (F.col("__status") < 400))
    blocks = (ok.select("reply_id", "request_id", *carry, F.posexplode("__blocks").alias("__pos", "__b"))
              .filter(F.col("__b.type").isin(*BLOCK_KINDS))
              .select("reply_id", F.col("__pos").cast("int").alias("block_index"),
                      F.col("__b.type").alias("kind"), F.col("__b.text").alias("text"),
                      F.col("__b.suggestions").alias("suggestions"),
                      F.col("__b.statement").alias("statement"), "request_id",
                      F.lit(None).cast("string").alias("error_code"), *carry))
    errors = (parsed.filter(F.col("__ok") & (F.col("__status") >= 400))
              .select("reply_id", F.lit(0).alias("block_index"), F.lit("error").alias("kind"),
                      F.col("__message").alias("text"),
                      F.lit(None).cast("array<string>").alias("suggestions"),
                      F.lit(None).cast("string").alias("statement"), "request_id", "error_code",
                      *carry))
    invalid = (parsed.filter(~F.col("__ok"))
               .select("reply_id", F.lit(0).alias("block_index"), F.lit("invalid").alias("kind"),
                       F.lit(None).cast("string").alias("text"),
                       F.lit(None).cast("array<string>").alias("suggestions"),
                       F.lit(None).cast("string").alias("statement"),
                       F.lit(None).cast("string").alias("request_id"),
                       F.lit(None).cast("string").alias("error_code"), *carry))
    return blocks.unionByName(errors).unionByName(invalid)


def reply_blocks_of_kind(replies: DataFrame, kind: str) -> DataFrame:
    """Blocks of one kind from success replies that parse, with their reply's
    conversation and receive time."""
    v = F.try_parse_json(F.col("body"))
    return (replies.filter(F.col("status") < 400)
            .select("reply_id", "conv_id", "turn", "received_at",
                    F.posexplode(F.try_variant_get(v, "$.message.content", BLOCKS))
                    .alias("block_index", "b"))
            .filter(F.col("b.type") == kind))


def batch_complete(df: DataFrame, prompt_col: str, fn: Callable[[str | None, Mapping[str, Any]], str],
                   keep: Sequence[str] = (), context: Sequence[str] = (),
                   schema: T.DataType | str | None = None) -> DataFrame:
    """Apply ``fn(prompt, row)`` to every row's prompt, in Arrow batches.

    Returns ``keep`` columns plus ``completion`` (the text, NULL on failure) and
    ``error`` (the exception's message, NULL on success). A failing row affects
    only itself. With ``schema`` the completion is also parsed as JSON into
    ``parsed``. ``context`` columns are passed to ``fn`` in ``row``.
    """
    ship_code()
    cols = list(dict.fromkeys([*keep, prompt_col, *context]))
    in_df = df.select(*cols)
    out_fields = [f for f in in_df.schema.fields if f.name in keep]
    out_schema = T.StructType(out_fields + [T.StructField("completion", T.StringType()),
                                            T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            completions, errors = [], []
            for row in pdf.to_dict("records"):
                prompt = row[prompt_col]
                if isinstance(prompt, float) and pd.isna(prompt):
                    prompt = None
                try:
                    completions.append(fn(prompt, row))
                    errors.append(None)
                except Exception as exc:  # the failure is recorded for this row only
                    completions.append(None)
                    errors.append(str(exc) or type(exc).__name__)
            out = pdf[[f.name for f in out_fields]].copy()
            out["completion"] = completions
            out["error"] = errors
            yield out

    result = in_df.mapInPandas(run, out_schema)
    if schema is not None:
        result = result.withColumn("parsed", F.from_json("completion", schema))
    return result
