"""SQL answers given before: which can be given again, and which new data made wrong."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.functions.text import squeeze_ws
from tierwell.operators.carried import last_before
from tierwell.operators.conversation import reply_blocks_of_kind
from tierwell.plans.answers import questions
from tierwell.plans.bronze import BATCH_COL, RAW_KEYS, snapshot
from tierwell.plans.chat import statement_reuse
from tierwell.plans.silver import Parent, bronze_parents
from tierwell.plans.statements import STATEMENTS_PER_JOB, by_position, proposed_statements, silver_views, statement_outcomes
from tierwell.session import checkpoint_root
from tierwell.sources.tables import read_table

# Floating-point results are equal up to this relative difference: sums depend on the order of rows.
TOLERANCE = 1e-9


def working_answers(replies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The first statement of each reply that returned rows, with the question's turn."""
    working = outcomes.where("outcome = 'ok'").select("statement")
    return (reply_blocks_of_kind(replies, "sql").withColumn("statement", F.col("b.statement")).join(working, "statement")
            .groupBy("reply_id", "conv_id", (F.col("turn") - 1).alias("turn"), "received_at")
            .agg(F.min_by("statement", "block_index").alias("statement")))


def reused_answers(asked: DataFrame, replies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each question with the newest working statement that an equal one had got before it was sent.

    Questions are equal if they differ only in case and white space; a NULL one equals none.
    A question's own answers don't count, not even those logged before it.
    """
    keyed = asked.withColumn("key", F.lower(squeeze_ws(F.col("question"))))
    answers = (working_answers(replies, outcomes).join(keyed.where("key IS NOT NULL").select("conv_id", "turn", "key"), ["conv_id", "turn"])
               .select("key", F.col("received_at").alias("at"), "reply_id", "conv_id", "turn",
                       F.struct("key", "conv_id", "turn", "statement", "received_at").alias("answer")))
    # A question has no reply_id, so it comes before the answers of the same moment.
    events = keyed.withColumn("at", F.col("sent_at")).unionByName(answers, allowMissingColumns=True)
    order = ["key", "at", "reply_id"]

    def of_others(answer: str) -> Column:
        a = F.col(answer)
        return F.when((a["key"] == F.col("key")) & ((a["conv_id"] != F.col("conv_id")) | (a["turn"] != F.col("turn"))), a)

    # Where a question's own answer is the last one, the answer before its run of own answers counts.
    latest = last_before(events, order, "answer", "latest")
    turned = latest.withColumn("turned", F.when(F.col("answer").isNotNull(), of_others("latest")))
    found = last_before(turned, order, "turned", "other").where("reply_id IS NULL")
    best = F.coalesce(of_others("latest"), of_others("other"))
    return found.select("conv_id", "turn", "question", "sent_at", best["statement"].alias("statement"),
                        best["received_at"].alias("answered_at"))


def question_answer_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL that each user question could have been answered with, without asking the service."""
    replies = read_table(spark, folder, "service_replies")
    statements = proposed_statements(replies)
    silver_views(spark, folder, statements)
    outcomes, _ = statement_outcomes(spark, statements)
    return reused_answers(questions(spark, folder), replies, outcomes)


def _signed_rows(result: DataFrame, number: int, sign: int) -> DataFrame:
    """A result's rows as (number, exact columns as JSON, floating-point columns, sign)."""
    df = by_position(result)
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    exact = [c for c in df.columns if c not in floats]
    return df.select(F.lit(number).alias("s"),
                     (F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}) if exact else F.lit("")).alias("exact"),
                     F.array(*(F.col(c).cast("double") for c in floats)).cast("array<double>").alias("floats"), F.lit(sign).alias("sign"))


def _near_values(rows: DataFrame) -> DataFrame:
    """``rows`` with each floating-point value replaced by the least of those that it equals within the tolerance."""
    values = rows.select("*", F.posexplode_outer("floats").alias("i", "x"))
    order = ["s", "exact", "i", "x", "floats"]
    near = last_before(values.withColumn("place", F.struct("s", "exact", "i", "x")), order, "place", "previous")
    p, x = F.col("previous"), F.col("x")
    apart = F.try_divide(x - p["x"], F.greatest(F.abs(x), F.abs(p["x"])))
    same = ((p["s"] == F.col("s")) & (p["exact"] == F.col("exact")) & p["i"].eqNullSafe(F.col("i"))
            & (p["x"].eqNullSafe(x) | F.coalesce(apart <= TOLERANCE, F.lit(False))))
    first = near.withColumn("first", F.when(~F.coalesce(same, F.lit(False)), F.struct("x")))
    least = last_before(first, order, "first", "before").withColumn("least", F.coalesce("first", "before"))
    return (least.groupBy("s", "exact", "floats").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "least"))).alias("near"))
            .select("s", "exact", F.col("near").alias("floats"), "n"))


def changed_results(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> set[str]:
    """The statements of both whose results don't hold the same rows equally often, in any order.

    Equal rows cancel out first. Only what is left is compared within the tolerance for
    floating-point columns; numbers inside arrays and structs are compared exactly.
    """
    changed: set[str] = set()
    for group in batched([text for text in before if text in after], STATEMENTS_PER_JOB):
        changed |= {text for text in group if before[text].schema != after[text].schema}
        signed = [_signed_rows(results[text], i, sign) for i, text in enumerate(group) if text not in changed
                  for results, sign in ((before, 1), (after, -1))]
        if not signed:
            continue
        checkpoint_root(signed[0].sparkSession)
        left = (reduce(DataFrame.unionByName, signed).groupBy("s", "exact", "floats").agg(F.sum("sign").alias("n"))
                .where("n != 0").checkpoint())
        # Rows whose exact columns alone occur more often on one side can't be matched.
        unmatched = {r.s for r in left.groupBy("s", "exact").agg(F.sum("n").alias("n")).where("n != 0").select("s").distinct().collect()}
        rest = left.where(~F.col("s").isin(*unmatched)) if unmatched else left
        if not rest.isEmpty():
            apart = _near_values(rest).groupBy("s", "exact", "floats").agg(F.sum("n").alias("n")).where("n != 0")
            unmatched |= {r.s for r in apart.select("s").distinct().collect()}
        changed |= {group[i] for i in unmatched}
    return changed


def stale_answers(spark: SparkSession, before: tuple[DataFrame, Mapping[str, DataFrame]],
                  after: tuple[DataFrame, Mapping[str, DataFrame]]) -> DataFrame:
    """Each statement that isn't refused, with its rows in both states and whether its result changed.

    ``before`` and ``after`` are what :func:`statement_outcomes` gave in each state. A
    statement that fails in both is not stale.
    """
    counts = [outcomes.where("outcome != 'refused'").select("statement", F.col("row_count").alias(name))
              for (outcomes, _), name in ((before, "rows_before"), (after, "rows_after"))]
    rows = counts[0].join(counts[1], "statement").collect()
    same_size = {r.statement for r in rows if r.rows_before and r.rows_before == r.rows_after}
    changed = changed_results({t: df for t, df in before[1].items() if t in same_size}, after[1])
    return spark.createDataFrame([(*r, r.rows_before != r.rows_after or r.statement in changed) for r in rows],
                                 "statement string, rows_before long, rows_after long, stale boolean")


def stale_cached_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Cached SQL answers that the newest delivery of readings made wrong."""
    statements = proposed_statements(read_table(spark, folder, "service_replies"))
    readings, key = read_table(spark, folder, "raw_readings"), RAW_KEYS["raw_readings"]
    newest = readings.agg(F.max(BATCH_COL)).first()[0]
    older = Parent("raw_readings", snapshot(readings.where(F.col(BATCH_COL) < F.lit(newest)), key), [key])
    silver_views(spark, folder, statements, bronze_parents(spark, folder) | {"raw_readings": older})
    before = statement_outcomes(spark, statements)
    silver_views(spark, folder, statements)
    found = stale_answers(spark, before, statement_outcomes(spark, statements))
    uses = statement_reuse(spark, folder).select("statement", "conversations")
    return found.join(uses, "statement").select("statement", "rows_before", "rows_after", "stale", "conversations")
