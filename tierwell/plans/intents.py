"""What users ask the assistant for: data, a suggestion or an action.

Annotators vote on logged questions. Their majority labels the questions, and a
classifier learns from older ones to label any other. It counts words, pairs of
words and how a question starts, as naive Bayes does, so that learning is one
aggregate over the labelled questions and gives the same model every time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.functions.text import squeeze_ws
from tierwell.plans.chat import messages, user_question
from tierwell.session import checkpoint_root
from tierwell.sources.tables import read_table

log = logging.getLogger(__name__)

INTENTS = ("data", "suggestion", "action")
# Questions sent from then on are held out of learning.
HELD_OUT_FROM = "2025-07-01"
FEATURES = 1 << 16


def intent_labels(msgs: DataFrame, votes: DataFrame, held_out_from: str = HELD_OUT_FROM) -> DataFrame:
    """Each user question with the label that more than half of its annotators chose.

    Of an annotator only the latest vote counts, of simultaneous ones the last; if it
    names no known intent, the annotator has no vote. ``msgs`` holds each message once.
    """
    questions = msgs.where("role = 'user'").select(
        "conv_id", "turn", user_question(F.col("content")).alias("question"),
        (F.col("sent_at") >= F.lit(held_out_from).cast("timestamp_ntz")).alias("held_out"))
    intent = F.lower(squeeze_ws(F.col("intent")))
    latest = votes.groupBy("conv_id", "turn", "annotator").agg(
        F.max(F.struct("voted_at", "vote_id", F.when(intent.isin(*INTENTS), intent).alias("intent"))).alias("vote"))
    chosen = {name: F.count_if(F.col("vote.intent") == name) for name in INTENTS}
    counted = latest.groupBy("conv_id", "turn").agg(F.count("vote.intent").alias("votes"), *(n.alias(f"__{i}") for i, n in chosen.items()))
    majority = F.coalesce(*(F.when(2 * F.col(f"__{i}") > F.col("votes"), i) for i in INTENTS))
    return questions.join(counted, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "question", majority.alias("intent"), F.coalesce("votes", F.lit(0)).cast("long").alias("votes"), "held_out")


def question_intent_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One intent label per user question, settled from the annotators' votes."""
    return intent_labels(messages(spark, folder), read_table(spark, folder, "intent_votes"))


def _features(question: Column) -> Column:
    """Words, neighbouring words and the first words of a question, whatever its case and spacing."""
    words = F.regexp_extract_all(F.lower(question), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", F.get(words, i), w))
    starts = F.transform(F.sequence(F.lit(1), F.lit(3)), lambda n: F.concat(F.lit("^"), F.array_join(F.slice(words, F.lit(1), n), " ")))
    return F.coalesce(F.concat(words, pairs, starts), F.array().cast("array<string>"))


def train_intents(labelled: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``question`` and ``intent``; returns a function that adds ``predicted`` to questions.

    A NULL question is labelled like one without words. With nothing to learn from, ``predicted`` is NULL.
    """
    hashed = HashingTF(inputCol="__words", outputCol="features", numFeatures=FEATURES)
    known = labelled.where(F.col("intent").isin(*INTENTS)).select(_features(F.col("question")).alias("__words"), "intent")
    names = sorted(r[0] for r in known.select("intent").distinct().collect())
    if len(names) < 2:
        return lambda questions: questions.withColumn("predicted", F.lit(names[0] if names else None).cast("string"))
    number = F.array_position(F.lit(names), F.col("intent")) - 1
    model = NaiveBayes(smoothing=0.1).fit(hashed.transform(known).select("features", number.cast("double").alias("label")))

    def predict(questions: DataFrame) -> DataFrame:
        found = model.transform(hashed.transform(questions.withColumn("__words", _features(F.col("question")))))
        return found.select(*questions.columns, F.get(F.lit(names), F.col("prediction").cast("int")).alias("predicted"))

    return predict


def accuracy(evaluated: DataFrame) -> DataFrame:
    """The share of right predictions per label, and in total under a NULL label."""
    return evaluated.rollup("intent").agg(F.count("*").alias("questions"),
                                          F.avg((F.col("intent") == F.col("predicted")).cast("int")).alias("right"))


def question_intent_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of a classifier learnt from older questions beside the labels of newer ones."""
    labelled = question_intent_labels(spark, folder).where("question IS NOT NULL AND intent IS NOT NULL")
    predict = train_intents(labelled.where("NOT held_out"))
    checkpoint_root(spark)
    found = predict(labelled.where("held_out").select("conv_id", "turn", "question", "intent")).checkpoint()
    for row in accuracy(found).collect():
        log.info("intent %s: %.1f %% of %d questions right", row.intent or "(all)", 100 * (row.right or 0), row.questions)
    return found


def question_intent_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Every user question with the intent that all labelled questions suggest."""
    labelled = question_intent_labels(spark, folder).where("question IS NOT NULL AND intent IS NOT NULL")
    questions = messages(spark, folder).where("role = 'user'").select(
        "conv_id", "turn", user_question(F.col("content")).alias("question"))
    return train_intents(labelled)(questions).withColumnRenamed("predicted", "intent").withColumn(
        "intent", F.when(F.col("question").isNotNull(), F.col("intent")))
