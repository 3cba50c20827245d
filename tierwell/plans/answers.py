"""How well the assistant answers: from questions over replies to what their SQL returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.functions.text import strip_ws
from tierwell.operators.conversation import BLOCKS, reply_blocks_of_kind
from tierwell.operators.profile import column_kind
from tierwell.operators.relational import distinct_values
from tierwell.plans.chat import messages, user_question
from tierwell.plans.statements import proposed_statements, silver_views, statement_outcomes
from tierwell.sources.tables import read_table

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november",
          "december")
NAMED_COLUMNS = ("machine_type", "product_type")
# No letter or digit may touch what counts as a condition.
_START, _END = r"(?<![\p{L}\p{Nd}])", r"(?![\p{L}\p{Nd}])"

# Words that a question may contain, by the chart they ask for; the first match counts.
CHART_WORDS = {
    "scatter": ("correlation", "relationship"),
    "line": ("trend", "over time"),
    "histogram": ("distribution", "spread", "variation"),
    "pie": ("percentage", "proportion", "breakdown"),
}
DEFAULT_CHART = "bar"


def questions(spark: SparkSession, folder: str) -> DataFrame:
    return messages(spark, folder).where("role = 'user'").select(
        "conv_id", "turn", user_question(F.col("content")).alias("question"), "sent_at")


def question_statements(asked: DataFrame, replies: DataFrame) -> DataFrame:
    """Each question with the different statements of its readable replies, which follow one turn later."""
    proposed = (reply_blocks_of_kind(replies, "sql").where("b.statement IS NOT NULL")
                .select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("b.statement").alias("statement")).distinct())
    return asked.join(proposed, ["conv_id", "turn"])


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def conditions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(text, kind, value) for each different condition found in each different ``text``.

    Conditions are the ``names`` (kind, value), whole numbers, and months as their
    numbers. Case doesn't matter. A text is only compared with the names whose first word it
    has, so that many texts and many names meet in one join.
    """
    texts = texts.select("text").where("text IS NOT NULL").distinct().withColumn("__low", F.lower("text"))
    numbers = F.transform(F.regexp_extract_all("__low", F.lit(f"{_START}[0-9]+{_END}"), F.lit(0)),
                          lambda n: F.regexp_replace(n, "^0+(?=.)", ""))
    months = F.transform(F.regexp_extract_all("__low", F.lit(f"{_START}({'|'.join(MONTHS)}){_END}"), F.lit(1)),
                         lambda m: F.array_position(F.lit(list(MONTHS)), m).cast("string"))
    counted = texts.select("text", F.lit("number").alias("kind"), F.explode(F.array_union(numbers, months)).alias("value"))
    # A name without letters and digits has no first word; it is compared with every text.
    names = (names.select("kind", F.lower(strip_ws(F.col("value"))).alias("value")).where("value != ''").distinct()
             .withColumn("__word", F.coalesce(F.get(_words(F.col("value")), F.lit(0)), F.lit(""))))
    words = texts.withColumn("__word", F.explode(F.array_union(_words(F.col("__low")), F.array(F.lit("")))))
    quoted = F.concat(F.lit(_START + r"\Q"), F.replace("value", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E" + _END))
    named = words.join(names, "__word").where(F.rlike("__low", quoted)).select("text", "kind", "value")
    return counted.unionByName(named)


def condition_audit(asked: DataFrame, replies: DataFrame, names: DataFrame) -> DataFrame:
    """For each condition of a question, whether each statement proposed for it has the condition too."""
    pairs = question_statements(asked, replies).select("conv_id", "turn", "question", "statement")
    wanted = conditions(pairs.select(F.col("question").alias("text")), names).withColumnRenamed("text", "question")
    held = conditions(pairs.select(F.col("statement").alias("text")), names).withColumnRenamed("text", "statement")
    return (pairs.join(wanted, "question").join(held.withColumn("covered", F.lit(True)), ["statement", "kind", "value"], "left")
            .select("conv_id", "turn", "statement", "kind", "value", F.coalesce("covered", F.lit(False)).alias("covered")))


def sql_condition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether proposed SQL covers the machine and product types, months and numbers that questions name."""
    readings = read_table(spark, folder, "raw_readings", list(NAMED_COLUMNS))
    names = readings.select(F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in NAMED_COLUMNS)))
                            .alias("n")).select("n.*")
    return condition_audit(questions(spark, folder), read_table(spark, folder, "service_replies"), distinct_values(names, names.columns))


def _run_proposed(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    statements = proposed_statements(read_table(spark, folder, "service_replies"))
    silver_views(spark, folder, statements)
    return statement_outcomes(spark, statements)


def funnel(asked: DataFrame, replies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Questions per month, and how many of them reached each stage in any of their replies."""
    body = F.try_parse_json("body")
    readable = (F.col("status") < 400) & body.isNotNull()
    blocks = F.filter(F.try_variant_get(body, "$.message.content", BLOCKS), lambda b: (b["type"] == "sql") & b["statement"].isNotNull())
    stages = (replies.select("conv_id", (F.col("turn") - 1).alias("turn"), readable.alias("answered"),
                             F.explode_outer(F.when(readable, F.transform(blocks, lambda b: b["statement"]))).alias("statement"))
              .join(outcomes.select("statement", (F.col("outcome") == "ok").alias("ok")), "statement", "left")
              .groupBy("conv_id", "turn").agg(F.max("answered").alias("answered"), F.count("statement").alias("proposed"),
                                              F.max("ok").alias("ok")))
    found = asked.join(stages, ["conv_id", "turn"], "left")
    return found.groupBy(F.trunc("sent_at", "month").alias("month")).agg(
        F.count("*").alias("questions"), F.count("answered").alias("replied"), F.count_if("answered").alias("answered"),
        F.count_if(F.col("proposed") > 0).alias("proposed"), F.count_if("ok").alias("returned_rows"))


def answer_funnel_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """User questions by month, from asked to answered to SQL that returned rows."""
    outcomes, _ = _run_proposed(spark, folder)
    return funnel(questions(spark, folder), read_table(spark, folder, "service_replies"), outcomes)


def chart_type(question: Column) -> Column:
    """The chart that a question's wording asks for."""
    chart = F.lit(DEFAULT_CHART)
    for name, words in reversed(CHART_WORDS.items()):
        chart = F.when(F.lower(question).rlike("|".join(words)), name).otherwise(chart)
    return chart


def chart_axes(result: DataFrame) -> tuple[str, str] | None:
    """The columns for the x and y axis: what the rows are about, and the first number beside it."""
    fields = result.schema.fields
    if len(fields) < 2:
        return None
    x = next((f for f in fields if column_kind(f.dataType) != "numeric"), fields[0])
    others = [f for f in fields if f.name != x.name] or [f for f in fields if f is not x]
    return x.name, next((f for f in others if column_kind(f.dataType) == "numeric"), others[0]).name


def answer_chart_choice(spark: SparkSession, folder: str) -> DataFrame:
    """The chart for each answered question, from its wording and its result's columns."""
    _, results = _run_proposed(spark, folder)
    axes = [(text, *found) for text, df in results.items() if (found := chart_axes(df))]
    columns = spark.createDataFrame(axes, "statement string, x_column string, y_column string")
    answered = question_statements(questions(spark, folder), read_table(spark, folder, "service_replies"))
    return answered.join(columns, "statement").select(
        "conv_id", "turn", "statement", chart_type(F.col("question")).alias("chart_type"), "x_column", "y_column")
