"""What document filters remove, alone, together and in every order.

Five filters judge each document. A removal game says how many documents every
coalition of them removes. Its potentials follow from those of the coalitions one
filter smaller, and the potential of all filters less that without one is the
filter's Shapley value: its share of the removals over all orders. Differences of
coalitions also say what a filter still removes at each step of an order.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.llm.batches import stored
from tierwell.sources.tables import read_table

FILTERS = "ABCDE"
_ALL = (1 << len(FILTERS)) - 1
_BLANK = r"[\x20\x09-\x0D]+"


def text_failures(text: str = "text") -> Column:
    """Which of the filters A to D a whole text fails, as bits from the lowest on; a null text is empty.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of the
    characters are capitals A-Z. D: it holds one of ``#$%&*|``.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, _BLANK), "")
    capitals = F.length(value) - F.length(F.regexp_replace(value, "[A-Z]+", ""))
    failed = [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
              100 * capitals.cast("long") > 5 * F.length(value), value.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(failed)), F.lit(0))


def failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(doc_id, part, failed) for each document, ``failed`` holding a bit for each filter.

    The last filter, E, removes documents whose text an earlier document has, in any
    part. A document without an id comes after all others; rows with one id and text
    don't count as copies of each other. A null part is the empty one. Copies are
    found by a digest and the least id that has it, and joined by both, so that a
    text with very many copies is spread over all tasks.
    """
    judged = stored(docs.sparkSession, docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_failures(text).alias("failed"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)).alias("digest")), "judged")
    first = judged.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first"))
    found = judged.join(first, (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    return found.select("doc_id", "part", (F.col("failed") + F.when(F.col("same").isNull(), 1 << 4).otherwise(0)).alias("failed"))


def _potentials(removed: Column) -> Column:
    """The potential of every coalition times the factorial of its size, which keeps it whole."""
    def extended(known: Column, coalition: Column) -> Column:
        smaller = sum((F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition - (1 << i))).otherwise(0)
                       for i in range(len(FILTERS))), F.lit(0))
        return F.array_append(known, F.factorial(F.bit_count(coalition) - 1) * F.get(removed, coalition) + smaller)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ALL)), F.array(F.lit(0).cast("long")), extended)


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for each ``part``, order of the filters and step, from the result of :func:`failures`.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of repeated labels each kind
    counts if one row has it, and documents without a label count as neither. A part has at most 32 different
    sets of failures, so that everything after the first count works on short arrays.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (failed.join(known, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("n"), *(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic"))))
    sets = counts.groupBy("part").agg(F.sum("n").alias("total"), F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))

    def by_coalition(count: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(_ALL)), lambda coalition: F.aggregate(
            F.filter("sets", lambda s: s["failed"].bitwiseAND(coalition) != 0), F.lit(0).cast("long"), lambda n, s: n + s[count]))

    games = sets.select("part", "total", *(by_coalition(c).alias(c) for c in ("n", "good", "toxic")))
    games = games.withColumn("potential", _potentials(F.col("n")))
    steps = ", ".join(f"('{''.join(order)}', {step + 1}, {sum(1 << FILTERS.index(f) for f in order[:step])}, {1 << FILTERS.index(order[step])})"
                      for order in permutations(FILTERS) for step in range(len(FILTERS)))
    games = games.select("*", F.expr(f"inline(array({steps})) AS (filter_order, step, before, own)"))
    before, own = F.col("before"), F.col("own")
    gain = lambda count: F.get(count, before + own) - F.get(count, before)
    return games.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("n", before + own)).alias("kept"), gain("n").alias("removed"),
        (F.get("n", own) - gain("n")).alias("redundant"),
        (F.get("n", F.lit(_ALL)) - F.get("n", _ALL - own)).alias("unique_fails"),
        gain("good").alias("good_lost"), gain("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(_ALL)) - len(FILTERS) * F.get("potential", _ALL - own)).alias("shapley"))


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of a folder, by source."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return audit(failures(docs), read_table(spark, folder, "labels"))
