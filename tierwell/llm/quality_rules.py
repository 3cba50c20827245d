"""Quality rules whose cutoffs bound the share of good documents they reject.

Every document gets a few measures, which make up one score of doubt in each
stratum: how much more often documents labelled bad reach such levels than others
do. Labelled good documents that had no part in the score show how many of them a
cutoff would reject, and an exact binomial bound turns that count into the share it
may reject of all good ones. Cutoffs are tested from the strictest on, up to the first
whose bound exceeds the allowed risk. In such a fixed order every test may use the
whole error of its stratum.

All work on rows is done by DataFrame expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.llm.batches import stored, without
from tierwell.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RISK = 0.01
ERROR = 0.05
_BLANK = r"[\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\x0c\r"

# Each measure grows with doubt. It counts by levels: level k is reached from k / steps on.
MEASURES = {
    "symbols_per_word": ("n_symbols", "n_words", 20),
    "repeated_word_share": ("n_repeat_words", "n_words", 20),
    "repeated_line_share": ("n_dup_lines", "__lines", 20),
    "chars_per_word": ("word_chars", "n_words", 2),
}
LEVELS = 60
# One good label in so many is spared for the score, where too few documents have no label.
SPARED = 10
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of :data:`BASE` and ``base_failed`` for whole texts; null texts have no words.

    ``n_repeat_words`` counts the words inside windows of three words that the text
    has more than once. Windows are compared by hash after sorting, which keeps a
    text of any length within one row. Columns named like a result are replaced.
    """
    value = F.coalesce(text, F.lit(""))
    docs = without(docs, [*BASE, "base_failed", "__lines", "__words", "__windows", "__starts"])
    docs = docs.withColumn("__words", F.array_remove(F.split(value, _BLANK), ""))
    words = F.col("__words")
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    docs = docs.withColumns({"__lines": lines, "__windows": windows})
    hashes = F.col("__windows")
    numbered = F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(
        F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    docs = docs.withColumn("__windows", numbered)
    again = F.filter(hashes, lambda w, i: (w["h"] == F.get(hashes, i - 1)["h"]) | (w["h"] == F.get(hashes, i + 1)["h"]))
    docs = docs.withColumn("__starts", F.sort_array(F.transform(again, lambda w: w["i"])))
    starts = F.col("__starts")
    covered = F.aggregate(
        F.transform(starts, lambda s, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), s - F.get(starts, i - 1)))),
        F.lit(0), lambda total, n: total + n)
    counts = {"n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
              "n_symbols": F.regexp_count(value, F.lit(r"[#*$%&|<>]")),
              "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
              "n_repeat_words": F.coalesce(covered, F.lit(0)), "__lines": F.size("__lines")}
    docs = docs.withColumns({name: count.cast("long") for name, count in counts.items()})
    return docs.drop("__words", "__windows", "__starts").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def levels() -> Column:
    """The level of each measure, from 0 to :data:`LEVELS`."""
    return F.array(*(F.least(F.lit(LEVELS), F.coalesce(F.floor(steps * F.try_divide(F.col(part), F.col(whole))).cast("int"), F.lit(0)))
                     for part, whole, steps in MEASURES.values()))


def binomial_upper(failures: int, trials: int, error: float) -> float:
    """The exact (Clopper-Pearson) upper bound of a share, wrong with probability ``error`` at most."""
    if failures >= trials:
        return 1.0
    logs = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) for k in range(failures + 1)]
    low, high = failures / trials, 1.0
    for _ in range(50):
        p = (low + high) / 2
        tail = sum(math.exp(c + k * math.log(p) + (trials - k) * math.log1p(-p)) for k, c in enumerate(logs)) if p < 1 else 0
        low, high = (p, high) if tail > error else (low, p)
    return high


def _weights(bad: list[int], others: list[int], risk: float) -> list[int]:
    """What each level of a measure says against a document, in tenths of a log ratio; it never falls.

    The ratio is that of the shares of bad and of other documents that reach the
    level. ``risk`` is added to both, so that single documents hardly count.
    """
    weights = [0] * (LEVELS + 1)
    for level in range(1, LEVELS + 1):
        ratio = (sum(bad[level:]) / max(1, sum(bad)) + risk) / (sum(others[level:]) / max(1, sum(others)) + risk)
        weights[level] = max(weights[level - 1], round(10 * math.log(ratio)))
    return weights


def _score(weights: dict[str | None, list[list[int]]], stratum: Column, levels: Column) -> Column:
    """The largest weight that a document's levels have in its stratum; null in strata without weights.

    A sum would count the same sign twice, as repeated lines also repeat their words.
    """
    score = F.lit(None).cast("int")
    for name, measures in weights.items():
        found = [F.get(F.lit(by_level), levels[measure]) for measure, by_level in enumerate(measures)]
        score = F.when(stratum.eqNullSafe(F.lit(name)), F.greatest(*found)).otherwise(score)
    return score


def cutoffs(seen: DataFrame, risk: float = RISK, error: float = ERROR) -> dict[str | None, tuple[list[list[int]], int]]:
    """For each stratum with a rule, the weights of all levels and the score from which on documents are rejected.

    ``seen`` has ``stratum``, ``good`` (null without a label), ``spared``, ``levels``
    and the number ``n`` of such documents. Bad ones are compared with those without
    a label or, if these are fewer than the spared good ones, with the spared. Among
    the cutoffs whose bound keeps to the risk, the one that rejects the most bad
    documents for the good ones lost is taken. A stratum with too few good labels
    has no rule, nor a part in the error. Only counts by level or score reach the driver.
    """
    table: dict[str | None, dict[str, list[list[int]]]] = defaultdict(
        lambda: {kind: [[0] * (LEVELS + 1) for _ in MEASURES] for kind in ("bad", "good", "spared", "unlabelled")})
    kind = (F.when(F.col("good").isNull(), "unlabelled").when(~F.col("good"), "bad")
            .when(F.col("spared"), "spared").otherwise("good").alias("kind"))
    for row in (seen.select("stratum", kind, "n", F.posexplode("levels").alias("measure", "level"))
                .groupBy("stratum", "kind", "measure", "level").agg(F.sum("n").alias("n")).collect()):
        table[row.stratum][row.kind][row.measure][row.level] = row.n

    weights, spares, totals = {}, {}, {}
    for stratum, kinds in table.items():
        count = {name: sum(measures[0]) for name, measures in kinds.items()}
        spare = count["unlabelled"] < count["spared"]
        totals[stratum] = count["good"] + (0 if spare else count["spared"])
        if count["bad"] and binomial_upper(0, totals[stratum], error) <= risk:
            others = kinds["spared" if spare else "unlabelled"]
            weights[stratum] = [_weights(b, o, risk) for b, o in zip(kinds["bad"], others)]
            spares[stratum] = spare
    if not weights:
        return {}

    scores: dict[str | None, list[tuple[int, int, int, int]]] = defaultdict(list)
    for row in (seen.where("good IS NOT NULL")
                .select("stratum", "good", "spared", "n", _score(weights, F.col("stratum"), F.col("levels")).alias("score"))
                .where("score IS NOT NULL").groupBy("stratum", "score")
                .agg(*(F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name) for name, which in (
                    ("good", F.col("good") & ~F.col("spared")), ("spared", F.col("good") & F.col("spared")),
                    ("bad", ~F.col("good"))))).collect()):
        scores[row.stratum].append((row.score, row.good, row.spared, row.bad))
    chosen = {}
    for stratum, found in scores.items():
        good = bad = best = 0
        for score, more_good, spared, more_bad in sorted(found, reverse=True):
            good, bad = good + more_good + (0 if spares[stratum] else spared), bad + more_bad
            if score <= 0 or binomial_upper(good, totals[stratum], error / len(weights)) > risk:
                break
            if bad - good > best:
                best, chosen[stratum] = bad - good, (weights[stratum], score)
    return chosen


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          stratum: str = "lang") -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every document.

    ``kept`` is false for documents that fail the fixed limits and for those that
    reach the cutoff learnt from ``labels`` (``doc_id``, ``quality`` 1 or 0) in their
    stratum. A null stratum is one of its own; labels that are null, contradict each
    other or name no document are not used, repeated ones count once. Without
    labels only the fixed limits hold. The measured documents are written once to
    the shared folder, so that texts are read a single time.
    """
    spark = docs.sparkSession
    docs = without(docs, ["kept", "__levels"])
    measured = stored(spark, with_counts(docs, text).withColumn("__levels", levels()), "measured")
    agreed = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("__low"), F.max("quality").alias("__high")).where("__low = __high")
              .select(F.col("doc_id").alias("__id"), (F.col("__low") > 0).alias("good")))
    seen = (measured.where(~F.col("base_failed"))
            .select(F.col(doc_id).alias("__id"), F.col(stratum).alias("stratum"), F.col("__levels").alias("levels"))
            .join(agreed, "__id", "left")
            .groupBy("stratum", "good", (F.pmod(F.xxhash64("__id"), F.lit(SPARED)) == 0).alias("spared"), "levels")
            .agg(F.count("*").alias("n")))
    rules = cutoffs(stored(spark, seen, "levels"))
    rejected = F.lit(False)
    for name, (weights, cutoff) in rules.items():
        reached = _score({name: weights}, F.col(stratum), F.col("__levels")) >= cutoff
        rejected = F.when(F.col(stratum).eqNullSafe(F.lit(name)), reached).otherwise(rejected)
    return measured.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("__levels", "__lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for each document of a folder."""
    found = judge(read_table(spark, folder, "documents", ["doc_id", "text", "lang"]), read_table(spark, folder, "labels"))
    return found.select("doc_id", *BASE, "base_failed", "kept")
