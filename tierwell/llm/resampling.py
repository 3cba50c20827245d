"""Draw the documents that look most like a target corpus, with chance in proportion.

Words are hashed to buckets. A bucket's gain is the log ratio of its share in the
target and in the documents, and the gains of a document's words make its weight.
Gumbel noise from a hash of the id turns the largest scores into a draw without
replacement by weight. A quantile sketch brackets the score at which the draw
ends; exact counts outside confirm the bracket or widen it, and only the rows
inside are sorted to find the cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.llm.batches import append, extended, slices, stored, without
from tierwell.llm.decontamination import words_of
from tierwell.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 1
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
ACCURACY = 10_000


def _buckets(texts: list[str | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features of some texts in turn, and each text's number of features and words."""
    words = [words_of(text) for text in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    if longest > 1:
        words = [[b" ".join(w[i:i + size]) for size in range(1, longest + 1) for i in range(len(w) - size + 1)] for w in words]
    n_features = np.array([len(w) for w in words], np.int64)
    found = np.fromiter(map(crc32, chain.from_iterable(words)), np.int64, int(n_features.sum()))
    return found % buckets, n_features, n_words


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; one number a bucket reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, text):
            total += np.bincount(_buckets(batch.column(text).to_pylist(), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and the documents."""
    size, s, t = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + size) / ((a + 1.0) * (t + size))))
                     for a, b in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, doc_id: str = "doc_id", text: str = "text", longest: int = LONGEST,
          seed: int = SEED) -> DataFrame:
    """Add ``n_features``, ``n_words``, ``weight`` and ``score`` for whole texts.

    Null and empty texts have no features and the weight zero. A null id counts as an
    empty one in the noise. Other columns pass through, those named like a result are replaced.
    """
    names = ["n_features", "n_words", "weight"]
    docs = without(docs, [*names, "score"])
    schema = extended(docs, [T.StructField(name, T.LongType()) for name in names])
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found, n_features, n_words = _buckets(batch.column(text).to_pylist(), longest, len(shared.value))
            running = np.concatenate([[0], np.cumsum(shared.value[found])])
            end = np.cumsum(n_features)
            yield append(batch, schema, [pa.array(n_features), pa.array(n_words), pa.array(running[end] - running[end - n_features])])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return docs.mapInArrow(run, schema).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, from 1 in the given order.

    Rows are dealt out in ranges and written, so that every task numbers one range;
    only the ranges' sizes reach the driver.
    """
    spark = rows.sparkSession
    ranges = stored(spark, rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ranges")
    sizes = sorted(ranges.groupBy("__range").count().collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = spark.createDataFrame([(r, at) for (r, _), at in zip(sizes, before)], "__range int, __before long")
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return (ranges.withColumn("rank", place.cast("long")).join(F.broadcast(starts), "__range")
            .withColumn("rank", F.col("rank") + F.col("__before")).drop("__range", "__before"))


def _order(doc_id: str) -> list[Column]:
    return [F.desc("score"), F.asc_nulls_last(doc_id)]


def cutoff(rows: DataFrame, wanted: int, total: int, doc_id: str = "doc_id", accuracy: int = ACCURACY) -> tuple[int, object]:
    """The score and id of the row with rank ``wanted`` of ``total``, by score and then smaller id."""
    margin = 2 / accuracy
    while True:
        ends = [max(0.0, 1 - wanted / total - margin), min(1.0, 1 - wanted / total + margin)]
        low, high = rows.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        above, inside = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        margin *= 8
    bracket = ranked(rows.where(F.col("score").between(low, high)).select("score", doc_id), *_order(doc_id))
    found = bracket.where(F.col("rank") == wanted - above).first()
    return found["score"], found[doc_id]


def draw(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, doc_id: str = "doc_id",
         accuracy: int = ACCURACY) -> DataFrame:
    """Add ``rank`` to the result of :func:`weigh`: 1, 2, ... for the drawn rows, null for others.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are drawn,
    rounded down: those with the highest scores, of equal ones those with smaller ids,
    rows without an id last. Of rows with one id and score, any may be the last drawn.
    """
    spark = weighed.sparkSession
    weighed = stored(spark, without(weighed, ["rank"]), "weighed")
    enough = F.col("n_words") >= min_words
    total = weighed.where(enough).count()
    wanted = percent * total // 100
    if not wanted:
        return weighed.withColumn("rank", F.lit(None).cast("long"))
    score, last = cutoff(weighed.where(enough), wanted, total, doc_id, accuracy)
    tied = F.lit(True) if last is None else F.coalesce(F.col(doc_id) <= last, F.lit(False))
    drawn = enough & ((F.col("score") > score) | ((F.col("score") == score) & tied))
    chosen = ranked(weighed.where(drawn), *_order(doc_id))
    return (chosen.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
            .unionByName(weighed.where(~drawn).withColumn("rank", F.lit(None).cast("long"))))


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of a folder's documents, drawn towards the words of its benchmark."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    gain = gains(bucket_counts(docs), bucket_counts(read_table(spark, folder, "benchmark")))
    return draw(weigh(docs, gain).drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
