"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from pigeonring filtering. The bits lie in segments on a ring; if
two fingerprints differ in at most ``d`` of them, then from some segment on every
chain of consecutive segments stays within its proportional share of ``d``. The
first segments of such a chain have a share under one bit and must be equal, so
they are the key that candidates meet by, and the longer chains prune them before
the whole distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.llm.batches import slices, stored
from tierwell.llm.components import component_roots
from tierwell.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 2
SEGMENTS = 7
BUCKET = 32


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half the hashes of the word shingles."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(document, fp) for each row; texts without words have fingerprint zero."""
    docs = docs.select(doc_id, text)
    schema = T.StructType([docs.schema[0], T.StructField("fp", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = [fingerprint(value, shingle) for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=schema.names)

    return docs.mapInArrow(run, schema)


def _masks(segments: int) -> list[list[int]]:
    """For each first segment: the bits of the chains of 1, 2, ... segments from there, as signed numbers."""
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    own = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    chains = [[reduce(int.__or__, (own[(i + k) % segments] for k in range(n))) for n in range(1, segments + 1)]
              for i in range(segments)]
    return [[m - (1 << 64) if m >> 63 else m for m in chain] for chain in chains]


def links(distinct: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` into the same components.

    ``distinct`` has each fingerprint once in column ``fp``. Pairs are compared
    inside buckets of at most ``bucket`` fingerprints. Larger ones, as thousands
    of near copies make, are linked through the points between them instead (see
    :func:`_through_midpoints`), which takes work in proportion to their number.
    """
    equal = (segments - 1) // max_bits if max_bits else segments
    if not equal:
        raise ValueError("more segments than bits are needed")
    masks = _masks(segments)
    keys = distinct.select("fp", F.posexplode(F.array(
        *(F.col("fp").bitwiseAND(F.lit(chain[equal - 1])) for chain in masks))).alias("start", "part"))
    full = keys.groupBy("start", "part").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(full, ["start", "part"])
    groups = (members.where(F.col("n") <= bucket).groupBy("start", "part")
              .agg(F.sort_array(F.collect_list("fp")).alias("fps")))

    def near(a: Column, b: Column) -> Column:
        """Whether each chain from ``start`` on keeps to its share."""
        apart = a.bitwiseXOR(b)
        chain = F.element_at(F.array(*(F.array(*map(F.lit, chain[equal:])) for chain in masks)), F.col("start") + 1)
        return reduce(Column.__and__, [
            F.bit_count(apart.bitwiseAND(chain[k])) <= max_bits * (equal + k + 1) // segments
            for k in range(segments - equal)], F.lit(True))

    pairs = groups.select(F.explode(F.flatten(F.transform("fps", lambda a: F.transform(
        F.filter("fps", lambda b: (b > a) & near(a, b)), lambda b: F.struct(a.alias("a"), b.alias("b"))))))
        .alias("e")).select("e.a", "e.b")
    crowded = members.where(F.col("n") > bucket).select("fp").distinct()
    return pairs.unionAll(_through_midpoints(crowded, max_bits)).distinct()


def _through_midpoints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints within ``max_bits`` without comparing pairs.

    Two fingerprints are that close if some point lies within half the distance,
    rounded down, of one and rounded up of the other. Each goes to all points within the
    latter. A point has few fingerprints around it, and one within the former is linked
    to all of them.
    """
    points = distinct.select("fp", F.col("fp").alias("point"), F.lit(0).alias("steps"))
    flips = F.array(F.lit(0), *(F.lit(-(1 << 63) if bit == 63 else 1 << bit) for bit in range(64)))
    for _ in range((max_bits + 1) // 2):
        points = (points.withColumn("flip", F.explode(flips))
                  .select("fp", F.col("point").bitwiseXOR(F.col("flip")).alias("point"),
                          (F.col("steps") + (F.col("flip") != 0).cast("int")).alias("steps"))
                  .groupBy("fp", "point").agg(F.min("steps").alias("steps")))
    around = points.groupBy("point").agg(F.min(F.when(F.col("steps") <= max_bits // 2, F.col("fp"))).alias("a"),
                                         F.collect_list("fp").alias("fps")).where("a IS NOT NULL AND size(fps) > 1")
    return around.select("a", F.explode("fps").alias("b")).where("a != b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(document, fp, component_id) for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``;
    ``component_id`` is the smallest id that links lead to, the own included.
    Texts without words are linked to each other. Rows without an id are linked
    but never name a component; one of such rows alone has a null there.
    """
    spark = docs.sparkSession
    found = stored(spark, fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = found.groupBy("fp").agg(F.min(doc_id).alias("first"))
    roots = component_roots(links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(rooted.join(first, "root").select("fp", "component_id"), "fp").select(
        doc_id, "fp", "component_id")


def keep_first_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns.

    Of rows with the same id and text one stays. Different texts with the same id are
    different documents; if they are near duplicates, the one with the smallest hash
    stays. Rows without an id can't be told from each other by it and all stay.
    """
    docs = docs.withColumn("__hash", F.xxhash64(text))
    own = F.when(F.col(doc_id).isNotNull(), F.struct(F.col(doc_id).alias("id"), F.col("__hash").alias("hash")))
    first = (near_duplicates(docs.select(own.alias("own"), text), "own", text, shingle, max_bits)
             .where("own = component_id").select(F.col("own.id").alias(doc_id), F.col("own.hash").alias("__hash")).distinct())
    return (docs.join(first, [doc_id, "__hash"], "left_semi").dropDuplicates([doc_id, "__hash"])
            .unionByName(docs.where(F.col(doc_id).isNull())).drop("__hash"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of each document of a folder."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
