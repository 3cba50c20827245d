"""Removal of lines that many documents repeat.

Two Bloom filters hold the line hashes seen once and seen twice. Tasks report the
bits that their lines set, the filters are merged segment by segment, and only
lines that the twice-seen filter knows are shuffled for the exact count. The
filters have a fixed size: with more lines than they can tell apart, more lines
are counted exactly, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.llm.batches import append, extended, slices, stored, without
from tierwell.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
FILTER_BITS = 1 << 28
SEGMENT_BITS = 1 << 20
_FLUSH = 1 << 21
_BLANK = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The digest of a line without outer white space and in lower-case ASCII, None if it is short."""
    import xxhash

    key = line.strip(_BLANK).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _keys(text: str | None, min_chars: int) -> set[bytes]:
    return {line_key(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}


def filter_bits(keys: np.ndarray, size: int = FILTER_BITS) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each 64-bit key in a filter of ``size`` bits (a power of two)."""
    last = np.uint64(size - 1)
    return keys & last, (keys >> np.uint64(32)) & last


def line_hashes(text: str | None, min_chars: int = MIN_CHARS) -> np.ndarray:
    """A 64-bit hash of each different line of a text."""
    return np.frombuffer(b"".join(_keys(text, min_chars)), np.uint64)[::2]


def twice_seen(docs: DataFrame, text: str = "text",
               hashes: Callable[[str | None], np.ndarray] = line_hashes) -> np.ndarray:
    """A Bloom filter, packed into bytes, of the ``hashes`` that all texts together have more than once.

    It knows each repeated one for certain and few others. Merging is bitwise:
    what is once-seen on both sides, or twice-seen on either, is twice-seen.
    """
    schema = T.StructType([T.StructField("segment", T.IntegerType()), T.StructField("once", T.BinaryType()),
                           T.StructField("twice", T.BinaryType())])

    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        keys, count = np.unique(np.concatenate(found), return_counts=True)
        once, twice = (np.unique(np.concatenate(filter_bits(k))) for k in (keys, keys[count > 1]))
        edges = np.arange(0, FILTER_BITS + 1, SEGMENT_BITS, dtype=np.uint64)
        cut = [np.searchsorted(bits, edges) for bits in (once, twice)]
        parts = [[(bits[a:b] % np.uint64(SEGMENT_BITS)).astype(np.uint32).tobytes() for a, b in zip(at, at[1:])]
                 for bits, at in zip((once, twice), cut)]
        full = [i for i, part in enumerate(parts[0]) if part]
        return pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), *(pa.array([part[i] for i in full], pa.binary()) for part in parts)],
            names=schema.names)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for batch in slices(batches, text):
            found.extend(map(hashes, batch.column(text).to_pylist()))
            if sum(map(len, found)) >= _FLUSH:
                yield rows(found)
                found = []
        if sum(map(len, found)):
            yield rows(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([b""], pa.binary()),
                 pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())], names=schema.names)

        segment, once, twice = None, None, None
        for batch in batches:
            for number, one, two in zip(*(c.to_pylist() for c in batch.columns)):
                if number != segment:
                    if segment is not None:
                        yield result()
                    segment, once, twice = number, np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
                bits = np.frombuffer(one, np.uint32)
                twice[bits[once[bits]]] = True
                once[bits] = True
                twice[np.frombuffer(two, np.uint32)] = True
        if segment is not None:
            yield result()

    merged = (docs.select(text).mapInArrow(report, schema).repartition("segment")
              .sortWithinPartitions("segment").mapInArrow(merge, schema))
    packed = np.zeros(FILTER_BITS // 8, np.uint8)
    width = SEGMENT_BITS // 8
    for row in merged.select("segment", "twice").collect():  # FILTER_BITS / 8 bytes at most
        packed[row.segment * width:(row.segment + 1) * width] = np.frombuffer(row.twice, np.uint8)
    return packed


def knows(packed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a packed filter has all bits of each key."""
    hit = np.ones(len(keys), bool)
    for bit in filter_bits(keys):
        hit &= (packed[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return hit


def suspected_lines(docs: DataFrame, packed: np.ndarray, doc_id: str = "doc_id", text: str = "text",
                    min_chars: int = MIN_CHARS) -> DataFrame:
    """(document, line key) of the lines that the twice-seen filter knows, once a row of ``docs``."""
    docs = docs.select(doc_id, text).where(F.col(doc_id).isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(packed)
    schema = T.StructType([docs.schema[0], T.StructField("key", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, text):
            found = [list(_keys(value, min_chars)) for value in batch.column(1).to_pylist()]
            digests = [key for keys in found for key in keys]
            if not digests:
                continue
            hit = knows(known, np.frombuffer(b"".join(digests), np.uint64)[::2])
            rows = np.repeat(np.arange(len(found)), [len(keys) for keys in found])[hit]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([digests[i] for i in np.flatnonzero(hit)], pa.binary())],
                names=schema.names)

    return docs.mapInArrow(run, schema)


def kept_lines(text: str | None, drop: Iterable[bytes], min_chars: int = MIN_CHARS) -> tuple[str, int]:
    """The text without the lines whose keys are in ``drop``, and their number."""
    drop = set(drop)
    lines = (text or "").encode().split(b"\n")
    kept = [line for line in lines if line_key(line, min_chars) not in drop] if drop else lines
    return b"\n".join(kept).decode(), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Take lines that at least ``min_documents`` documents have from all but the one with the largest id.

    Lines are compared without outer white space and regardless of the case of A-Z;
    those under ``min_chars`` code points stay. ``text`` is replaced by the lines
    left, ``n_lines`` counts the lines before and ``n_dropped`` those taken away.
    Rows with the same id are one document. A row without an id takes no part and
    keeps its lines; a null text stays null and counts as one empty line. Other
    columns pass through; those named like the two counts are replaced.
    """
    docs = without(docs, ["n_lines", "n_dropped"])
    spark = docs.sparkSession
    found = stored(spark, suspected_lines(
        docs, twice_seen(docs, text, lambda t: line_hashes(t, min_chars)), doc_id, text, min_chars), "lines")
    # Counting (line, document) pairs first spreads a line that most documents have over many tasks.
    # The counts are stored, as an aggregate below the join would keep such a line in one task there.
    holders = stored(spark, found.distinct().groupBy("key").agg(F.count("*").alias("__n"), F.max(doc_id).alias("__last"))
                     .where(F.col("__n") >= min_documents), "holders")
    drops = (found.join(holders, "key").where(F.col(doc_id) != F.col("__last"))
             .groupBy(doc_id).agg(F.collect_set("key").alias("__drop")))
    joined = docs.join(drops, doc_id, "left").select(*(f"`{c}`" for c in docs.columns), "__drop")
    schema = extended(docs, [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = batch.column(at).to_pylist()
            totals = [(value or "").count("\n") + 1 for value in texts]
            dropped = [0] * len(texts)
            for i, drop in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if drop:
                    texts[i], dropped[i] = kept_lines(texts[i], drop, min_chars)
            batch = batch.select(range(batch.num_columns - 1)).set_column(
                at, text, pa.array(texts, batch.schema.field(at).type))
            yield append(batch, schema, [pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())])

    return joined.mapInArrow(run, schema)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the lines left for each document of a folder."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
