"""Search of benchmark passages in documents with an index per training shard.

Each slice of documents that a task holds is a shard. Its words become symbols,
and an FM-index over them answers backward searches of all benchmark windows by
ranks in a wavelet tree; sampled suffix positions tell where the windows occur.
Words that no benchmark text has cannot be part of an occurrence, so only runs of
benchmark words long enough for the shortest window enter the index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.llm.batches import append, extended, slices, without
from tierwell.session import run_folder
from tierwell.sources.tables import read_table

WINDOW = 13
BLOCK_BYTES = 8 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))
SPANS = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in
                                  ("first_word", "end_word", "start", "end")]), False)


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    return (text or "").encode().translate(_PLAIN).split()


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes, by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    n, step = len(rank), 1
    while True:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = new
        step *= 2
        if new[-1] == n - 1 or step >= n:
            return order


class FMIndex:
    """Backward search over positive symbols; all queries of a call run side by side."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_array(text)
        self.n = len(text)
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        row = last
        for bit in reversed(range(int(text.max()).bit_length() or 1)):
            ones = (row >> bit) & 1
            count = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, count, self.n - int(count[-1])))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.last = last
        self.sampled = order % sample == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column before ``end``."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            a, b = ones[start], ones[end]
            start, end = np.where(up, zeros + a, start - a), np.where(up, zeros + b, end - b)
        return end - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For a row of symbols each: its range of suffixes, empty if it doesn't occur."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.n)
        alive = np.flatnonzero((patterns < len(self.before) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(patterns)), alive)] = 0
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[alive, column]
            low[alive] = self.before[symbol] + self.rank(symbol, low[alive])
            high[alive] = self.before[symbol] + self.rank(symbol, high[alive])
            alive = alive[high[alive] > low[alive]]
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes, walking back to the next sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        todo = np.flatnonzero(~self.sampled[rows])
        while len(todo):
            symbol = self.last[rows[todo]]
            rows[todo] = self.before[symbol] + self.rank(symbol, rows[todo])
            steps[todo] += 1
            todo = todo[~self.sampled[rows[todo]]]
        return self.samples[self.sample_rank[rows]] + steps


class Phrases:
    """The windows of a block of benchmark items as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.names = [name for name, _ in items]
        self.words: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
        for item, (_, words) in enumerate(items):
            # 0: a word of no item; 1: a break between runs
            ids = [self.words.setdefault(w, len(self.words) + 2) for w in words]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                found[size][tuple(ids[i:i + size])].add(item)
        self.shortest = min(found, default=0)
        self.windows = [(size, np.array(list(rows), np.int64), [sorted(x) for x in rows.values()])
                        for size, rows in found.items()]

    def occurrences(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, int, list[int]]]:
        """Start positions in ``ids``, window size and items of each window that occurs."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        if not self.shortest or not long.any():
            return
        mark = np.zeros(len(ids) + 2, np.int8)
        mark[starts[long]] += 1
        mark[ends[long] + 1] -= 1
        at = np.flatnonzero(np.cumsum(mark[:len(ids)]))
        index = FMIndex(np.maximum(ids[at], 1))
        for size, patterns, items in self.windows:
            low, high = index.search(patterns)
            for i in np.flatnonzero(high > low):
                yield at[index.locate(np.arange(low[i], high[i]))], size, items[i]


def _blocks(benchmark: DataFrame, window: int, max_bytes: int) -> Iterator[tuple[Phrases, bool]]:
    """The benchmark in blocks of bounded size, read from Spark row by row, and whether each is the last."""
    block, size = [], 0
    for name, text in benchmark.toLocalIterator():
        if size >= max_bytes:
            yield Phrases(block, window), False
            block, size = [], 0
        block.append((name, words_of(text)))
        size += len(text or "")
    yield Phrases(block, window), True


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items``: where benchmark windows occur in each text.

    A window is ``window`` consecutive words of an item, or the whole of a shorter
    one. ``spans`` are merged runs of words inside any occurrence, with their code
    points (end exclusive), ready for removal. ``items`` are the ids of the items
    found, sorted as strings, each once. Null and empty texts have no words; an
    item without an id is searched but not listed. Other columns pass through,
    those named like a result are replaced.

    Each block of at most about ``block_bytes`` of benchmark text is sent to the
    tasks and searched in a pass of its own, which adds to the spans before it. The
    result of a pass is written before the next block is read, so that the driver
    holds one block, and removed once the pass after it is written too.
    """
    found = without(docs, ["n_words", "spans", "items"]).withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.array().cast(SPANS),
        "items": F.array().cast("array<string>")})
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col(item).cast("string"), F.col(item_text))
    earlier = None
    for phrases, last in _blocks(benchmark, window, block_bytes):
        shared = spark.sparkContext.broadcast(phrases)
        del phrases
        found = _search(found, shared, text)
        if not last:
            folder = run_folder(spark, "passages")
            found.write.parquet(folder)
            found = spark.read.schema(found.schema).parquet(folder)
            shared.destroy()
            if earlier:
                earlier.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(earlier, True)
            earlier = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return found


def _search(found: DataFrame, shared, text: str) -> DataFrame:
    kept = without(found, ["n_words", "spans", "items"])
    schema = extended(kept, [T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
                             T.StructField("items", T.ArrayType(T.StringType()))])
    found = found.select(*schema.names)
    n = len(kept.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in slices(batches, text):
            texts, earlier, items = (batch.column(i).to_pylist() for i in (text, n + 1, n + 2))
            counts, spans, items = _search_shard(phrases, texts, earlier, items)
            kinds = batch.schema
            yield append(batch.select(range(n)), schema, [
                pa.array(counts, pa.int64()), pa.array(spans, kinds.field(n + 1).type),
                pa.array(items, kinds.field(n + 2).type)])

    return found.mapInArrow(run, schema)


def _search_shard(phrases: Phrases, texts: list, spans: list, items: list) -> tuple[list, list, list]:
    """Word counts, merged spans and items of the texts of one shard."""
    parts, ends, at = [], [], 0
    for t in texts:
        words = words_of(t)
        words.append(b"")  # a break: no occurrence reaches into the next text
        parts.append(np.fromiter(map(phrases.words.get, words, repeat(0)), np.int64, len(words)))
        at += len(words)
        ends.append(at)
    ends = np.array(ends, np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    change = np.zeros(at + 1, np.int64)
    names: dict[int, set[str]] = defaultdict(set)
    for where, size, found in phrases.occurrences(np.concatenate(parts)):
        np.add.at(change, where, 1)
        np.add.at(change, where + size, -1)
        known = {phrases.names[i] for i in found} - {None}
        for row in np.unique(np.searchsorted(ends, where, "right")).tolist():
            names[row] |= known
    for row, old in enumerate(spans):
        for span in old:
            change[starts[row] + span["first_word"]] += 1
            change[starts[row] + span["end_word"]] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]])))
    merged: dict[int, list] = defaultdict(list)
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        row = int(np.searchsorted(ends, start, "right"))
        merged[row].append((start - int(starts[row]), end - int(starts[row])))
    for row, runs in merged.items():
        at = [m.span() for m in _WORD.finditer(texts[row].translate(_LOWER))]
        spans[row] = [{"first_word": a, "end_word": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in runs]
        items[row] = sorted({*items[row], *names[row]})
    return (ends - starts - 1).tolist(), spans, items


_LOWER = {c: c + 32 for c in range(65, 91)}


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_hit`` and ``contaminated`` to :func:`find_passages`.

    A document is contaminated if words inside occurrences are at least one in
    twenty of its words.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("long"),
                        lambda n, s: n + s["end_word"].cast("long") - s["first_word"].cast("long"))
    return (find_passages(without(docs, ["n_hit", "contaminated"]), benchmark).withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of each document of a folder by the folder's benchmark."""
    found = contamination(read_table(spark, folder, "documents", ["doc_id", "text"]),
                          read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "spans")
