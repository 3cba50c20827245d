"""Scores of whole texts under a word bigram model with Katz backoff.

Counts are discounted after Good and Turing, and what a context loses goes to the
words it wasn't seen with, by weights that make each context sum to one exactly.

Documents are packed into shards of a few million tokens. The n-gram tables are
partitioned by hash. A shard sends the distinct n-grams it holds to their
partitions, packed into arrays, and gets the totals over all shards back in the
same order; the same way it learns what the contexts of its words leave over. So
each n-gram moves once for a shard and not once for a token, and no table is
gathered in one place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.llm.batches import slices, stored
from tierwell.sources.tables import read_table

SHARD_BYTES = 16 << 20
DISCOUNTED = 5  # larger counts are taken as they are
_END = b""  # no word is empty
_SENT = "bucket int, shard long, n int, keys binary, counts binary"
_RECEIVED = "shard long, bucket int, totals binary, owner binary, stats array<long>"


def _pack(values: np.ndarray) -> bytes:
    """Compressed values, with the first bytes of all together, then the second ones, and so on."""
    if not len(values):
        return b""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, kind) -> np.ndarray:
    if not n:
        return np.zeros(0, kind)
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, decompressed_size=width * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).reshape(n)


def tokenised(docs: DataFrame, doc_id: str, text: str, learn: str) -> DataFrame:
    """One row a shard: its documents, their tokens as word numbers, and the hash of each word.

    Tokens are the words in lower-case ASCII and one end for each text.
    """
    import xxhash

    docs = docs.select(doc_id, text, learn)
    kind = docs.schema[0].dataType.simpleString()
    schema = (f"shard long, ids array<{kind}>, learn array<boolean>, sizes array<int>, n_tokens int, n_words int, "
              "tokens binary, words binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() << 32
        for batch in slices(batches, text, SHARD_BYTES):
            number: dict[bytes, int] = defaultdict()
            number.default_factory = number.__len__
            number[_END]  # the end is word zero
            parts, sizes = [], []
            for value in batch.column(1).to_pylist():
                words = (value or "").encode().lower().split()
                words.append(_END)
                parts.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
                sizes.append(len(words))
            tokens = np.concatenate(parts)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number))
            n = [0, batch.num_rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.ListArray.from_arrays(pa.array(n, pa.int32()), batch.column(0)),
                 pa.ListArray.from_arrays(pa.array(n, pa.int32()), batch.column(2)), pa.array([sizes], pa.list_(pa.int32())),
                 pa.array([len(tokens)], pa.int32()), pa.array([len(number)], pa.int32()),
                 pa.array([_pack(tokens)], pa.binary()), pa.array([_pack(hashes)], pa.binary())],
                names=["shard", "ids", "learn", "sizes", "n_tokens", "n_words", "tokens", "words"])
            shard += 1

    return docs.mapInArrow(run, schema)


class Shard:
    """The tokens of a shard and its distinct n-grams."""

    def __init__(self, row: dict):
        self.row = row
        self.tokens = _unpack(row["tokens"], row["n_tokens"], np.uint32).astype(np.int64)
        self.words = _unpack(row["words"], row["n_words"], np.uint64)
        self.learn = np.repeat(np.array(row["learn"], bool), row["sizes"])
        # Each text starts behind an end.
        self.pairs = np.concatenate([[0], self.tokens[:-1]]) * len(self.words) + self.tokens

    def bigrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (context, word) pairs by hash, their hashes, counts to learn, and each token's pair."""
        pairs, inverse = np.unique(self.pairs, return_inverse=True)
        first, second = self.words[pairs // len(self.words)], self.words[pairs % len(self.words)]
        mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return pairs, mixed, np.bincount(inverse, self.learn, len(pairs)), inverse

    def requests(self, keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
        """What goes to each partition of a table: sorted keys and their values."""
        at, order = _places(keys, buckets)
        # Sorted keys lie close together, so their distances pack better.
        rows = [(b, self.row["shard"], int(j - i), _pack(np.diff(keys[order[i:j]], prepend=np.uint64(0))), _pack(values[order[i:j]]))
                for b, (i, j) in enumerate(zip(at, at[1:])) if j > i]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "shard", "n", "keys", "counts"])


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the keys of each partition lie in the sorted order, and that order."""
    order = np.argsort(keys)
    width = (1 << 64) // buckets
    return np.append(np.searchsorted(keys[order], np.array([b * width for b in range(buckets)], np.uint64)), len(keys)), order


def totals(sent: DataFrame, columns: int = 1, answer: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Sum the values of equal keys over all shards and answer each shard in its own order.

    The answer for a key is its sum, or what ``answer`` makes of its sums.

    One shard of each key is marked as its owner. ``stats`` has the number of keys
    with a sum and how many have the sums 1, 2, ..., once for each partition.
    """

    def run(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        keys = [np.cumsum(_unpack(k.as_py(), n, np.uint64), dtype=np.uint64) for k, n in zip(table["keys"], sizes)]
        values = np.concatenate([_unpack(v.as_py(), n * columns, np.float64).reshape(n, columns)
                                 for v, n in zip(table["counts"], sizes)])
        _, first, inverse = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        whole = np.stack([np.bincount(inverse, values[:, c]) for c in range(columns)], axis=1)
        owner = np.zeros(len(inverse), np.uint8)
        owner[first] = 1
        counts = np.bincount(np.minimum(whole[:, 0], DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
        stats = [int((whole[:, 0] > 0).sum()), *counts[1:DISCOUNTED + 2].tolist()]
        whole = answer(whole) if answer else whole[:, 0]
        ends = np.cumsum([0, *sizes])
        cut = list(zip(ends, ends[1:]))
        return pa.table([
            table["shard"], table["bucket"], pa.array([_pack(whole[inverse[a:b]]) for a, b in cut], pa.binary()),
            pa.array([_pack(owner[a:b]) for a, b in cut], pa.binary()),
            pa.array([stats if i == 0 else [0] * len(stats) for i in range(len(cut))], pa.list_(pa.int64()))],
            names=["shard", "bucket", "totals", "owner", "stats"])

    return sent.groupBy("bucket").applyInArrow(run, _RECEIVED)


def _received(rows: pa.Table, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The totals and owner marks for ``keys`` from the answers of all partitions."""
    at, order = _places(keys, buckets)
    whole, owner = np.zeros(len(keys)), np.zeros(len(keys), bool)
    for bucket, data, mine in zip(*(rows[c].to_pylist() for c in ("bucket", "totals", "owner"))):
        part = order[at[bucket]:at[bucket + 1]]
        whole[part] = _unpack(data, len(part), np.float64)
        owner[part] = _unpack(mine, len(part), np.uint8) == 1
    return whole, owner


def backoffs(sums: np.ndarray) -> np.ndarray:
    """What scales single words behind a context, from the shares of its pairs and what their words have alone.

    Negative, and for a share of one, where the pairs leave nothing over.
    """
    left = 1 - sums[:, 0]
    return np.where(left < 1e-9, -1.0, left) / np.maximum(1 - sums[:, 1], 1e-12)


def discounts(spectrum: list[int]) -> np.ndarray:
    """The factor for counts 0 to :data:`DISCOUNTED`, then 1, from how many n-grams have each count.

    Where there are too few counts for a Good-Turing estimate between zero and one,
    half an occurrence is taken off instead.
    """
    k, factor = DISCOUNTED, [0.0]
    common = (k + 1) * spectrum[k] / spectrum[0] if spectrum[0] else 1.0
    for r in range(1, k + 1):
        found = -1.0
        if spectrum[r - 1] and common < 1:
            found = ((r + 1) * spectrum[r] / spectrum[r - 1] / r - common) / (1 - common)
        factor.append(found if 0 < found < 1 else (r - 0.5) / r)
    return np.array([*factor, 1.0])


class Model:
    """The parts of the model that are the same for all shards."""

    def __init__(self, tokens: int, words: list[int], pairs: list[int] | None = None, kept: float | None = None):
        self.tokens, self.distinct = tokens, words[0]
        self.word_factor = discounts(words[1:])
        self.pair_factor = discounts(pairs[1:]) if pairs else None
        # At least one token's share is left for unknown words.
        low = sum(r * n * (1 - self.word_factor[r]) for r, n in enumerate(words[1:DISCOUNTED + 1], 1))
        left = low / tokens if tokens else 1.0
        self.unknown = max(left, 1 / (tokens + 1))
        self.scale = (1 - self.unknown) / (1 - left) if left < 1 else 0.0

    def word(self, count: np.ndarray) -> np.ndarray:
        """The probability of words by their counts; all unknown words share one."""
        factor = self.word_factor[np.minimum(count, DISCOUNTED + 1).astype(np.int64)]
        return np.where(count > 0, self.scale * factor * count / max(self.tokens, 1), self.unknown)

    def pair(self, count: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The discounted probability of pairs by their counts and those of their contexts."""
        return self.pair_factor[np.minimum(count, DISCOUNTED + 1).astype(np.int64)] * count / np.maximum(context, 1)


def score(docs: DataFrame, learn: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score each whole text by a model learnt from the rows where the column ``learn`` is true.

    Returns (document, n_tokens, n_known, train_tokens, base_score, score), with log10
    probabilities. ``base_score`` is that of single words with a tenth added to each
    count. A null or empty text is a lone end. Repeated rows count as often as they
    occur; with nothing to learn from, all words are unknown.
    """
    spark = docs.sparkSession
    shards = stored(spark, tokenised(docs, doc_id, text, learn), "shards")
    buckets = max(1, shards.count())

    def sent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(batch.slice(i, 1).to_pylist()[0])
                counts = np.bincount(shard.tokens, shard.learn, len(shard.words))
                yield from shard.requests(shard.words, counts, buckets).to_batches()

    def sent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(batch.slice(i, 1).to_pylist()[0])
                _, keys, counts, _ = shard.bigrams()
                yield from shard.requests(keys, counts, buckets).to_batches()

    def summed(answers: DataFrame) -> list[int]:
        row = answers.agg(*(F.sum(F.col("stats")[i]) for i in range(DISCOUNTED + 2))).first()
        return [int(x or 0) for x in row]

    words = stored(spark, totals(shards.mapInArrow(sent_words, _SENT)), "words")
    pairs = stored(spark, totals(shards.mapInArrow(sent_pairs, _SENT)), "pairs")
    learnt = shards.select(F.explode(F.arrays_zip("learn", "sizes")).alias("d")).where("d.learn")
    model = Model(int(learnt.agg(F.sum("d.sizes")).first()[0] or 0), summed(words), summed(pairs))
    answers = words.withColumn("kind", F.lit(0)).unionByName(pairs.withColumn("kind", F.lit(1))).drop("stats")

    def known(left: pa.Table, right: pa.Table) -> tuple:
        """A shard with the counts of its words and pairs."""
        shard = Shard(left.to_pylist()[0])
        kind = right["kind"].to_numpy()
        count, _ = _received(right.filter(pa.array(kind == 0)), shard.words, buckets)
        distinct, keys, _, inverse = shard.bigrams()
        both, owner = _received(right.filter(pa.array(kind == 1)), keys, buckets)
        return shard, count, distinct // len(shard.words), distinct % len(shard.words), both, owner, inverse

    def sent_sums(left: pa.Table, right: pa.Table) -> pa.Table:
        """For each context the discounted share of the pairs that this shard owns, and what their words have alone."""
        shard, count, first, second, both, owner, _ = known(left, right)
        mine = owner & (both > 0)
        sums = np.stack([np.bincount(first[mine], weight[mine], len(count)) for weight in (
            model.pair(both, count[first]), model.word(count[second]))], axis=1)
        return shard.requests(shard.words, sums, buckets)

    grouped = shards.groupBy("shard")
    sums = stored(spark, totals(grouped.cogroup(answers.groupBy("shard")).applyInArrow(sent_sums, _SENT), 2, backoffs), "sums")
    answers = answers.unionByName(sums.withColumn("kind", F.lit(2)).drop("stats"))
    kind = docs.schema[doc_id].dataType.simpleString()

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        shard, count, first, second, both, _, inverse = known(left, right)
        backoff, _ = _received(right.filter(pa.array(right["kind"].to_numpy() == 2)), shard.words, buckets)
        # A context whose pairs are all frequent loses nothing; it gives up the share of one occurrence.
        keep = np.where(backoff < 0, count / (count + 1), 1.0)
        backoff = np.where(count == 0, 1.0, np.where(backoff < 0, -backoff / (count + 1), backoff))
        chance = np.where(both > 0, keep[first] * model.pair(both, count[first]), backoff[first] * model.word(count[second]))
        base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
        sizes = np.array(shard.row["sizes"])
        starts = np.cumsum(sizes) - sizes
        n = len(sizes)
        add = lambda values: pa.array(np.add.reduceat(values, starts))
        return pa.table([left["ids"].combine_chunks().flatten(), pa.array(sizes.astype(np.int64)),
                         add((count[shard.tokens] > 0).astype(np.int64)), pa.array(np.full(n, model.tokens)),
                         add(base[shard.tokens]), add(np.log10(chance)[inverse])],
                        names=[doc_id, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return grouped.cogroup(answers.groupBy("shard")).applyInArrow(
        scored, f"`{doc_id}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of a folder's documents by a model learnt from nine tenths of them."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    docs = read_table(spark, folder, "documents", ["doc_id", "text"]).withColumn("learn", F.coalesce(part != 0, F.lit(False)))
    return score(docs, "learn").select("doc_id", F.coalesce(part == 0, F.lit(True)).alias("held_out"), "n_tokens", "n_known",
                                       "train_tokens", "base_score", "score")
