"""Removal of long byte strings that occur more than once, found with suffix arrays.

Anchors are chosen by content, so that each string of the given length holds one
and equal strings hold the same. Only around anchors that occur twice can a string
repeat. The distinct surroundings of such anchors, the strings that share one, are
brought together by anchor and form shards. Each shard gets its suffix array by induced sorting, and the
common prefix of every suffix with its neighbours tells which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.llm.batches import append, extended, slices, stored, without
from tierwell.llm.repeated_lines import knows, twice_seen
from tierwell.sources.tables import read_table

LENGTH = 200
GRAM = 32
SHARD_BYTES = 4 << 20
ARRAY_BYTES = 1 << 20
BLOCK_BYTES = 1 << 20


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams that are the least of a string of ``length`` bytes, the first one of equals.

    Each string has one. Returns the hash of every such gram, and where the first
    string that has it starts and the one behind the last.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, factor, step = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while step < GRAM:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor, step = factor * factor % (1 << 64), 2 * step
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    place = np.arange(len(hashes), dtype=np.uint64)
    at = _least((hashes >> np.uint64(32) << np.uint64(32)) | place, length - GRAM + 1).astype(np.uint32)
    edges = np.flatnonzero(np.diff(at)) + 1
    first = np.concatenate([[0], edges])
    return hashes[at[first]], first, np.append(edges, len(at))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix array of bytes by induced sorting.

    Suffixes are smaller or larger than the next one; those smaller behind a larger
    one are leftmost-smaller (LMS). A first pass orders the substrings between LMS
    positions, whose ranks form a text of a third of the length at most. The order
    of its suffixes is that of the LMS suffixes, from which a second pass induces all.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    # Types from the end: equal neighbours have the type of what follows them.
    change = np.full(n, -1, np.int8)
    change[:-1] = (text[1:] > text[:-1]).view(np.int8) - (text[1:] < text[:-1]).view(np.int8)
    last = np.where(change != 0, np.arange(n, dtype=np.int32), np.int32(n - 1))
    smaller = change[np.minimum.accumulate(last[::-1])[::-1]] > 0
    lms = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    order = _induce(text, smaller, lms)
    if len(lms) > 1:
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        lms_order = order[is_lms[order]]
        names = _names(text, lms, lms_order)
        order = _induce(text, smaller, lms[_rank_order(names)])
    return order


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Order all suffixes from LMS suffixes in order, one first byte at a time."""
    start, large, small = ([[] for _ in range(256)] for _ in range(3))
    _give(text, lms, start)
    if not smaller[-1]:
        _give(text, np.array([len(text) - 1], np.int32), large)

    def induce(at: np.ndarray, size: bool, buckets: list[list[np.ndarray]]) -> None:
        before = at[at > 0] - 1
        _give(text, before[smaller[before] == size], buckets)

    def drain(bucket: list[np.ndarray], size: bool, buckets: list[list[np.ndarray]]) -> None:
        done = 0
        while done < len(bucket):  # grows while equal bytes run on
            part, done = np.concatenate(bucket[done:]), len(bucket)
            induce(part, size, buckets)

    for byte in range(256):
        drain(large[byte], False, large)
        for part in start[byte]:
            induce(part, False, large)
    result = []
    for byte in reversed(range(256)):  # from the last suffix of each bucket to its first
        drain(small[byte], True, small)
        result += small[byte]
        if large[byte]:
            part = np.concatenate(large[byte])[::-1]
            induce(part, True, small)
            result.append(part)
    return np.concatenate(result)[::-1]


def _give(text: np.ndarray, at: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append positions to the buckets of their bytes, in order."""
    if len(at):
        first = text[at]
        order = np.argsort(first, kind="stable")
        at, first = at[order], first[order]
        edges = [0, *(np.flatnonzero(np.diff(first)) + 1).tolist(), len(at)]
        for i, j in zip(edges, edges[1:]):
            buckets[first[i]].append(at[i:j])


def _names(text: np.ndarray, lms: np.ndarray, lms_order: np.ndarray) -> np.ndarray:
    """The rank of each LMS substring; equal ones share it."""
    end = np.append(lms[1:], len(text) - 1)
    at = np.searchsorted(lms, lms_order)
    size = end[at] - lms_order + 1
    same = size[1:] == size[:-1]
    same &= lms_order[1:] + size[1:] <= len(text)
    # The last substring ends with the text and equals no other.
    same &= (at[1:] != len(lms) - 1) & (at[:-1] != len(lms) - 1)
    todo, offset = np.flatnonzero(same), 0
    while len(todo):
        equal = text[lms_order[todo] + offset] == text[lms_order[todo + 1] + offset]
        same[todo[~equal]] = False
        offset += 1
        todo = todo[equal]
        todo = todo[size[todo] > offset]
    names = np.empty(len(lms), np.int64)
    names[at] = np.concatenate([[0], np.cumsum(~same)])
    return names


def _rank_order(rank: np.ndarray) -> np.ndarray:
    """The order of the suffixes of the text of names, each round sorting by twice as many of them."""
    n, step = len(rank), 1
    while n:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


def repeated_starts(text: np.ndarray, left: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Where strings of ``length`` bytes start that the text has elsewhere too.

    ``left`` is how many bytes follow each position before its part of the text
    ends. A suffix is only compared with the one in front for ``length`` equal bytes:
    how much longer their common prefix is doesn't change what repeats.
    """
    order = suffix_array(text)
    order = order[left[order] >= length]
    here, front = order[1:], order[:-1]
    eight = np.ndarray(max(0, len(text) - 7), np.uint64, np.ascontiguousarray(text), strides=(1,))
    for offset in (*range(0, length - 8, 8), length - 8):
        equal = eight[here + offset] == eight[front + offset]
        here, front = here[equal], front[equal]
    found = np.zeros(len(text), bool)
    found[here] = found[front] = True
    return found


def _blocks(data: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """(offset, bytes) of parts of a text that together have each string of ``length`` bytes once."""
    for offset in range(0, max(0, len(data) - length + 1), BLOCK_BYTES):
        yield offset, data[offset:offset + BLOCK_BYTES + length - 1]


def _anchor_hashes(data: bytes, length: int) -> np.ndarray:
    """The hash of each anchor of a text; of many equal ones in a row two are left."""
    found = [np.zeros(0, np.uint64)]
    for _, block in _blocks(data, length):
        hashes, _, _ = anchors(block, length)
        again = hashes[1:] == hashes[:-1]
        found.append(hashes[np.concatenate([[True] * min(2, len(hashes)), ~(again[1:] & again[:-1])])])
    return np.concatenate(found)


def _surroundings(data: bytes, packed: np.ndarray, length: int) -> Iterator[tuple[int, int, bytes, int]]:
    """(hash, start, bytes, reach) of the strings that have a suspected anchor.

    Where a short pattern runs on, as in a line of dashes, the same surroundings follow
    each other. They are given once, with how far behind ``start`` the last ones start.
    """
    for offset, block in _blocks(data, length):
        hashes, first, end = anchors(block, length)
        hit = knows(packed, hashes)
        held, start, part, last, until = None, 0, b"", 0, 0
        for key, a, b in zip(hashes[hit].view(np.int64).tolist(), first[hit].tolist(), end[hit].tolist()):
            if key != held or a != until or block[a:b + length - 1] != part:
                if held is not None:
                    yield held, offset + start, part, last - start
                held, start, part = key, a, block[a:b + length - 1]
            last, until = a, b
        if held is not None:
            yield held, offset + start, part, last - start


def repeats(found: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(place, runs): for distinct surroundings, the runs (start, end) of bytes that occur elsewhere too.

    ``found`` has ``anchor``, ``place`` (a hash of the bytes), ``bytes`` and how often
    they occur, ``n``.
    """
    shards = max(1, found.count() * 2 * length // shard_bytes)

    def run(table: pa.Table) -> pa.Table:
        parts, counts = [p.as_py() for p in table["bytes"]], table["n"].to_numpy()
        anchor = table["anchor"].to_numpy()
        _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
        runs: list[list[tuple[int, int]]] = [[(0, len(p))] if n > 1 and len(p) >= length else [] for p, n in zip(parts, counts)]
        # Whole repeats are settled; of the others those with company need an array, anchor by anchor.
        lone = np.zeros(len(size), bool)
        lone[group[counts == 1]] = True
        rows = np.flatnonzero(lone[group] & (size[group] > 1))
        rows = rows[np.argsort(group[rows], kind="stable")]
        block = np.cumsum([len(parts[i]) for i in rows]) // ARRAY_BYTES
        new_group = np.flatnonzero(np.diff(group[rows])) + 1
        cuts = new_group[np.diff(block[np.append(0, new_group)]) > 0] if len(new_group) else new_group
        for some in np.split(rows, cuts) if len(rows) else ():
            text = np.frombuffer(b"".join(parts[i] for i in some), np.uint8)
            sizes = np.array([len(parts[i]) for i in some], np.int32)
            ends = np.cumsum(sizes, dtype=np.int32)
            starts = repeated_starts(text, np.repeat(ends, sizes) - np.arange(len(text), dtype=np.int32), length)
            for i, end, width in zip(some.tolist(), ends.tolist(), sizes.tolist()):
                if counts[i] == 1:
                    runs[i] = _covered(starts[end - width:end], length)
        keep = [i for i, r in enumerate(runs) if r]
        return pa.table([table["place"].take(pa.array(keep, pa.int64())),
                         pa.array([[{"start": a, "end": b} for a, b in runs[i]] for i in keep],
                                  pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], names=["place", "runs"])

    return (found.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
            .applyInArrow(run, "place long, runs array<struct<start:int,end:int>>"))


def _covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Runs of bytes covered by strings at the marked starts; touching runs are one."""
    change = np.zeros(len(starts) + length + 1, np.int64)
    at = np.flatnonzero(starts)
    np.add.at(change, at, 1)
    np.add.at(change, at + length, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def cut_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Take away each byte of a string of ``length`` bytes that also starts anywhere else.

    Adds ``kept`` (the bytes left, which may cut a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``. Strings lie within one text and are judged on the
    input. Null texts are empty; repeated rows are repeats of each other. Other
    columns pass through; those named like a result are replaced.
    """
    import xxhash

    docs = without(docs, ["kept", "n_bytes", "n_removed", "n_spans", "__key", "__runs"])
    spark = docs.sparkSession
    packed = spark.sparkContext.broadcast(twice_seen(docs, text, lambda t: _anchor_hashes((t or "").encode(), length)))

    kinds = {"key": "long", "start": "int", "anchor": "long", "place": "long", "bytes": "binary", "reach": "int"}

    def places(*wanted: str) -> DataFrame:
        """The surroundings of suspected anchors in all texts, with the ``wanted`` columns."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            signed = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            for batch in slices(batches, text, 1 << 20):
                rows = [(key, start, anchor, xxhash.xxh3_64_intdigest(part), part, reach)
                        for data in ((t or "").encode() for t in batch.column(0).to_pylist())
                        for key in (xxhash.xxh64_intdigest(data, 42),)
                        for anchor, start, part, reach in _surroundings(data, packed.value, length)]
                if rows:
                    found = dict(zip(kinds, zip(*rows)))
                    yield pa.RecordBatch.from_arrays(
                        [signed(found[c]) if c in ("key", "place") else
                         pa.array(found[c], {"start": pa.int32(), "anchor": pa.int64(), "bytes": pa.binary(), "reach": pa.int32()}[c])
                         for c in wanted], names=list(wanted))

        return docs.select(text).mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in wanted))

    distinct = places("anchor", "place", "bytes", "reach").groupBy("anchor", "place").agg(
        F.sum(F.when(F.col("reach") > 0, 2).otherwise(1)).alias("n"), F.first("bytes").alias("bytes"))
    runs = stored(spark, repeats(stored(spark, distinct, "surroundings"), length), "repeats")
    where = places("key", "start", "place", "reach").distinct()  # copies of a text share their places
    # Surroundings that follow each other repeat as a whole, so they are one run up to the end of the last.
    spans = where.join(runs, "place").select("key", F.transform("runs", lambda r: F.struct(
        (r["start"] + F.col("start")).alias("start"), (r["end"] + F.col("start") + F.col("reach")).alias("end"))).alias("runs"))
    spans = spans.groupBy("key").agg(F.flatten(F.collect_list("runs")).alias("__runs")).withColumnRenamed("key", "__key")
    joined = docs.withColumn("__key", F.xxhash64(text)).join(spans, "__key", "left").select(
        *(f"`{c}`" for c in docs.columns), "__runs")
    schema = extended(docs, [T.StructField("kept", T.BinaryType()), *(
        T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows = []
            for value, runs in zip(batch.column(text).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                data, left, at, n = (value or "").encode(), [], 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in runs or ()):
                    if start > at or not n:
                        left.append(data[at:start])
                        n += 1
                    at = max(at, end)
                kept = b"".join([*left, data[at:]])
                rows.append((kept, len(data), len(data) - len(kept), n))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield append(batch.select(range(batch.num_columns - 1)), schema,
                         [pa.array(c, k) for c, k in zip(zip(*rows), kinds)])

    return joined.mapInArrow(cut, schema)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of a folder without repeated passages."""
    return cut_repeats(read_table(spark, folder, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
