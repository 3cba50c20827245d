import math
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tierwell.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(docs, target, longest=1, percent=10, min_words=20):
    def features(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 10000 for run in runs]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    have = Counter(b for _, _, buckets in found for b in buckets)
    want = Counter(b for text in target for b in features(text)[1])
    s, t = sum(have.values()), sum(want.values())
    rows = []
    for doc_id, words, buckets in found:
        weight = sum(math.floor(1000 * math.log((want[b] + 1) * (s + 10000) / ((have[b] + 1) * (t + 10000)))) for b in buckets)
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    order = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = {r[:4]: i for i, r in enumerate(order[:percent * len(order) // 100], 1)}
    return sorted((*r[:4], rank.get(r[:4])) for r in rows if r[0] is not None)


def drawn(docs, target, longest=1, **how):
    gain = resampling.gains(resampling.bucket_counts(docs, longest=longest), resampling.bucket_counts(target, longest=longest))
    found = resampling.draw(resampling.weigh(docs, gain, longest=longest), **how)
    assert found.where("doc_id IS NULL").count() == docs.where("doc_id IS NULL").count()
    return sorted(tuple(r) for r in found.where("doc_id IS NOT NULL").select("doc_id", "n_features", "weight", "score", "rank").collect())


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_python(spark, longest):
    texts = [None, "", "#!", "Été ÀB ab", *(" ".join(f"w{i % 7}x{k % (i + 2)}" for k in range(i)) for i in range(1, 90)), "long word " * 30_000]
    docs = [(i, text) for i, text in enumerate(texts)] + [(None, "w1x1 " * 30)]
    target = [None, "", "w1x1 w2x2 word", "w3x3 Word long"]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, rank string")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (10, 100):
        assert drawn(table, goal, longest, percent=percent) == brute(docs, target, longest, percent)


def test_wrong_brackets_are_widened_and_ties_go_to_smaller_ids(spark):
    # 3,000 rows of one score between two smaller groups, under a sketch too coarse to hit their ends.
    scores = [*range(500), *[1000] * 3000, *range(2000, 2500)]
    rows = spark.createDataFrame([(i * 7 % 4001, s, 20) for i, s in enumerate(scores)], "doc_id long, score long, n_words long")
    order = sorted(rows.collect(), key=lambda r: (-r.score, r.doc_id))
    for percent in (1, 12, 13, 50, 88, 99):
        rank = {r.doc_id: r.rank for r in resampling.draw(rows, percent, accuracy=5).collect()}
        assert [rank[r.doc_id] for r in order] == [i if i <= 40 * percent else None for i in range(1, 4001)]


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(5, 9, 20)] * 40 + [(None, 9, 20)] * 60, "doc_id long, score long, n_words long")
    ranks = [r.rank for r in resampling.draw(rows, 50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 51)) and len(ranks) == 100
    assert resampling.draw(rows.limit(0)).count() == 0
    assert resampling.draw(rows.limit(9)).where("rank IS NOT NULL").count() == 0
    assert resampling.bucket_counts(spark.createDataFrame([], "text string")).sum() == 0


def test_stored_documents(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).collect()
    got = sorted(tuple(r) for r in resampling.document_draw(spark, sf001).collect())
    assert got == brute([(d.doc_id, d.text) for d in read("documents")], [b.text for b in read("benchmark")])
