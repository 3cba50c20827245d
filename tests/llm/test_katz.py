import math
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tierwell.llm import katz

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [""]


class Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.c, self.cc = Counter(), Counter()
        for t in texts:
            words = tokens(t)
            self.c.update(words)
            self.cc.update(zip(["", *words], words))
        spectrum = lambda counts: [len(counts), *(sum(v == r for v in counts.values()) for r in range(1, 7))]
        self.n = sum(self.c.values())
        self.model = katz.Model(self.n, spectrum(self.c), spectrum(self.cc))
        self.follow = defaultdict(list)
        for a, b in self.cc:
            self.follow[a].append(b)

        self.by_count = cache(lambda count: float(self.model.word(np.array([count]))[0]))
        self.sums = cache(lambda a: (sum(self.seen(a, b) for b in self.follow[a]), sum(map(self.p1, self.follow[a]))))

    def p1(self, w):
        return self.by_count(self.c[w])

    def seen(self, a, b):
        return float(self.model.pair_factor[min(self.cc[a, b], 6)]) * self.cc[a, b] / self.c[a]

    def p2(self, a, b):
        if not self.c[a]:
            return self.p1(b)
        total, alone = self.sums(a)
        keep = self.c[a] / (self.c[a] + 1) if total > 1 - 1e-9 else 1
        return keep * self.seen(a, b) if self.cc[a, b] else (1 - keep * total) / (1 - alone) * self.p1(b)


def check(rows, texts, plain):
    assert len(rows) == len(texts)
    for row in rows:
        words = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in plain.c for w in words), plain.n)
        base = sum(math.log10((plain.c[w] + 0.1) / (plain.n + 0.1 * (len(plain.c) + 1))) for w in words)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(sum(math.log10(plain.p2(a, b)) for a, b in zip(["", *words], words)), rel=1e-6)


def test_odd_rows_match_dictionaries_and_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(katz, "SHARD_BYTES", 200)
    texts = {1: "The cat sat on the mat", 2: None, 3: "", 4: "the cat sat", 5: "a b a b a b a b a b a b a b a b", 6: "unseen words\there",
             7: "the dog sat on the cat " * 50, 8: "é É e\n\nx"}
    docs = spark.createDataFrame([(i, t, i != 6, "x") for i, t in texts.items()], "doc_id long, text string, learn boolean, score string")
    plain = Plain([t for i, t in texts.items() if i != 6])
    check(katz.score(docs.repartition(3), "learn").collect(), texts, plain)
    for context in [*plain.c, "never"]:
        assert sum(plain.p2(context, w) for w in [*plain.c, "never"]) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "some text", False)], "doc_id long, text string, learn boolean")
    row, = katz.score(docs, "learn").collect()
    assert (row.n_known, row.train_tokens, row.score) == (0, 0, 0.0)
    assert katz.score(docs.limit(0), "learn").count() == 0


def test_stored_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    rows = katz.document_scores(spark, sf001).collect()
    assert {r.doc_id for r in rows if r.held_out} == held
    check(rows, texts, Plain([t for i, t in texts.items() if i not in held]))
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)
