import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tierwell.llm import repeated_passages as r


def brute(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[i:i + length]) for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        end = 0
        for i in range(len(d) - length + 1):
            if seen[hash(d[i:i + length])] > 1:
                gone[max(i, end):i + length] = True
                end = i + length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return out


@pytest.mark.parametrize("kinds", [1, 2, 4, 200])
def test_suffix_arrays_match_sorting(kinds):
    rng = np.random.default_rng(kinds)
    for n in (1, 2, 3, 10, 57, 400):
        for _ in range(20):
            text = rng.integers(0, kinds, n).astype(np.uint8)
            data = text.tobytes()
            assert r.suffix_array(text).tolist() == sorted(range(n), key=lambda i: data[i:])


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in r.cut_repeats(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == brute(texts)


def test_odd_rows(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choice("alpha beta gamma délta ε zeta".split()) + str(rng.randrange(999)) for _ in range(n))
    passage, long = words(40), words(900)
    texts = [None, "", "short", passage[:150], passage[:150], words(30) + passage + words(9), passage, passage[10:] + words(80),
             "x" * 1000, "ab" * 300, long, long, long[:3000] + "#" + long[3001:], long + words(5) + long[:230], words(200)]
    texts += [long[:k] + "edit" + long[k:] for k in range(100, 4000, 450)]
    texts += [passage[:199], "q" + passage[:199], passage[:200]]
    check(spark, texts)
    assert r.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_patterns_that_run_on(spark):
    check(spark, ["-" * 1_100_000 + "end", "-" * 200, "=" * 200, "=" * 199, "+" * 201, "a" + "- " * 2000 + "b", "ab-=cd_" * 900 + "x" * 250,
                  "+-" * 101, ("0123456789" * 17 + "\n") * 30])
    data = b"-" * 3_000_000
    known = r._surroundings(data, np.full(1 << 25, 255, np.uint8), 200)
    assert sum(len(part) for _, _, part, _ in known) < 1000


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    expected = {d.doc_id: (*e[:3], hashlib.sha256(e[3]).hexdigest()) for d, e in zip(docs, brute([d.text for d in docs]))}
    rows = r.document_passages(spark, sf001).collect()
    assert {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, x.kept_sha256) for x in rows} == expected
