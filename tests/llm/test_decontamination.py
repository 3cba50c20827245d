import os
import random
import re

import numpy as np

from tierwell.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    where = {}
    for i, w in enumerate(doc):
        where.setdefault(w, []).append(i)
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if size else 0):
            for i in where.get(item[k], ()):
                if doc[i:i + size] == item[k:k + size]:
                    hit.update(range(i, i + size))
                    found.add(name)
    return len(doc), len(hit), sorted(found - {None})


def check(spark, docs, items, **options):
    docs_df = spark.createDataFrame(docs, "doc_id long, text string, spans string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    rows = d.find_passages(docs_df, bench, **options).collect()
    assert len(rows) == len(docs)
    got = sorted((r.doc_id or -1, r.n_words, sum(s.end_word - s.first_word for s in r.spans), r.items) for r in rows)
    assert got == sorted((i or -1, *brute(t, items)) for i, t, _ in docs)
    return rows


def test_index_searches_and_locates_like_a_scan():
    rng = np.random.default_rng(5)
    for size, kinds in ((1, 1), (50, 2), (400, 5), (300, 1)):
        text = rng.integers(1, kinds + 1, size)
        index = d.FMIndex(text)
        for length in (1, 2, 5):
            patterns = rng.integers(1, kinds + 3, (20, length))
            low, high = index.search(patterns)
            for p, a, b in zip(patterns, low, high):
                expected = [i for i in range(size - length + 1) if (text[i:i + length] == p).all()]
                assert sorted(index.locate(np.arange(a, b)).tolist()) == expected


def test_random_texts_match_a_scan_in_one_and_many_blocks(spark):
    rng = random.Random(3)
    made = lambda n: " ".join(rng.choice(["a", "B", "ça", "d-e", "9"]) for _ in range(n))
    items = [(str(i), made(n)) for i, n in enumerate([30, 13, 14, 12, 5, 20, 20])] + [("x", None), (None, made(15)), ("e", "- -")]
    items.append(("0", items[0][1]))
    docs = [(i, made(5) + " " + (items[i % 9][1] or "") + "! " + made(20), "s") for i in range(40)]
    docs += [(40, None, None), (41, "", None), (None, items[1][1], None), (1, docs[1][1], None), (42, "a " * 20_000, None)]
    check(spark, docs, items)
    check(spark, docs, items, block_bytes=60)


def test_each_block_is_searched_before_the_next_is_read(spark, monkeypatch):
    steps, blocks, search = [], d._blocks, d._search
    monkeypatch.setattr(d, "_blocks", lambda *a: (steps.append("read") or block for block in blocks(*a)))
    monkeypatch.setattr(d, "_search", lambda *a: steps.append("search") or search(*a))
    check(spark, [(1, "one two three four", None)], [("a", "one two"), ("b", "five"), ("c", "four")], block_bytes=1)
    assert steps == ["read", "search"] * 3


def test_spans_cut_out_the_passage(spark):
    passage = "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich am frühen Morgen danach"
    row, = check(spark, [(1, f"Vorher, {passage}; nachher", None)], [("i", passage)])
    assert [("Vorher, " + passage + "; nachher")[s.start:s.end] for s in row.spans] == [passage]


def test_no_benchmark_and_no_documents(spark):
    check(spark, [(1, "some words", None)], [])
    check(spark, [], [("1", "some words")])


def test_stored_documents_match_a_scan(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    items = [tuple(map(str, r)) for r in read("benchmark").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in read("documents").collect()}
    rows = d.benchmark_contamination(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for row in rows:
        n, hit, found = brute(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n, hit, len(found), hit > 0 and 20 * hit >= n)
