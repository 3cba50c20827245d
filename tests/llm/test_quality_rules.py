import os
import re
from collections import Counter

import pytest

from tierwell.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeat = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeat) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeat), failed)


def test_counts_match_plain_python(spark):
    texts = [None, "", " \t\n", "one", "a b", "a b c a b c a b", "x " * 30_000, "é😀 #$ é😀\n\nl\nl\n l\r\n", "a b c d " * 20,
             "\n".join(["same line here"] * 9), " ".join(map(str, range(200))), "nbsp is a char\x1fhere too"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for row in q.with_counts(docs).collect():
        assert (*(row[c] for c in q.BASE), row.base_failed) == brute(texts[row.doc_id])


def test_bound_is_exact():
    assert q.binomial_upper(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01)
    assert q.binomial_upper(5, 5, 0.05) == 1.0
    p = q.binomial_upper(2, 40, 0.01)
    tail = (1 - p) ** 40 + 40 * p * (1 - p) ** 39 + 780 * p ** 2 * (1 - p) ** 38
    assert tail == pytest.approx(0.01)


def test_cutoffs_need_enough_labels_in_their_stratum(spark):
    # Invented documents: good ones have no symbols, bad ones one a word.
    rows = [(f"{lang}{i}", " ".join(f"w{i}x{k}" + "#" * bad for k in range(60)), lang, 1 - bad)
            for lang, n in (("many", 6000), ("few", 40)) for i in range(n) for bad in [int(i % 5 == 0)]]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id string, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id string, quality int")
    kept = {r.doc_id: r.kept for r in q.judge(docs, labels).collect()}
    for name, _, lang, good in rows:
        assert kept[name] == (bool(good) or lang == "few")


def test_five_hundred_good_labels_make_a_rule(spark):
    # Invented documents: bad ones have a symbol in every third word; the labels cover half of each kind.
    rows = [(i, " ".join(f"w{i}x{k}" + "#" * (i % 10 == 0 and k % 3 == 0) for k in range(60)), lang)
            for lang, ids in (("de", range(1112)), ("es", range(2000, 2600))) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i, _, _ in rows if i // 10 % 2 == 0], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in q.judge(docs, labels).collect()}
    assert kept == {i: i % 10 > 0 or lang == "es" for i, _, lang in rows}


def test_empty_tables_and_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert q.judge(spark.createDataFrame([], "doc_id long, text string, lang string"), none).count() == 0
    docs = spark.createDataFrame([(None, "w#" * 9 + " v" * 3, None), (1, " ".join(map(str, range(50))), None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in q.judge(docs, none).collect()} == {None: False, 1: True}


def test_stored_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = q.document_quality(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (*(row[c] for c in q.BASE), row.base_failed) == brute(texts[row.doc_id])
