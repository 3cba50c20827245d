import os
import re
from collections import Counter
from itertools import permutations

from tierwell.llm import filter_audit


def brute(docs, labels):
    """Every order of the filters applied to every part, document by document."""
    label = {}
    for doc_id, quality, toxic in labels:
        good, bad = label.get(doc_id, (False, False))
        if doc_id is not None:
            label[doc_id] = good or quality == 1, bad or toxic == 1
    least = {}
    for doc_id, text, _ in docs:
        least[text or ""] = min(least.get(text or "", float("inf")), float("inf") if doc_id is None else doc_id)
    failed = []
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": least[text] < (float("inf") if doc_id is None else doc_id)}
        failed.append((part or "", {f for f in fails if fails[f]}, *label.get(doc_id, (False, False))))
    total = Counter()
    rows = {}
    for part in {f[0] for f in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in failed if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                total[part, name] += len(gone)
                fails = [f for f in failed if f[0] == part and name in f[1]]
                rows[part, order, step] = [len(left), len(gone), len(fails) - len(gone), sum(len(f[1]) == 1 for f in fails),
                                           sum(f[2] for f in gone), sum(f[3] for f in gone)]
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def found(df):
    return {tuple(r[:3]): tuple(r[3:10]) for r in df.collect()}


def test_audit_equals_all_orders_applied_in_turn(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", " \t", plain, plain, plain + " |", plain.upper(), "a b " * 40, "É" * 30, plain + "\x1fX", "x " * 30_000, "A" * 9 + " b" * 91]
    docs = [(i, t, ("one", "two", None, "")[i % 4]) for i, t in enumerate(texts)]
    docs += [(None, plain, "one"), (None, "only here", "two"), (None, "only here", "two"), (3, plain, "one"), (50, plain, "two")]
    labels = [(3, 1, 0), (4, 1, 1), (5, 0, 1), (5, None, None), (5, 1, 0), (7, None, 1), (None, 1, 1), (99, 1, 1)]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, part string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert found(filter_audit.audit(filter_audit.failures(table), known)) == brute(docs, labels)
    assert filter_audit.audit(filter_audit.failures(table.limit(0)), known).count() == 0
    assert filter_audit.audit(filter_audit.failures(table), known.limit(0)).count() == 600 * 3


def test_stored_documents(spark, sf001):
    read = lambda name: [tuple(r) for r in spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).collect()]
    docs = [(d[0], d[1], d[3]) for d in read("documents")]
    assert found(filter_audit.document_filters(spark, sf001)) == brute(docs, read("labels"))
