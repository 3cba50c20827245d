import hashlib
import os
from collections import defaultdict

from tierwell.llm import repeated_lines as r

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def brute(docs):
    holders = defaultdict(set)
    for name, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40 and name is not None:
                holders[key(line)].add(name)
    out = []
    for name, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if name is None or len(holders[key(x)]) < 5 or max(holders[key(x)]) == name]
        out.append((name, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def check(spark, docs):
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_lines string")
    rows = r.drop_repeated_lines(frame).collect()
    assert sorted(((x.doc_id, x.n_lines, x.n_dropped, x.text or "") for x in rows), key=repr) == sorted(brute(docs), key=repr)


def test_odd_rows(spark):
    long, accented = "This line is long enough to be compared by all.", "é" * 39 + "Z"
    docs = [(i, f"own {i}\n\t {long.upper() if i % 2 else long} \r\n\n{accented}\nshort") for i in range(7)]
    docs += [(6, f"{long}\n{long}"), (None, long), (None, None), (20, None), (21, ""), (22, "\n\n"), (23, "é" * 39)]
    docs += [(i, "held by only four documents, so that it stays.") for i in range(30, 34)]
    docs += [(33, "held by only four documents, so that it stays."), (40, "word " * 50_000 + "\n" + long)]
    check(spark, docs)
    check(spark, docs[:3])
    check(spark, [])


def test_filter_knows_every_repeated_line(spark):
    lines = [f"line number {i} with enough characters to count" for i in range(300)]
    docs = spark.createDataFrame([(i, "\n".join(lines[i:i + 40])) for i in range(0, 300, 20)], "doc_id long, text string")
    found = r.suspected_lines(docs.repartition(7), r.twice_seen(docs.repartition(7))).groupBy("key").count().collect()
    repeated = {r.line_key(x.encode()) for x in lines[20:]}
    assert repeated <= {bytes(x.key) for x in found} and len(found) <= len(repeated) + 2


def test_stored_documents(spark, sf001):
    docs = [tuple(x) for x in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    expected = {d: (n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in brute(docs)}
    rows = r.document_lines(spark, sf001).collect()
    assert {x.doc_id: (x.n_lines, x.n_dropped, x.kept_sha256) for x in rows} == expected
    assert any(x.n_dropped for x in rows)
