import os
import random
import re

import pytest
import xxhash

from tierwell.llm import components, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(points, near):
    """The smallest label that links lead to, for (label, point) pairs."""
    root = list(range(len(points)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(points)):
        for j in range(i):
            if near(points[i][1], points[j][1]):
                root[find(i)] = find(j)
    least = {}
    for i, (label, _) in enumerate(points):
        if label is not None:
            least[find(i)] = min(label, least.get(find(i), label))
    return sorted(((label, least.get(find(i))) for i, (label, _) in enumerate(points)), key=repr)


def close(a, b):
    return (a ^ b).bit_count() <= 2


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("bucket, bits", [(1, 2), (8, 2), (1000, 2), (1, 1), (1000, 1), (1, 3), (8, 3)])
def test_links_join_the_same_fingerprints_as_all_pairs(spark, bucket, bits):
    rng = random.Random(11)
    close = lambda a, b: (a ^ b).bit_count() <= bits
    points = set()
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(25):
            points.add(x)
            for _ in range(rng.choice([1, 1, 2, 3])):
                x ^= 1 << rng.randrange(64)
    points = sorted(points)
    edges = simhash.links(spark.createDataFrame([(signed(p),) for p in points], "fp long"), bits, bucket=bucket)
    pairs = [(r.a & (1 << 64) - 1, r.b & (1 << 64) - 1) for r in edges.collect()]
    assert all(close(a, b) for a, b in pairs)
    roots = {r.node: r.root for r in components.component_roots(edges).collect()}
    groups = {}
    for p in points:
        groups.setdefault(roots.get(signed(p), signed(p)), []).append(p)
    expected = {}
    for label, least in plain_components([(p, p) for p in points], close):
        expected.setdefault(least, []).append(label)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(7, 7), (3, 2)]
    rows = components.component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(1, 201)}, **{i: 1000 for i in range(1001, 1300)}}


def test_odd_rows(spark):
    rng = random.Random(2)
    base = [rng.choice(["alpha", "Beta", "gamma", "dé", "e"]) + str(rng.randrange(90)) for _ in range(400)]
    docs = [(i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(5, 30)]
    docs += [(50, None), (51, ""), (49, " \n"), (60, "one"), (61, "ONE "), (62, "one two"), (None, "one two"), (None, None),
             (None, "alone here"), (5, docs[0][1]), (70, "w x y z " * 9000)]
    frame = spark.createDataFrame([(*d, "c") for d in docs], "doc_id long, text string, fp string")
    rows = simhash.near_duplicates(frame).collect()
    expected = [(i, plain_fingerprint(t)) for i, t in docs]
    assert sorted(((r.doc_id, r.fp & (1 << 64) - 1) for r in rows), key=repr) == sorted(expected, key=repr)
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=repr) == plain_components(expected, close)
    left = simhash.keep_first_copies(frame)
    assert left.columns == ["doc_id", "text", "fp"]
    firsts = {c for _, c in plain_components(expected, close)} - {None}
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(firsts)
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("red", "green", "blue")]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[0]), (6, texts[1]), (4, texts[2]), (5, texts[2]), (7, None), (7, None)]
    left = simhash.keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=repr) == sorted([(5, texts[0]), (5, texts[1]), (4, texts[2]), (7, None)], key=repr)


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    points = [(r.doc_id, plain_fingerprint(r.text)) for r in docs]
    rows = simhash.document_copies(spark, sf001).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in points}
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=repr) == plain_components(points, close)
