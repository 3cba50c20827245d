import os
import zlib

import numpy as np

from tierwell.llm import passage_quality as q


def test_passages_cover_whole_texts():
    texts = ["", None, "Ab 1\n#é", "x" * 1024, "ab, " * 600, "wörd " * 500]
    bits, shares, parts = q.passages(texts)
    assert parts.tolist() == [1, 1, 1, 1, 3, 3]
    at = 0
    for text, n in zip(texts, parts):
        data = (text or "").encode()
        for k in range(n):
            start, end = k * len(data) // n, (k + 1) * len(data) // n
            padded = data + b"\0\0"
            grams = {int.from_bytes(padded[i:i + 3], "little") * 2654435761 % 2 ** 32 >> 21 for i in range(start, end)}
            assert set(np.flatnonzero(np.unpackbits(bits[at]))) == grams
            piece = data[start:end]
            kinds = [sum(c > 127 for c in piece), sum(97 <= c <= 122 for c in piece), sum(65 <= c <= 90 for c in piece),
                     sum(48 <= c <= 57 for c in piece), piece.count(b"\n"), piece.count(b" ")]
            expected = [*kinds, len(piece) - sum(kinds), len(grams)]
            np.testing.assert_allclose(shares[at], np.array(expected) / max(1, len(piece)), rtol=1e-6)
            at += 1


def test_gradients_equal_differences_of_the_loss():
    bits, shares, parts = q.passages(["one two " * 300, "", "THREE! " * 400, "four"])
    label = np.array([1.0, 0.0, 0.0, 1.0])
    model = q.Model(3, hidden=4)
    for name in ("encoder", "offset", "tone", "gate", "attention", "output", "bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))

    def loss():
        score = model.score(model.encode(bits, shares), parts)
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    draw = np.random.default_rng(0)
    for weight, gradient in zip(model.weights, model.gradients(bits, shares, parts, label)):
        way = draw.standard_normal(weight.shape)
        weight += 1e-5 * way
        up = loss()
        weight -= 2e-5 * way
        down = loss()
        weight += 1e-5 * way
        np.testing.assert_allclose((up - down) / 2e-5, (gradient * way).sum(), rtol=1e-4, atol=1e-8)


def test_one_bad_passage_among_good_ones_is_found():
    # Invented documents: the bad ones hold one passage of symbols at a random place.
    draw = np.random.default_rng(5)
    words = ["river", "stone", "light", "walks", "under", "green", "slowly", "house"]
    def document(bad):
        parts = [" ".join(draw.choice(words, 180)) for _ in range(6)]
        if bad:
            parts[draw.integers(6)] = "#$%& " * 210
        return " ".join(parts)
    label = np.arange(240) % 2 == 0
    bits, shares, parts = q.passages([document(not good) for good in label])
    train = np.repeat(np.arange(240) < 160, parts)
    model = q.train(bits[train], shares[train], parts[:160], label[:160])
    rest = model.encode(bits[~train], shares[~train])
    assert np.mean((model.score(rest, parts[160:]) >= 0.5) == label[160:]) > 0.95


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    rows = q.document_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1
               and r.predicted == (r.score >= 0.5) for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    for quality, least in ((0, 0.9), (1, 0.99)):
        assert np.mean([found == label for found, label in held if label == quality]) >= least


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (None, "words", None), (4, "fine words here", None),
                                  (4, "fine words here", None), (5, "## " * 50_000, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(4, 1), (4, 1), (5, 0), (1, None), (2, 1), (2, 0), (None, 1), (9, 1)], "doc_id long, quality int")
    rows = q.judge(docs, q.fit(docs, labels)).collect()
    score = {r.doc_id: r.score for r in rows}
    assert len(rows) == 6 and score[1] == score[2] and score[5] < score[4]
    for none in (q.fit(docs, labels.limit(0)), q.fit(docs.limit(0), labels)):
        assert {(r.score, r.predicted) for r in q.judge(docs, none).collect()} == {(0.5, 1)}
    one = q.judge(docs, q.fit(docs, labels.where("quality = 1"))).collect()
    assert len({r.score for r in one}) == 1 and one[0].score > 0.5
    assert q.judge(docs.limit(0), q.Model()).count() == 0
