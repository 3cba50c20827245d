import os
import zlib

import numpy as np

from tierwell.llm import languages


def test_scores_equal_the_kernel_form():
    texts = [f"{a} {b}" for a in ("the with and", "der die das", "les des une") for b in ("one", "zwei", "trois", "x")]
    labels = [name for name in ("en", "de", "fr") for _ in range(4)]
    model = languages.Classifier.fit(texts, labels, landmarks=4)
    sets = [languages.presence(t).astype(float) for t in texts]
    kernel = np.array([[a @ b / np.sqrt(a.sum() * b.sum()) for b in sets] for a in sets])
    target = np.where(np.array(labels)[:, None] == np.array(model.languages), 1.0, -1.0) / 4
    order = [labels.index(name) + i for name in model.languages for i in range(4)]
    left = kernel[:, order].T @ kernel[:, order] / 4 + languages.RIDGE * kernel[order][:, order] + 1e-9 * np.eye(12)
    expected = kernel[:, order] @ np.linalg.solve(left, kernel[:, order].T @ target)
    names, scores = model.predict(texts)
    assert names == labels
    np.testing.assert_allclose(scores, np.clip((expected.max(axis=1) + 1) / 2, 0, 1), atol=1e-3)


def test_held_out_accuracy(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = languages.document_languages(spark, sf001).collect()
    assert len(rows) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in held) / len(held) > 0.98


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "en", "x"), (2, "", None, None), (3, "12 !?", "de", None), (None, "the", "en", None),
                                  (4, "ß", "de", None), (5, "the and " * 20_000, "en", None), (5, "the and", "en", None)],
                                 "doc_id long, text string, lang string, score string")
    rows = languages.identify(docs, languages.fit(docs)).collect()
    assert [r.lang_pred for r in rows if r.doc_id in (1, 2, 3)] == ["und"] * 3
    assert {r.lang_pred for r in rows if r.doc_id in (4, 5)} <= {"de", "en"}
    none = languages.fit(docs.limit(0))
    assert {r.lang_pred for r in languages.identify(docs, none).collect()} == {"und"}
    assert languages.identify(docs.limit(0), none).count() == 0
