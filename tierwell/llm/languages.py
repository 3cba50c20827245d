"""Language identification with string kernels.

A text is the set of its n-grams of one to three bytes (lower-cased, everything
but letters read as a space). The kernel of two texts is the number of n-grams
they share over the geometric mean of their sizes. Kernel ridge regression is
fitted for each language against the rest on Nyström landmarks. As the kernel is
linear in the presence of n-grams, the landmarks fold into one weight for each
n-gram and language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.llm.batches import append, extended, slices, without
from tierwell.sources.tables import read_table

SAMPLE = 250
LANDMARKS = 60
RIDGE = 1e-3
UNKNOWN = "und"
_SPACE = 1 << 16
_BATCH = 128
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint32)


def presence(text: str) -> np.ndarray:
    """Which n-grams of one to three bytes the whole text has, by hash."""
    found = np.zeros(_SPACE, np.uint8)
    code = _LETTERS[np.frombuffer(text.encode(), np.uint8)]
    gram = code
    found[(gram * np.uint32(2654435761)) >> np.uint32(16)] = 1
    for size in (2, 3):
        gram = (gram[:-1] << np.uint32(8)) | code[size - 1:]
        found[((gram + np.uint32(size << 24)) * np.uint32(2654435761)) >> np.uint32(16)] = 1
    return found


def has_letters(text: str | None) -> bool:
    return bool(text) and (any(map(str.isalpha, text[:64])) or any(map(str.isalpha, text)))


@dataclass
class Classifier:
    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> Classifier:
        """Kernel ridge regression on the first ``landmarks`` texts of each language."""
        languages = sorted(set(labels))
        if not languages:
            return cls([], np.zeros((_SPACE, 0), np.float32))
        names = np.array(labels)
        sets = np.stack([presence(t) for t in texts])
        size = np.sqrt(sets.sum(axis=1, dtype=np.float32))
        chosen = np.concatenate([np.flatnonzero(names == name)[:landmarks] for name in languages])
        marks = sets[chosen].astype(np.float32) / size[chosen, None]
        kernel = np.concatenate([sets[i:i + _BATCH].astype(np.float32) @ marks.T for i in range(0, len(sets), _BATCH)])
        kernel = (kernel / size[:, None]).astype(np.float64)
        among = kernel[chosen]
        target = np.where(names[:, None] == np.array(languages), 1.0, -1.0)
        share = np.array([1 / (names == name).sum() for name in names])[:, None]  # each language weighs the same
        left = kernel.T @ (share * kernel) + ridge * among + 1e-9 * np.eye(len(chosen))
        return cls(languages, (marks.T @ np.linalg.solve(left, kernel.T @ (share * target))).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and a score from 0 to 1."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        rows = [i for i, text in enumerate(texts) if self.languages and has_letters(text)]
        for start in range(0, len(rows), _BATCH):
            part = rows[start:start + _BATCH]
            sets = np.stack([presence(texts[i]) for i in part])
            value = (sets.astype(np.float32) @ self.weights) / np.sqrt(sets.sum(axis=1, dtype=np.float32))[:, None]
            for i, best, score in zip(part, value.argmax(axis=1).tolist(), value.max(axis=1).tolist()):
                names[i], scores[i] = self.languages[best], min(1.0, max(0.0, (score + 1) / 2))
        return names, scores


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        sample: int = SAMPLE) -> Classifier:
    """Fit on at most ``sample`` labelled texts a language, chosen by a hash of their ids.

    Rows without a language, an id or letters are not learnt from.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    known = labelled.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    chosen = (known.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample)
              .select("id").distinct())
    rows = [r for r in known.join(F.broadcast(chosen), "id", "left_semi").orderBy("id", "text").collect()
            if has_letters(r.text)]
    return Classifier.fit([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` for whole texts.

    Null texts and those without letters are ``und`` with score zero. Other columns
    pass through; those named like a result are replaced.
    """
    docs = without(docs, ["lang_pred", "score"])
    schema = extended(docs, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            names, scores = shared.value.predict(batch.column(text).to_pylist())
            yield append(batch, schema, [pa.array(names, pa.string()), pa.array(scores, pa.float64())])

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of a folder's documents, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    classifier = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), classifier).drop("text")
