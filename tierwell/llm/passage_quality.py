"""Document quality from labels of whole documents, by attention over passages.

A document is a bag of passages of about a kilobyte. Each passage is encoded from
the byte trigrams it has and a few shares of characters. Gated attention says how
much each passage counts, and the weighted passage decides on the document. Encoder,
attention and classifier are learnt together, from document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.llm.batches import append, extended, slices, without
from tierwell.sources.tables import read_table

SAMPLE = 1000
PASSAGE = 1024
TRIGRAMS = 2048
HIDDEN = 24
ROUNDS = 12
RATE = 0.005
DECAY = 1e-4
_KINDS = 7
_SIZE = TRIGRAMS + _KINDS + 1
_BLOCK = 512


def _kind(byte: int) -> int:
    char = chr(byte)
    return (0 if byte > 127 else 1 if char.islower() else 2 if char.isupper() else 3 if char.isdigit() else
            4 if char == "\n" else 5 if char.isspace() else 6)


_KIND = np.array([_kind(b) for b in range(256)], np.int64)


def passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages of whole texts: which trigrams each has (packed bits), its shares, and how many each text has.

    A text is cut into passages of equal length; null and empty ones have a single empty
    passage. The shares are those of kinds of characters, and of different trigrams
    among all, which is small where a passage repeats itself.
    """
    data = [(text or "").encode() for text in texts]
    sizes = np.array([len(d) for d in data], np.int64)
    parts = np.maximum(1, -(-sizes // PASSAGE))
    # Two zero bytes end each text, so that no trigram reaches into the next.
    code = np.frombuffer(b"".join(part for d in data for part in (d, b"\0\0")), np.uint8)
    first = np.cumsum(sizes + 2) - sizes - 2
    text_of = np.repeat(np.arange(len(data)), parts)
    place = np.arange(len(text_of)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = first[text_of] + place * sizes[text_of] // parts[text_of]
    end = first[text_of] + (place + 1) * sizes[text_of] // parts[text_of]
    bits, shares = [], []
    for at in range(0, len(start), _BLOCK):
        low, high = start[at:at + _BLOCK], end[at:at + _BLOCK]
        length = high - low
        row = np.repeat(np.arange(len(low)), length)
        where = np.arange(len(row)) + np.repeat(low - np.cumsum(length) + length, length)
        gram = code[where].astype(np.uint32) | code[where + 1].astype(np.uint32) << 8 | code[where + 2].astype(np.uint32) << 16
        gram = (gram * np.uint32(2654435761)) >> np.uint32(21)
        has = np.zeros((len(low), TRIGRAMS), bool)
        has[row, gram] = True
        kinds = np.bincount(row * _KINDS + _KIND[code[where]], minlength=len(low) * _KINDS).reshape(-1, _KINDS)
        bits.append(np.packbits(has, axis=1))
        shares.append(np.column_stack([kinds, has.sum(axis=1)]) / np.maximum(1, length)[:, None])
    return np.concatenate(bits), np.concatenate(shares).astype(np.float32), parts


def _inputs(bits: np.ndarray, shares: np.ndarray) -> np.ndarray:
    has = np.unpackbits(bits, axis=1).astype(np.float32)
    return np.hstack([has / np.sqrt(np.maximum(1, has.sum(axis=1, keepdims=True))), shares])


class Model:
    """Encoder, gated attention and classifier, with their gradients."""

    def __init__(self, seed: int = 0, hidden: int = HIDDEN):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.encoder, self.offset = normal(_SIZE, hidden), np.zeros(hidden, np.float32)
        self.tone, self.gate, self.attention = normal(hidden, hidden), normal(hidden, hidden), normal(hidden)
        self.output, self.bias = normal(hidden), np.zeros(1, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.encoder, self.offset, self.tone, self.gate, self.attention, self.output, self.bias]

    def encode(self, bits: np.ndarray, shares: np.ndarray) -> np.ndarray:
        return np.concatenate([np.tanh(_inputs(bits[i:i + _BLOCK], shares[i:i + _BLOCK]) @ self.encoder + self.offset)
                               for i in range(0, len(bits), _BLOCK)])

    def attend(self, code: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What each passage counts in its document, both gates, and the weighted passages."""
        starts = np.cumsum(parts) - parts
        tone, gate = np.tanh(code @ self.tone), 1 / (1 + np.exp(-code @ self.gate))
        level = (tone * gate) @ self.attention
        share = np.exp(level - np.repeat(np.maximum.reduceat(level, starts), parts))
        share /= np.repeat(np.add.reduceat(share, starts), parts)
        return share, tone, gate, np.add.reduceat(share[:, None] * code, starts)

    def score(self, code: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each document."""
        return 1 / (1 + np.exp(-(self.attend(code, parts)[3] @ self.output + self.bias)))

    def gradients(self, bits: np.ndarray, shares: np.ndarray, parts: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, one for each of :attr:`weights`."""
        inputs = _inputs(bits, shares)
        code = np.tanh(inputs @ self.encoder + self.offset)
        share, tone, gate, whole = self.attend(code, parts)
        error = (1 / (1 + np.exp(-(whole @ self.output + self.bias))) - label) / len(label)
        back = np.repeat(error, parts)[:, None] * self.output
        gain = (back * code).sum(axis=1)
        level = share * (gain - np.repeat(np.add.reduceat(share * gain, np.cumsum(parts) - parts), parts))
        tones = level[:, None] * self.attention * gate * (1 - tone ** 2)
        gates = level[:, None] * self.attention * tone * gate * (1 - gate)
        hidden = (share[:, None] * back + tones @ self.tone.T + gates @ self.gate.T) * (1 - code ** 2)
        return [inputs.T @ hidden, hidden.sum(axis=0), code.T @ tones, code.T @ gates, (tone * gate).T @ level,
                whole.T @ error, error.sum(keepdims=True)]


def train(bits: np.ndarray, shares: np.ndarray, parts: np.ndarray, label: np.ndarray, prior: float = 0.5,
          rounds: int = ROUNDS, batch: int = 32) -> Model:
    """Fit a model by Adam; ``prior`` is the share of label 1 where it will be used."""
    model, draw = Model(), np.random.default_rng(1)
    label, first = label.astype(np.float32), np.cumsum(parts) - parts
    mean, square = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    step = 0
    for _ in range(rounds if 0 < label.sum() < len(label) else 0):
        order = draw.permutation(len(label))
        for at in range(0, len(order), batch):
            docs = order[at:at + batch]
            rows = np.concatenate([np.arange(first[d], first[d] + parts[d]) for d in docs])
            step += 1
            for w, m, s, g in zip(model.weights, mean, square, model.gradients(bits[rows], shares[rows], parts[docs], label[docs])):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8) + DECAY * w)
    if not step:
        model.output[:] = 0
    seen = np.clip(label.mean(), 0.01, 0.99) if step else 0.5
    model.bias += np.float32(np.log(prior / (1 - prior)) - np.log(seen / (1 - seen)))
    return model


_PASSAGES = T.StructType([T.StructField("bits", T.BinaryType()), T.StructField("shares", T.BinaryType())])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Model:
    """Learn from at most ``sample`` labelled documents of each label, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). Labels that are null, contradict
    each other or name no document aren't used, repeated ones count once. Of documents with
    one id, the least text is learnt from. Passages are encoded by the tasks, and a quarter
    of a text's size reaches the driver. With one label alone, or none, every text gets the
    same score.
    """
    agreed = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("__high")).where("label = __high")
              .select(F.col("doc_id").alias("id"), (F.col("label") > 0).alias("label")))
    known = docs.select(F.col(doc_id).alias("id")).distinct().join(agreed, "id").select("id", "label")
    count = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    # The hash alone leaves about twice the sample, however many labels there are; so few rows are then ranked.
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40)
    enough = F.when(F.col("label"), 2 * sample / max(1, count.get(True, 0))).otherwise(2 * sample / max(1, count.get(False, 0)))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    chosen = known.where(part <= enough).withColumn("place", place).where(F.col("place") <= sample).select("id", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits, shares, parts = passages(batch.column("text").to_pylist())
            end = np.cumsum(parts)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("label"),
                *(pa.array([data[a:b].tobytes() for a, b in zip(end - parts, end)], pa.binary()) for data in (bits, shares))],
                names=["id", "label", "bits", "shares"])

    texts = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
             .groupBy("id", "label").agg(F.min("text").alias("text")))
    found = texts.mapInArrow(run, T.StructType([*texts.schema.fields[:2], *_PASSAGES.fields])).collect()
    found.sort(key=lambda r: (r.id, r.bits, r.shares))
    bits = np.frombuffer(b"".join(r.bits for r in found), np.uint8).reshape(-1, TRIGRAMS // 8)
    shares = np.frombuffer(b"".join(r.shares for r in found), np.float32).reshape(-1, _KINDS + 1)
    good = count.get(True, 0)
    return train(bits, shares, np.array([len(r.bits) * 8 // TRIGRAMS for r in found], np.int64), np.array([r.label for r in found], bool),
                 (good + 1) / (good + count.get(False, 0) + 2))


def judge(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, the chance of label 1, and ``predicted`` (1 from one half on) for whole texts.

    Null and empty texts are scored like an empty passage. Other columns pass through,
    those named like a result are replaced.
    """
    docs = without(docs, ["score", "predicted"])
    schema = extended(docs, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            bits, shares, parts = passages(batch.column(text).to_pylist())
            score = shared.value.score(shared.value.encode(bits, shares), parts).astype(np.float64)
            yield append(batch, schema, [pa.array(score), pa.array((score >= 0.5).astype(np.int32))])

    return docs.mapInArrow(run, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of a folder's documents, learnt from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out), read_table(spark, folder, "labels"))
    return judge(docs.withColumn("held_out", held_out), model).drop("text")
