"""SentencePiece encoding and decoding of whole texts.

When no piece of a model reaches across a white-space marker, a text can be cut
before each marker and every chunk segmented on its own. Each task keeps a table
of the distinct chunks it has met: a chunk is segmented once, and the ids of a
text are joined from the table in the order of its chunks. Natural text repeats
most of its words, so most chunks are looked up, and nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.llm.batches import append, extended, slices, without
from tierwell.sources.tables import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_CHUNK = re.compile(f"{MARKER}+[^{MARKER}]*")


def model_bytes(folder: str | None = None) -> bytes:
    """The model file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def cuts_at_markers(model: bytes) -> bool:
    """Whether chunks that start at markers can be segmented apart from each other.

    True for BPE models that leave the text unchanged but for the markers, put one
    in front, and have no piece with a marker behind another character.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    rules = proto.normalizer_spec
    plain = (rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
             and not rules.precompiled_charsmap and not proto.trainer_spec.treat_whitespace_as_suffix)
    own = any(p.type == p.USER_DEFINED for p in proto.pieces)
    return (plain and not own and proto.trainer_spec.model_type == proto.trainer_spec.BPE
            and not any(MARKER in p.piece.lstrip(MARKER) for p in proto.pieces))


class ChunkTable:
    """The ids of distinct chunks, packed as 32-bit integers.

    The table starts anew when it would hold over ``limit`` chunks, so that it never
    has more than those or the ones of a single call.
    """

    def __init__(self, model: bytes, limit: int = 400_000):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.by_chunk = cuts_at_markers(model)
        self.limit = limit
        self.end = array("i", [self.processor.eos_id()]).tobytes()
        self._clear()

    def _clear(self) -> None:
        # A lone marker cannot be asked for: the library adds one to non-empty texts only.
        self.ids = {"": array("i", [self.processor.piece_to_id(MARKER)]).tobytes()}

    @staticmethod
    def chunks(text: str) -> list[str]:
        """The chunks of a text without the first marker of each."""
        if not text:
            return []
        if "  " not in text and MARKER not in text and text[0] != " ":
            return text.split(" ")
        return [chunk[1:] for chunk in _CHUNK.findall(MARKER + text.replace(" ", MARKER))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and one end id."""
        if not self.by_chunk:
            return [array("i", ids).tobytes() + self.end for ids in self.processor.encode(texts, num_threads=1)]
        cut = [self.chunks(text) for text in texts]
        new = set().union(*cut).difference(self.ids)
        if len(self.ids) + len(new) > self.limit:
            self._clear()
            new = set().union(*cut).difference(self.ids)
        new = list(new)
        for chunk, ids in zip(new, self.processor.encode(new, num_threads=1)):
            self.ids[chunk] = array("i", ids).tobytes()
        return [b"".join(map(self.ids.__getitem__, chunks)) + self.end for chunks in cut]


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``ids``: the piece ids of the whole text, with an end id.

    A null or empty text has the end id only. Other columns pass through; one
    named ``ids`` is replaced. Repeated rows are encoded like any other.
    """
    docs = without(docs, ["ids"])
    schema = extended(docs, [T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        for batch in slices(batches, text):
            ids = table.encode([t or "" for t in batch.column(text).to_pylist()])
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield append(batch, schema, [pa.ListArray.from_arrays(pa.array(ends), values)])

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the text that the library decodes from ``ids``.

    Null or empty ids give an empty text. Other columns pass through; one named
    ``decoded`` is replaced.
    """
    encoded = without(encoded, ["decoded"])
    schema = extended(encoded, [T.StructField("decoded", T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            column = batch.column(ids)
            values, ends = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().fill_null(0).to_pylist()])
            texts = [processor.decode(values[a:b].tolist()) if b > a else "" for a, b in zip(ends, ends[1:])]
            yield append(batch, schema, [pa.array(texts, pa.string())])

    return encoded.mapInArrow(run, schema)


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of each document."""
    coded = decode(encode(docs.select("doc_id", "text"), model).select("doc_id", "ids"), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`round_trip` of the documents of a folder."""
    return round_trip(read_table(spark, folder, "documents"), model_bytes())
