import hashlib
import os

import pytest
import sentencepiece

from tierwell.llm import pieces

SCHEMA = "doc_id long, text string, ids string"
TEXTS = ["", None, " ", "  two  spaces ", "plain words again and again", "a▁b ▁▁ c▁", "tab\tline\n\nend \n",
         "é é ﬁ ① 😀 \x00 ﻿　x", "</s> <s> <0x41>", "word " * 5000, " lead", "trail ", "plain words again and again"]


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())


def test_ids_and_decoded_text_equal_the_library(spark, processor):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], SCHEMA)
    model = pieces.model_bytes()
    rows = {r.doc_id: r for r in pieces.decode(pieces.encode(docs, model), model).collect()}
    for i, text in enumerate(TEXTS):
        expected = processor.encode(text or "", add_eos=True)
        assert rows[i].ids == expected
        assert rows[i].decoded == processor.decode(expected)


def test_a_full_table_starts_anew(processor):
    table = pieces.ChunkTable(pieces.model_bytes(), limit=3)
    for text in ["one two three four", "five six one", "two seven eight", ""]:
        assert list(memoryview(table.encode([text])[0]).cast("i")) == processor.encode(text, add_eos=True)


def test_digests_of_stored_documents(spark, processor, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = pieces.document_pieces(spark, sf001).collect()
    assert len(rows) == len(docs)
    for row in rows[::7]:
        ids = processor.encode(docs[row.doc_id], add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(processor.decode(ids).encode()).hexdigest()


def test_empty_table(spark):
    assert pieces.round_trip(spark.createDataFrame([], SCHEMA), pieces.model_bytes()).count() == 0
