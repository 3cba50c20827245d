import os

import corpus_pipeline
from tierwell.llm import decontamination, quality_rules, repeated_lines, simhash


def test_stages_apply_their_operators_in_turn(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, sf001)
    judged = quality_rules.document_quality(spark, sf001)
    assert good.columns == docs.columns and ids(good) == ids(judged.where("kept"))
    lines = stages["line dedup"](spark, good, sf001)
    assert lines.schema == docs.schema and ids(lines) == ids(good)
    assert lines.where("length(text) != n_chars").count() == 0
    expected = repeated_lines.drop_repeated_lines(good.select("doc_id", "text")).select("doc_id", "text")
    assert lines.select("doc_id", "text").exceptAll(expected).count() == 0
    copies = stages["near-duplicates"](spark, lines, sf001)
    assert copies.columns == docs.columns
    assert ids(copies) == ids(simhash.near_duplicates(lines).where("doc_id = component_id"))
    clean = stages["benchmark decontamination"](spark, copies, sf001)
    bench = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    assert clean.columns == docs.columns
    assert ids(clean) == ids(decontamination.contamination(copies, bench).where("NOT contaminated"))


def test_run_decodes_what_it_encodes(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert 0 < len(rows) < 1000 and len({r.doc_id for r in rows}) == len(rows)
    assert all(len(r.ids) > 1 or not r.decoded for r in rows)


def test_odd_rows_pass_all_stages(spark, sf001):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text, None, "clash"), (1, text, None, None), (None, text, "en", None), (None, None, None, None), (2, "", "en", None),
            (3, text.replace("7", "eight"), "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "n_words"]
    assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, 1, 3]
    empty = spark.createDataFrame([], docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, sf001)
    assert empty.count() == 0
