"""From raw documents to token ids, in stages that each write a table.

Documents that fail the quality rules go first, then lines that many documents
repeat, near copies, and documents with benchmark passages. What is left is
encoded for training.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.llm import decontamination, pieces, quality_rules, repeated_lines, simhash
from tierwell.llm.batches import stored
from tierwell.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """What the operators read, next to the whole row, whose columns then clash with none of theirs."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("__row"))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality_rules.judge(_packed(docs), read_table(spark, folder, "labels"))
    return judged.where("kept").select("__row.*")


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them repeat; ``n_chars`` follows the text."""
    left = repeated_lines.drop_repeated_lines(_packed(docs).drop("lang"))
    row = F.col("__row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = F.when(F.col("n_dropped") > 0, row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))).otherwise(row)
    return left.select(row.alias("__row")).select("__row.*")


def copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first_copies(docs)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't contaminated by benchmark passages."""
    found = decontamination.contamination(_packed(docs).drop("lang"), read_table(spark, folder, "benchmark"))
    return found.where(~F.col("contaminated")).select("__row.*")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document and the text they decode to."""
    model = pieces.model_bytes()
    return pieces.decode(pieces.encode(docs.select("doc_id", "text"), model).select("doc_id", "ids"), model)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", copies),
    ("benchmark decontamination", benchmark),
    ("token ids", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
