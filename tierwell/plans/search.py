"""Passage search jobs for the question-answering chat: each search request
against the maintenance-document chunks, by text or by embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwell.functions.text import strip_ws
from tierwell.operators.retrieval import approx_cosine_search, bm25_search, cosine_search
from tierwell.plans.answers import questions
from tierwell.sources.tables import read_table

TOP_K = 3


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_chunks")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_requests")


def chunk_search_bm25(spark: SparkSession, folder: str) -> DataFrame:
    return bm25_search(_chunks(spark, folder), _requests(spark, folder), k=TOP_K)


def chunk_search_cosine(spark: SparkSession, folder: str) -> DataFrame:
    return cosine_search(_chunks(spark, folder), _requests(spark, folder), k=TOP_K)


def chunk_search_cosine_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx_cosine_search(_chunks(spark, folder), _requests(spark, folder), k=TOP_K)


def extended_questions(asked: DataFrame) -> DataFrame:
    """Each question that isn't NULL with the questions of its conversation up to it, as ``search_text``."""
    so_far = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (asked.withColumn("search_text", F.array_join(F.collect_list("question").over(so_far), " "))
            .where("question IS NOT NULL").select("conv_id", "turn", "search_text"))


def passages_for(asked: DataFrame, chunks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The best passages for each extended question; equal ones are searched once."""
    extended = extended_questions(asked)
    text = F.col("search_text")
    requests = extended.select(text.alias("request_id"), text.alias("query_text"), F.lit(None).cast("string").alias("category")).distinct()
    best = (bm25_search(chunks, requests, k=k).groupBy("request_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "chunk_id"))).alias("best")))
    ids = F.coalesce(F.transform("best", lambda b: b["chunk_id"]), F.array().cast("array<bigint>"))
    return extended.join(best, text == F.col("request_id"), "left").select("conv_id", "turn", "search_text", ids.alias("chunk_ids"))


def chat_passage_search(spark: SparkSession, folder: str) -> DataFrame:
    """The document passages for each chat question, read together with the earlier ones."""
    return passages_for(questions(spark, folder), _chunks(spark, folder))


def duplicate_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of chunks with identical text.

    Grouped by a 256-bit hash of the text, with the text's length as a second
    key, so the shuffle moves fixed-size keys instead of whole passages."""
    chunks = read_table(spark, folder, "doc_chunks", ["chunk_id", "chunk", "relative_path"])
    keyed = chunks.select("chunk_id", "relative_path",
                          F.sha2(F.col("chunk"), 256).alias("__h"), F.length("chunk").alias("__l"))
    groups = (keyed.groupBy("__h", "__l")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min("chunk_id").alias("first_chunk_id"),
                   F.array_sort(F.collect_list("chunk_id")).alias("chunk_ids"),
                   F.count_distinct("relative_path").alias("paths"))
              .filter(F.col("copies") >= 2))
    return groups.select("first_chunk_id", "chunk_ids", "copies", "paths")


def search_context_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The answer prompt of every search request: its top chunks as context,
    then the question."""
    chunks = _chunks(spark, folder)
    reqs = _requests(spark, folder)
    hits = bm25_search(chunks, reqs, k=TOP_K)
    texts = hits.join(chunks.select("chunk_id", "chunk"), "chunk_id").select(
        "request_id", "rank",
        F.concat(F.lit("["), F.col("relative_path"), F.lit("] "), F.col("chunk"), F.lit("\n")).alias("__e"))
    ctx = texts.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "__e"))).alias("__ctx"))
    j = reqs.select("request_id", "query_text").join(ctx, "request_id", "left")
    entries = F.coalesce(F.transform("__ctx", lambda x: x["__e"]), F.array().cast("array<string>"))
    return j.select("request_id", F.size(entries).cast("int").alias("context_chunks"),
                    F.concat(F.lit("Context:\n"), F.array_join(entries, ""), F.lit("Question: "),
                             strip_ws(F.col("query_text"))).alias("prompt"))
