"""Top-k passage retrieval over a chunk table: BM25 text relevance, exact cosine
similarity of supplied embeddings, and an approximate cosine search.

Every search ranks by score and breaks ties by the smaller chunk id, and can
restrict each request to chunks of its own category.

* **BM25** weighs chunk postings ``(token, chunk, f)`` in Spark. Blocks of chunks then meet
  blocks of requests, and each pair of blocks keeps only its top k per request, so that
  request × chunk pairs are never rows.
* **Exact cosine** never materialises request × chunk pairs as rows: the
  request vectors are broadcast (their size is checked; larger request sets are
  searched in blocks that each fit), and every chunk partition keeps only its
  own top k per request in NumPy. The per-partition winners are then ranked.
* **Approximate cosine** is an inverted-file search: chunks are clustered with
  k-means, each request probes its nearest clusters, and only chunks of those
  clusters are scored, in NumPy beside the requests that probe them. How many clusters
  that takes is measured on some requests that are searched exactly. Requests that
  end up with fewer than min(k, candidates) chunks fall back to the exact path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.session import run_folder, ship_code

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Largest request block broadcast at once, in bytes of float64 vector data.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Largest request × chunk score matrix held at once inside a task.
MATRIX_CELLS = 1024 * 1024

# Chunks and requests that one task scores by text at a time, at most (about).
CHUNK_BLOCK = 16_384
REQUEST_BLOCK = 65_536

# Request × chunk scores by text held at once inside a task.
TEXT_CELLS = 2 * 1024 * 1024

# Tokens that more than one in so many chunks holds are scored by a matrix product, the others by their postings.
COMMON = 16

HITS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("chunk_id", T.LongType()),
    T.StructField("relative_path", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


RANKED_SCHEMA = "request_id bigint, rank int, chunk_id bigint, relative_path string, score double"
RANKED_COLUMNS = ("request_id", "rank", "chunk_id", "relative_path", "score")

# An approximate search looks into as many clusters as hold this share of the exact hits of some requests.
RECALL = 0.95
MEASURED_REQUESTS = 500

# Chunks that k-means is fitted on, at most (about); all chunks are then assigned.
TRAINING_CHUNKS = 200_000


def tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def rank_hits(hits: DataFrame, k: int, decimals: int) -> DataFrame:
    """Add ``rank`` 1..k per request: score (rounded to ``decimals``) descending, then
    chunk id. Spark applies the limit per partition before the shuffle."""
    w = Window.partitionBy("request_id").orderBy(F.round("score", decimals).desc(), F.col("chunk_id"))
    return hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row number and value of every list entry."""
    lists = lists.combine_chunks()
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False)), lists.flatten().to_numpy()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A mapInArrow body: how often each chunk has each of its ``tokens``."""
    for batch in batches:
        row, words = np.arange(batch.num_rows), batch["tokens"].flatten().dictionary_encode()
        row = np.repeat(row, batch["tokens"].value_lengths().to_numpy(zero_copy_only=False))
        found, f = np.unique(row * len(words.dictionary) + words.indices.to_numpy(), return_counts=True)
        row, word = np.divmod(found, max(1, len(words.dictionary)))
        held = batch.select(["chunk_id", "__ccat", "__len"]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays([*held.columns, words.dictionary.take(pa.array(word)), pa.array(f)],
                                         [*held.schema.names, "token", "__f"])


def _best_by_text(k: int, decimals: int):
    """An applyInArrow body: the top ``k`` of a block of chunks for each of a block of requests."""

    def top(scores: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Columns are in the order of chunk ids, and argmax takes the first of equal scores.
        order = np.rint(scores * 10.0 ** decimals)
        order[scores <= 0] = -1
        rows = np.arange(len(scores))
        for _ in range(min(k, scores.shape[1])):
            best = order.argmax(axis=1)
            hit = order[rows, best] >= 0
            if not hit.any():
                return
            yield rows[hit], best[hit]
            order[rows, best] = -1

    def run(postings: pa.Table, requests: pa.Table) -> pa.Table:
        found, ids = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], postings["chunk_id"]
        if postings.num_rows and requests.num_rows:
            # Postings in the order of chunk ids, so that chunks are numbered in it too.
            postings = postings.sort_by("chunk_id")
            held = postings["chunk_id"].combine_chunks().dictionary_encode("encode")
            ids, c_row = held.dictionary, held.indices.to_numpy()
            c_tok, weight = postings["__token"].to_numpy(), postings["weight"].to_numpy()
            c_cat = postings["category"].take(pa.array(np.unique(c_row, return_index=True)[1]))
            c_cat, r_cat = (np.array(c.to_pylist(), dtype=object) for c in (c_cat, requests["category"]))
            r_row, r_tok = _flat(requests["tokens"])
            for cat in set(r_cat):
                # Tokens, chunks and requests of this category, each numbered from 0.
                cols = np.arange(len(c_cat)) if cat is None else np.flatnonzero(c_cat == cat)
                reqs = np.flatnonzero(np.equal(r_cat, cat))
                if not len(cols):
                    continue
                asked = np.isin(r_row, reqs)
                tokens, q_tok = np.unique(r_tok[asked], return_inverse=True)
                q_row = np.searchsorted(reqs, r_row[asked])
                kept = np.isin(c_tok, tokens) & np.isin(c_row, cols)
                p_tok, p_col, p_w = np.searchsorted(tokens, c_tok[kept]), np.searchsorted(cols, c_row[kept]), weight[kept]
                common = np.bincount(p_tok, minlength=len(tokens)) * COMMON > len(cols)
                place = np.cumsum(common) - 1
                matrix = np.zeros((int(common.sum()), len(cols)))
                np.add.at(matrix, (place[p_tok[common[p_tok]]], p_col[common[p_tok]]), p_w[common[p_tok]])
                by_token = np.argsort(p_tok, kind="stable")
                starts = np.searchsorted(p_tok[by_token], np.arange(len(tokens) + 1))
                p_col, p_w = p_col[by_token], p_w[by_token]
                by_row = np.argsort(q_row, kind="stable")
                q_row, q_tok = q_row[by_row], q_tok[by_row]
                step = max(1, TEXT_CELLS // max(len(cols), len(matrix)))
                for lo in range(0, len(reqs), step):
                    n = min(step, len(reqs) - lo)
                    part = slice(*np.searchsorted(q_row, [lo, lo + n]))
                    rows, toks = q_row[part] - lo, q_tok[part]
                    wanted = np.zeros((n, len(matrix)))
                    np.add.at(wanted, (rows[common[toks]], place[toks[common[toks]]]), 1.0)
                    scores = wanted @ matrix
                    for i, t in zip(rows[~common[toks]], toks[~common[toks]]):
                        held = slice(starts[t], starts[t + 1])
                        np.add.at(scores[i], p_col[held], p_w[held])
                    found += [(reqs[lo + r], cols[c], scores[r, c]) for r, c in top(scores)]
        r, c, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"request": requests["request"].take(pa.array(r)), "chunk_id": ids.take(pa.array(c)),
                         "score": score})
    return run


def bm25_search(chunks: DataFrame, requests: DataFrame, k: int = 3, k1: float = 1.2,
                b: float = 0.75, decimals: int = 9) -> DataFrame:
    """Top ``k`` chunks per request by BM25.

    ``chunks``: ``chunk_id, chunk, relative_path, category``; ``requests``:
    ``request_id, query_text, category`` (a NULL category searches all chunks).
    idf(t) = ln(1 + (N - n + 0.5)/(n + 0.5)) over all chunks; only scores > 0
    count.

    Texts are split once, and only postings of tokens that some request holds are
    shuffled and stored. Every block of chunks is scored against every block of requests in
    a task of its own; what is shuffled grows with the chunks and requests, not with their
    pairs. Paths are looked up for the winners alone.
    """
    ship_code()
    spark = chunks.sparkSession
    folder = run_folder(spark, "bm25")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    q = (requests.select("request_id", F.col("category").alias("__qcat"),
                         F.explode(F.array_distinct(tokenize(F.col("query_text")))).alias("token")))
    chunk_type = chunks.schema["chunk_id"].dataType.simpleString()
    # Every chunk has the empty token once, which no text gives: its postings hold the length of each chunk.
    whole = F.col("token") == ""
    wanted = stored(q.select("token").union(spark.createDataFrame([("",)], "token string")).distinct(), "wanted")
    toks = (chunks.select("chunk_id", F.col("category").alias("__ccat"), tokenize(F.col("chunk")).alias("__t"))
            .select("chunk_id", "__ccat", F.size("__t").alias("__len"),
                    F.concat(F.coalesce("__t", F.array().cast("array<string>")), F.array(F.lit(""))).alias("tokens")))
    # The stored tokens have a known size: unless they are many, they are broadcast and no chunk's text is shuffled.
    counted = stored(toks.mapInArrow(_count_tokens, f"chunk_id {chunk_type}, __ccat string, __len int, token string, __f bigint")
                     .join(wanted, "token", "left_semi"), "postings")
    stats = counted.where(whole).agg(F.count(F.lit(1)).alias("n"), F.avg("__len").alias("avg")).first()
    n_chunks, avglen = int(stats["n"]), float(stats["avg"] or 0.0)
    postings = counted.where(~whole)
    doc_freq = postings.groupBy("token").agg(F.count(F.lit(1)).alias("__n"))
    idf = F.log(F.lit(1.0) + (F.lit(float(n_chunks)) - F.col("__n") + 0.5) / (F.col("__n") + 0.5))
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("__len") / F.lit(avglen or 1.0))
    term = F.col("__idf") * F.col("__f") * F.lit(k1 + 1.0) / (F.col("__f") + norm)
    # Tokens and requests get numbers, which are smaller than their texts.
    known = stored(doc_freq.select("token", idf.alias("__idf"), F.monotonically_increasing_id().alias("__token")), "known")
    asked = stored(q.join(known, "token").groupBy("request_id", F.col("__qcat").alias("category"))
                   .agg(F.collect_list("__token").alias("tokens"))
                   .withColumn("request", F.monotonically_increasing_id()), "asked")
    weighed = postings.join(known, "token").select("chunk_id", F.col("__ccat").alias("category"), "__token", term.alias("weight"))
    # Small tables are split further, so that every core has a block.
    chunk_blocks = max(math.ceil(n_chunks / CHUNK_BLOCK), min(2 * spark.sparkContext.defaultParallelism, math.ceil(n_chunks / 512)), 1)
    request_blocks = max(1, math.ceil(asked.count() / REQUEST_BLOCK))
    block = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = weighed.select("*", block("chunk_id", chunk_blocks).alias("__c"), every(request_blocks).alias("__r"))
    right = (asked.select("request", "category", "tokens", block("request", request_blocks).alias("__r"),
                          every(chunk_blocks).alias("__c")))
    hits = (left.groupBy("__c", "__r").cogroup(right.groupBy("__c", "__r"))
            .applyInArrow(_best_by_text(k, decimals), f"request bigint, chunk_id {chunk_type}, score double"))
    best = rank_hits(hits.withColumnRenamed("request", "request_id"), k, decimals).withColumnRenamed("request_id", "request")
    return (best.join(asked.select("request", "request_id"), "request").join(chunks.select("chunk_id", "relative_path"), "chunk_id")
            .select(*RANKED_COLUMNS))


def valid_embedding(col: Column) -> Column:
    """Present and not all zeros."""
    return col.isNotNull() & F.exists(col, lambda x: x != 0)


def _top_k_per_request(q_ids: np.ndarray, q_cats: list, q_mat: np.ndarray, k: int, decimals: int):
    """A mapInPandas body: each chunk batch's own top k per request."""
    q_norm = q_mat / np.linalg.norm(q_mat, axis=1, keepdims=True)
    cats = np.array([c if c is not None else "" for c in q_cats], dtype=object)
    has_cat = np.array([c is not None for c in q_cats])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            c_mat = np.stack([np.asarray(e, dtype=np.float64) for e in pdf["embedding"]])
            c_norm = c_mat / np.linalg.norm(c_mat, axis=1, keepdims=True)
            c_cat = pdf["category"].to_numpy(dtype=object)
            ids = pdf["chunk_id"].to_numpy()
            paths = pdf["relative_path"].to_numpy(dtype=object)
            out_q, out_c, out_p, out_s = [], [], [], []
            # Score requests in sub-blocks so one score matrix stays near MATRIX_CELLS entries.
            step = max(1, MATRIX_CELLS // max(1, len(ids)))
            for lo in range(0, len(q_ids), step):
                scores = q_norm[lo:lo + step] @ c_norm.T
                rounded = np.round(scores, decimals)
                for off in range(scores.shape[0]):
                    i = lo + off
                    row = rounded[off]
                    idx = np.arange(len(ids)) if not has_cat[i] else np.nonzero(c_cat == cats[i])[0]
                    if idx.size == 0:
                        continue
                    if idx.size > k:
                        kth = np.partition(-row[idx], k - 1)[k - 1]
                        idx = idx[-row[idx] <= kth]
                    order = np.lexsort((ids[idx], -row[idx]))[:k]
                    for j in idx[order]:
                        out_q.append(q_ids[i])
                        out_c.append(ids[j])
                        out_p.append(paths[j])
                        out_s.append(float(scores[off, j]))
            yield pd.DataFrame({"request_id": out_q, "chunk_id": out_c,
                                "relative_path": out_p, "score": out_s})
    return run


def cosine_search(chunks: DataFrame, requests: DataFrame, k: int = 3, decimals: int = 6,
                  max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Exact top ``k`` chunks per request by cosine similarity (double precision).

    ``chunks``: ``chunk_id, relative_path, category, embedding``; ``requests``:
    ``request_id, category, embedding``. Candidates have a present, non-zero
    embedding and, for a request with a category, that exact category.
    """
    ship_code()
    spark = chunks.sparkSession
    cands = chunks.filter(valid_embedding(F.col("embedding"))).select(
        "chunk_id", "relative_path", "category", "embedding")
    reqs = requests.filter(valid_embedding(F.col("embedding"))).select("request_id", "category", "embedding")
    n_req = reqs.count()
    if n_req == 0:
        return spark.createDataFrame([], RANKED_SCHEMA)
    dim = len(reqs.first()["embedding"])
    per_block = max(1, max_broadcast_bytes // (8 * max(dim, 1) + 64))
    blocks = math.ceil(n_req / per_block)
    folder = run_folder(spark, "cosine_hits")
    stored = []
    for blk in range(blocks):
        part = reqs if blocks == 1 else reqs.filter(
            F.pmod(F.xxhash64("request_id"), F.lit(blocks)) == blk)
        rows = part.collect()
        if not rows:
            continue
        q_ids = np.array([r["request_id"] for r in rows], dtype=np.int64)
        q_cats = [r["category"] for r in rows]
        q_mat = np.array([np.asarray(r["embedding"], dtype=np.float64) for r in rows])
        body = _top_k_per_request(q_ids, q_cats, q_mat, k, decimals)
        ranked = rank_hits(cands.mapInPandas(body, HITS_SCHEMA), k, decimals).select(*RANKED_COLUMNS)
        if blocks == 1:
            return ranked
        # A block's hits are stored before the next one is read, so the driver holds one block.
        stored.append(f"{folder}/block={blk}")
        ranked.write.parquet(stored[-1])
    return spark.read.schema(RANKED_SCHEMA).parquet(*stored)


def unit_vector(c: Column) -> Column:
    norm = F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, y: acc + y.cast("double") * y.cast("double")))
    return F.transform(c, lambda x: x.cast("double") / norm)


def _by_similarity(centers: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
    """For each embedding the indexes of all centroids, the most similar first."""
    c_norm = centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)
    sims = (embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)) @ c_norm.T
    return np.argsort(-sims, axis=1, kind="stable")


def _nearest_clusters(centers: np.ndarray, probes: int):
    """A mapInPandas body: each request's ``probes`` most similar centroids."""
    step = max(1, MATRIX_CELLS // len(centers))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lo in range(0, len(pdf), step):
                part = pdf.iloc[lo:lo + step]
                q = np.stack([np.asarray(e, dtype=np.float64) for e in part["embedding"]])
                top = _by_similarity(centers, q)[:, :probes]
                yield pd.DataFrame({"request_id": np.repeat(part["request_id"].to_numpy(), top.shape[1]),
                                    "cluster": top.reshape(-1).astype(np.int32)})
    return run


def _best_in_cluster(k: int, decimals: int):
    """An applyInArrow body: the top ``k`` of some chunks of a cluster for each request that probes it."""
    schema = pa.schema([("request_id", pa.int64()), ("chunk_id", pa.int64()), ("relative_path", pa.string()), ("score", pa.float64())])

    def run(requests: pa.Table, chunks: pa.Table) -> pa.Table:
        if not (requests.num_rows and chunks.num_rows):
            return schema.empty_table()
        q_mat = np.array(requests["embedding"].to_pylist(), dtype=np.float64)
        best = _top_k_per_request(requests["request_id"].to_numpy(), requests["category"].to_pylist(), q_mat, k, decimals)
        return pa.Table.from_pandas(next(best(iter([chunks.to_pandas()]))), schema, preserve_index=False)
    return run


def _needed_probes(chunks: DataFrame, requests: DataFrame, model, k: int, decimals: int) -> int:
    """How many clusters hold :data:`RECALL` of the exact hits of :data:`MEASURED_REQUESTS` requests.

    ``chunks`` have the ``features`` that the k-means ``model`` reads.
    """
    some = requests.orderBy(F.xxhash64("request_id"), "request_id").limit(MEASURED_REQUESTS).collect()
    if not some:
        return 1
    hits = cosine_search(chunks, requests.sparkSession.createDataFrame(some, requests.schema), k, decimals)
    found = model.transform(chunks.join(F.broadcast(hits.select("request_id", "chunk_id")), "chunk_id"))
    order = _by_similarity(np.array(model.clusterCenters()), np.array([r["embedding"] for r in some], dtype=np.float64))
    place = dict(zip((r["request_id"] for r in some), np.argsort(order, axis=1)))
    places = sorted(int(place[r["request_id"]][r["cluster"]]) for r in found.select("request_id", "cluster").collect())
    return places[math.ceil(RECALL * len(places)) - 1] + 1 if places else 1


def approx_cosine_search(chunks: DataFrame, requests: DataFrame, k: int = 3,
                         clusters: int | None = None, probes: int | None = None,
                         seed: int = 7, decimals: int = 6) -> DataFrame:
    """Approximate top ``k`` per request by cosine similarity (inverted file).

    Chunk vectors are L2-normalised and clustered with k-means (``clusters``
    defaults to about the square root of the chunk count), fitted on a sample of
    about ``TRAINING_CHUNKS``; each request probes its ``probes`` nearest centroids,
    by default as many as the exact hits of some requests need. Scores are exact
    cosines of the returned chunks. Requests left with fewer than min(k, candidates) chunks are searched
    exactly.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    ship_code()
    spark = chunks.sparkSession
    cands = (chunks.filter(valid_embedding(F.col("embedding")))
             .select("chunk_id", "relative_path", "category", "embedding",
                     array_to_vector(unit_vector(F.col("embedding"))).alias("features")))
    n_chunks = cands.count()
    if n_chunks == 0:
        return spark.createDataFrame([], RANKED_SCHEMA)
    n_clusters = clusters or max(1, int(math.sqrt(n_chunks)))
    model = KMeans(k=n_clusters, seed=seed, featuresCol="features", predictionCol="cluster",
                   maxIter=5).fit(cands.sample(min(1.0, TRAINING_CHUNKS / n_chunks), seed))
    assigned = model.transform(cands).select("chunk_id", "relative_path", "category", "embedding",
                                             "cluster")
    centers = np.array(model.clusterCenters())
    reqs = requests.filter(valid_embedding(F.col("embedding"))).select("request_id", "category",
                                                                      "embedding")
    n_probes = probes or _needed_probes(cands, reqs, model, k, decimals)
    # The centroids (about sqrt of the chunk count) travel with the probe function.
    probed = reqs.select("request_id", "embedding").mapInPandas(
        _nearest_clusters(centers, n_probes), "request_id bigint, cluster int").join(reqs, "request_id")
    # Large clusters are searched in parts. Their sizes are those of the sample, scaled up.
    sizes = model.summary.clusterSizes
    parts = F.broadcast(spark.createDataFrame(
        [(i, math.ceil(max(size, 1) * n_chunks / sum(sizes) / CHUNK_BLOCK)) for i, size in enumerate(sizes)], "cluster int, __parts int"))
    left = probed.join(parts, "cluster").withColumn("__part", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1))).drop("__parts")
    right = assigned.join(parts, "cluster").withColumn("__part", F.pmod(F.xxhash64("chunk_id"), "__parts").cast("int")).drop("__parts")
    hits = (left.groupBy("cluster", "__part").cogroup(right.groupBy("cluster", "__part"))
            .applyInArrow(_best_in_cluster(k, decimals), HITS_SCHEMA))
    # Only each request's best are stored; they are read twice.
    path = f"{run_folder(spark, 'cosine_approx')}/hits"
    rank_hits(hits, k, decimals).select(*RANKED_COLUMNS).write.parquet(path)
    ranked = spark.read.schema(RANKED_SCHEMA).parquet(path)
    # Requests short of min(k, candidates) fall back to the exact search.
    per_cat = assigned.groupBy("category").agg(F.count(F.lit(1)).alias("__n"))
    need = (reqs.select("request_id", "category")
            .join(per_cat.select(F.col("category").alias("__c"), "__n"),
                  F.col("category") == F.col("__c"), "left")
            .select("request_id", F.when(F.col("category").isNull(), F.lit(n_chunks))
                    .otherwise(F.coalesce("__n", F.lit(0))).alias("__cands")))
    got = ranked.groupBy("request_id").agg(F.count(F.lit(1)).alias("__got"))
    short = (need.join(got, "request_id", "left")
             .filter(F.coalesce("__got", F.lit(0)) < F.least(F.lit(k), F.col("__cands")))
             .select("request_id"))
    if short.limit(1).count() == 0:
        return ranked
    exact = cosine_search(chunks, requests.join(short, "request_id", "left_semi"), k, decimals)
    return ranked.join(short, "request_id", "left_anti").unionByName(exact)
