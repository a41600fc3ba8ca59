"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are sorted by length and cut into buckets of similar length. Dividing a
query's k-th best score so far by both lengths gives the cosine that a vector of a
bucket must still reach. Above 1, the bucket is skipped. A high cosine confines
the query's strongest coordinate to a narrow range, which prunes vectors one by
one; a low one prunes by length, which cuts off the end of the bucket. What is left
is verified by its inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.tables import stored

#: Vectors of a bucket.
BUCKET_ROWS = 4096
#: Vectors that one task searches, and queries that it searches them for.
TASK_VECTORS = 65_536
TASK_QUERIES = 4096
#: Local cosine from which pruning by coordinate pays.
COORDINATE_COSINE = 0.8
BUCKET = "bucket long, rows long, longest double, ids binary, vectors binary"


def scaled(embedding: str, factor: int = 256) -> Column:
    """floor(factor * x) of each component as long; NULL if a component is NULL or not finite."""
    def fine(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.when(F.forall(embedding, fine), F.transform(embedding, lambda x: F.floor(x.cast("double") * factor)))


def _pack(frames):
    """Rows in order of length -> one row per bucket, vectors as packed bytes."""
    held, number, part = None, 0, TaskContext.get().partitionId()

    def packed(rows):
        vectors = np.stack(rows["vector"].to_list()).astype(np.int64)
        return pd.DataFrame({"bucket": [(part << 32) + number], "rows": [len(rows)], "longest": [float(rows["norm"].iloc[0])],
                             "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()]})

    for rows in frames:
        held = rows if held is None else pd.concat([held, rows])
        while len(held) >= BUCKET_ROWS:
            yield packed(held[:BUCKET_ROWS])
            held, number = held[BUCKET_ROWS:], number + 1
    if held is not None and len(held):
        yield packed(held)


def buckets(vectors: DataFrame) -> DataFrame:
    """Buckets of ``vectors`` (vec_id, vector) from the longest vectors to the shortest.

    Rows are dealt out by length and then by a hash, so vectors of one length, or
    equal ones, fill as many buckets as they need.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = vectors.withColumn("norm", F.sqrt(squares)).withColumn("_tie", F.xxhash64("vec_id"))
    parts = vectors.count() // (BUCKET_ROWS * 4) + 1
    dealt = rows.repartitionByRange(parts, F.desc("norm"), "_tie").sortWithinPartitions(F.desc("norm"), "_tie")
    return stored(dealt.select("vec_id", "vector", "norm").mapInPandas(_pack, BUCKET), "buckets")


def _unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1).astype(float)
    return ids, vectors, np.sqrt((vectors ** 2).sum(axis=1))


def _search(query_blocks: pd.DataFrame, vector_blocks: pd.DataFrame, k: int, known: np.ndarray | None = None):
    """(query ids, ids, scores): the k best of these buckets for each query, unfilled places at score -inf.

    ``known`` are scores that k vectors reach elsewhere; what lies below is left out.
    """
    parts = [_unpack(r) for _, r in query_blocks.iterrows()]
    queries, q, q_norm = (np.concatenate(x) for x in zip(*parts))
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    scores = np.full((len(queries), k), -np.inf)
    for _, row in vector_blocks.sort_values("longest", ascending=False).iterrows():
        own, vectors, norm = _unpack(row)
        least = scores[:, -1] if known is None else np.maximum(scores[:, -1], known)
        cosine = (least - 1e-6) / np.maximum(q_norm * norm[0], 1e-9)
        for some, by_coordinate in ((np.flatnonzero(cosine <= COORDINATE_COSINE), False), (np.flatnonzero((cosine > COORDINATE_COSINE) & (cosine <= 1 + 1e-9)), True)):
            for at in range(0, len(some), 256):
                chosen = some[at:at + 256]
                # length: a vector shorter than least / |q| cannot reach the score
                reach = len(own) - np.searchsorted(norm[::-1], np.maximum(least[chosen] - 1e-6, 0) / np.maximum(q_norm[chosen], 1e-9) - 1e-9)
                reach = np.where(least[chosen] <= 0, len(own), reach)
                kept = np.arange(reach.max(initial=0))
                if by_coordinate and len(kept):
                    kept = kept[_in_range(q[chosen], q_norm[chosen], vectors[kept], norm[kept], cosine[chosen])]
                if len(kept):
                    _take_best(chosen, queries, ids, scores, own[kept], q[chosen] @ vectors[kept].T, k)
    return queries, ids, scores


def _in_range(q, q_norm, vectors, norm, cosine):
    """Vectors whose value at some query's strongest coordinate allows that query's cosine."""
    focus = np.abs(q).argmax(axis=1)
    strength = q[np.arange(len(q)), focus] / np.maximum(q_norm, 1e-9)
    width = np.sqrt(np.maximum(0, 1 - cosine ** 2) * np.maximum(0, 1 - strength ** 2)) + 1e-9
    value = vectors[:, focus] / np.maximum(norm, 1e-9)[:, None]
    # a vector shorter than the bucket's longest needs an even higher cosine, so this range is safe
    return ((value * np.sign(strength) >= np.abs(strength) * cosine - width)).any(axis=1)


def _take_best(chosen, queries, ids, scores, own, products, k):
    """Merge the products of the chosen queries into their k best, ties to the smaller id."""
    products[queries[chosen][:, None] == own[None, :]] = -np.inf
    if len(own) > k:
        cut = -np.partition(-products, k - 1, axis=1)[:, k - 1]
    else:
        cut = np.full(len(chosen), -np.inf)
    cut = np.maximum(cut, scores[chosen, -1])
    row, column = np.nonzero((products >= cut[:, None]) & (products > -np.inf))
    all_rows = np.concatenate([np.repeat(np.arange(len(chosen)), k), row])
    all_ids = np.concatenate([ids[chosen].ravel(), own[column]])
    all_scores = np.concatenate([scores[chosen].ravel(), products[row, column]])
    order = np.lexsort((all_ids, -all_scores, all_rows))
    place = np.arange(len(order)) - np.searchsorted(all_rows[order], all_rows[order])
    best = order[place < k]
    ids[chosen], scores[chosen] = all_ids[best].reshape(-1, k), all_scores[best].reshape(-1, k)


def _dealt(found: DataFrame, rows: int) -> DataFrame:
    """(bucket, task): neighbouring buckets of about so many rows together. It has
    one small row per bucket, so it is numbered in one task."""
    before = Window.orderBy(F.desc("longest"), "bucket").rowsBetween(Window.unboundedPreceding, -1)
    return stored(found.select("bucket", "longest", "rows").select("bucket", F.floor(F.coalesce(F.sum("rows").over(before), F.lit(0)) / rows).alias("task")), "tasks")


def _tasks(dealt: DataFrame) -> Column:
    """All task numbers, as an array."""
    return F.array(*[F.lit(r["task"]) for r in dealt.select("task").distinct().collect()]).cast("array<long>")


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank from 1, vec_id, score): the k greatest inner products of each
    query with ``vectors``, ties to the smaller vec_id, the query's own id left out.

    Both tables have vec_id and vector (array of long). Rows with a NULL in either
    take no part; repeated vectors count as often as they occur, a repeated query
    once. Scores are exact up to 2^53.
    """
    vectors = stored(vectors.select("vec_id", "vector").dropna(), "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    def padded(rows):
        return rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, max(1, width)))

    found = buckets(padded(vectors))
    searched = buckets(padded(queries.select("vec_id", "vector").dropna().dropDuplicates(["vec_id"])))
    first = found.orderBy(F.desc("longest"), "bucket").limit(1).toPandas()  # the longest vectors, one bucket

    def start(frames):
        for rows in frames:
            yield rows.assign(known=[_search(rows[i:i + 1], first, k)[2][:, -1].tobytes() for i in range(len(rows))])

    searched = stored(searched.mapInPandas(start, f"{BUCKET}, known binary"), "queries")
    blocks, parts = _dealt(searched, TASK_QUERIES), _dealt(found, TASK_VECTORS)
    left = searched.join(blocks.select("bucket", F.col("task").alias("block")), "bucket").withColumn("part", F.explode(_tasks(parts)))
    right = found.join(parts.select("bucket", F.col("task").alias("part")), "bucket").withColumn("block", F.explode(_tasks(blocks)))

    def search(some_queries: pd.DataFrame, some_vectors: pd.DataFrame) -> pd.DataFrame:
        known = np.concatenate([np.frombuffer(x) for x in some_queries["known"]])
        query, ids, scores = _search(some_queries, some_vectors, k, known)
        row, column = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"query_id": query[row], "vec_id": ids[row, column], "score": scores[row, column].astype(np.int64)})

    best = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
