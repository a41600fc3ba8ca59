"""Ranked lexical search for many queries at once, sharing their common parts.

Queries often have terms in common. Their term lists, most common terms first, are
mined for pairs that stand together in several queries. Such a pair becomes a node,
pairs of nodes become larger nodes, and so on: a graph of shared term sets. For every
document the weight of each node is added up once, and each query only adds the few
nodes and terms that are left of its list.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.best import NONE, Best
from fleetcast.llm.tables import in_small_batches, stored
from fleetcast.llm.word_hashes import word_hashes

#: Bytes of query text that are searched together; more queries are searched in several runs over the documents.
BLOCK_BYTES = 8 << 20
#: Weights held at a time: terms and nodes times documents.
CELLS = 1 << 21
FOUND = "struct<n: long, terms: array<int>, counts: array<int>>"


class SharedSums:
    """Sums of term weights for several queries, in which shared term sets are added up once.

    ``queries`` are lists of term numbers below ``terms``; a term that is repeated counts as often.
    ``rounds`` are the pairs of nodes that make new nodes, round by round, and ``rest`` what each query still adds.
    """

    def __init__(self, queries: list[list[int]], terms: int):
        common = Counter(t for q in queries for t in set(q))
        rest = [sorted(q, key=lambda t: (-common[t], t)) for q in queries]
        self.rounds, self.size = [], terms
        while True:
            pairs = Counter(p for q in rest for p in set(zip(q, q[1:])))
            shared = {p: count for p, count in pairs.items() if count > 1}
            if not shared:
                break
            nodes: dict[tuple[int, int], int] = {}
            rest = [self._replaced(q, shared, nodes) for q in rest]
            self.rounds.append(np.array(list(nodes), np.int64).T)
            self.size += len(nodes)
        self.rest = [np.array(q, np.int64) for q in rest]

    def _replaced(self, query: list[int], shared: dict, nodes: dict) -> list[int]:
        """``query`` with shared pairs replaced by their nodes; of two that overlap, by the more common one."""
        out, i = [], 0
        while i < len(query):
            here = shared.get(tuple(query[i:i + 2]), 0)
            if here and here >= shared.get(tuple(query[i + 1:i + 3]), 0):
                out.append(nodes.setdefault(tuple(query[i:i + 2]), self.size + len(nodes)))
                i += 2
            else:
                out.append(query[i])
                i += 1
        return out

    def of(self, weights: np.ndarray) -> np.ndarray:
        """Queries x documents from terms x documents."""
        sums = np.zeros((self.size, weights.shape[1]), np.int64)
        sums[:len(weights)], at = weights, len(weights)
        for left, right in self.rounds:
            sums[at:at + len(left)] = sums[left] + sums[right]
            at += len(left)
        return np.stack([sums[q].sum(axis=0) for q in self.rest])


def _terms_found(docs: DataFrame, vocabulary) -> DataFrame:
    """``docs`` with the struct ``_found`` in place of ``text``: the number of all terms, and
    those of the vocabulary (sorted hashes) with their counts."""
    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        known = vocabulary.value
        words, bounds = word_hashes(texts)
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        hit = np.flatnonzero(known[at] == words)
        place, count = np.unique(np.searchsorted(bounds, hit, "right").astype(np.int64) * len(known) + at[hit], return_counts=True)
        cuts = pa.array(np.searchsorted(place, np.arange(1, len(texts) + 2) * len(known)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (place % len(known), count)]
        return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), *lists], names=["n", "terms", "counts"])

    return in_small_batches(docs).withColumn("_found", of("text")).drop("text")


def _block(spark, docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The best documents for some items, given as (number, text)."""
    words, bounds = word_hashes(pa.array([text for _, text in items], pa.string()))
    vocabulary, terms = np.unique(words, return_inverse=True)
    if not len(vocabulary):
        return spark.createDataFrame([], "_item long, doc_id long, score long")
    found = stored(_terms_found(docs.select("doc_id", "text"), spark.sparkContext.broadcast(vocabulary)).select("doc_id", "_found.*"), "terms")
    total = found.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(len(vocabulary))
    for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    documents, length = total["documents"], max(1, total["terms"])
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held], np.int64)
    shared = SharedSums([terms[a:b].tolist() for a, b in zip(bounds, bounds[1:])], len(vocabulary))
    plan = spark.sparkContext.broadcast((shared, weight, np.array([number for number, _ in items])))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, weight, numbers = plan.value
        best, step = Best(len(numbers), k), max(1, CELLS // sums.size)
        for rows in frames:
            for i in range(0, len(rows), step):
                some = rows[i:i + step]
                ids, sizes = some["doc_id"].to_numpy(np.int64), some["terms"].map(len).to_numpy()
                of, term, tf = np.repeat(np.arange(len(some)), sizes), np.concatenate(some["terms"].to_list()), np.concatenate(some["counts"].to_list())
                m = 75 + 25 * some["n"].to_numpy(np.int64) * documents // length
                weights = np.zeros((len(weight), len(some)), np.int64)
                weights[term, of] = weight[term] * (1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 12 * m[of]))
                scores = sums.of(weights)
                row, column = np.nonzero((scores > 0) & (scores >= np.maximum(best.least, NONE + 1)[:, None]))
                best.add(row, ids[column], scores[row, column])
        row, ids, scores = best.taken()
        yield pd.DataFrame({"_item": numbers[row], "doc_id": ids, "score": scores})

    return found.where("size(terms) > 0 AND doc_id IS NOT NULL").mapInPandas(search, "_item long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, rank from 1, doc_id, score): the ``k`` documents of highest score above 0 for each item, ties to the
    smaller doc_id.

    ``docs`` has doc_id and text, ``items`` item_id and text. A term's share in a document's score grows with its
    count there, up to a limit, falls with the document's length and with the number of documents that hold it;
    terms that an item repeats count as often. All scores are whole numbers. Equal rows of ``items`` are one item, while
    different texts of one item_id are ranked on their own. Repeated documents are ranked as often as they occur. Texts
    without a term and documents without a doc_id are never found; the latter still count in the statistics.
    """
    spark = docs.sparkSession
    numbered = stored(items.select("item_id", "text").distinct().withColumn("_item", F.monotonically_increasing_id()), "items")
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    found = []
    for part in range(parts):
        rows = numbered.where(F.pmod(F.xxhash64("_item"), F.lit(parts)) == part).select("_item", "text").orderBy("_item")
        found.append(_block(spark, docs, [tuple(r) for r in rows.collect()], k))
    rank = F.row_number().over(Window.partitionBy("_item").orderBy(F.desc("score"), "doc_id"))
    best = reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(numbered.select("_item", "item_id"), "_item").select("item_id", "rank", "doc_id", "score")
