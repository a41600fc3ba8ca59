"""Hard negatives for contrastive training from lists that similar anchors share.

Anchors are grouped into clusters. For each cluster the candidates are sorted once by
the highest inner product that any anchor of the cluster can have with them, which
follows from the candidate's length and its angle to the cluster's centre. Every
anchor walks down that list and stops where the bound shows that nothing further
down can matter to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.best import NONE, Best
from fleetcast.llm.tables import stored

#: Anchors that are searched for together. More anchors take several runs over the candidates.
BLOCK_ANCHORS = 8192
#: Anchors of a cluster, about.
CLUSTER_ANCHORS = 64
#: Candidates that are sorted together, and how many of them an anchor walks past at a time.
LIST_ROWS = 16_384
STRIDE = 512
FOUND = "anchor_id long, _place int, vec_id long, score long"


def clustered(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(rows, centre, greatest angle to the centre) of clusters of similar direction."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)[:, None]
    centres = unit[::CLUSTER_ANCHORS].copy()
    for _ in range(5):
        nearest = (unit @ centres.T).argmax(axis=1)
        for c in range(len(centres)):
            if (mean := unit[nearest == c].sum(axis=0)).any():
                centres[c] = mean / np.linalg.norm(mean)
    nearest = (unit @ centres.T).argmax(axis=1)
    out = []
    for c, centre in enumerate(centres):
        rows = np.flatnonzero(nearest == c)
        if len(rows):
            pointed = unit[rows][vectors[rows].any(axis=1)]  # a zero vector has no angle, and its products are 0
            out.append((rows, centre, float(np.arccos(np.clip(pointed @ centre, -1, 1)).max(initial=0.0))))
    return out


def walk(anchors: np.ndarray, clusters: list, vectors: np.ndarray, needed, offer) -> None:
    """Lead every anchor down its cluster's list of ``vectors``.

    ``needed(rows)`` is the least score that still matters to each anchor, and
    ``offer(rows, columns, products)`` takes the products of anchors and vectors.
    """
    lengths, norms = np.linalg.norm(anchors, axis=1), np.linalg.norm(vectors, axis=1)
    for rows, centre, widest in clusters:
        angle = np.arccos(np.clip(vectors @ centre / np.maximum(norms, 1e-12), -1, 1))
        bound = norms * np.cos(np.maximum(0.0, angle - widest))
        order = np.argsort(-bound, kind="stable")
        for start in range(0, len(order), STRIDE):
            highest = bound[order[start]] * lengths[rows]
            rows = rows[highest + 1e-6 * np.abs(highest) + 1e-3 >= needed(rows)]
            if not len(rows):
                break
            some = order[start:start + STRIDE]
            offer(rows, some, np.rint(anchors[rows] @ vectors[some].T).astype(np.int64))


def _lists(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Candidates as (ids, labels, vectors), so many rows at a time."""
    held: list[pd.DataFrame] = []

    def arrays():
        rows = pd.concat(held)
        return rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), np.stack(rows["vector"].to_list()).astype(float)

    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= LIST_ROWS:
            yield arrays()
            held = []
    if sum(map(len, held)):
        yield arrays()


def _positives(candidates: DataFrame, block, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor's own label, of each task."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, anchors, clusters = block.value
        best = Best(len(ids), k)
        for own, label, vectors in _lists(frames):
            def offer(rows, some, products):
                fits = (labels[rows][:, None] == label[some]) & (ids[rows][:, None] != own[some]) & (products >= best.least[rows][:, None])
                row, column = np.nonzero(fits)
                best.add(rows[row], own[some][column], products[row, column])

            walk(anchors, clusters, vectors, lambda rows: best.least[rows].astype(float), offer)
        row, found, scores = best.taken()
        yield pd.DataFrame({"anchor_id": ids[row], "_place": 0, "vec_id": found, "score": scores})

    return candidates.mapInPandas(search, FOUND)


def _negatives(candidates: DataFrame, block, bands, k: int) -> DataFrame:
    """The ``k`` best rows of other labels within the band of each anchor's positives, of each task.
    ``bands``: lowest and highest score by anchor and positive."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, anchors, clusters = block.value
        low, high = bands.value
        places = low.shape[1]
        best = Best(len(ids) * places, k)

        def needed(rows):
            least = np.maximum(best.least.reshape(-1, places)[rows], low[rows])
            return np.where(low[rows] <= high[rows], least, np.iinfo(np.int64).max).min(axis=1).astype(float)

        for own, label, vectors in _lists(frames):
            def offer(rows, some, products):
                other = labels[rows][:, None] != label[some]
                for place in range(places):
                    least = np.maximum(low[rows, place], best.least[rows * places + place])
                    row, column = np.nonzero(other & (products >= least[:, None]) & (products <= high[rows, place][:, None]))
                    best.add(rows[row] * places + place, own[some][column], products[row, column])

            walk(anchors, clusters, vectors, needed, offer)
        row, found, scores = best.taken()
        yield pd.DataFrame({"anchor_id": ids[row // places], "_place": row % places, "vec_id": found, "score": scores})

    return candidates.mapInPandas(search, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "_place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(anchors: DataFrame, candidates: DataFrame, positives: int = 5, negatives: int = 10,
         from_percent: int = 30, to_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score).

    Both tables have vec_id, label and vector (array of long). An anchor's positives are the candidates of its label
    with the highest inner products. For each, the negatives are the candidates of other labels with the highest
    products between the two percentages of the positive's. Ties go to the smaller vec_id. The anchor itself is left
    out, as are rows with a NULL in any of these columns. Repeated candidates count as often as they occur, and a
    repeated anchor once. Vectors of different lengths are filled up with zeros. Products are exact up to 2^53.
    """
    spark, columns = candidates.sparkSession, ["vec_id", "label", "vector"]
    candidates = stored(candidates.select(*columns).dropna(), "candidates")
    anchors = stored(anchors.select(*columns).dropna().dropDuplicates(["vec_id"]), "anchors")
    width = max(df.agg(F.max(F.size("vector"))).first()[0] or 1 for df in (candidates, anchors))
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    candidates, anchors = candidates.withColumn("vector", filled), anchors.withColumn("vector", filled)
    parts, found = -(-anchors.count() // BLOCK_ANCHORS), []
    for part in range(parts):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).orderBy("vec_id").toPandas()
        if not len(rows):
            continue
        ids, vectors = rows["vec_id"].to_numpy(np.int64), np.stack(rows["vector"].to_list()).astype(float)
        block = spark.sparkContext.broadcast((ids, rows["label"].to_numpy(np.int64), vectors, clustered(vectors)))
        like = stored(_ranked(_positives(candidates, block, positives), positives)
                      .select("anchor_id", (F.col("rank") - 1).alias("_place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)  # empty bands
        told = like.toPandas()
        at = np.searchsorted(ids, told["anchor_id"]), told["_place"]
        low[at], high[at] = -(-from_percent * told["positive_score"] // 100), to_percent * told["positive_score"] // 100
        unlike = _ranked(_negatives(candidates, block, spark.sparkContext.broadcast((low, high)), negatives), negatives)
        found.append(like.join(unlike.select("anchor_id", "_place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")), ["anchor_id", "_place"]))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, found).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
