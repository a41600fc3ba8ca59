"""A quality classifier learned from trusted good texts and unlabelled ones.

No text needs a bad label. With the share of good texts among the unlabelled ones
(the class prior), the risk on bad texts is the risk on unlabelled texts less that
on good ones. Where this difference turns negative, the model has begun to
memorise, and the step is taken back (the non-negative risk estimator).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.tables import drawn, in_small_batches, stored

#: Most good texts, and most unlabelled texts, that the model is fitted on.
FITTED_TEXTS = 20_000
STEPS = 600
RATE = 0.05
DECAY = 1e-4
#: Kinds of characters: other letters, capitals, digits, spaces, line ends, stops, marks, symbols.
KINDS = 8
_KINDS: dict[int, np.ndarray] = {}


def _kinds() -> np.ndarray:
    """The kind of each character of the basic plane."""
    if not _KINDS:
        def kind(c: str) -> int:
            if c.isalpha():
                return int(c.isupper())
            if c.isdigit():
                return 2
            if c.isspace():
                return 4 if c == "\n" else 3
            return 5 if c in ".,;:'\"-()" else 6 if c in "!?" else 7

        _KINDS[16] = np.array([kind(chr(c)) for c in range(1 << 16)], np.uint8)
    return _KINDS[16]


def features(text: str | None) -> np.ndarray:
    """Shape of a text, whatever its language: how often each kind of character
    follows each other kind, word lengths, and repetition of words and lines."""
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[np.minimum(codes, 0xFFFF)]
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) / max(1, len(kinds))
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n = max(1, len(words))
    again = sum(map(str.__eq__, words, words[1:])) / n
    length = len(text) / n
    distinct = len(set(words)) / n ** 0.9
    return np.concatenate([np.sqrt(pairs), [again ** 0.5, length / 10, min(length, 30) ** 2 / 100, distinct, np.log1p(len(words)) / 10,
                                            1 - len(set(lines)) / max(1, len(lines)), 1.0]])


def _features_of(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the features of every text."""
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    return stored(in_small_batches(docs).select("doc_id", of("text").alias("x")), "features")


def _fitted(found: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of a bounded set of texts, chosen by a hash of their doc_id."""
    chosen = drawn(ids.select("doc_id").distinct(), "doc_id", FITTED_TEXTS)
    rows = found.join(F.broadcast(chosen), "doc_id").select("x").toPandas()["x"]
    return np.stack(rows.to_list()) if len(rows) else np.zeros((0, len(features(""))))


def _summed(found: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all texts of what ``of`` gives for a matrix of features."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [of(np.stack(rows["x"].to_list())) for rows in batches if len(rows)]
        if sums:
            total = np.sum(sums, axis=0, dtype=float)
            yield pd.DataFrame({"place": np.arange(len(total)), "total": total})

    sums = found.select("x").mapInPandas(part, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([r["total"] for r in sums.orderBy("place").collect()])


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float) -> np.ndarray:
    """Weights of least non-negative logistic risk."""
    weights, mean, square = np.zeros(good.shape[1]), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (good, mixed))
        bad_risk = np.mean(-np.log1p(-np.minimum(u, 1 - 1e-12))) - prior * np.mean(-np.log1p(-np.minimum(p, 1 - 1e-12)))
        bad = mixed.T @ u / len(u) - prior * (good.T @ p) / len(p)
        slope = -prior * (good.T @ (1 - p)) / len(p) + bad if bad_risk >= 0 else -bad
        slope = slope + DECAY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights = weights - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def class_prior(good: np.ndarray, mixed: np.ndarray, count: float, above: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> float:
    """Share of good texts among all ``count`` texts.

    Whatever region is chosen, unlabelled texts fall into it at least as often as
    the good ones among them do. The prior is the least ratio of both shares over
    the regions above a cut-off of a model that tells the two sets apart.
    ``above`` counts the texts that given weights put above each cut-off.
    """
    weights = _fit(good, mixed, 0.5)
    p = good @ weights
    cuts = np.quantile(p, np.linspace(0.005, 0.5, 60))
    shares = above(weights, cuts) / count
    return float(min(1.0, min((share + count ** -0.5 * 0.5) / np.mean(p >= c) for share, c in zip(shares, cuts))))


def learn(docs: DataFrame, good_ids: DataFrame) -> dict:
    """The model from the texts of ``good_ids`` (doc_id) and from any texts of ``docs``.

    Weights are fitted on a bounded number of texts; the scale of the features and
    the class prior come from all of them.
    """
    found = _features_of(docs)
    good, mixed = _fitted(found, good_ids), _fitted(found, docs)
    if not len(good) or not len(mixed):
        return {"centre": 0.0, "scale": 1.0, "weights": np.zeros(good.shape[1]), "prior": 0.5}
    sums = _summed(found, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x ** 2).sum(axis=0)]))
    count, (centre, square) = sums[0], sums[1:].reshape(2, -1) / sums[0]
    scale = np.sqrt(np.maximum(square - centre ** 2, 0)) + 0.01
    centre[-1], scale[-1] = 0.0, 1.0

    def scaled(x: np.ndarray) -> np.ndarray:
        return np.clip((x - centre) / scale, -8, 8)

    def above(weights: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return _summed(found, lambda x: ((scaled(x) @ weights)[:, None] >= cuts).sum(axis=0))

    good, mixed = scaled(good), scaled(mixed)
    prior = min(0.98, class_prior(good, mixed, count, above))
    return {"centre": centre, "scale": scale, "weights": _fit(good, mixed, prior), "prior": prior}


def scored(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` plus ``score``, the probability that a text is good.

    NULL counts as empty. If there was nothing to learn from, every score is 0.5.
    """
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        def one(text):
            x = np.clip((features(text) - model["centre"]) / model["scale"], -8, 8)
            return 1 / (1 + np.exp(-np.clip(x @ model["weights"], -30, 30)))

        return pd.Series([one(t) for t in texts], dtype=float)

    return in_small_batches(docs).withColumn("score", of("text"))
