"""The highest scores of many rows, kept while candidates pass by."""

from __future__ import annotations

import numpy as np

NONE = -np.iinfo(np.int64).max


class Best:
    """The ``k`` highest scores of each row with their ids, ties to the smaller id.

    Places that are still free have the score ``NONE``.
    """

    def __init__(self, rows: int, k: int):
        self.k, self.scores, self.ids = k, np.full((rows, k), NONE), np.full((rows, k), np.iinfo(np.int64).max)

    @property
    def least(self) -> np.ndarray:
        """The score that a candidate of each row must reach to be taken."""
        return self.scores[:, -1]

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer candidates: an id and a score for each of ``rows``, which may repeat."""
        enters = scores >= self.least[rows]
        rows, ids, scores = rows[enters], ids[enters], scores[enters]
        if not len(rows):
            return
        own = np.unique(rows)
        all_rows = np.concatenate([np.repeat(own, self.k), rows])
        all_ids, all_scores = np.concatenate([self.ids[own].ravel(), ids]), np.concatenate([self.scores[own].ravel(), scores])
        order = np.lexsort((all_ids, -all_scores, all_rows))
        place = np.arange(len(order)) - np.searchsorted(all_rows[order], all_rows[order])
        first = order[place < self.k]
        self.ids[own], self.scores[own] = all_ids[first].reshape(-1, self.k), all_scores[first].reshape(-1, self.k)

    def taken(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, id, score) of all places that are taken."""
        row, place = np.nonzero(self.scores != NONE)
        return row, self.ids[row, place], self.scores[row, place]
