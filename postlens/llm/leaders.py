"""Running top-k results for a batch of queries."""

import numpy as np

NO_ID = np.iinfo(np.int64).max


class TopKResults:
    """The top `k` scores and their ids per query, ordered by score descending, then id ascending.

    Empty slots hold the sentinel `vacant`, which must be lower than any valid score.
    """

    def __init__(self, n_queries: int, k: int, vacant: float | int):
        self.vacant = vacant
        self.scores = np.full((n_queries, k), vacant)
        self.ids = np.full((n_queries, k), NO_ID)

    @property
    def floor(self) -> np.ndarray:
        """The minimum score needed to enter each query's top k."""
        return self.scores[:, -1]

    @property
    def filled(self) -> np.ndarray:
        """A boolean mask of the occupied slots."""
        return self.scores > self.vacant

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge one row of candidates per query into the top k. `queries` must be distinct."""
        can_improve = scores.max(axis=1) >= self.floor[queries]
        queries = queries[can_improve]
        scores = np.hstack((self.scores[queries], scores[can_improve]))
        ids = np.hstack((self.ids[queries], ids[can_improve]))
        top_indices = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[queries] = np.take_along_axis(ids, top_indices, axis=1)
