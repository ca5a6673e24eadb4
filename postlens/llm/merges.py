"""Apply ranked byte-pair encoding (BPE) merges to batches of words."""

import heapq

import numpy as np

from postlens.llm.batches import lengths_to_offsets

# Scanning is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_LENGTH = 64

_DELETED = -1


class MergeTable:
    """BPE merge rules (left id, right id, merged id). Earlier rules have lower ranks."""

    def __init__(self, merges: np.ndarray):
        left, right, self.merged = merges.reshape(-1, 3).astype(np.int64).T
        self.no_merge = len(self.merged)
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        # Prepend a sentinel for lookups that sort before the smallest known pair.
        self.pairs = np.concatenate(([-1], pairs[order]))
        self.pair_ranks = np.concatenate(([self.no_merge], order))
        self.rank_of_pair = {pair: rank for rank, pair in enumerate(pairs.tolist())}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or `no_merge` if no rule matches."""
        pairs = left << 32 | right
        indices = self.pairs.searchsorted(pairs, side="right") - 1
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], self.no_merge
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word, lowest rank first, breaking ties from left to right.

        `symbols` holds the concatenated ids of all words. Returns the merged ids and word offsets.
        """
        tokens = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        for length in np.unique(lengths[lengths > 1]):
            positions = offsets[:-1][lengths == length, None] + np.arange(length)
            if length <= SHORT_WORD_LENGTH:
                self._merge_by_scanning(tokens, positions)
            else:
                for word_positions in positions:
                    self._merge_by_heap(
                        tokens[word_positions[0] : word_positions[-1] + 1]
                    )
        keep_mask = tokens != _DELETED
        return (
            tokens[keep_mask].astype(np.int32),
            lengths_to_offsets(keep_mask)[offsets],
        )

    def _merge_by_scanning(self, tokens: np.ndarray, boundaries: np.ndarray) -> None:
        """Apply vectorized merges to equal-length words in place.

        Row i of `boundaries` holds the token start positions of word i. A parallel contiguous row
        holds the ranks of adjacent token pairs. Each iteration finds the lowest-ranked pair per
        row, deletes the boundary inside it and recomputes the two neighbouring ranks.
        """
        ranks = self.ranks(tokens[boundaries[:, :-1]], tokens[boundaries[:, 1:]])
        while ranks.size:
            can_merge = ranks.min(axis=1) < self.no_merge
            boundaries = boundaries[can_merge]
            ranks = ranks[can_merge]
            (n_words, n_pairs), best = ranks.shape, ranks.argmin(axis=1)
            words = np.arange(n_words)
            tokens[boundaries[words, best]] = self.merged[ranks[words, best]]
            tokens[boundaries[words, best + 1]] = _DELETED
            boundaries = _delete_per_row(boundaries, best + 1)
            ranks = _delete_per_row(ranks, best)
            for pair_idx in (best - 1, best):
                in_bounds = (pair_idx >= 0) & (pair_idx < n_pairs - 1)
                word_idx = words[in_bounds]
                pair_idx = pair_idx[in_bounds]
                left = boundaries[word_idx, pair_idx]
                right = boundaries[word_idx, pair_idx + 1]
                ranks[word_idx, pair_idx] = self.ranks(tokens[left], tokens[right])

    def _merge_by_heap(self, word: np.ndarray) -> None:
        tokens, end = word.tolist(), len(word)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [*self.ranks(word[:-1], word[1:]).tolist(), self.no_merge]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        while heap and heap[0][0] < self.no_merge:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self.merged[rank]), _DELETED
            ranks[pos] = ranks[right] = self.no_merge
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = self.rank_of_pair.get(pair, self.no_merge)
                    heapq.heappush(heap, (ranks[left], left))
        word[:] = tokens


def _delete_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return `matrix` with the element at `columns[i]` removed from each row i."""
    n_rows, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(n_rows, width - 1)
