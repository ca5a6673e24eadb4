"""Exact top-k inner products over sparse, non-negative vectors with a block-max inverted index."""

import numpy as np

from postlens.llm.batches import lengths_to_offsets, expand_ranges
from postlens.llm.leaders import TopKResults
from postlens.models.batches import SparseBatch

_ROUNDING_TOLERANCE = 1e-12


def take_vectors(vectors: SparseBatch, rows: np.ndarray) -> SparseBatch:
    """Return the vectors at the given row indices."""
    entries = expand_ranges(
        lengths_to_offsets(vectors.lengths)[rows], vectors.lengths[rows]
    )
    return SparseBatch(
        vectors.lengths[rows], vectors.indices[entries], vectors.values[entries]
    )


class BlockMaxIndex:
    """Inverted index split into blocks of `block_size` vectors, with a maximum weight per cell.

    A *cell* holds one term's postings within one block. A block's cell maxima give an upper bound
    on the score of any vector in it. A query scans blocks in descending order of that bound and
    terminates early once the bound is below its k-th best score, so the result is exact. The
    bounds are tightest when similar vectors are adjacent.
    """

    def __init__(self, vectors: SparseBatch, block_size: int = 64):
        self.size = vectors.size
        self.block_size = block_size
        self.n_blocks = vectors.size // block_size + 1
        blocks, slots = np.divmod(
            vectors.per_entry(np.arange(vectors.size)), block_size
        )
        cells = vectors.indices * self.n_blocks + blocks
        order = np.argsort(cells, kind="stable")
        self.slots = slots[order]
        self.weights = vectors.values[order]
        self.cells, starts = np.unique(cells[order], return_index=True)
        self.cell_offsets = np.append(starts, len(order))
        self.cell_maxima = np.maximum.reduceat(self.weights, starts)

    def vectors(self) -> SparseBatch:
        """Reconstruct the indexed vectors from the posting lists."""
        terms, blocks = np.divmod(
            self.cells.repeat(np.diff(self.cell_offsets)), self.n_blocks
        )
        rows = blocks * self.block_size + self.slots
        order = np.argsort(rows, kind="stable")
        lengths = np.bincount(rows, minlength=self.size)
        return SparseBatch(lengths, terms[order], self.weights[order])

    def search(self, queries: SparseBatch, k: int) -> TopKResults:
        """Find the indices of the `k` vectors with the highest positive scores for each query."""
        top_k = TopKResults(queries.size, k, vacant=0.0)
        bounds = self.bounds(queries)
        active = np.arange(queries.size)
        for next_blocks in np.argsort(-bounds, axis=1).T:
            bound = bounds[active, next_blocks[active]]
            active = active[
                (bound > 0) & (bound + _ROUNDING_TOLERANCE >= top_k.floor[active])
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            positions = blocks[:, None] * self.block_size + np.arange(self.block_size)
            top_k.offer(
                active, self.scores(take_vectors(queries, active), blocks), positions
            )
        return top_k

    def bounds(self, queries: SparseBatch) -> np.ndarray:
        """Compute an upper bound on the score for each query and block."""
        starts = np.searchsorted(self.cells, queries.indices * self.n_blocks)
        counts = (
            np.searchsorted(self.cells, (queries.indices + 1) * self.n_blocks) - starts
        )
        cells = expand_ranges(starts, counts)
        blocks = self.cells[cells] % self.n_blocks
        return _accumulate_scores(
            queries, counts, blocks, self.cell_maxima[cells], self.n_blocks
        )

    def scores(self, queries: SparseBatch, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's inner products with the vectors in its corresponding block."""
        cells = queries.indices * self.n_blocks + queries.per_entry(blocks)
        starts = self.cell_offsets[np.searchsorted(self.cells, cells)]
        counts = self.cell_offsets[np.searchsorted(self.cells, cells + 1)] - starts
        postings = expand_ranges(starts, counts)
        slots = self.slots[postings]
        weights = self.weights[postings]
        return _accumulate_scores(queries, counts, slots, weights, self.block_size)


def _accumulate_scores(
    queries: SparseBatch,
    counts: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    width: int,
) -> np.ndarray:
    """Sum query weight * index weight by query and column, given match `counts` per query term."""
    rows = queries.per_entry(np.arange(queries.size)).repeat(counts)
    products = queries.values.repeat(counts) * weights
    sums = np.bincount(rows * width + columns, products, minlength=queries.size * width)
    return sums.reshape(queries.size, width)
