"""Vectorized inference of topic distributions for a batch of posts within a task.

Implements the variational updates of Hoffman et al. (2010) with MLlib's LDA convergence criterion.
`topics` is a fixed matrix of shape (n_topics, n_terms). `gammas` holds the posts' unnormalized
topic distributions (the paper's variational parameter gamma) and has shape (n_topics, n_posts).
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from postlens.models.batches import SparseBatch

# A post has converged once the mean absolute change in its gamma is at most this value.
_TOLERANCE = 1e-3

# Posts are updated in blocks of about this many values, which fit in the CPU cache.
_BLOCK_CELLS = 100_000

# Prevents division by zero for terms that no topic uses.
_EPSILON = 1e-100

# For values in this range, exp(digamma) comes from a lookup table. Each segment covers floats that
# differ only in their low bits, so segments are narrow near zero, where curvature is highest.
_SEGMENT_BITS = 40
_FIRST_PIECE, _LAST_PIECE = np.array([2.0**-5, 2.0**12]).view(np.int64) >> _SEGMENT_BITS


def _evaluate_polynomial(
    x: np.ndarray, *coefficients: float | np.ndarray
) -> np.ndarray:
    """Apply Horner's rule with in-place updates, taking the highest-degree coefficient first."""
    total = x * coefficients[0]
    for coefficient in coefficients[1:-1]:
        total += coefficient
        total *= x
    total += coefficients[-1]
    return total


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) from the asymptotic series at x + 6 and paired recurrence steps."""
    z, product = x + 5.5, x * (x + 5)
    exponent = _evaluate_polynomial(product, -6, -40, -48)
    exponent *= x + 2.5
    product *= _evaluate_polynomial(product, 1, 10, 24)
    exponent /= product
    series = 1 / (z * z)
    series *= _evaluate_polynomial(
        series, 511 / 67584, -127 / 30720, 31 / 8064, -7 / 960, 1 / 24
    )
    exponent += series
    # MLlib underestimates digamma by this amount (up to 3e-9). Reproduce that so the models match.
    exponent -= (1 / 60) / np.square(np.square(np.maximum(x, x - np.floor(x) + 49)))
    z *= np.exp(exponent)
    return z


@cache
def _build_exp_digamma_table() -> np.ndarray:
    """Fit a quadratic to `_exp_digamma` at each segment's Chebyshev nodes; end segments are NaN."""
    edges = (np.arange(_FIRST_PIECE, _LAST_PIECE + 2) << _SEGMENT_BITS).view(np.float64)
    midpoint = (edges[:-1] + edges[1:]) / 2
    step = np.diff(edges) * np.sqrt(3) / 4
    y_left, y_mid, y_right = (
        _exp_digamma(midpoint + shift) for shift in (-step, 0, step)
    )
    quadratic = (y_right - 2 * y_mid + y_left) / (2 * step**2)
    slope = (y_right - y_left) / (2 * step)
    table = np.array(
        [
            quadratic,
            slope - 2 * quadratic * midpoint,
            y_mid - (slope - quadratic * midpoint) * midpoint,
        ]
    )
    table[:, [0, -1]] = np.nan
    return table


def _pull_of(gammas: np.ndarray) -> np.ndarray:
    """Approximate `_exp_digamma` to at least eight digits with a quarter of the operations."""
    segments = (gammas.view(np.int64) >> _SEGMENT_BITS) - _FIRST_PIECE
    result = _evaluate_polynomial(
        gammas, *_build_exp_digamma_table().take(segments, axis=1, mode="clip")
    )
    if np.isnan(result.sum()):
        out_of_range = np.isnan(result)
        result[out_of_range] = _exp_digamma(gammas[out_of_range])
    return result


def compute_term_affinity(topics: np.ndarray) -> np.ndarray:
    """Compute exp(E[log beta]), the geometric mean of each term's probability in each topic."""
    return np.array(
        [_exp_digamma(topic) / _exp_digamma(topic.sum()) + _EPSILON for topic in topics]
    )


class TopicInferencer(NamedTuple):
    """Infers topics from topic-term `affinity`, a document-topic `prior` and a `start` gamma."""

    affinity: np.ndarray
    prior: float
    start: np.ndarray

    def mixes(self, posts: SparseBatch) -> np.ndarray:
        """Return the converged, unnormalized topic distributions. A zero vector gets zeros."""
        has_vector = posts.row_sums(posts.values) > 0
        gammas = np.outer(self.start, has_vector)
        offsets = posts.lengths.cumsum() - posts.lengths
        unconverged = np.flatnonzero(has_vector)
        unconverged = unconverged[
            np.argsort(-posts.lengths[unconverged], kind="stable")
        ]
        while len(unconverged):
            blocks = self._blocks(posts, unconverged)
            unconverged = np.concatenate(
                [self._advance(posts, offsets, gammas, block) for block in blocks]
            )
        return gammas

    def share_out(self, posts: SparseBatch, sample_counts: np.ndarray) -> np.ndarray:
        """Return expected counts per topic and sparse entry, weighting posts by `sample_counts`."""
        # Zero vectors contribute no counts, so any positive gamma works for them.
        topic_weights = _pull_of(self.mixes(posts).clip(min=self.prior))
        counts = self.affinity.take(posts.indices, axis=1)
        for topic_counts, weights in zip(counts, topic_weights, strict=True):
            topic_counts *= posts.per_entry(weights)
        counts *= posts.values * posts.per_entry(sample_counts) / counts.sum(axis=0)
        return counts

    def _blocks(
        self, posts: SparseBatch, longest_first: np.ndarray
    ) -> Iterator[np.ndarray]:
        while len(longest_first):
            cells_per_post = len(self.start) * int(posts.lengths[longest_first[0]])
            block, longest_first = np.split(
                longest_first, [max(_BLOCK_CELLS // cells_per_post, 1)]
            )
            yield block

    def _advance(
        self,
        posts: SparseBatch,
        offsets: np.ndarray,
        gammas: np.ndarray,
        block: np.ndarray,
    ) -> np.ndarray:
        """Update `gammas` in place until half the block converges; return the unconverged posts."""
        # NumPy sums a single column in a different order, so duplicate it for consistent rounding.
        post_indices = block.repeat(2) if len(block) == 1 else block
        positions = np.arange(posts.lengths[post_indices[0]])[:, None]
        entry_indices = offsets[post_indices] + np.minimum(
            positions, posts.lengths[post_indices] - 1
        )
        values = posts.values.take(entry_indices) * (
            positions < posts.lengths[post_indices]
        )
        affinity = self.affinity.take(posts.indices.take(entry_indices), axis=1)
        gamma = gammas.take(post_indices, axis=1)
        is_active = np.ones(len(post_indices), bool)
        while 2 * np.count_nonzero(is_active) > len(post_indices):
            topic_weights = _pull_of(gamma)
            ratios = np.einsum("tep,tp->ep", affinity, topic_weights)
            np.divide(values, ratios, out=ratios)
            new_gamma = (
                topic_weights * np.einsum("tep,ep->tp", affinity, ratios) + self.prior
            )
            mean_change = np.abs(new_gamma - gamma).sum(axis=0) / len(gamma)
            gamma = (
                new_gamma if is_active.all() else np.where(is_active, new_gamma, gamma)
            )
            is_active &= mean_change > _TOLERANCE
        gammas[:, post_indices] = gamma
        return block[is_active[: len(block)]]
