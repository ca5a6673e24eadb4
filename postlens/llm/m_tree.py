"""An M-tree for exact maximum inner product search (MIPS) over integer vectors.

The inner product is not a metric, so each vector is augmented with an extra coordinate, its *lift*,
that gives all vectors the same norm. Queries have a lift of 0. The Euclidean distance between a
query and a vector then strictly decreases as their inner product increases.

The tree is stored as a table with one row per page entry. Page 0 is the root. Each entry holds a
vector and its distance to the page's routing vector. Non-leaf entries also hold a child page and
the covering radius of its subtree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from postlens.llm.batches import build_list_array
from postlens.llm.leaders import TopKResults

ENTRY_COLUMNS = (
    "page bigint, child bigint, radius double, parent_distance double, "
    "vec_id bigint, lift double, vector array<bigint>"
)

_NO_CHILD = -1
_NO_SCORE = -np.iinfo(np.int64).max

# Relative tolerance on distance bounds, so that floating-point error never prunes a valid result.
_DISTANCE_TOLERANCE = 1e-6

# Growth factor for the number of pages a query may visit in each successive sweep.
_SWEEP_GROWTH = 8


def as_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to `width` (default: the longest)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - centre))


def _distances_from_products(products: np.ndarray, norm_sums: np.ndarray) -> np.ndarray:
    """Convert inner products to Euclidean distances, given each pair's sum of squared norms."""
    return np.sqrt(np.maximum(norm_sums - 2.0 * products, 0))


def _split(points: np.ndarray, rows: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Recursively bisect `rows` between two distant pivots into parts of at most `max_size`.

    The size limit holds even if the points are identical.
    """
    if len(rows) <= max_size:
        return [rows]
    subset = points[rows]
    pivot_dists = _distances(subset, subset[_distances(subset, subset[0]).argmax()])
    rows = rows[
        np.argsort(
            pivot_dists - _distances(subset, subset[pivot_dists.argmax()]),
            kind="stable",
        )
    ]
    middle = max_size * (-(-len(rows) // max_size) // 2)
    return _split(points, rows[:middle], max_size) + _split(
        points, rows[middle:], max_size
    )


def build_pages(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> pa.Table:
    """Bulk-load a tree top-down, with up to `page_size` entries per page."""
    squared_norms = _squared_norms(vectors)
    lifts = np.sqrt(squared_norms.max() - squared_norms)
    points = np.column_stack((vectors, lifts))
    pending, entries = [(np.arange(len(ids)), 0)], []
    for page, (rows, parent) in enumerate(pending):
        children = np.full(len(rows), _NO_CHILD)
        radii = np.zeros(len(rows))
        if len(rows) > page_size:
            subtree_size = page_size
            while subtree_size * page_size < len(rows):
                subtree_size *= page_size
            parts = _split(points, rows, subtree_size)
            rows = [
                p[_distances(points[p], points[p].mean(axis=0)).argmin()] for p in parts
            ]
            subtrees = list(zip(parts, rows, strict=True))
            radii = [
                _distances(points[part], points[router]).max()
                for part, router in subtrees
            ]
            children = len(pending) + np.arange(len(subtrees))
            pending += subtrees
        parent_dists = (
            _distances(points[rows], points[parent]) if page else np.zeros(len(rows))
        )
        entries.append((np.full(len(rows), page), children, radii, parent_dists, rows))
    *columns, rows = map(np.concatenate, zip(*entries, strict=True))
    vector_array = build_list_array(
        np.full(len(rows), vectors.shape[1]), vectors[rows].ravel()
    )
    names = ["page", "child", "radius", "parent_distance", "vec_id", "lift", "vector"]
    return pa.table([*columns, ids[rows], lifts[rows], vector_array], names)


def _select_exact_dtype(max_product: float) -> type:
    """Return the fastest dtype that keeps partial sums exact for products up to `max_product`."""
    for dtype, n_bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if max_product < 2**n_bits * (1 - _DISTANCE_TOLERANCE):
            return dtype
    raise OverflowError("Inner products of these vectors may not fit in 64 bits.")


class MTree:
    """A searchable in-memory M-tree. `n_products` counts the inner products computed."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("page")
        pages, self.children, self.radii, self.parent_distances, self.ids, lifts = (
            entries[name].to_numpy()
            for name in ("page", "child", "radius", "parent_distance", "vec_id", "lift")
        )
        self.vectors = as_matrix(entries["vector"])
        self.squared_length = _squared_norms(self.vectors[:1])[0] + lifts[0] ** 2
        self.page_sizes = np.bincount(pages)
        self.page_starts = self.page_sizes.cumsum() - self.page_sizes
        self.n_products = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        query_ids: np.ndarray | None = None,
        leaders: TopKResults | None = None,
    ) -> TopKResults:
        """Return the top `k` inner products per query, excluding self-matches by `query_ids`.

        Uses best-first search: each query visits pages in order of their distance lower bound,
        until that bound exceeds the distance to its k-th result. Queries advance in sweeps of
        increasing size, so all queries visiting a page are scored in one matrix multiplication.
        If `leaders` holds results from other trees, they are updated in place and allow pruning
        from the first page.
        """
        squared_norms = _squared_norms(queries)
        dtype = _select_exact_dtype(np.sqrt(squared_norms.max() * self.squared_length))
        queries = queries.astype(dtype)
        norm_sums = squared_norms + self.squared_length
        leaders = leaders or TopKResults(len(queries), k, _NO_SCORE)
        queue = np.full((len(self.page_sizes), len(queries)), np.inf)
        router_dists = np.zeros_like(queue)
        queue[0] = 0
        for page, active, bounds in _iter_nearest_pages(queue, leaders, norm_sums):
            entries = self._entries_within(page, router_dists[page, active], bounds)
            if not len(entries):
                continue
            products = (
                self.vectors[entries].astype(dtype) @ queries.take(active, axis=0).T
            )
            self.n_products += products.size
            if self.children[entries[0]] != _NO_CHILD:
                child_indices = np.ix_(self.children[entries], active)
                router_dists[child_indices] = _distances_from_products(
                    products, norm_sums[active]
                )
                queue[child_indices] = (
                    router_dists[child_indices] - self.radii[entries, None]
                )
            elif (can_improve := products.max(axis=0) >= leaders.floor[active]).any():
                active = active[can_improve]
                scores = products.T[can_improve].astype(np.int64)
                ids = np.broadcast_to(self.ids[entries], scores.shape)
                if query_ids is not None:
                    scores[ids == query_ids[active, None]] = _NO_SCORE
                leaders.offer(active, scores, ids)
        return leaders

    def _entries_within(
        self, page: int, router_dists: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the page entries that may lie within the distance bound of any active query.

        Other entries are pruned by the triangle inequality, using their stored distance to the
        routing vector without reading the vectors themselves.
        """
        entries = self.page_starts[page] + np.arange(self.page_sizes[page])
        distances = self.parent_distances[entries]
        radii = self.radii[entries]
        min_dist = (router_dists - bounds).min()
        max_dist = (router_dists + bounds).max()
        return entries[
            (distances + radii >= min_dist) & (distances - radii <= max_dist)
        ]


def _iter_nearest_pages(
    queue: np.ndarray, leaders: TopKResults, norm_sums: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pop pages from `queue`, yielding each with its active queries and their distance bounds.

    The queue has one row per page and one column per query. Between yields, the caller enqueues
    child pages or updates the top-k results in `leaders`.
    """
    slack = _DISTANCE_TOLERANCE * np.sqrt(norm_sums)
    n_nearest = 1

    def get_bounds(queries: np.ndarray | slice = slice(None)) -> np.ndarray:
        return (
            _distances_from_products(leaders.floor[queries], norm_sums[queries])
            + slack[queries]
        )

    while (should_visit := queue <= get_bounds()).any():
        # A query cannot prune until it has k results, so visit only its nearest page until then.
        if leaders.filled.all():
            n_nearest = min(n_nearest * _SWEEP_GROWTH, len(queue))
        should_visit &= (
            queue <= np.partition(queue, n_nearest - 1, axis=0)[n_nearest - 1]
        )
        pages = np.flatnonzero(should_visit.any(axis=1))
        for page in pages[queue.min(axis=1)[pages].argsort()]:
            active = np.flatnonzero(should_visit[page])
            active = active[queue[page, active] <= get_bounds(active)]
            if len(active):
                queue[page, active] = np.inf
                yield page, active, get_bounds(active)
