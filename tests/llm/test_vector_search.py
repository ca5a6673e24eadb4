"""Test M-tree search against brute-force inner product search."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.llm.m_tree import MTree, build_pages
from postlens.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from postlens.llm.vector_search import VectorIndex, quantize
from postlens.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns, measure_peak_memory

VECTOR_COLUMNS = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id, query in vectors.items():
        candidates = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(candidates)[:k], start=1)
        rows += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return rows


@settings(deadline=None, max_examples=80)
@given(
    st.integers(0, 10**6),
    st.integers(1, 200),
    st.integers(2, 9),
    st.sampled_from([1, 10**8]),
)
def test_m_tree_matches_brute_force_with_ties_and_unnormalized_vectors(
    seed, n_vectors, page_size, scale
):
    rng = np.random.default_rng(seed)
    vectors, queries = (scale * rng.integers(-3, 4, (n, 3)) for n in (n_vectors, 12))
    ids = rng.permutation(n_vectors)
    result = MTree(build_pages(ids, vectors, page_size)).search(queries, 5)
    for scores, top_k_ids, valid_mask in zip(
        queries @ vectors.T, result.ids, result.filled, strict=True
    ):
        assert (
            top_k_ids[valid_mask].tolist()
            == ids[np.lexsort((ids, -scores))[:5]].tolist()
        )


def test_stored_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (40, 16))
    vectors = centroids.repeat(200, axis=0) + rng.integers(-20, 20, (8000, 16))
    vectors = (1024 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    tree = MTree(build_pages(np.arange(8000), vectors, 32))
    result = tree.search(vectors[::100], 10)
    assert (result.scores == -np.sort(-vectors[::100] @ vectors.T)[:, :10]).all()
    assert tree.n_products < 0.15 * 80 * 8000


def test_search_does_not_copy_pages_per_query():
    vectors = np.random.default_rng(0).integers(-200, 200, (1000, 128))
    tree = MTree(build_pages(np.arange(1000), vectors, 32))
    queries = vectors[:500]
    result, peak_bytes = measure_peak_memory(lambda: tree.search(queries, 10))
    assert (result.scores == -np.sort(-queries @ vectors.T)[:, :10]).all()
    assert peak_bytes < 8 * queries.nbytes


@pytest.mark.parametrize("n_bits", [23, 24, 25, 52, 53, 54, 62])
def test_large_inner_products_are_ranked_without_precision_loss(n_bits):
    large_value = math.isqrt(2**n_bits) - 1
    vectors = np.array([[large_value, n] for n in range(40)])
    result = MTree(build_pages(np.arange(40), vectors, 4)).search(
        np.array([[large_value, 1]]), 3
    )
    assert result.ids.tolist() == [[39, 38, 37]]
    assert result.scores.tolist() == [[large_value**2 + n for n in (39, 38, 37)]]


def test_inner_product_int64_overflow_raises():
    vectors = np.full((2, 2), 2**31)
    with pytest.raises(OverflowError):
        MTree(build_pages(np.arange(2), vectors, 4)).search(vectors, 1)


def test_top_k_from_another_tree_prunes_all_pages_below_root():
    low_norm_vectors = np.random.default_rng(0).integers(-9, 9, (1000, 4))
    query = np.full((1, 4), 100)
    initial_top_k = MTree(build_pages(np.array([-1]), query, 32)).search(query, 1)
    tree = MTree(build_pages(np.arange(1000), low_norm_vectors, 32))
    assert tree.search(query, 1, leaders=initial_top_k).ids.tolist() == [[-1]]
    assert tree.n_products <= 32


@pytest.mark.parametrize(
    "rows_per_shard, block_size", [(40, 700), (10, 2500), (3, 10**6)]
)
def test_sharded_search_matches_brute_force_with_skew_and_edge_cases(
    spark, rows_per_shard, block_size
):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-9, 9, (100, 4)).tolist())
    )
    vectors |= {-n: [9, 9, 9, 9] for n in range(1, 60)} | {
        200: [],
        201: [5],
        202: [1] * 7,
    }
    ignored_rows = [
        (300, None),
        (301, [1, None, 1, 1]),
        (None, [9, 9, 9, 9]),
        (0, vectors[0]),
    ]
    df = create_local_dataframe(
        spark, [*vectors.items(), *ignored_rows], VECTOR_COLUMNS
    )
    df = with_conflicting_columns(df, "shard", "grove", "score")
    index = VectorIndex.build(df, rows_per_shard, page_size=4)
    assert_same_rows(
        index.search(df, 10, block_size=block_size), brute_force_knn(vectors, 10)
    )


def test_deduplication_by_id_prefers_valid_rows(spark):
    vectors = {1: [5, 5], 2: [3, 1], 3: [1, 2]}
    ignored_rows = [
        (1, [1, None]),
        (1, None),
        (2, [4, 0]),
        (4, None),
        (4, [None]),
        (None, [9, 9]),
    ]
    df = create_local_dataframe(
        spark, [*ignored_rows, *vectors.items()], VECTOR_COLUMNS
    )
    assert_same_rows(VectorIndex.build(df).search(df, 10), brute_force_knn(vectors, 10))


def test_build_and_search_each_scan_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def make_vector(vec_id):
        rows_read.add(1)
        return [vec_id, 1]

    vector_col = F.udf(make_vector, "array<bigint>").asNondeterministic()("id")
    df = spark.range(50).select(F.col("id").alias("vec_id"), vector_col.alias("vector"))
    index = VectorIndex.build(df)
    assert rows_read.value == 50
    assert len(index.search(df, 1).collect()) == 50
    assert rows_read.value == 100


def test_reopened_index_handles_multiple_query_batches(spark, tmp_path):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-9, 9, (600, 3)).tolist())
    )
    df = create_local_dataframe(spark, vectors.items(), VECTOR_COLUMNS)
    VectorIndex.build(df, rows_per_shard=50, folder=str(tmp_path))
    result = VectorIndex.open(spark, str(tmp_path)).search(df, 3)
    assert_same_rows(result, brute_force_knn(vectors, 3))


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_search_with_fewer_than_k_rows(spark, n_rows):
    vectors = {n: [n, -1] for n in range(n_rows)}
    df = create_local_dataframe(spark, vectors.items(), VECTOR_COLUMNS)
    assert_same_rows(VectorIndex.build(df).search(df, 10), brute_force_knn(vectors, 10))


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_local_dataframe(
        spark, [[embedding] for embedding in embeddings], "embedding array<float>"
    )
    actual = [row[0] for row in df.select(quantize("embedding")).collect()]
    assert actual == [[512, -1], [], None, None, None, None]


def test_nearest_vectors_matches_reference_sql(spark, medium):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium.dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_VECTORS_SQL).fetchall()
    assert_same_rows(nearest_vectors(spark, medium.dir), expected)
