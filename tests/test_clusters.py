"""Test k-means results against dense reference vectors built from the raw posts in plain Python."""

from collections import Counter, defaultdict
from functools import cache
from statistics import mode

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from postlens.functions.text import TermFilter
from postlens.models.centres import compute_cluster_stats, with_nearest_centre
from postlens.models.clusters import PostClusterer, cluster_posts
from postlens.models.kmeans import fit_centres
from postlens.models.vectorizer import Corpus, Vectorizer
from postlens.queries import clustering, inputs
from postlens.sources.files import read_table
from postlens.sources.stop_words import build_clustering_rule
from postlens.sources.workspace import create_local_dataframe
from tests import brute_force
from tests.compare import assert_same_rows


@cache
def posts_and_vectors(tables):
    filtered_posts = brute_force.kept_posts(tables)
    return [post for post, _ in filtered_posts], brute_force.tfidf(
        brute_force.hashed_counts(filtered_posts)
    )


def align_rows_to_posts(rows, posts):
    """Return rows in post order, asserting one row per post and identical rows for duplicates."""
    by_id = {row.post_id: row for row in rows}
    ordered = [by_id[post.post_id] for post in posts]
    assert_same_rows(rows, ordered)
    return ordered


def sum_squared_deviations(vectors):
    return ((vectors - vectors.mean(axis=0)) ** 2).sum()


def assert_converged(vectors, clusters, cost):
    """Assert that moving the centres to their cluster means would reduce the cost by under 1%."""
    within_cluster_sse = sum(
        sum_squared_deviations(vectors[clusters == cluster])
        for cluster in set(clusters)
    )
    assert (
        within_cluster_sse - 1e-9
        <= cost
        < 1.01 * within_cluster_sse
        < sum_squared_deviations(vectors)
    )


def test_posts_are_assigned_to_nearest_cluster(spark, tables):
    posts, vectors = posts_and_vectors(tables)
    rows = align_rows_to_posts(
        clustering.kmeans_post_clusters(spark, tables.dir).collect(), posts
    )
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(5))
    means = [vectors[clusters == cluster].mean(axis=0) for cluster in range(5)]
    assert (
        brute_force.squared_distances(vectors, means).argmin(axis=1) == clusters
    ).mean() > 0.95
    assert_converged(vectors, clusters, sum(row.squared_distance for row in rows))


def test_cluster_sizes(spark, odd):
    posts, vectors = posts_and_vectors(odd)
    rows = clustering.kmeans_cluster_sizes(spark, odd.dir).collect()
    assert [row.n_posts for row in rows] == sorted(
        (row.n_posts for row in rows), reverse=True
    )
    distances = brute_force.squared_distances(
        vectors, [row.centre for row in sorted(rows)]
    )
    for row in rows:
        members = np.flatnonzero(distances.argmin(axis=1) == row.cluster)
        pages = {posts[member].page_id for member in members}
        assert (row.n_posts, row.n_pages, row.total_posts) == (
            len(members),
            len(pages),
            len(posts),
        )


def test_examples_are_distinct_posts_nearest_each_centre(spark, tables):
    posts, vectors = posts_and_vectors(tables)
    rows = sorted(clustering.kmeans_cluster_examples(spark, tables.dir).collect())
    distances = brute_force.squared_distances(vectors, [row.centre for row in rows])
    messages = {post.post_id: post.message for post in posts}
    for row in rows:
        members = np.flatnonzero(distances.argmin(axis=1) == row.cluster)
        distance_by_id = {
            posts[member].post_id: distances[member, row.cluster] for member in members
        }
        assert [distance_by_id[key] for key in row.post_ids] == pytest.approx(
            sorted(distance_by_id.values())[:20]
        )
        assert len(set(row.post_ids)) == len(row.post_ids) and row.total_posts == len(
            posts
        )
        assert row.messages == [messages[key] for key in row.post_ids]


def test_cluster_posts_returns_all_posts_in_cluster(spark, odd):
    posts, _ = posts_and_vectors(odd)
    assigned = clustering.kmeans_post_clusters(spark, odd.dir)
    clusters = dict(assigned.select("post_id", "cluster").collect())
    cluster_id = clusters[5]
    expected = [
        (p.post_id, p.page_id, p.message)
        for p in posts
        if clusters[p.post_id] == cluster_id
    ]
    assert_same_rows(
        clustering.kmeans_cluster_posts(spark, odd.dir, cluster_id), expected
    )


def test_centres_are_independent_of_partitioning(spark, small):
    posts = read_table(spark, small.dir, "page_posts")
    term_filter = TermFilter(min_terms=10)
    first, second = (
        cluster_posts(df, term_filter)[0].centres
        for df in (posts, posts.repartition(7))
    )
    assert first == pytest.approx(second)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fit_separates_languages_with_cost_comparable_to_mllib(spark, small, seed):
    posts, vectors = posts_and_vectors(small)
    term_filter = build_clustering_rule(read_table(spark, small.dir, "stop_words"))
    corpus = Corpus.of(
        read_table(spark, small.dir, "page_posts"), Vectorizer(term_filter)
    )
    (centres,) = fit_centres(corpus, [5], seed=seed)
    distances = brute_force.squared_distances(vectors, centres)
    mllib_model = KMeans(k=5, seed=seed).fit(corpus.vectors)
    assert distances.min(axis=1).sum() < 1.001 * mllib_model.summary.trainingCost

    page_languages = {
        page.page_id: page.page_language for page in small.rows("fan_pages")
    }
    post_languages = np.array([page_languages.get(post.page_id) for post in posts])
    cluster_languages = [
        post_languages[distances.argmin(axis=1) == cluster] for cluster in range(5)
    ]
    assert {mode(languages) for languages in cluster_languages} == {
        "cs",
        "de",
        "en",
        "es",
        "ru",
    }


def test_fit_converges_on_random_text(spark):
    words = np.random.default_rng(0).integers(0, 50_000, (60_000, 40))
    posts = create_local_dataframe(
        spark, [(" ".join(map(str, row)),) for row in words], "message string"
    )
    corpus = Corpus.of(posts, Vectorizer(TermFilter()))
    (centres,) = fit_centres(corpus, [5])
    (stats,) = compute_cluster_stats(corpus.vectors, [centres])
    assigned = with_nearest_centre(corpus.vectors, centres).withColumnRenamed(
        "cluster", "first"
    )
    reassigned = with_nearest_centre(assigned, stats.means).filter("cluster != first")
    assert reassigned.count() < 0.03 * len(words)


def get_cluster_labels(spark, tables):
    rows = clustering.kmeans_post_clusters(spark, tables.dir).collect()
    return np.array(
        [row.cluster for row in align_rows_to_posts(rows, posts_and_vectors(tables)[0])]
    )


def test_silhouettes_match_pairwise_reference(spark, odd):
    (_, vectors), clusters = posts_and_vectors(odd), get_cluster_labels(spark, odd)
    distances = brute_force.squared_distances(vectors, vectors)
    silhouettes = defaultdict(list)
    for label, post_distances in zip(clusters, distances, strict=True):
        other_clusters = [
            (post_distances[clusters == c].mean(), c) for c in set(clusters) - {label}
        ]
        inter_dist, n_peers = min(other_clusters)[0], (clusters == label).sum() - 1
        neighbour = min(
            c for distance, c in other_clusters if distance - inter_dist < 1e-12
        )
        intra_dist = (
            post_distances[clusters == label].sum() / n_peers if n_peers else inter_dist
        )
        silhouettes[label].append(
            ((inter_dist - intra_dist) / max(inter_dist, intra_dist), neighbour)
        )
    expected = []
    for cluster, pairs in silhouettes.items():
        scores, neighbours = map(np.array, zip(*pairs, strict=True))
        top_neighbour = np.bincount(neighbours).argmax()
        expected.append(
            (cluster, len(scores), scores.mean(), (scores < 0).sum(), top_neighbour)
        )
    assert_same_rows(clustering.kmeans_cluster_silhouettes(spark, odd.dir), expected)


def test_single_cluster_has_zero_silhouette_and_null_neighbour(spark, alike):
    result = clustering.kmeans_cluster_silhouettes(spark, alike.dir)
    assert_same_rows(result, [(0, 3, 0.0, 0, None)])


def test_cluster_terms_are_ranked_by_share_weighted_log_lift(spark, odd):
    posts = brute_force.kept_posts(odd)
    clusters = get_cluster_labels(spark, odd)
    corpus_counts = brute_force.occurrences(posts)
    expected = []
    for cluster in range(5):
        counts = brute_force.occurrences(
            [posts[i] for i in np.flatnonzero(clusters == cluster)]
        )
        shares = {term: n / counts.total() for term, n in counts.items()}
        lifts = {
            term: shares[term] / (corpus_counts[term] / corpus_counts.total())
            for term in counts
        }
        ranked = sorted(
            counts, key=lambda term: (-shares[term] * np.log(lifts[term]), term)
        )
        expected += [
            (cluster, position, term, counts[term], shares[term], lifts[term])
            for position, term in enumerate(ranked[:10], start=1)
        ]
    assert_same_rows(clustering.kmeans_cluster_terms(spark, odd.dir), expected)


def test_balanced_clustering_fits_on_sample_and_assigns_all_posts(spark, tables):
    posts, _ = posts_and_vectors(tables)
    result = clustering.kmeans_page_balanced_clusters(spark, tables.dir).collect()
    clusters = np.array([row.cluster for row in align_rows_to_posts(result, posts)])
    sampled_ids = {
        row.post_id for row in inputs.sample_posts_per_page(spark, tables.dir).collect()
    }
    sample = list(
        {p.post_id: i for i, p in enumerate(posts) if p.post_id in sampled_ids}.values()
    )
    assert len(sample) < len(posts)

    counts = brute_force.hashed_counts(brute_force.kept_posts(tables))
    vectors = brute_force.tfidf(counts, fitted_on=counts[sample])
    means = [
        vectors[sample][clusters[sample] == cluster].mean(axis=0)
        for cluster in range(5)
    ]
    distances = brute_force.squared_distances(vectors, means)
    assert (distances.argmin(axis=1) == clusters).mean() > 0.99
    cost = sum(row.squared_distance for row in result)
    assert cost == pytest.approx(distances.min(axis=1).sum(), rel=1e-4)


def test_cosine_clusters_are_labelled_with_top_weighted_terms(spark, tables):
    posts = brute_force.kept_posts(tables)
    vocabulary = brute_force.vocabulary(posts)
    vectors = brute_force.tfidf(brute_force.vocabulary_counts(posts, vocabulary))
    result = clustering.kmeans_cosine_vocabulary(spark, tables.dir).collect()
    rows = align_rows_to_posts(result, [post for post, _ in posts])
    for row, vector in zip(rows, vectors, strict=True):
        assert row.has_vector == vector.any()
        assert (
            row.has_vector
            == (row.cluster is not None)
            == (row.cluster_terms is not None)
        )

    vectors, rows = vectors[vectors.any(axis=1)], [
        row for row in rows if row.has_vector
    ]
    clusters = np.array([row.cluster for row in rows])
    means = brute_force.l2_normalize(
        np.array([vectors[clusters == c].mean(axis=0) for c in range(5)])
    )
    assert ((vectors @ means.T).argmax(axis=1) == clusters).mean() > 0.95
    for cluster, terms in {row.cluster: row.cluster_terms for row in rows}.items():
        weights = [means[cluster, vocabulary.index(term)] for term in terms]
        assert weights == pytest.approx(
            sorted(means[cluster], reverse=True)[:10], abs=0.01
        )


def test_k_sweep(spark, tables):
    posts, vectors = posts_and_vectors(tables)
    rows = clustering.kmeans_k_sweep(spark, tables.dir).collect()
    assert [(row.k, len(row.centres)) for row in rows] == [(k, k) for k in range(4, 9)]
    for row in rows:
        distances = brute_force.squared_distances(vectors, row.centres)
        clusters = distances.argmin(axis=1)
        assert row.sizes == np.bincount(clusters, minlength=row.k).tolist()
        assert row.total_posts == len(posts)
        assert row.cost == pytest.approx(distances.min(axis=1).sum())
        assert_converged(vectors, clusters, row.cost)


def test_language_init_matches_reference_lloyd_iterations(spark, tables):
    posts, vectors = posts_and_vectors(tables)
    page_languages = {
        page.page_id: page.page_language for page in tables.rows("fan_pages")
    }
    post_languages = np.array([page_languages.get(post.page_id) for post in posts])
    languages = sorted(set(post_languages) - {None})
    centres = np.array(
        [vectors[post_languages == language].mean(axis=0) for language in languages]
    )
    for _ in range(20):
        clusters = brute_force.squared_distances(vectors, centres).argmin(axis=1)
        for cluster in set(clusters):
            centres[cluster] = vectors[clusters == cluster].mean(axis=0)
    distances = ((vectors - centres[clusters]) ** 2).sum(axis=1)
    expected = [
        (post.post_id, languages[cluster], distance)
        for post, cluster, distance in zip(posts, clusters, distances, strict=True)
    ]
    assert_same_rows(clustering.kmeans_language_start(spark, tables.dir), expected)


def test_language_init_returns_nulls_without_page_languages(spark, alike):
    expected = [(post.post_id, None, None) for post in alike.rows("page_posts")]
    assert_same_rows(clustering.kmeans_language_start(spark, alike.dir), expected)


def summarize_saved_assignments(spark, output_dir, posts, group_key_fn):
    """Return each group's key, post count, per-cluster counts, dominant cluster and its share."""
    counts = defaultdict(lambda: [0] * 5)
    for row in align_rows_to_posts(
        spark.read.parquet(f"{output_dir}/post_clusters").collect(), posts
    ):
        counts[group_key_fn(row.page_id)][row.cluster] += 1
    return [
        (key, sum(n), n, n.index(max(n)), max(n) / sum(n)) for key, n in counts.items()
    ]


def test_language_mix_matches_saved_assignments(spark, odd, tmp_path):
    result = clustering.cluster_language_mix(spark, odd.dir, str(tmp_path))
    page_languages = {
        page.page_id: page.page_language for page in odd.rows("fan_pages")
    }
    groups = summarize_saved_assignments(
        spark, tmp_path, posts_and_vectors(odd)[0], page_languages.get
    )
    sizes = np.sum([counts for _, _, counts, _, _ in groups], axis=0)
    assert_same_rows(result, [(*row, max(row[2]) / sizes[row[3]]) for row in groups])


def test_page_clusters_match_saved_assignments(spark, odd, tmp_path):
    result = clustering.page_main_cluster(spark, odd.dir, str(tmp_path))
    groups = summarize_saved_assignments(
        spark, tmp_path, posts_and_vectors(odd)[0], int
    )
    page_counts = Counter(main_cluster for _, _, _, main_cluster, _ in groups)
    assert_same_rows(result, [(*row, page_counts[row[3]]) for row in groups])


def test_rare_vectors_get_separate_clusters_in_skewed_data(spark):
    text_counts = {"a": 20_000, "b": 2000, "c": 200, "d": 20, "e": 1}
    posts = create_local_dataframe(
        spark, [(text,) for text in Counter(text_counts).elements()], "message string"
    )
    _, assigned = cluster_posts(posts, TermFilter(), columns=())
    sizes = [row["count"] for row in assigned.groupBy("cluster").count().collect()]
    assert sorted(sizes) == sorted(text_counts.values())


def test_identical_vectors_form_single_cluster(spark, alike):
    sizes = clustering.kmeans_cluster_sizes(spark, alike.dir)
    assert_same_rows(sizes, [(0, 3, 1, 3, [0.0] * 1000)])
    rows = clustering.kmeans_cosine_vocabulary(spark, alike.dir).collect()
    assert [row[1:] for row in rows] == [(False, None, None)] * 3


def test_loaded_model_reproduces_assignments_from_raw_posts(spark, odd, tmp_path):
    posts = read_table(spark, odd.dir, "page_posts")
    model, assigned = cluster_posts(posts, TermFilter(("the", "it's"), min_terms=3))
    model.save(spark, str(tmp_path / "model"))
    loaded = PostClusterer.load(spark, str(tmp_path / "model"))
    assert loaded.vectorizer.rule == model.vectorizer.rule
    assert_same_rows(loaded.assign(posts).select(*assigned.columns), assigned)


@pytest.mark.parametrize(
    "query",
    [
        clustering.kmeans_cluster_examples,
        clustering.kmeans_cluster_silhouettes,
        clustering.kmeans_cluster_terms,
        clustering.kmeans_cosine_vocabulary,
        clustering.post_clustering_job,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty.dir).collect() == []
