"""Test hashed term counts and TF-IDF weights against a plain Python MurmurHash3 reference."""

from collections import defaultdict

import numpy as np

from postlens.queries import text
from tests import brute_force
from tests.compare import assert_same_rows


def to_sparse_rows(posts, counts, values):
    for (post, _), row_counts, row in zip(posts, counts, values, strict=True):
        yield post.post_id, np.flatnonzero(row_counts).tolist(), row[
            row_counts > 0
        ].tolist()


def test_murmur3_matches_published_test_vectors():
    assert brute_force.murmur3(b"", 1) == 0x514E28B7
    assert brute_force.murmur3(b"Hello, world!", 0x9747B28C) == 0x24884CBA


def test_hashed_term_counts(spark, tables):
    posts = brute_force.kept_posts(tables)
    counts = brute_force.hashed_counts(posts)
    assert_same_rows(
        text.hashed_term_counts(spark, tables.dir),
        to_sparse_rows(posts, counts, counts),
    )


def test_hashed_tfidf_vectors(spark, tables):
    posts = brute_force.kept_posts(tables)
    counts = brute_force.hashed_counts(posts)
    expected = to_sparse_rows(posts, counts, brute_force.tfidf(counts))
    assert_same_rows(text.hashed_tfidf_vectors(spark, tables.dir), expected)


def test_terms_in_every_post_have_explicit_zero_weights(spark, alike):
    for row in text.hashed_tfidf_vectors(spark, alike.dir).collect():
        assert row.weights == [0.0] * len(row.buckets) and len(row.buckets) == 10
    for row in text.tfidf_vectors(spark, alike.dir).collect():
        assert row.weights == [0.0] * len(row.terms) and len(row.terms) == 10


def test_hash_bucket_load(spark, tables):
    posts = brute_force.kept_posts(tables)
    doc_freq = (brute_force.hashed_counts(posts) > 0).sum(axis=0)
    counts_by_bucket = defaultdict(dict)
    for term, count in sorted(brute_force.occurrences(posts).items()):
        counts_by_bucket[brute_force.bucket(term)][term] = count
    expected = []
    for bucket, counts in counts_by_bucket.items():
        top = max(counts, key=counts.get)
        total = sum(counts.values())
        expected.append(
            (bucket, len(counts), total, doc_freq[bucket], top, counts[top] / total)
        )
    assert_same_rows(text.hash_bucket_load(spark, tables.dir), expected)
