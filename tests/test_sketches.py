"""Check that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from postlens.functions.text import TermFilter
from postlens.operators import vocabulary
from postlens.queries import audience, text
from tests import brute_force


@pytest.fixture(params=["odd", "medium", "empty"])
def sized(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_words(spark, sized):
    words = defaultdict(list, {None: []})
    for post, _ in brute_force.corpus_posts(sized):
        for page_id in (post.page_id, None):
            words[page_id] += brute_force.clean_message(post.message).split(" ")
    rows = text.approx_distinct_words(spark, sized.dir).collect()
    assert Counter(row.page_id for row in rows) == Counter(list(words))
    for row in rows:
        assert row.total_words == len(words[row.page_id])
        assert row.distinct_words == pytest.approx(
            len(set(words[row.page_id])), rel=0.05, abs=2
        )


def test_approx_post_count_quantiles(spark, sized):
    n_posts = Counter(post.influencer_id for post in sized.rows("posting_history"))
    counts_by_interest = defaultdict(list)
    for profile in sized.rows("influencers"):
        if profile.influencer_id in n_posts:
            for interest in profile.interests or []:
                counts_by_interest[interest].append(n_posts[profile.influencer_id])
    rows = audience.approx_post_count_quantiles(spark, sized.dir).collect()
    assert len(rows) == len(counts_by_interest)
    for row in rows:
        values = sorted(counts_by_interest[row.interest])
        assert (row.mentions, row.max_posts) == (len(values), values[-1])
        assert row.mean_posts == pytest.approx(fmean(values))
        tolerance = 0.005 * len(values) + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first = bisect_left(values, estimate) + 1
            last = bisect_right(values, estimate)
            assert (
                first <= last
                and first - tolerance <= quantile * len(values) <= last + tolerance
            )


def assert_close_to_true_counts(rows, true_counts: Counter, size: int):
    tolerance = 0.00002 * true_counts.total()
    rows = sorted(rows, key=lambda row: (-row.occurrences, row.term))
    assert [row.position for row in rows] == list(
        range(1, min(size, len(true_counts)) + 1)
    )
    top_terms = {row.term for row in rows}
    max_omitted = max(
        (n for term, n in true_counts.items() if term not in top_terms), default=0
    )
    for row in rows:
        assert row.total_terms == true_counts.total()
        assert abs(row.occurrences - true_counts[row.term]) <= tolerance
        assert max_omitted - true_counts[row.term] <= 2 * tolerance


def test_approx_frequent_terms(spark, sized):
    true_counts = brute_force.occurrences(brute_force.corpus_posts(sized))
    rows = text.approx_frequent_terms(spark, sized.dir).collect()
    assert_close_to_true_counts(rows, true_counts, 1000)


@pytest.mark.parametrize("size", [40, 60], ids=["by_sketch", "too_few_stand_out"])
def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(
    spark, configure, monkeypatch, size
):
    monkeypatch.delattr(vocabulary, "term_counts")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n_posts = 500_000
    message = F.expr("'rare' || id || ' common' || id % 50")
    posts = spark.range(0, n_posts, numPartitions=2).select(message.alias("message"))
    true_counts = Counter(
        t for n in range(n_posts) for t in (f"rare{n}", f"common{n % 50}")
    )
    rows = vocabulary.estimate_frequent_terms(posts, TermFilter(), size).collect()
    assert_close_to_true_counts(rows, true_counts, size)
