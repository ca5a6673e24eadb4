"""Test queries that have a SQL version against values computed independently in plain Python."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, product
from statistics import fmean, pstdev

import pandas as pd
import pytest

from postlens.functions.text import TermFilter
from postlens.operators.vocabulary import collect_top_terms
from postlens.queries import audience, inputs, prediction, text
from postlens.sources.schemas import DATA_TABLES, TABLES
from tests import brute_force
from tests.brute_force import CUTOFF
from tests.compare import assert_same_rows


def distinct_non_null(elements) -> set:
    return set(elements or []) - {None}


@pytest.fixture
def dates(odd) -> dict[int, list[date]]:
    dates_by_influencer = defaultdict(list)
    for post in odd.rows("posting_history"):
        if post.post_date:
            dates_by_influencer[post.influencer_id].append(post.post_date)
    return dates_by_influencer


@pytest.fixture
def mentions(odd) -> dict[str | None, list[tuple[int, int]]]:
    """Map each interest to one (influencer ID, post count) pair per mention."""
    n_posts = Counter(post.influencer_id for post in odd.rows("posting_history"))
    mentions_by_interest = defaultdict(list)
    for key, _, interests, _ in odd.rows("influencers"):
        for interest in (interests or []) if key in n_posts else []:
            mentions_by_interest[interest].append((key, n_posts[key]))
    return mentions_by_interest


@pytest.fixture
def histograms(mentions) -> dict[str | None, Counter]:
    return {
        interest: Counter(sorted(n for _, n in members))
        for interest, members in mentions.items()
    }


@pytest.fixture
def interest_posts(odd, dates) -> list[tuple[str, int, date]]:
    return [
        (interest, profile.influencer_id, day)
        for profile in odd.rows("influencers")
        for interest, day in product(
            distinct_non_null(profile.interests), dates[profile.influencer_id]
        )
    ]


def test_table_profile(spark, odd):
    expected = []
    for name in DATA_TABLES:
        for index, (column, dtype) in enumerate(TABLES[name].items()):
            values = [row[index] for row in odd.rows(name)]
            dtype = dtype.removesuffix("_ntz")
            expected.append(
                (name, column, index + 1, dtype, len(values), values.count(None))
            )
    assert_same_rows(inputs.table_profile(spark, odd.dir), expected)


def test_distinct_language_count(spark, odd):
    languages = ["en", "EN", "en ", "cs", "de", "ja", "", None]
    assert_same_rows(
        audience.distinct_language_count(spark, odd.dir), [(len(languages),)]
    )


def test_july_not_june(spark, odd, dates):
    expected_ids = [
        key
        for key, languages, interests, _ in odd.rows("influencers")
        if "en" in distinct_non_null(languages)
        and "Technology" in distinct_non_null(interests)
        and {f"{day:%Y-%m}" for day in dates[key]} & {"2018-06", "2018-07"}
        == {"2018-07"}
    ]
    assert {1, 11, 2**62 + 1} <= set(expected_ids) and 2 not in expected_ids
    result = audience.july_not_june_influencers(spark, odd.dir)
    assert_same_rows(result, [(key, len(expected_ids)) for key in expected_ids])


def test_probabilities_entropy_and_evenness(spark, odd, histograms):
    probability_rows, evenness_rows = [], []
    for interest, bins in histograms.items():
        n, shares = bins.total(), [
            frequency / bins.total() for frequency in bins.values()
        ]
        entropy = -sum(share * math.log(share) for share in shares)
        probability_rows.append((interest, n, list(bins), shares))
        evenness_rows.append(
            (interest, n, entropy, entropy / math.log(n) if n > 1 else None)
        )
    assert_same_rows(
        audience.post_count_probabilities(spark, odd.dir), probability_rows
    )
    assert_same_rows(audience.interest_evenness(spark, odd.dir), evenness_rows)
    entropies = [
        row.n_posts_entropy
        for row in audience.interest_entropy(spark, odd.dir).collect()
    ]
    assert entropies == pytest.approx(
        sorted(entropy for _, _, entropy, _ in evenness_rows)
    )


def test_post_count_distribution_is_sorted_within_each_interest(spark, odd, histograms):
    rows = audience.post_count_distribution(spark, odd.dir).collect()
    assert {row.interest for row in rows} == {"Technology", "Hobbies and activities"}
    for name in {row.interest for row in rows}:
        assert [row[1:] for row in rows if row.interest == name] == list(
            histograms[name].items()
        )


def test_member_z_scores_and_percentiles(spark, odd, mentions):
    expected = []
    for interest, members in mentions.items():
        counts = [n for _, n in members]
        for key, n in members:
            z_score = (n - fmean(counts)) / pstdev(counts) if pstdev(counts) else None
            expected.append(
                (key, interest, n, z_score, fmean(other <= n for other in counts))
            )
    assert_same_rows(audience.interest_member_standing(spark, odd.dir), expected)


def test_custom_member_metric(spark, odd, mentions):
    def compute_gap_to_max(bins: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"behind": bins["n_posts"].max() - bins["n_posts"]})

    expected = [
        (key, interest, n, max(other for _, other in members) - n)
        for interest, members in mentions.items()
        for key, n in members
    ]
    result = audience.interest_member_standing(
        spark, odd.dir, compute_gap_to_max, "behind bigint"
    )
    assert_same_rows(result, expected)


def test_segment_shares_and_turnover(spark, odd, dates):
    speakers, segments = Counter(), defaultdict(set)
    for key, languages, interests, _ in odd.rows("influencers"):
        speakers.update(distinct_non_null(languages))
        for segment in product(
            distinct_non_null(languages), distinct_non_null(interests)
        ):
            segments[segment].add(key)
    shares = [
        (a, b, len(s), speakers[a], len(s) / speakers[a])
        for (a, b), s in segments.items()
    ]
    assert_same_rows(audience.language_interest_shares(spark, odd.dir), shares)

    months = [date(2018, month, 1) for month in range(1, 8)]
    turnover = []
    active = {
        m: {k for k in dates if m in {d.replace(day=1) for d in dates[k]}}
        for m in months
    }
    for (segment, members), (previous, month) in product(
        segments.items(), pairwise(months)
    ):
        prev_ids = members & active[previous]
        curr_ids = members & active[month]
        if prev_ids or curr_ids:
            turnover.append(
                (
                    *segment,
                    month,
                    len(curr_ids),
                    len(curr_ids - prev_ids),
                    len(prev_ids - curr_ids),
                )
            )
    assert_same_rows(audience.monthly_segment_turnover(spark, odd.dir), turnover)


def test_activity_by_weekday_and_by_month(spark, odd, interest_posts):
    weekdays = defaultdict(list)
    months = defaultdict(list)
    for interest, key, day in interest_posts:
        weekdays[interest, day.isoweekday()].append(key)
        months[interest, day.replace(day=1)].append(key)
    totals = Counter(interest for interest, _, _ in interest_posts)
    by_day = [
        (*g, len(ids), len({*ids}), len(ids) / totals[g[0]])
        for g, ids in weekdays.items()
    ]
    assert_same_rows(audience.weekday_activity_by_interest(spark, odd.dir), by_day)
    by_month = [(*group, len(ids), len({*ids})) for group, ids in months.items()]
    assert_same_rows(audience.approx_monthly_active(spark, odd.dir), by_month)


def test_encoded_feature_vectors(spark, odd):
    profiles = brute_force.everyone(odd)
    counts = Counter(
        row.interest for row in profiles.values() if row.interest is not None
    )
    categories = sorted(counts, key=lambda interest: (-counts[interest], interest))
    expected = []
    for key, row in profiles.items():
        vector = [
            row.num_interests,
            row.num_languages,
            *(row.interest == c for c in categories),
        ]
        indices = [i for i, value in enumerate(vector) if value]
        expected.append(
            (key, len(vector), indices, [float(vector[i]) for i in indices])
        )
    assert_same_rows(prediction.encoded_feature_vectors(spark, odd.dir), expected)


def test_posting_rhythm_features(spark, odd, dates):
    expected = []
    for key, all_days in dates.items():
        if posts := [day for day in all_days if day <= CUTOFF]:
            days = sorted(set(posts))
            recent_counts = [
                sum(day >= date(2018, 7, start) for day in posts) for start in (25, 2)
            ]
            gaps = [(later - earlier).days for earlier, later in pairwise(days)]
            gap_stats = (fmean(gaps), max(gaps)) if gaps else (None, None)
            streak = next(
                n for n in range(999) if CUTOFF - timedelta(days=n) not in days
            )
            wednesdays = sum(day.isoweekday() == 3 for day in days)
            expected.append(
                (key, *recent_counts, len(days), wednesdays, *gap_stats, streak)
            )
    assert_same_rows(prediction.posting_rhythm_features(spark, odd.dir), expected)


def test_page_text_features(spark, odd):
    expected = []
    for key, _, category, _, fans in odd.rows("fan_pages"):
        messages = [
            post.message for post in odd.rows("page_posts") if post.page_id == key
        ]
        docs = [
            terms for post, terms in brute_force.kept_posts(odd) if post.page_id == key
        ]
        doc_stats = (
            len(docs),
            fmean(map(len, docs)) if docs else None,
            len(set().union(*docs)),
        )
        expected.append(
            (key, category, fans, len(messages), messages.count(None), *doc_stats)
        )
    assert_same_rows(text.page_text_features(spark, odd.dir), expected)


def test_term_idf_and_stop_word_candidates(spark, odd):
    posts = brute_force.corpus_posts(odd)
    pages = defaultdict(list)
    for post, terms in posts:
        for term in set(terms):
            pages[term].append(post.page_id)
    idf = [
        (t, len(ids), math.log((len(posts) + 1) / (len(ids) + 1)))
        for t, ids in pages.items()
    ]
    assert_same_rows(text.term_idf(spark, odd.dir), idf)
    extra_stop_words = brute_force.stop_words(odd, "extra")
    candidates = [
        (term, len(ids), len(set(ids)), len(ids) / len(posts), term in extra_stop_words)
        for term, ids in pages.items()
        if term and 20 * len(ids) >= len(posts)
    ]
    assert_same_rows(text.stop_word_candidates(spark, odd.dir), candidates)


def test_vocabulary_coverage(spark, tables):
    posts = brute_force.corpus_posts(tables)
    expected = []
    counts = brute_force.occurrences(posts)
    for limit in (100, 1000, 10_000, 262_144):
        vocabulary = set(brute_force.vocabulary(posts, limit))
        covered = sum(counts[term] for term in vocabulary)
        n_empty = sum(vocabulary.isdisjoint(terms) for _, terms in posts)
        expected.append(
            (limit, len(vocabulary), covered, covered / counts.total(), n_empty)
        )
    assert_same_rows(text.vocabulary_coverage(spark, tables.dir), expected)


def test_large_vocabulary_limit_breaks_ties_alphabetically(spark):
    posts = spark.range(12_000).selectExpr(
        "'w' || if(id < 8000, id % 3500, id) AS message"
    )
    counts = Counter(row.message for row in posts.collect())
    expected = sorted(counts, key=lambda term: (-counts[term], term))[:3000]
    assert list(collect_top_terms(posts, TermFilter(), 3000)) == expected
