"""Brute-force reference implementations of the library's computations in plain Python."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.tables import Tables

CUTOFF = date(2018, 7, 31)
HISTORY_COLUMNS = (
    "num_interests",
    "num_languages",
    "time_from_last_post",
    "number_of_posts",
)


def clean_message(message: str) -> str:
    return "".join(
        " " if character in "().|?,:;!><" else character for character in message
    )


def tokens(message: str) -> list[str]:
    parts = re.split("[ \t-\r]", message.lower())
    while message and parts and not parts[-1]:
        parts.pop()
    return parts


def stop_words(tables: Tables, *list_names: str) -> set[str]:
    return {
        row.word for row in tables.rows("stop_words") if row.list_name in list_names
    }


@cache
def kept_posts(tables: Tables) -> list[tuple]:
    """Return (row, terms) pairs for crawled posts with enough terms for clustering."""
    stop_set = stop_words(tables, "standard")
    posts = [post for post in tables.rows("page_posts") if post.message is not None]
    tokenized = [
        (post, [term for term in tokens(post.message) if term not in stop_set])
        for post in posts
    ]
    return [(post, terms) for post, terms in tokenized if len(terms) >= 10]


@cache
def corpus_posts(tables: Tables, content_only: bool = False) -> list[tuple]:
    """Return (row, terms) pairs for posts in the topic corpus."""
    stop_set = stop_words(tables, "standard")
    if content_only:
        stop_set |= stop_words(tables, "extra") | {""}
    posts = [post for post in tables.rows("topic_corpus") if post.message is not None]
    return [
        (post, [t for t in tokens(clean_message(post.message)) if t not in stop_set])
        for post in posts
    ]


def occurrences(posts: list[tuple]) -> Counter:
    return Counter(term for _, terms in posts for term in terms)


def vocabulary(posts: list[tuple], size: int = 1000) -> list[str]:
    counts = occurrences(posts)
    return sorted(counts, key=lambda term: (-counts[term], term))[:size]


def murmur3(data: bytes, seed: int) -> int:
    """Return the MurmurHash3 x86_32 hash as a signed integer."""
    mask = 2**32 - 1

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) & mask

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return state - 2**32 if state >> 31 else state


@cache
def bucket(term: str) -> int:
    return murmur3(term.encode(), 42) % 1000


def hashed_counts(posts: list[tuple]) -> np.ndarray:
    return np.array(
        [np.bincount(list(map(bucket, terms)), minlength=1000) for _, terms in posts]
    )


def vocabulary_counts(posts: list[tuple], vocabulary_terms: list[str]) -> np.ndarray:
    term_to_index = {term: index for index, term in enumerate(vocabulary_terms)}
    counts = np.zeros((len(posts), len(term_to_index)))
    for row, (_, terms) in zip(counts, posts, strict=True):
        np.add.at(
            row, [term_to_index[term] for term in terms if term in term_to_index], 1
        )
    return counts


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def tfidf(counts: np.ndarray, fitted_on: np.ndarray | None = None) -> np.ndarray:
    fitted_on = counts if fitted_on is None else fitted_on
    return l2_normalize(
        counts * np.log((len(fitted_on) + 1) / ((fitted_on > 0).sum(axis=0) + 1))
    )


def squared_distances(vectors: np.ndarray, centres) -> np.ndarray:
    return np.column_stack(
        [((vectors - np.array(centre)) ** 2).sum(axis=1) for centre in centres]
    )


class Example(NamedTuple):
    num_interests: int
    num_languages: int
    time_from_last_post: int | None
    number_of_posts: int
    interest: str | None
    label: int


@cache
def everyone(tables: Tables, cutoff: date = CUTOFF) -> dict[int, Example]:
    """Return the features and label for every influencer, keyed by ID."""
    post_dates = defaultdict(list)
    for post in tables.rows("posting_history"):
        post_dates[post.influencer_id].append(post.post_date)
    examples_by_id = {}
    for profile in tables.rows("influencers"):
        history_dates = [
            day for day in post_dates[profile.influencer_id] if day and day <= cutoff
        ]
        examples_by_id[profile.influencer_id] = Example(
            len(profile.interests or []),
            len(profile.languages or []),
            (cutoff - max(history_dates)).days if history_dates else None,
            len(history_dates),
            profile.interests[0] if profile.interests else None,
            int(cutoff + timedelta(days=1) in post_dates[profile.influencer_id]),
        )
    return examples_by_id


def examples(tables: Tables, cutoff: date = CUTOFF) -> dict[int, Example]:
    """Return examples for influencers with at least one post on or before the cutoff."""
    return {
        key: row for key, row in everyone(tables, cutoff).items() if row.number_of_posts
    }


def auc(scores, labels) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.array(list(scores), dtype=float)
    labels = np.array(list(labels))
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(differences).mean() + 1) / 2 if differences.size else None


def recency_auc(rows) -> float | None:
    rows = list(rows)
    return auc((-row.time_from_last_post for row in rows), (row.label for row in rows))
