"""Tests for near-duplicate detection against a brute-force comparison of exact shingle sets."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from postlens.llm import chosen_path
from postlens.llm.chosen_path import ChosenPathConfig
from postlens.llm.components import connected_components
from postlens.llm.confirmation import JaccardVerifier
from postlens.llm.near_dedup import NearDuplicateDetector
from postlens.llm.queries import near_duplicates
from postlens.llm.shingles import ShingleSets, _hash_words
from postlens.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_components(
    texts: dict[int, str], threshold_percent: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    neighbours = defaultdict(list)
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
    component_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in shingle_sets
    ]


def apply_random_edits(base_words: list[str], n_edits: int, seed: int) -> str:
    edited = list(base_words)
    rng = random.Random(seed)
    for position in rng.sample(range(len(base_words)), n_edits):
        edited[position] = f"edit{seed}"
    return " ".join(edited)


def assert_matches_brute_force(
    spark, detector: NearDuplicateDetector, texts: list[str]
) -> None:
    ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    expected = brute_force_components(
        dict(zip(ids, texts, strict=True)), round(100 * detector.similarity)
    )
    assert_same_rows(detector.components(make_documents(spark, texts, ids)), expected)


def test_shingle_set_intersections_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f",
        "A  b\tc d e g",
        "a b",
        "b a",
        "É",
        "é",
        "x " * 9,
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    expected = list(map(shingles, texts))
    assert shingle_sets.intersections().tolist() == [
        [len(a & b) for b in expected] for a in expected
    ]


@pytest.mark.parametrize(
    "found", [[], [b"", b"a", b"a\x00", b"\x00a", "é".encode(), b"a" * 9000]]
)
def test_word_hashes_include_all_bytes(found):
    hashes = _hash_words(pa.array(found, pa.large_binary()))
    assert hashes.tolist() == [xxhash.xxh3_64_intdigest(word) for word in found]


def test_minhash_match_rates_are_consistent_with_independent_hashes():
    texts = [" ".join(words(seed, 104)[:n]) for seed in range(400) for n in (104, 84)]
    signatures = ShingleSets.of(pa.array(texts), 5).minhashes(seed=0)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.006)
    assert match_rates.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / signatures.shape[1]), rel=0.15
    )


def test_more_trees_for_higher_recall_and_lower_similarity():
    assert (
        ChosenPathConfig(recall=0.9).n_trees(0.85)
        < ChosenPathConfig().n_trees(0.85)
        < ChosenPathConfig().n_trees(0.8)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(200, 300)),
        (7, 7),
    ]
    components = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 999], 200
    )


def test_full_table_matches_brute_force(spark, small):
    table = pq.read_table(f"{small.dir}/documents.parquet").to_pydict()
    expected = brute_force_components(
        dict(zip(table["doc_id"], table["text"], strict=True)), 85
    )
    assert_same_rows(near_duplicates(spark, small.dir), expected)


def test_pairs_match_at_threshold_but_not_below(spark):
    # 104 words have 100 shingles, of which the first 89 words have 85 and the last 88 have 84.
    spans = (slice(None), slice(89), slice(16, None))
    texts = [" ".join(words(seed, 104)[span]) for seed in range(300) for span in spans]
    assert_matches_brute_force(
        spark,
        NearDuplicateDetector(0.85),
        [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE"],
    )


def test_large_groups_match_brute_force_with_small_leaves_and_blocks(
    spark, without_broadcasts
):
    near_threshold = [
        apply_random_edits(words(1, 140), 1 + seed % 4, seed) for seed in range(200)
    ]
    edited_copies = [apply_random_edits(words(2, 400), 1, seed) for seed in range(120)]
    templated = [" ".join(words(3, 100) + words(100 + n, n % 30)) for n in range(90)]
    chain = [" ".join(words(4, 600)[start : start + 100]) for start in range(0, 200, 5)]
    detector = NearDuplicateDetector(
        0.85, forest=ChosenPathConfig(leaf_size=8), block_size=16
    )
    assert_matches_brute_force(
        spark,
        detector,
        [*near_threshold, *edited_copies, *templated, *chain, *["same"] * 200],
    )


@pytest.mark.parametrize("levels", [1, 2])
def test_shallow_trees_fully_verify_oversized_nodes(spark, levels):
    texts = [
        apply_random_edits(words(seed // 100, 200), 1, seed) for seed in range(112)
    ]
    assert_matches_brute_force(
        spark,
        NearDuplicateDetector(
            0.85, forest=ChosenPathConfig(levels=levels, leaf_size=4)
        ),
        texts,
    )


def capture_input_rows(monkeypatch, func_name: str) -> list:
    """Spy on a `chosen_path` function and return a list that records its input DataFrames."""
    captured_dfs = []
    original_func = getattr(chosen_path, func_name)

    def spy(df, *args):
        captured_dfs.append(df)
        return original_func(df, *args)

    monkeypatch.setattr(chosen_path, func_name, spy)
    return captured_dfs


def test_compares_only_candidate_documents_once_across_trees(spark, monkeypatch):
    captured_dfs = capture_input_rows(monkeypatch, "map_groups")
    texts = [" ".join(words(seed, 200)) for seed in range(100)]
    assert_matches_brute_force(
        spark,
        NearDuplicateDetector(0.85),
        [*texts, apply_random_edits(words(0, 200), 1, 0)],
    )
    assert [df.count() for df in captured_dfs] == [2]


def test_first_level_splits_by_exact_counts_without_collecting_hot_node(
    spark, monkeypatch
):
    captured_dfs = capture_input_rows(monkeypatch, "_with_company")
    members = [
        (size, doc_id) for size in (1, 2, 8, 9, 40, 3000) for doc_id in range(size)
    ]
    members_df = create_local_dataframe(spark, members, "node bigint, doc_id bigint")
    small_nodes, large_nodes = chosen_path._split_first_level(
        members_df, ChosenPathConfig(leaf_size=8)
    )
    assert_same_rows(
        small_nodes.select("node", "doc_id"),
        [row for row in members if row[0] in (2, 8)],
    )
    assert_same_rows(large_nodes, [(9,), (40,), (3000,)])
    assert [df.filter("node = 3000").count() for df in captured_dfs] == [0]


@pytest.fixture
def seated(monkeypatch) -> list[int]:
    """Record the number of documents passed to each exact shingle set comparison."""
    counts = []
    original_compare = JaccardVerifier._compare

    def count_and_compare(self, assignments, texts):
        counts.append(assignments.count())
        return original_compare(self, assignments, texts)

    monkeypatch.setattr(JaccardVerifier, "_compare", count_and_compare)
    return counts


def test_similar_large_clusters_are_compared_in_linear_time(spark, seated):
    bases = [words(1, 258) + words(2 + n, 42) for n in range(2)]
    texts = [apply_random_edits(bases[seed % 2], 1, seed) for seed in range(3000)]
    components = (
        NearDuplicateDetector(0.85, block_size=32)
        .components(make_documents(spark, texts))
        .collect()
    )
    assert all(row.component_id == row.doc_id % 2 for row in components)
    assert sum(seated) < 5 * len(texts)


@pytest.mark.parametrize("pivot", [0, 2, 3])
def test_single_edge_at_threshold_merges_two_clusters(spark, pivot):
    # The first two texts share 170 of 200 shingles; any edit to the shared text puts them
    # below the threshold.
    bases = [words(1, 174) + words(2, 15), words(1, 174) + words(3, 15)]
    dissimilar_base = words(1, 160) + words(4, 29)
    texts = [" ".join(base) for base in bases]
    for seed in range(150):
        base = [*bases, dissimilar_base][seed % 3]
        texts.append(" ".join([apply_random_edits(base[:150], 1, seed), *base[150:]]))
    members = [
        (pivot, doc_id, len(shingles(text))) for doc_id, text in enumerate(texts)
    ]
    group = create_local_dataframe(
        spark, members, "pivot bigint, doc_id bigint, n_shingles bigint"
    )
    edges = JaccardVerifier(Fraction(85, 100), 5, block_size=8).links(
        group, make_documents(spark, texts)
    )
    expected = {
        row[0]: row[2]
        for row in brute_force_components(dict(enumerate(texts)), 85)
        if not row[3]
    }
    assert set(expected.values()) == {0, 4}
    assert dict(connected_components(edges).collect()) == expected


def test_many_pages_sharing_a_template_are_compared_in_linear_time(spark, seated):
    texts = [" ".join(words(1, 204) + words(2 + n, 1 + n % 50)) for n in range(3000)]
    components = (
        NearDuplicateDetector(0.85, block_size=32)
        .components(make_documents(spark, texts))
        .collect()
    )
    # A page with one unique word has 201 shingles, and 200 / 235 is just above 0.85.
    assert all(
        row.component_id == (0 if row.doc_id % 50 < 34 else row.doc_id)
        for row in components
    )
    assert sum(seated) < 5 * len(texts)


def test_keeps_first_full_row_per_group(spark):
    texts = [apply_random_edits(words(1, 200), 1, seed) for seed in range(3)] + [
        None,
        "",
        "x",
        "x",
        "no id",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [3, 1, 2, 4, 5, 6, 6, None]), "kept", "parent"
    )
    deduplicated = NearDuplicateDetector().keep_first(docs)
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 4, 5, 6]
    assert_extra_columns_preserved(deduplicated)


def test_handles_null_ids_duplicate_ids_and_blank_texts(spark):
    a, b, c = (apply_random_edits(words(1, 200), 1, seed) for seed in range(3))
    docs = make_documents(
        spark, [a, b, b, c, None, None, "", " "], [2, 1, 1, None, 3, 4, 5, 6]
    )
    expected = brute_force_components({1: b, 2: a, 3: None, 4: None, 5: "", 6: " "}, 80)
    assert_same_rows(NearDuplicateDetector().components(docs), expected)


def test_empty_table(spark):
    assert NearDuplicateDetector().components(make_documents(spark, [])).collect() == []
