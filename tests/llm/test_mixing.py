"""Tests for temperature-based source weighting and document sampling."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from postlens.llm.mixing import MixTarget, mix_sources, compute_source_weights
from postlens.llm.queries import source_mix
from postlens.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)

TOKEN_COUNTS = np.array([90_000, 9000, 900, 100])
SOURCES = ["hot"] * 900 + ["mid"] * 200 + [None] * 60
LENGTHS = [1 + i % 9 for i in range(len(SOURCES))]


def compute_mixing_weights(spark, target: MixTarget) -> tuple[float, np.ndarray]:
    sources = create_local_dataframe(
        spark, enumerate([*TOKEN_COUNTS, 0]), "source int, source_tokens bigint"
    )
    rows = sorted(compute_source_weights(sources, target).collect())
    exponent = rows[0].exponent
    weights = np.array([row.weight for row in rows])
    assert weights == pytest.approx(
        TOKEN_COUNTS**exponent / (TOKEN_COUNTS**exponent).sum()
    )
    return exponent, weights


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(
        spark, ["word " * length for length in LENGTHS], sources=SOURCES
    )


@pytest.fixture(scope="module")
def mixed(docs):
    return mix_sources(docs, block_tokens=20).collect()


def test_exponent_achieves_target_entropy(spark):
    _, weights = compute_mixing_weights(spark, MixTarget(entropy=1.0, max_epochs=1000))
    assert -weights @ np.log(weights) == pytest.approx(1.0, abs=1e-5)


def test_max_epochs_limits_flattening(spark):
    _, weights = compute_mixing_weights(
        spark, MixTarget(flattening=1.0, max_epochs=3, total_tokens=50_000)
    )
    assert 2.999 < (50_000 * weights / TOKEN_COUNTS).max() <= 3


def test_exponent_bounds_and_infeasible_token_budget(spark):
    assert (
        compute_mixing_weights(spark, MixTarget(flattening=1.0, max_epochs=1000))[0]
        == 0
    )
    assert compute_mixing_weights(spark, MixTarget(entropy=0.01))[0] == 1
    with pytest.raises(ValueError, match="exceed"):
        compute_mixing_weights(spark, MixTarget(total_tokens=10**6))


def test_each_source_meets_token_budget_with_even_sampling(mixed):
    for source in set(SOURCES):
        rows = [row for row in mixed if row.source == source]
        budget = rows[0].weight * sum(LENGTHS)
        assert abs(sum(row.n_tokens for row in rows) - budget) <= (max(LENGTHS) + 1) / 2
        count_by_doc_id = Counter(row.doc_id for row in rows)
        counts = [
            count_by_doc_id[doc_id]
            for doc_id, doc_source in enumerate(SOURCES)
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4
        assert (min(counts) == 0) == (source == "hot")
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)


def test_blocks_are_permuted_per_epoch_and_interleaved(mixed):
    block_positions = defaultdict(dict)
    for row in sorted(mixed, key=lambda row: row.position):
        assert (
            block_positions[row.source, row.epoch].setdefault(row.block, row.position)
            == row.position
        )
    first_epoch = list(block_positions[None, 0])
    second_epoch = list(block_positions[None, 1])
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert all(0 <= row.position <= 1 for row in mixed)
    for source in set(SOURCES):
        in_first_half = [row.position < 0.5 for row in mixed if row.source == source]
        assert np.mean(in_first_half) == pytest.approx(0.5, abs=0.12)


def test_mix_depends_on_seed_but_not_partitioning(docs, mixed, without_broadcasts):
    assert_same_rows(mix_sources(docs.repartition(7), block_tokens=20), mixed)
    reseeded = mix_sources(docs, block_tokens=20, seed=1).collect()
    assert {row.doc_id for row in reseeded} != {row.doc_id for row in mixed}


def test_edge_case_rows_with_proportional_weights(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    extra_docs = make_documents(
        spark,
        ["", EDGE_CASE_TEXTS[4], "no id"],
        [99, 4, None],
        None,
        ["bare", None, "x"],
    )
    mixed = mix_sources(
        with_conflicting_columns(docs.union(extra_docs), "Epoch", "rest"),
        MixTarget(flattening=0),
    )
    assert sorted(row.doc_id for row in mixed.collect()) == list(
        range(len(EDGE_CASE_TEXTS))
    )
    assert_extra_columns_preserved(mixed)


def test_empty_table(spark):
    assert mix_sources(make_documents(spark, [])).collect() == []


def test_mixes_full_table_without_python_udfs(spark, small):
    mixed = source_mix(spark, small.dir)
    weights = dict(mixed.select("source", "weight").distinct().collect())
    assert sum(weights.values()) == pytest.approx(1)
    assert "Python" not in get_physical_plan(
        mixed
    ) and "Arrow" not in get_physical_plan(mixed)
