"""Test toxicity scoring against brute-force nearest neighbours and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm.block_max import BlockMaxIndex
from postlens.llm.calibration import Sigmoid
from postlens.llm.inputs import read_input
from postlens.llm.lexicon import Lexicon, select_lexicon
from postlens.llm.queries import toxicity_scores
from postlens.llm.toxicity import ToxicityModel, fit_toxicity
from postlens.models.batches import SparseBatch
from postlens.models.saved import save_if_absent
from postlens.sources.workspace import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    with_conflicting_columns,
    words,
)

LABEL_COLUMNS = "doc_id bigint, toxic int"

# Insults made up for the test.
INSULTS = ["zorgle", "wuzzock", "quux"]


def to_sparse_batch(matrix: np.ndarray) -> SparseBatch:
    return SparseBatch(
        (matrix > 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix > 0]
    )


def to_dense_matrix(vectors: SparseBatch, n_features: int) -> np.ndarray:
    matrix = np.zeros((vectors.size, n_features))
    matrix[vectors.per_entry(np.arange(vectors.size)), vectors.indices] = vectors.values
    return matrix


def example(number: int) -> str:
    insults = INSULTS[: 1 + number % 3] * (1 + number % 2) if number % 5 == 0 else []
    return " ".join(words(number, 20 + number) + insults)


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    edge_case_labels = [(None, 1), (3, None), (5, 1), (9999, 1)]
    docs = make_documents(spark, [*map(example, range(200)), *EDGE_CASE_TEXTS])
    return docs, create_local_dataframe(spark, labels + edge_case_labels, LABEL_COLUMNS)


@pytest.fixture(scope="module")
def model(training):
    docs, labels = training
    return fit_toxicity(
        with_conflicting_columns(docs.union(docs.limit(3)), "label"),
        with_conflicting_columns(labels),
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6), st.integers(0, 90), st.integers(1, 12), st.integers(1, 16)
)
def test_block_max_search_matches_brute_force_with_ties(seed, n_vectors, k, block_size):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.choice([0, 0, 0, 1.0, 2.0], (n, 8)) for n in (n_vectors, 10)
    )
    result = BlockMaxIndex(to_sparse_batch(vectors), block_size).search(
        to_sparse_batch(queries), k
    )
    for scores, ids, valid_mask in zip(
        queries @ vectors.T, result.ids, result.filled, strict=True
    ):
        top_k_ids = np.argsort(-scores, kind="stable")[:k]
        assert ids[valid_mask].tolist() == top_k_ids[scores[top_k_ids] > 0].tolist()


def test_block_max_search_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(to_sparse_batch(np.arange(1.0, 1001)[:, None]), block_size=10)
    score_calls = []
    original_scores = index.scores
    monkeypatch.setattr(
        index,
        "scores",
        lambda *args: score_calls.append(args) or original_scores(*args),
    )
    assert index.search(to_sparse_batch(np.ones((1, 1))), 3).ids.tolist() == [
        [999, 998, 997]
    ]
    assert len(score_calls) == 1


def test_lexicon_counts_words_by_stem_or_as_out_of_vocabulary():
    texts = pa.array(["Zorgles, ZORGLED-zorgle and a quux.", None, "?!", "quuxes"])
    counts = to_dense_matrix(Lexicon(["zorg*", "quux"]).count(texts), 3)
    assert counts.tolist() == [[2, 3, 1], [0, 0, 0], [0, 0, 0], [1, 0, 0]]


def test_lexicon_for_rare_class_excludes_single_document_terms(spark):
    rows = [(" ".join(words(i, 20) + ["ugh"]), 1) for i in range(3)]
    examples = create_local_dataframe(spark, rows, "text string, label int")
    assert select_lexicon(
        examples, base_rate=0.01, max_terms=500, min_z_score=4.5
    ).terms == ["ugh"]


def test_calibration_recovers_known_sigmoid_parameters():
    raw_scores = np.linspace(0, 1, 11)
    positives = 10_000 * Sigmoid(6, -4)(raw_scores)
    assert Sigmoid.fit(raw_scores, positives, 10_000 - positives) == pytest.approx(
        (6, -4), abs=0.01
    )


def test_evidence_matches_exact_cosine_nearest_neighbours(spark, model):
    query = " ".join(words(999, 50) + INSULTS[:2])
    texts = pa.array([query, *map(example, range(200))])
    vectors = to_dense_matrix(model.vectors(texts), len(model.lexicon))
    similarities = vectors[1:] @ vectors[0]
    evidence = model.score(make_documents(spark, [query])).first().evidence
    assert [e.doc_id for e in evidence] == np.argsort(-similarities)[: model.k].tolist()
    assert [e.cosine for e in evidence] == pytest.approx(
        np.sort(similarities)[::-1][: model.k]
    )
    weights = [e.weight for e in evidence]
    assert sum(weights) == pytest.approx(1) and weights == sorted(weights, reverse=True)


def test_edge_case_texts_score_low_and_trailing_insults_are_detected(spark, model):
    long_toxic_text = " ".join(words(7, 30_000) + INSULTS * 300)
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, long_toxic_text, long_toxic_text]),
        "Score",
        "verdict",
    )
    scored = model.score(docs)
    rows = sorted(scored.select("doc_id", "score", "predicted", "evidence").collect())
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert all(0 < row.score < 1 for row in rows) and rows[-1].score == rows[-2].score
    assert rows[0].evidence == rows[1].evidence == []
    assert_extra_columns_preserved(scored)
    clean_docs = model.keep_clean(docs)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(
        EDGE_CASE_TEXTS
    )


def test_saved_model_reproduces_scores_and_evidence_on_unlabelled_documents(
    spark, model, tmp_path
):
    docs = make_documents(spark, [*map(example, range(300, 330)), *EDGE_CASE_TEXTS])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    save_if_absent(spark, f"{tmp_path}/model", lambda path: model.save(spark, path))
    scored = toxicity_scores(spark, str(tmp_path), f"{tmp_path}/model").drop("held_out")
    assert sorted(scored.collect()) == sorted(
        model.score(docs).select(scored.columns).collect()
    )


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(
    spark, training, model
):
    benign_words = words(5000, 60)
    ids = range(1000, 1100)
    near_duplicates = [
        " ".join(benign_words + INSULTS + words(doc_id, doc_id % 4)) for doc_id in ids
    ]
    docs, labels = training
    labels = labels.union(
        create_local_dataframe(spark, [(doc_id, 1) for doc_id in ids], LABEL_COLUMNS)
    )
    retrained_model = fit_toxicity(
        docs.union(make_documents(spark, near_duplicates, ids)), labels
    )
    assert set(retrained_model.lexicon.terms) == set(model.lexicon.terms)
    scored = retrained_model.score(
        make_documents(spark, [" ".join(benign_words), near_duplicates[0]])
    )
    assert dict(scored.select("doc_id", "predicted").collect()) == {0: 0, 1: 1}


def test_fit_respects_max_examples(training):
    assert fit_toxicity(*training, max_examples=50).examples.sizes.sum() == 50


@pytest.mark.parametrize("texts, labels", [([], []), (["a", None], [(0, 0), (1, 0)])])
def test_predicts_non_toxic_when_trained_without_toxic_examples(
    spark, tmp_path, texts, labels
):
    model = fit_toxicity(
        make_documents(spark, texts),
        create_local_dataframe(spark, labels, LABEL_COLUMNS),
    )
    model.save(spark, str(tmp_path))
    for scorer in (model, ToxicityModel.load(spark, str(tmp_path))):
        scored = scorer.score(make_documents(spark, ["zorgle", None])).collect()
        assert len(scored) == 2 and all(row.score <= 0.5 for row in scored)


def test_held_out_precision_recall_and_calibration(spark, medium):
    scored = toxicity_scores(spark, medium.dir).filter("held_out")
    labelled_df = scored.join(read_input(spark, medium.dir, "labels"), "doc_id")
    toxic, predicted, score = np.array(
        labelled_df.select("toxic", "predicted", "score").collect()
    ).T
    assert toxic[predicted == 1].mean() >= 0.97 and predicted[toxic == 1].mean() >= 0.88
    assert (
        abs(score.mean() - toxic.mean()) < 0.02
        and ((score - toxic) ** 2).mean() < 0.015
    )
