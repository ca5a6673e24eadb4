"""Tests for language identification, covering held-out accuracy and edge cases."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from postlens.llm.inputs import read_input
from postlens.llm.language import (
    N_FEATURES,
    LanguageModel,
    fit_language_classifier,
    extract_ngram_features,
)
from postlens.llm.queries import document_languages
from postlens.llm.svm import fit_svm
from postlens.models.batches import SparseBatch
from postlens.models.saved import save_if_absent
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    with_conflicting_columns,
    measure_peak_memory,
)

# Synthetic languages; those in the same family share most of their syllables.
SYLLABLES = {
    "es": ["la", "do", "ra", "ción"],
    "pt": ["la", "do", "ra", "ção"],
    "it": ["la", "do", "ra", "zione"],
    "ru": ["ни", "ко", "ст", "ый"],
    "xx": ["qwo", "zhu", "xik"],
}


def generate_text(language: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [(None, "es"), ("123", "zz"), ("unlabelled", None), *[rows[0]] * 200]
    texts, languages = zip(*rows, strict=True)
    docs = with_conflicting_columns(
        make_documents(spark, texts, langs=languages), "position", "draw"
    )
    return fit_language_classifier(docs, max_examples=30)


def reference_ngram_features(text: str | None) -> np.ndarray:
    lowercased = pc.utf8_lower(text or "").as_py().encode()
    content = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", lowercased) + b"   "
    counts = np.zeros(N_FEATURES, np.float32)
    for start in range(len(content) - 3):
        if content[start : start + 2] != b"  ":
            for length in (2, 3, 4):
                ngram = int.from_bytes(content[start : start + length], "little")
                counts[ngram * 0x9E3779B1 % 2**32 * N_FEATURES // 2**32] += 1
    return np.sqrt(counts / max(counts.sum(), 1))


def test_ngram_features_match_reference():
    texts = [*EDGE_CASE_TEXTS, generate_text("ru", 0), "@AZ[`az{", None]
    expected = np.array([reference_ngram_features(text) for text in texts])
    assert np.array_equal(extract_ngram_features(pa.array(texts)), expected)


def test_feature_extraction_memory_is_bounded_for_long_texts():
    texts = pa.array([generate_text("es", seed, 20_000) for seed in range(8)])
    _, peak_bytes = measure_peak_memory(lambda: extract_ngram_features(texts))
    assert peak_bytes < 10 * texts.nbytes


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 5)) / 3
    labels = np.sign(features[:, 0] + rng.normal(size=80) / 5)
    examples = SparseBatch(np.full(80, 5), np.tile(np.arange(5), 80), features.ravel())
    weights = np.zeros(5)
    for _ in range(2000):
        weights -= 0.01 * (
            weights
            - 2 * (labels * (1 - labels * (features @ weights)).clip(0)) @ features
        )
    assert fit_svm(examples, labels, 5, cost=1.0) == pytest.approx(weights, abs=0.03)


def test_trains_pairwise_svms_between_and_within_families(model):
    assert model.families.rivals == ["romance", "slavic", "only xx"]
    assert [clf.rivals for clf in model.languages] == [
        ["es", "it", "pt"],
        ["ru"],
        ["xx"],
    ]
    assert [len(clf.machines) for clf in (model.families, *model.languages)] == [
        3,
        3,
        0,
        0,
    ]


def test_distinguishes_related_languages_using_full_text(spark, model):
    languages = [*SYLLABLES] * 10
    texts = [
        generate_text(language, 1000 + seed) for seed, language in enumerate(languages)
    ]
    texts.append(
        f"{generate_text('ru', 1, 2000)} {generate_text('pt', 2, 100_000)}".upper()
    )
    rows = model.predict(
        make_documents(spark, texts, langs=[*languages, "pt"])
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂", "one"]
    predictions = model.predict(
        with_conflicting_columns(make_documents(spark, texts), "SCORE", "guess")
    )
    for row in predictions.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert (0 < row.score <= 1) if has_letter else row.score == 0
    assert_extra_columns_preserved(predictions)


def test_saved_model_predicts_without_lang_column(spark, model, tmp_path):
    docs = make_documents(
        spark,
        [*(generate_text(language, 500) for language in SYLLABLES), *EDGE_CASE_TEXTS],
    )
    docs.drop("lang").write.parquet(f"{tmp_path}/documents.parquet")
    save_if_absent(spark, f"{tmp_path}/model", lambda path: model.save(spark, path))
    predictions = document_languages(spark, str(tmp_path), f"{tmp_path}/model").drop(
        "held_out"
    )
    assert_same_rows(
        predictions, model.predict(docs).select(predictions.columns).collect()
    )


@pytest.mark.parametrize(
    "languages, expected", [([], ("und", 0.0)), (["de"], ("de", 1.0))]
)
def test_zero_or_one_training_language(spark, tmp_path, languages, expected):
    model = fit_language_classifier(
        make_documents(spark, ["wort"] * len(languages), langs=languages)
    )
    assert model.predict(make_documents(spark, ["text"])).first()[-2:] == expected
    assert model.predict(make_documents(spark, [])).collect() == []
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    assert loaded.predict(make_documents(spark, ["text"])).first()[-2:] == expected


def test_held_out_accuracy(spark, medium):
    predictions = document_languages(spark, medium.dir).filter("held_out")
    joined = predictions.join(read_input(spark, medium.dir, "documents"), "doc_id")
    assert (
        joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        >= 0.99
    )
