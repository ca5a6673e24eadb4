"""Per-stage and end-to-end tests for the corpus pipeline, using synthetic documents."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postlens.llm.inputs import WORD_TOKENIZER, tokenizer_file
from postlens.sources.workspace import create_local_dataframe, materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    with_conflicting_columns,
    words,
)

# Documents 0 to 199 are labelled; the test cases appended after them are not.
TOXIC_DOC_IDS = {*range(0, 200, 5), 200}
EXACT_COPY, NEAR_COPY, FIRST_ODD = 201, 202, 203


def text_of(doc_id: int) -> str:
    # Made-up words stand in for toxic terms.
    return " ".join(
        words(doc_id, 80) + ["zorgle", "wuzzock"] * (doc_id in TOXIC_DOC_IDS)
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    texts = [
        *map(text_of, range(201)),
        text_of(1).replace(" ", "\n"),
        f"{text_of(2)} more",
    ]
    texts += EDGE_CASE_TEXTS
    sources = ["small" if doc_id < 20 else None for doc_id in range(len(texts))]
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(200)]
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs = with_conflicting_columns(
        make_documents(spark, texts, sources=sources), "score", "kept", "epoch"
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = results[name] = materialize(stage(spark, docs, str(data_dir)), name)
    return results


def ids_in(docs) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_filters_drop_only_toxic_and_duplicate_documents(stages):
    input_ids, non_toxic_ids, exact_dedup_ids, near_dedup_ids = map(
        ids_in, list(stages.values())[:4]
    )
    assert set(input_ids - non_toxic_ids) == TOXIC_DOC_IDS
    # The empty text duplicates the null text, and the two whitespace-only texts are duplicates too.
    assert set(non_toxic_ids - exact_dedup_ids) == {
        EXACT_COPY,
        FIRST_ODD + 1,
        FIRST_ODD + 3,
    }
    assert set(exact_dedup_ids - near_dedup_ids) == {NEAR_COPY}


def test_mixing_upsamples_small_source_and_every_row_is_encoded(stages):
    small_source_counts = ids_in(stages["source_mixing"].filter("source = 'small'"))
    assert min(small_source_counts.values()) > 1
    assert ids_in(stages["bpe_encoding"]) == ids_in(stages["source_mixing"])
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    row = stages["bpe_encoding"].filter("doc_id = 1").first()
    assert row.token_ids == tokenizer.encode(text_of(1)).ids and row.n_tokens == len(
        row.token_ids
    )


def test_stages_preserve_input_columns(stages):
    *pre_encoding_dfs, encoded = stages.values()
    assert all(docs.dtypes == stages["input"].dtypes for docs in pre_encoding_dfs)
    assert_extra_columns_preserved(encoded)


def test_empty_tables(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_dataframe(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.collect() == [] and "token_ids" in encoded.columns
