"""Tests for exact deduplication within a batch and against the persistent index."""

from hashlib import sha256

import duckdb
import pytest

from postlens.llm.exact_dedup import DigestIndex, text_digest
from postlens.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "the index"), n_buckets=3)


def collect_dedup_results(df) -> list[tuple]:
    return sorted(tuple(row[:4]) for row in df.collect())


def test_matches_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small.dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(exact_duplicates(spark, small.dir), expected)


def test_normalizes_only_ascii_whitespace_runs(spark, index):
    texts = [
        "a b",
        "a \t\n b",
        "a\x0bb",
        "a b ",
        "A b",
        "a\u00a0b",
        None,
        "",
        " ",
        "\n\n",
    ]
    result = index.add(
        make_documents(spark, texts, ids=[5, 1, 9, 2, 3, 4, 8, 6, 7, -1])
    )
    group_by_doc_id = {
        row.doc_id: (row.keep_id, row.group_size) for row in result.collect()
    }
    assert group_by_doc_id == (
        dict.fromkeys([5, 1, 9], (1, 3))
        | {doc_id: (doc_id, 1) for doc_id in (2, 3, 4)}
        | dict.fromkeys([8, 6], (6, 2))
        | dict.fromkeys([7, -1], (-1, 2))
    )
    assert result.filter("doc_id = 9").first().text_sha256 == sha256(b"a b").hexdigest()


def test_index_persists_across_batches_and_sessions(spark, index, tmp_path):
    index.add(make_documents(spark, ["old", "other"], ids=[10, 11]))
    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex(spark, str(tmp_path / "the index"), n_buckets=7)
    batch = make_documents(spark, ["old", "new", "new"], ids=[1, 2, 3])
    expected = [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert collect_dedup_results(reopened.add(batch)) == expected
    assert collect_dedup_results(reopened.add(batch)) == expected
    assert reopened.n_buckets == 3 and reopened.entries().count() == 3


def test_compacts_index_with_new_bucket_count(spark, index, tmp_path):
    for ids in (range(1, 40), range(30, 70), range(60, 100)):
        index.add(make_documents(spark, map(str, ids), ids))
    compacted = DigestIndex(spark, str(tmp_path / "compact"), n_buckets=5)
    for _ in range(2):
        compacted.absorb(index)
        assert_same_rows(compacted.entries(), index.entries().collect())
        files = spark.table(compacted.table).select("_metadata.file_name").distinct()
        assert files.count() == 5
    batch = make_documents(spark, ["7", "new"], ids=[200, 201])
    assert collect_dedup_results(compacted.add(batch)) == [
        (200, 7, 1, False),
        (201, 201, 1, True),
    ]


def test_index_join_avoids_index_shuffle_and_python_udfs(spark, index):
    docs = make_documents(spark, ["a", "b"])
    assert "Python" not in get_physical_plan(index.add(docs))
    plan = get_physical_plan(
        index.unseen(docs.select(text_digest("text").alias("digest")))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_keeps_one_full_row_per_text_with_edge_cases_and_skew(
    spark, index, without_broadcasts
):
    texts = [*EDGE_CASE_TEXTS[4:], *["hot"] * 400]
    docs = make_documents(spark, texts).union(
        make_documents(spark, [texts[0], "no id"], ids=[0, None])
    )
    deduplicated = index.keep_first(with_conflicting_columns(docs, "kept", "keep_id"))
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(
        range(len(EDGE_CASE_TEXTS[4:]) + 1)
    )
    assert_extra_columns_preserved(deduplicated)


def test_empty_table(spark, index):
    assert index.add(make_documents(spark, [])).collect() == []
