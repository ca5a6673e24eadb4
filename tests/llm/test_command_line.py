"""Tests for the command-line interface of the corpus jobs."""

from postlens.llm.__main__ import main
from tests.llm.samples import make_documents


def test_second_crawl_is_deduplicated_against_first(spark, tmp_path):
    crawls = {"first": (["old"], [5]), "second": (["old", "new"], [1, 2])}
    for name, (texts, ids) in crawls.items():
        make_documents(spark, texts, ids).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        job_args = [
            "exact_duplicates",
            f"{tmp_path}/{name}",
            "--index-dir",
            f"{tmp_path}/index",
        ]
        main(["--save", f"{tmp_path}/{name}/result", *job_args])
    result = spark.read.parquet(f"{tmp_path}/second/result")
    assert dict(result.select("doc_id", "keep_id").collect()) == {1: 5, 2: 2}
