"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from postlens.models import vectorizer
from postlens.operators.posts import sample_per_page
from postlens.plans import topic_modelling
from postlens.queries import all_queries
from postlens.sources.files import read_table
from postlens.sources.workspace import deliver, materialize
from postlens.streaming.runner import deduplicate_stream


@pytest.fixture
def plan_of(spark, odd, configure, capsys):
    """Return a function that explains a query as if its tables were too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(name: str) -> str:
        all_queries()[name](spark, odd.dir).explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "top_posters",
        "interest_entropy",
        "feature_table",
        "rolling_feature_snapshots",
        "monthly_segment_turnover",
        "weekday_activity_by_interest",
        "posting_rhythm_features",
        "feature_auc",
    ],
)
def test_history_is_scanned_once_and_partially_aggregated_before_shuffle(plan_of, name):
    plan = plan_of(name)
    (scan,) = find_file_scans(plan, "posting_history")
    assert "loaded_at" not in scan
    pre_shuffle_plan = plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "partial_" in pre_shuffle_plan
    assert not re.search("Cartesian|Broadcast|Python", plan)


def test_label_date_filter_is_pushed_down(plan_of):
    (scan,) = find_file_scans(plan_of("next_day_labels"), "posting_history")
    assert "EqualTo(post_date,2018-08-01)" in scan


@pytest.mark.parametrize(
    "name",
    [
        "tokenize_posts",
        "drop_short_posts",
        "remove_stop_words",
        "page_text_features",
        "top_vocabulary",
        "term_idf",
        "term_count_vectors",
        "hashed_term_counts",
        "hash_bucket_load",
    ],
)
def test_messages_are_tokenized_once_in_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("split(") == 1 and "Python" not in plan


@pytest.mark.parametrize("name", ["tfidf_vectors", "hashed_tfidf_vectors"])
def test_tfidf_reuses_term_counts_without_retokenizing(plan_of, monkeypatch, name):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(vectorizer, "materialize", explain_and_materialize)
    _, counts_plan, tfidf_plan = plan_of(name).split("== Physical Plan ==")
    assert counts_plan.count("split(") == 1 and "split(" not in tfidf_plan
    assert "Python" not in counts_plan + tfidf_plan and "Exchange" not in tfidf_plan


@pytest.mark.parametrize("name", ["top_posters_per_interest", "sample_posts_per_page"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["interest_frequency", "interest_index", "july_not_june_influencers"]
)
def test_row_numbers_and_totals_avoid_global_window(plan_of, name):
    assert "Window" not in plan_of(name)


def test_topic_job_shuffles_messages_once(plan_of, monkeypatch):
    def explain_and_deliver(df, *args):
        df.explain()
        return deliver(df, *args)

    monkeypatch.setattr(topic_modelling, "deliver", explain_and_deliver)
    monkeypatch.setattr(topic_modelling, "spread", lambda df: df)
    _, sort_plan, probabilities_plan, _ = plan_of("topic_model_job").split(
        "== Physical Plan =="
    )
    assert sort_plan.count("Exchange") == 1 and "Join" not in sort_plan
    assert "Exchange" not in probabilities_plan and "message" not in probabilities_plan


def test_sampling_filters_by_hash_before_shuffling_messages(
    spark, odd, plan_of, capsys
):
    sample_per_page(read_table(spark, odd.dir, "page_posts"), size=3).explain()
    plan = capsys.readouterr().out
    (scan,) = [
        line for line in find_file_scans(plan, "page_posts") if "message" in line
    ]
    assert re.search(
        "Filter .*xxhash64", plan[: plan.index(scan)].rpartition("Exchange")[2]
    )


def test_deduplication_sends_only_ids_to_python(spark, odd, plan_of, capsys):
    deduplicate_stream(read_table(spark, odd.dir, "page_posts"), "post_id").explain()
    (arrow_node,) = [
        line for line in capsys.readouterr().out.splitlines() if "Arrow" in line
    ]
    assert "post_id" in arrow_node and "message" not in arrow_node
