"""Check that streaming matches batch results regardless of arrival order, batch size or restarts."""

import os
import random
import shutil
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.text import TermFilter
from postlens.models.clusters import PostClusterer
from postlens.models.topics import TopicModel
from postlens.models.vectorizer import Vectorizer
from postlens.queries import streams
from postlens.sources.files import read_table, stream_files
from postlens.sources.schemas import TABLES, TOPIC_CORPUS
from postlens.sources.summary_table import SummaryTable
from postlens.streaming import posts as post_streams
from postlens.streaming.activity import track_recency_frequency
from postlens.streaming.topics import (
    RefreshSettings,
    refresh_topics,
    build_topic_timeline,
)
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import SimulatedInterruption, stop_after
from tests.tables import write_rows


def simulate_file_arrivals(tables, streamed: str, data_dir: Path, n_files: int = 3):
    """Copy the tables, writing the streamed table one file at a time and yielding each index."""
    for name in TABLES.keys() - {streamed}:
        write_rows(data_dir / f"{name}.parquet", name, tables.rows(name))
    for index in range(n_files):
        rows = tables.rows(streamed)[index::n_files]
        write_rows(
            data_dir / f"{streamed}.parquet" / f"{index}.parquet", streamed, rows
        )
        yield index


def delete_last_checkpoint_commit(job_dir: str) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    last_commit = max((Path(job_dir) / "checkpoint" / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_recency_frequency", "posting_history"),
        ("stream_active_days", "posting_history"),
        ("stream_daily_interest_activity", "posting_history"),
        ("stream_term_counts", "page_posts"),
    ],
)
def test_exactly_once_output_across_restarts_and_replays(
    spark, odd, tmp_path, name, streamed
):
    data_dir = tmp_path / "data"
    job_dir = str(tmp_path / "job")
    for index in simulate_file_arrivals(odd, streamed, data_dir):
        if index == 2:
            delete_last_checkpoint_commit(job_dir)
        result = getattr(streams, name)(spark, str(data_dir), job_dir)
    assert_matches_sql(result, getattr(streams, f"{name.upper()}_SQL"), odd)


@pytest.mark.parametrize("n_published", [0, 2])
def test_feed_ignores_uncommitted_files_from_interrupted_write(
    spark, odd, tmp_path, n_published
):
    streams.stream_active_days(spark, odd.dir, str(tmp_path))
    partition_dirs = sorted((tmp_path / "result").rglob("month=*"))
    staging_dir = (
        partition_dirs[0].parent
        / "_temporary"
        / "0"
        / "task_201808010000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    for partition_dir in partition_dirs[n_published:]:
        partition_dir.rename(staging_dir / partition_dir.name)
    delete_last_checkpoint_commit(str(tmp_path))

    result = streams.stream_active_days(spark, odd.dir, str(tmp_path))
    assert_matches_sql(result, streams.STREAM_ACTIVE_DAYS_SQL, odd)


def test_late_file_is_processed_regardless_of_modification_time(spark, odd, tmp_path):
    data_dir = tmp_path / "data"
    job_dir = str(tmp_path / "job")
    files = simulate_file_arrivals(odd, "posting_history", data_dir, n_files=2)
    next(files)
    streams.stream_recency_frequency(spark, str(data_dir), job_dir)
    late_file = data_dir / "posting_history.parquet" / f"{next(files)}.parquet"
    os.utime(late_file, (10**9, 10**9))
    result = streams.stream_recency_frequency(spark, str(data_dir), job_dir)
    assert_matches_sql(result, streams.STREAM_RECENCY_FREQUENCY_SQL, odd)


def test_rejects_existing_output_without_checkpoint(spark, odd, tmp_path):
    streams.stream_recency_frequency(spark, odd.dir, str(tmp_path / "job"))
    shutil.copytree(tmp_path / "job" / "result", tmp_path / "restored" / "result")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streams.stream_recency_frequency(spark, odd.dir, str(tmp_path / "restored"))


def test_backlog_is_processed_in_bounded_batches(spark, odd, tmp_path):
    list(simulate_file_arrivals(odd, "posting_history", tmp_path))
    path = str(tmp_path / "posting_history.parquet")
    history = stream_files(spark, path, TABLES["posting_history"], bytes_per_batch=1)
    result = track_recency_frequency(history, str(tmp_path / "job"))
    assert len(list((tmp_path / "job" / "result").iterdir())) == 3
    assert_matches_sql(result, streams.STREAM_RECENCY_FREQUENCY_SQL, odd)


def test_processing_time_trigger_keeps_ingesting_files(spark, odd, tmp_path):
    data_dir = tmp_path / "data"
    job_dir = str(tmp_path / "job")
    files = simulate_file_arrivals(odd, "posting_history", data_dir)
    next(files)

    def process_remaining_files(query):
        query.processAllAvailable()
        for _ in files:
            query.processAllAvailable()
        assert query.isActive

    with mock.patch.object(StreamingQuery, "awaitTermination", process_remaining_files):
        result = streams.stream_active_days(spark, str(data_dir), job_dir, "1 second")
    assert_matches_sql(result, streams.STREAM_ACTIVE_DAYS_SQL, odd)


def test_failure_after_merge_preserves_deduplication_state(spark, odd, tmp_path):
    data_dir = tmp_path / "data"
    job_dir = str(tmp_path / "job")
    files = simulate_file_arrivals(odd, "page_posts", data_dir, n_files=2)
    next(files)
    with stop_after(SummaryTable, "merge"), pytest.raises(StreamingQueryException):
        streams.stream_term_counts(spark, str(data_dir), job_dir)
    next(files)
    result = streams.stream_term_counts(spark, str(data_dir), job_dir)
    assert_matches_sql(result, streams.STREAM_TERM_COUNTS_SQL, odd)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def is_created_before_july(post) -> bool:
    return post.created_at is not None and post.created_at.month < 7


@pytest.mark.parametrize("has_archive", [False, True])
def test_cluster_assignment_handles_out_of_order_posts(
    spark, odd, tmp_path, has_archive
):
    write_rows(tmp_path / "stop_words.parquet", "stop_words", odd.rows("stop_words"))
    options = {
        "folder": str(tmp_path / "job"),
        "fit_dir": odd.dir if has_archive else None,
    }
    for is_old in (False, True):
        rows = [
            post
            for post in odd.rows("page_posts")
            if is_created_before_july(post) == is_old
        ]
        write_rows(
            tmp_path / "page_posts.parquet" / f"{is_old}.parquet", "page_posts", rows
        )
        result = streams.stream_cluster_assignment(spark, str(tmp_path), **options)
        assert result.isEmpty() == (not is_old and not has_archive)
    expected = [
        (*post[:2], not is_created_before_july(post))
        for post, _ in brute_force.kept_posts(odd)
    ]
    assert_same_rows(result.filter("cluster BETWEEN 0 AND 4").drop("cluster"), expected)


def test_backlog_produces_one_topic_model_per_ingestion_month(spark, small):
    timeline = streams.stream_topic_drift(spark, small.dir).collect()
    n_months = len({post.loaded_at.month for post in small.rows("topic_feed")})
    terms = [
        [row.term for row in timeline if row.version == n] for n in range(n_months)
    ]
    assert len(timeline) == 70 * n_months and set(terms[-1]) - set(terms[0])


def test_incoming_posts_are_assigned_to_nearest_saved_centre(spark, odd, tmp_path):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    files = simulate_file_arrivals(odd, "page_posts", data_dir, n_files=2)
    next(files)
    streams.stream_cluster_assignment(spark, str(data_dir), str(job_dir))
    delete_last_checkpoint_commit(str(job_dir))
    next(files)
    with stop_after(post_streams, "cluster_posts", calls=0):
        result = streams.stream_cluster_assignment(spark, str(data_dir), str(job_dir))

    model = PostClusterer.load(spark, str(next(job_dir.glob("model-*"))))
    valid_posts = brute_force.kept_posts(odd)
    vectors = brute_force.l2_normalize(
        brute_force.hashed_counts(valid_posts) * model.vectorizer.idf
    )
    nearest = brute_force.squared_distances(vectors, model.centres).argmin(axis=1)
    train_ids = {
        post.post_id
        for post in odd.rows("page_posts")[::2]
        if is_created_before_july(post)
    }
    expected = [
        (post.post_id, post.page_id, post.post_id not in train_ids, cluster)
        for (post, _), cluster in zip(valid_posts, nearest, strict=True)
    ]
    assert_same_rows(result, expected)


def test_saved_idf_is_fitted_on_older_posts_only(spark, odd, tmp_path):
    streams.stream_cluster_assignment(spark, odd.dir, str(tmp_path))
    model = PostClusterer.load(spark, str(next(tmp_path.glob("model-*"))))
    valid_posts = brute_force.kept_posts(odd)
    train_posts = [
        (post, terms)
        for post, terms in valid_posts
        if post.created_at and post.created_at.month < 7
    ]
    doc_freq = (brute_force.hashed_counts(train_posts) > 0).sum(axis=0)
    assert model.vectorizer.idf == pytest.approx(
        np.log((len(train_posts) + 1) / (doc_freq + 1))
    )


def test_incoming_posts_are_assigned_topics_by_saved_model(spark, odd, tmp_path):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    files = simulate_file_arrivals(odd, "page_posts", data_dir, n_files=2)
    next(files)
    with stop_after(Vectorizer, "save", calls=0), pytest.raises(SimulatedInterruption):
        streams.stream_topic_assignment(spark, str(data_dir), str(job_dir))
    (partial_model_dir,) = job_dir.glob("model-*")
    streams.stream_topic_assignment(spark, str(data_dir), str(job_dir))
    delete_last_checkpoint_commit(str(job_dir))
    next(files)
    result = streams.stream_topic_assignment(spark, str(data_dir), str(job_dir))

    (model_dir,) = set(job_dir.glob("model-*")) - {partial_model_dir}
    expected = TopicModel.load(spark, str(model_dir)).assign(
        read_table(spark, odd.dir, "page_posts")
    )
    assert result.count() == sum(
        post.message is not None for post in odd.rows("page_posts")
    )
    assert_same_rows(result, expected.select(*result.columns))


def test_topic_refresh_adapts_to_drift_and_preserves_stable_topic(spark, tmp_path):
    rng = random.Random(11)
    settings = RefreshSettings(n_topics=2, vocabulary_size=12, retention=0.3)
    for index, themes in enumerate(["ab", "ac", "ac"]):
        messages = [
            " ".join(f"{t}{rng.randrange(5)}" for _ in range(12)) for t in themes * 40
        ]
        rows = [
            (entry_id, 1, message)
            for entry_id, message in enumerate([*messages, None, " "])
        ]
        write_rows(tmp_path / "posts" / f"{index}.parquet", "topic_corpus", rows)
        stream_df = stream_files(spark, str(tmp_path / "posts"), TOPIC_CORPUS)
        models = refresh_topics(
            stream_df, TermFilter(), str(tmp_path / "job"), settings
        )
        delete_last_checkpoint_commit(str(tmp_path / "job"))

    timeline = build_topic_timeline(models, n_terms=5).collect()
    themes = {(row.version, row.topic, row.term[0]) for row in timeline}
    stable_topic = 0 if (0, 0, "a") in themes else 1
    expected = {(version, stable_topic, "a") for version in range(3)}
    assert themes == expected | {
        (v, 1 - stable_topic, theme) for v, theme in enumerate("bcc")
    }

    # Each term occurrence is counted exactly once across topics, even in replayed batches.
    totals = dict(models.groupBy("version").sum("expected_count").collect())
    assert totals[0] == pytest.approx(960) and 960 < totals[1] < 960 * 1.3
    for _, _, weight in models.groupBy("version", "topic").sum("weight").collect():
        assert weight == pytest.approx(1)


def test_topic_refresh_removes_new_stop_word(spark, tmp_path):
    for index, term_filter in enumerate([TermFilter(), TermFilter(("goal",))]):
        write_rows(
            tmp_path / "posts" / f"{index}.parquet",
            "topic_corpus",
            [(1, 1, "goal team")],
        )
        stream_df = stream_files(spark, str(tmp_path / "posts"), TOPIC_CORPUS)
        settings = RefreshSettings(n_topics=1, first_passes=1, later_passes=1)
        models = refresh_topics(stream_df, term_filter, str(tmp_path / "job"), settings)
    assert_same_rows(
        models.select("version", "term"), [(0, "goal"), (0, "team"), (1, "team")]
    )


@pytest.mark.parametrize(("inputs", "n_rows"), [("odd", 70), ("empty", 0)])
def test_topic_refresh_handles_edge_case_and_empty_inputs(
    spark, request, inputs, n_rows
):
    tables = request.getfixturevalue(inputs)
    terms = brute_force.occurrences(brute_force.corpus_posts(tables, content_only=True))
    rows = streams.stream_topic_model_refresh(spark, tables.dir).collect()
    assert len(rows) == n_rows and all(
        row.term in terms and row.weight > 0 for row in rows
    )
