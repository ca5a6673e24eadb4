"""Test jobs that run on catalog tables: options, output tables and recovery after interruption."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.ml.feature import StopWordsRemover

from postlens import cli
from postlens.functions.dates import Period
from postlens.plans import activity_summary, history_load, posts_to_topics
from postlens.plans.audience_report import run_audience_report
from postlens.plans.post_clustering import run_post_clustering
from postlens.plans.topic_modelling import run_topic_model
from postlens.queries import all_queries, audience, inputs, prediction
from postlens.sources.catalog import register_tables, replace_table
from postlens.sources.files import read_table
from postlens.sources.schemas import TABLES, to_ddl
from postlens.sources.summary_table import SummaryTable
from postlens.sources.workspace import create_local_dataframe
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import SimulatedInterruption, stop_after


@pytest.fixture
def db(spark, odd):
    return register_tables(spark, odd.dir, *TABLES)


@pytest.fixture
def crawl(db):
    return f"{db}.page_posts", f"{db}.fan_pages", f"{db}.stop_words"


def test_audience_report_with_custom_segment_and_months(spark, odd, db):
    months = Period.month(2018, 2), Period.month(2018, 3)
    tables = f"{db}.influencers", f"{db}.posting_history"
    result = run_audience_report(spark, *tables, "\U0001f600", "ja", *months)
    assert result.report.filter("section = 'july_not_june'").first().value == 1
    assert result.inputs[0].n_rows == len(odd.rows("influencers"))
    assert "post_date:date" in result.inputs[1].schema


def test_history_load_is_idempotent_after_interruption(spark, odd, db):
    with stop_after(history_load, "replace_table"), pytest.raises(
        SimulatedInterruption
    ):
        inputs.load_posting_history(spark, odd.dir, db)
    load_summary = inputs.load_posting_history(spark, odd.dir, db)
    assert_matches_sql(load_summary, inputs.LOAD_POSTING_HISTORY_SQL, odd)

    accepted, quarantined = (
        spark.table(f"{db}.history_{suffix}") for suffix in ("by_day", "quarantine")
    )
    assert all("/post_date=2018-" in file for file in accepted.inputFiles())
    assert_same_rows(
        quarantined.drop("status").unionByName(accepted), odd.rows("posting_history")
    )


def test_activity_summary_resumes_after_interruption_and_ignores_replays(
    spark, odd, tmp_path
):
    history = read_table(spark, odd.dir, "posting_history")
    path = str(tmp_path)
    with stop_after(SummaryTable, "merge", calls=2), pytest.raises(
        SimulatedInterruption
    ):
        activity_summary.merge_loads(history, path)
    assert (
        activity_summary.get_activity_summary_table(spark, path).last_batch() == 201802
    )

    later_loads = history.filter("loaded_at >= '2018-03-01'")
    for df in (later_loads, history):
        merged = activity_summary.merge_loads(df, path)
        assert_matches_sql(merged, inputs.MERGE_ACTIVITY_SUMMARY_SQL, odd)
    # Late-arriving data: this influencer's older post arrived in a later load.
    assert merged.filter("influencer_id = 2").first().last_post == date(2018, 7, 31)


def test_load_with_new_rows_is_merged_again(spark, odd, tmp_path):
    history = read_table(spark, odd.dir, "posting_history")
    for run_date in ("2018-01-03", "2018-07-15", "2018-07-25", "2020-01-01"):
        loaded = history.filter(f"loaded_at < '{run_date}'")
        merged = activity_summary.merge_loads(loaded, str(tmp_path))
        assert sum(row.n_posts for row in merged.collect()) == loaded.count()
        if run_date == "2018-07-15":
            with pytest.raises(ValueError, match="lacks rows"):
                activity_summary.merge_loads(history.exceptAll(loaded), str(tmp_path))
    assert_matches_sql(merged, inputs.MERGE_ACTIVITY_SUMMARY_SQL, odd)


@pytest.mark.parametrize("year", [2018, 9999])
def test_load_ends_at_last_microsecond_of_month(spark, tmp_path, year):
    timestamps = [datetime(year, 11, 30, 23, 59, 59, 999_999), datetime(year, 12, 1)]
    for n_loaded in (1, 2, 2):
        rows = [(1, None, loaded_at) for loaded_at in timestamps[:n_loaded]]
        history = create_local_dataframe(spark, rows, to_ddl(TABLES["posting_history"]))
        merged = activity_summary.merge_loads(history, str(tmp_path))
        assert_same_rows(merged, [(1, n_loaded, None, None, n_loaded)])


def test_handoff_overwrites_table_with_given_partition_count(spark, odd, db):
    replace_table(spark.range(5), f"{db}.handoff")
    saved = inputs.overwrite_handoff_table(
        spark, odd.dir, f"{db}.handoff", partitions=3
    )
    assert_matches_sql(saved, inputs.OVERWRITE_HANDOFF_TABLE_SQL, odd)
    assert len(saved.inputFiles()) == 3


def assert_handoff_table_matches(spark, rows, table, tables):
    posts = [post for post, _ in brute_force.kept_posts(tables)]
    assert_same_rows([row[:2] for row in rows], [post[:2] for post in posts])
    handoff_ids = {row.post_id for row in rows if row.handed_off}
    expected = [
        (post.page_id, post.message) for post in posts if post.post_id in handoff_ids
    ]
    assert expected
    assert_same_rows(spark.table(table), expected)


def test_clustering_saves_english_clusters_for_topic_job(spark, tables):
    db = register_tables(spark, tables.dir, *TABLES)
    names = [
        f"{db}.{name}" for name in ("page_posts", "fan_pages", "stop_words", "english")
    ]
    result = run_post_clustering(spark, *names)
    rows = result.assignments.collect()
    assert_handoff_table_matches(spark, rows, f"{db}.english", tables)
    sizes = Counter(sorted(row.cluster for row in rows))
    assert list(result.cluster_sizes.items()) == sizes.most_common()
    assert result.messages.n_null == sum(
        post.message is None for post in tables.rows("page_posts")
    )

    page_languages = {
        page.page_id: page.page_language for page in tables.rows("fan_pages")
    }
    for cluster, handed_off in {(row.cluster, row.handed_off) for row in rows}:
        counts = Counter(
            page_languages.get(row.page_id) for row in rows if row.cluster == cluster
        )
        assert handed_off == (2 * counts["en"] > counts.total() - counts[None])

    topic_result = run_topic_model(
        spark, f"{db}.english", f"{db}.stop_words", 1, n_topics=3
    )
    ordered = topic_result.ordered_posts.collect()
    assert len({row.entry_id for row in ordered}) == sum(row.handed_off for row in rows)
    probabilities = [row.topic_distribution[1] for row in ordered]
    assert probabilities == sorted(probabilities, reverse=True)


def test_clustering_saves_requested_clusters(spark, odd, db, crawl):
    rows = run_post_clustering(
        spark, *crawl, f"{db}.chosen", [1, 3]
    ).assignments.collect()
    assert all(row.handed_off == (row.cluster in (1, 3)) for row in rows)
    assert_handoff_table_matches(spark, rows, f"{db}.chosen", odd)


def test_invalid_cluster_id_raises_and_leaves_table_unchanged(spark, db, crawl):
    replace_table(spark.range(5), f"{db}.chosen")
    with pytest.raises(ValueError, match="from 0 to 4"):
        run_post_clustering(spark, *crawl, f"{db}.chosen", [5])
    assert spark.table(f"{db}.chosen").count() == 5


def test_topic_job_rejects_non_empty_output_dir_before_reading_input(spark, tmp_path):
    (tmp_path / "topic_probabilities").mkdir()
    with pytest.raises(FileExistsError, match="not empty"):
        run_topic_model(spark, "no_such_table", None, output_dir=str(tmp_path))


def test_pipeline_resumes_only_from_completed_first_stage(spark, odd, db, crawl):
    def run(run_id):
        return posts_to_topics.run_posts_to_topics(
            spark, *crawl, f"{db}.english", run_id, 2
        )

    # The tables exist but are not marked as finished, so the retry has to rerun clustering.
    with stop_after(posts_to_topics, "replace_table"), pytest.raises(
        SimulatedInterruption
    ):
        run("monday")
    with stop_after(posts_to_topics, "mark_finished", calls=2), pytest.raises(
        SimulatedInterruption
    ):
        run("monday")
    with stop_after(posts_to_topics, "run_post_clustering", calls=0):
        rows = run("monday").collect()
        with pytest.raises(SimulatedInterruption):
            run("tuesday")

    posts = [post for post, _ in brute_force.kept_posts(odd)]
    assert_same_rows([row[:2] for row in rows], [post[:2] for post in posts])
    english_clusters = {row.cluster for row in spark.table(f"{db}.english").collect()}
    messages = {post.post_id: post.message for post in posts}
    results = {}
    for row in rows:
        assert results.setdefault(messages[row.post_id], row[2:]) == row[2:]
        if row.cluster in english_clusters:
            assert row.topic in range(7) and (row.topic_probability or 1) >= 1 / 7
        else:
            assert row.topic is row.topic_probability is None


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def keep_current_database(self, spark):
        yield
        spark.catalog.setCurrentDatabase("default")

    def test_lists_all_queries(self, capsys):
        cli.main(["list"])
        lines = capsys.readouterr().out.splitlines()
        assert [line.split()[0] for line in lines] == list(all_queries())

    def test_saves_query_result(self, spark, odd, tmp_path):
        cli.main(["--save", str(tmp_path / "top"), "query", "top_posters", odd.dir])
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "top")), audience.TOP_POSTERS_SQL, odd
        )

    def test_passes_options_to_query(self, spark, odd, tmp_path):
        output = str(tmp_path / "counts")
        cli.main(
            [
                "--save",
                output,
                "query",
                "influencer_post_counts",
                odd.dir,
                "--keep-silent",
            ]
        )
        assert spark.read.parquet(output).count() == len(odd.rows("influencers"))

    def test_built_in_stop_words_override_stop_words_table(self, spark, odd, tmp_path):
        output = str(tmp_path / "topics")
        job_args = ["model-topics", "--built-in-stop-words", "--vocabulary-size", "10"]
        cli.main(["--files", odd.dir, "--save", output, *job_args])
        stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
        terms = [
            t
            for t in brute_force.vocabulary(brute_force.corpus_posts(odd))
            if t not in stop_words
        ]
        assert set(spark.read.parquet(output).first().top_terms) == set(terms[:10])

    def test_trains_and_scores_in_separate_runs(self, spark, odd, tmp_path):
        files = ["--files", odd.dir]
        model = str(tmp_path / "model")
        output = str(tmp_path / "out")
        cli.main([*files, "train", "--cutoff", "2018-07-31", "--model", model])
        cli.main(
            [
                *files,
                "--save",
                output,
                "score",
                "--cutoff",
                "2018-08-01",
                "--model",
                model,
            ]
        )
        expected = prediction.score_with_saved_model(spark, odd.dir)
        assert_same_rows(spark.read.parquet(output).select(*expected.columns), expected)

    def test_loads_history_for_requested_period(self, spark, odd):
        cli.main(["--files", odd.dir, "load-history", "--first-day", "2018-08-01"])
        days = spark.table("history_by_day").select("post_date").distinct()
        assert_same_rows(days, [(date(2018, 8, 1),)])

    def test_runs_job_on_files(self, odd, capsys):
        cli.main(["--files", odd.dir, "audience-report", "--active-month", "2018-02"])
        assert "interest_frequency" in capsys.readouterr().out
