"""Command-line interface for built-in analyses on Parquet files and jobs on catalog tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from postlens import defaults
from postlens.functions.dates import Period
from postlens.models.trees import feature_importances
from postlens.operators.quality import preview_tables
from postlens.plans.audience_report import run_audience_report
from postlens.plans.daily_forecast import run_daily_forecast
from postlens.plans.history_load import load_history
from postlens.plans.next_day import (
    run_next_day_prediction,
    score_next_day,
    train_and_save,
)
from postlens.plans.post_clustering import run_post_clustering
from postlens.plans.post_labelling import fit_post_labeller, label_posts
from postlens.plans.posts_to_topics import run_posts_to_topics
from postlens.plans.topic_modelling import run_topic_model
from postlens.queries import all_queries
from postlens.session import build_session
from postlens.sources.catalog import read_catalog_table, register_tables
from postlens.sources.files import read_data_tables
from postlens.sources.schemas import DATA_TABLES, DATED_POSTS, INFLUENCERS

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def _parse_month(text: str) -> Period:
    month_start = datetime.strptime(text, "%Y-%m")
    return Period.month(month_start.year, month_start.month)


def _preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show a few rows of each Parquet table in a directory."""
    return preview_tables(read_data_tables(spark, data_dir))


def _build_audience_report(spark: SparkSession, **options) -> DataFrame:
    """Build the report covering the six audience analyses."""
    return run_audience_report(spark, **options).report


def _run_next_day_prediction(spark: SparkSession, **options) -> DataFrame:
    """Train, tune and evaluate random forests that predict next-day posting activity."""
    return run_next_day_prediction(spark, **options).summary


def _read_influencers_and_history(
    spark: SparkSession, influencers_table: str, history_table: str
) -> tuple[DataFrame, DataFrame]:
    influencers = read_catalog_table(spark, influencers_table, INFLUENCERS)
    return influencers, read_catalog_table(spark, history_table, DATED_POSTS)


def _train(spark: SparkSession, cutoff: date, model: str, **tables: str) -> DataFrame:
    """Train the next-day random forest on all examples, save it, and show feature importances."""
    return feature_importances(
        spark,
        train_and_save(*_read_influencers_and_history(spark, **tables), cutoff, model),
    )


def _score(spark: SparkSession, cutoff: date, model: str, **tables: str) -> DataFrame:
    """Score all influencers for the day after the cutoff using a saved random forest."""
    return score_next_day(
        *_read_influencers_and_history(spark, **tables), cutoff, model
    )


def _load_history(
    spark: SparkSession,
    accepted_table: str,
    quarantine_table: str,
    first_day: date = defaults.HISTORY_PERIOD.first,
    last_day: date = defaults.HISTORY_PERIOD.last,
    **tables: str,
) -> DataFrame:
    """Write valid posting history partitioned by day and quarantine invalid rows."""
    influencers, history = _read_influencers_and_history(spark, **tables)
    period = Period(first_day, last_day)
    return load_history(history, influencers, accepted_table, quarantine_table, period)


def _cluster_posts(spark: SparkSession, **options) -> DataFrame:
    """Cluster posts and save those in the selected language to a table."""
    return run_post_clustering(spark, **options).assignments


def _model_topics(spark: SparkSession, **options) -> DataFrame:
    """Fit a topic model on a table of posts."""
    return run_topic_model(spark, **options).summary


def _run_topic_pipeline(spark: SparkSession, **options) -> DataFrame:
    """Cluster posts, then fit a topic model on the English posts. Runs are resumable."""
    return run_posts_to_topics(spark, **options)


def _forecast(spark: SparkSession, **options) -> DataFrame:
    """Forecast each given day from the posts available then and save scores. Runs are resumable."""
    return run_daily_forecast(spark, **options).scores


def _fit_labeller(spark: SparkSession, **options) -> DataFrame:
    """Fit and save the cluster and topic models, and show the top terms per topic."""
    return fit_post_labeller(spark, **options).topics.term_table(
        spark, defaults.TOP_TERMS
    )


def _label_posts(spark: SparkSession, crawl: list[list[str]], **options) -> DataFrame:
    """Assign a cluster and topic to posts in the given tables using the saved models."""
    return label_posts(spark, dict(crawl), **options)


def _add_cluster_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--clusters", type=int, nargs="+")
    parser.add_argument("--language")
    parser.add_argument("--k", type=int)
    parser.add_argument("--cosine", action=argparse.BooleanOptionalAction)
    parser.add_argument("--buckets", type=int)


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--n-topics", type=int)
    parser.add_argument("--vocabulary-size", type=int)


def _add_query_commands(parser: argparse.ArgumentParser) -> None:
    """Add a subcommand per query, with options for parameters defaulting to a bool, int or None."""
    commands = parser.add_subparsers(required=True, metavar="name")
    for name, query in all_queries().items():
        subparser = commands.add_parser(name, description=query.__doc__)
        subparser.set_defaults(run=query)
        subparser.add_argument("data_dir")
        for parameter in inspect.signature(query).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if isinstance(default, bool):
                subparser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            elif isinstance(default, int):
                subparser.add_argument(flag, type=int, default=default)
            elif default is None:
                subparser.add_argument(flag)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postlens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--files", help="use the Parquet tables of this folder as the catalog"
    )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the ready-made analyses.").set_defaults(
        run=None
    )

    def add_command(name: str, run: Callable, **tables: str) -> argparse.ArgumentParser:
        # Suppress omitted options so the job's own defaults apply.
        subparser = commands.add_parser(
            name, help=run.__doc__, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=run)
        for role, table in tables.items():
            subparser.add_argument(f"--{role.replace('_', '-')}-table", default=table)
        if "stop_words" in tables:
            subparser.add_argument(
                "--built-in-stop-words",
                action="store_const",
                const=None,
                dest="stop_words_table",
                help="use MLlib's English stop list instead of a table",
            )
        return subparser

    _add_query_commands(
        commands.add_parser(
            "query", help="Run a ready-made analysis on Parquet tables."
        )
    )
    add_command("preview", _preview_tables).add_argument("data_dir")

    account_tables = {"influencers": "influencers", "history": "posting_history"}
    subparser = add_command("audience-report", _build_audience_report, **account_tables)
    subparser.add_argument("--interest")
    subparser.add_argument("--language")
    subparser.add_argument("--active-month", type=_parse_month, metavar="YYYY-MM")
    subparser.add_argument("--quiet-month", type=_parse_month, metavar="YYYY-MM")

    subparser = add_command("next-day", _run_next_day_prediction, **account_tables)
    subparser.add_argument("--cutoff", **_DATE_ARG_OPTIONS)
    subparser.add_argument("--output-dir")

    for name, run in (("train", _train), ("score", _score)):
        subparser = add_command(name, run, **account_tables)
        subparser.add_argument("--cutoff", required=True, **_DATE_ARG_OPTIONS)
        subparser.add_argument("--model", required=True, metavar="FOLDER")

    subparser = add_command(
        "forecast", _forecast, **account_tables, scores="daily_scores"
    )
    subparser.add_argument("--days", required=True, nargs="+", **_DATE_ARG_OPTIONS)
    subparser.add_argument("--model-dir", required=True)
    subparser.add_argument("--run-id", required=True)

    output_tables = {"accepted": "history_by_day", "quarantine": "history_quarantine"}
    subparser = add_command(
        "load-history", _load_history, **account_tables, **output_tables
    )
    subparser.add_argument("--first-day", **_DATE_ARG_OPTIONS)
    subparser.add_argument("--last-day", **_DATE_ARG_OPTIONS)

    crawl_tables = {
        "posts": "page_posts",
        "pages": "fan_pages",
        "stop_words": "stop_words",
    }
    subparser = add_command("cluster-posts", _cluster_posts, **crawl_tables)
    subparser.add_argument("--output-table", required=True)
    _add_cluster_options(subparser)
    subparser.add_argument("--partitions", type=int)

    subparser = add_command(
        "model-topics", _model_topics, posts="topic_corpus", stop_words="stop_words"
    )
    _add_topic_options(subparser)
    subparser.add_argument("--order-by-topic", type=int)
    subparser.add_argument("--output-dir")

    subparser = add_command("posts-to-topics", _run_topic_pipeline, **crawl_tables)
    subparser.add_argument("--handoff-table", required=True)
    subparser.add_argument("--run-id", required=True)
    subparser.add_argument("--partitions", type=int)
    _add_cluster_options(subparser)
    _add_topic_options(subparser)

    subparser = add_command("fit-labeller", _fit_labeller, **crawl_tables)
    subparser.add_argument("--model-dir", required=True)
    _add_cluster_options(subparser)
    _add_topic_options(subparser)

    subparser = add_command("label-posts", _label_posts)
    subparser.add_argument(
        "--crawl", required=True, action="append", nargs=2, metavar=("TABLE", "ID")
    )
    subparser.add_argument("--model-dir", required=True)
    subparser.add_argument("--output-table", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    run, master, catalog_dir, output_path = (
        options.pop(key) for key in ("run", "master", "files", "save")
    )
    if run is None:
        for name, query in all_queries().items():
            print(f"{name:34}{query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)
    spark = build_session(master)
    if catalog_dir:
        spark.catalog.setCurrentDatabase(
            register_tables(spark, catalog_dir, *DATA_TABLES, "stop_words")
        )
    result = run(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=120)
