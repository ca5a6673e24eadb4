"""Audience report: six influencer metrics computed in one pass over the posting history."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.dates import Period
from postlens.operators import audience, distributions
from postlens.sources import schemas
from postlens.sources.catalog import InputSummary, read_catalog_table, report_input
from postlens.sources.workspace import materialize


@dataclass(frozen=True)
class AudienceReport:
    """Input summaries and the `report`, with columns `section`, `item` and `value`."""

    inputs: list[InputSummary]
    report: DataFrame


def run_audience_report(
    spark: SparkSession,
    influencers_table: str,
    history_table: str,
    interest: str = defaults.INTEREST,
    language: str = defaults.LANGUAGE,
    active_month: Period = defaults.ACTIVE_MONTH,
    quiet_month: Period = defaults.QUIET_MONTH,
) -> AudienceReport:
    """Build the report from two catalog tables. Its sections are:

    - `languages`: the number of distinct languages;
    - `interest_frequency`: the number of occurrences of each interest;
    - `july_not_june`: the number of influencers with the given interest and language who posted in
      `active_month` but not in `quiet_month` (the section name does not change with the months);
    - `n_posts` and `top_posters`: post counts per influencer and for the ten most active;
    - `entropy`: the entropy of post counts within each interest.
    """
    influencers = read_catalog_table(spark, influencers_table, schemas.PROFILE_LISTS)
    history = read_catalog_table(spark, history_table, schemas.DATED_POSTS)
    inputs = [
        report_input(spark, table) for table in (influencers_table, history_table)
    ]

    account_activity = history.groupBy("influencer_id").agg(
        F.count("*").alias("n_posts"),
        audience.posted_only_in(active_month, quiet_month).alias("is_new"),
    )
    is_match = (F.col("is_new") & audience.is_in_segment(language, interest)).alias(
        "is_match"
    )
    post_counts = influencers.join(account_activity, "influencer_id").select(
        "influencer_id", "interests", "n_posts", is_match
    )
    post_counts = materialize(post_counts, "post_counts")
    interest_counts = audience.count_interests(influencers)
    match_count = post_counts.agg(F.count_if("is_match").alias("n_matches"))
    entropies = distributions.entropy(distributions.explode_interests(post_counts))

    sections = {
        "languages": (audience.count_languages(influencers), None, "n_languages"),
        "interest_frequency": (interest_counts, "interest", "interest_frequency"),
        "july_not_june": (match_count, None, "n_matches"),
        "n_posts": (post_counts, "influencer_id", "n_posts"),
        "top_posters": (audience.top_posters(post_counts), "influencer_id", "n_posts"),
        "entropy": (entropies, "interest", "n_posts_entropy"),
    }
    section_dfs = [_build_section(name, *spec) for name, spec in sections.items()]
    return AudienceReport(inputs, reduce(DataFrame.unionByName, section_dfs))


def _build_section(
    name: str, df: DataFrame, item_col: str | None, value_col: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        (F.col(item_col) if item_col else F.lit(None)).cast("string").alias("item"),
        F.col(value_col).cast("double").alias("value"),
    )
