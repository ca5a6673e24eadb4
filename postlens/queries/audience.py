"""Queries on influencer profiles and posting activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.arrays import shannon_entropy
from postlens.functions.dates import Period
from postlens.operators import audience, distributions, segments
from postlens.operators.joins import with_global_aggregate
from postlens.operators.ranking import number_rows
from postlens.plans.audience_report import run_audience_report
from postlens.sources.catalog import register_tables
from postlens.sources.files import read_accounts, read_table

HISTOGRAM_INTERESTS = ["Technology", "Hobbies and activities"]
TURNOVER_PERIOD = Period(date(2018, 2, 1), date(2018, 7, 31))

_WITH_POST_COUNTS = """
    WITH counted AS (
        SELECT * FROM influencers
        JOIN (SELECT influencer_id, count(*) AS n_posts FROM posting_history GROUP BY ALL)
        USING (influencer_id)),
    mentions AS (SELECT influencer_id, unnest(interests) AS interest, n_posts FROM counted),
    bins AS (
        SELECT interest, n_posts, count(*) AS frequency,
               count(*) / sum(count(*)) OVER (PARTITION BY interest) AS p
        FROM mentions GROUP BY interest, n_posts),
    entropies AS (SELECT interest, sum(p * ln(1 / p)) AS entropy FROM bins GROUP BY ALL)"""

_WITH_MEMBERS = """
    WITH members AS (
        SELECT DISTINCT * FROM (SELECT influencer_id, unnest(interests) interest FROM influencers)
        WHERE interest IS NOT NULL),
    speakers AS (
        SELECT DISTINCT * FROM (SELECT influencer_id, unnest(languages) "language" FROM influencers)
        WHERE language IS NOT NULL)"""


def _load_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.with_post_counts(*read_accounts(spark, data_dir))


def _load_interest_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.explode_interests(_load_post_counts(spark, data_dir))


def distinct_language_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct languages listed by influencers."""
    return audience.count_languages(read_table(spark, data_dir, "influencers"))


DISTINCT_LANGUAGE_COUNT_SQL = """
    SELECT count(*) AS n_languages FROM (SELECT DISTINCT unnest(languages) FROM influencers)
"""


def interest_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all interests by descending mention count."""
    counts = audience.count_interests(read_table(spark, data_dir, "influencers"))
    sort_order = [F.desc("interest_frequency"), F.asc_nulls_last("interest")]
    return number_rows(counts, sort_order).orderBy("position")


INTEREST_FREQUENCY_SQL = """
    SELECT interest, count(*) AS interest_frequency,
           row_number() OVER (ORDER BY count(*) DESC, interest NULLS LAST) AS position
    FROM (SELECT unnest(interests) AS interest FROM influencers) GROUP BY interest
"""


def july_not_june_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count English-language technology influencers who posted in July but not June."""
    influencers, history = read_accounts(spark, data_dir)
    segment = influencers.filter(
        audience.is_in_segment(defaults.LANGUAGE, defaults.INTEREST)
    )
    newly_active = audience.filter_newly_active(
        segment, history, defaults.ACTIVE_MONTH, defaults.QUIET_MONTH
    )
    return with_global_aggregate(
        newly_active.select("influencer_id"), "n_influencers", F.count("*")
    )


JULY_NOT_JUNE_INFLUENCERS_SQL = """
    SELECT influencer_id, count(*) OVER () AS n_influencers
    FROM influencers
    SEMI JOIN (FROM posting_history WHERE post_date BETWEEN '2018-07-01' AND '2018-07-31')
        USING (influencer_id)
    ANTI JOIN (FROM posting_history WHERE post_date BETWEEN '2018-06-01' AND '2018-06-30')
        USING (influencer_id)
    WHERE list_contains(languages, 'en') AND list_contains(interests, 'Technology')
"""


def influencer_post_counts(
    spark: SparkSession, data_dir: str, keep_silent: bool = False
) -> DataFrame:
    """Return profiles with post counts, dropping those with no posts unless `keep_silent` is set."""
    return audience.with_post_counts(*read_accounts(spark, data_dir), keep_silent)


INFLUENCER_POST_COUNTS_SQL = f"{_WITH_POST_COUNTS} SELECT * FROM counted"


def top_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten influencers by post count."""
    return audience.top_posters(_load_post_counts(spark, data_dir))


TOP_POSTERS_SQL = f"""{_WITH_POST_COUNTS}
    SELECT row_number() OVER (ORDER BY n_posts DESC, influencer_id)::INT AS position, *
    FROM counted QUALIFY position <= 10
"""


def top_posters_per_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten influencers by post count for each interest."""
    return audience.top_posters_per_interest(_load_post_counts(spark, data_dir))


TOP_POSTERS_PER_INTEREST_SQL = f"""{_WITH_POST_COUNTS}
    SELECT interest,
           row_number() OVER (PARTITION BY interest ORDER BY n_posts DESC, influencer_id)::INT
               AS position,
           influencer_id, n_posts
    FROM (SELECT DISTINCT * FROM mentions WHERE interest IS NOT NULL) QUALIFY position <= 10
"""


def post_count_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count distribution for each interest as two parallel arrays."""
    return distributions.compute_probability_distributions(
        _load_interest_mentions(spark, data_dir)
    )


POST_COUNT_PROBABILITIES_SQL = f"""{_WITH_POST_COUNTS}
    SELECT interest, sum(frequency)::BIGINT AS mentions,
           list(n_posts ORDER BY n_posts) AS post_counts, list(p ORDER BY n_posts) AS probabilities
    FROM bins GROUP BY interest
"""


def interest_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Shannon entropy of post counts per interest, sorted in ascending order."""
    return distributions.entropy(_load_interest_mentions(spark, data_dir)).orderBy(
        "n_posts_entropy", "interest"
    )


INTEREST_ENTROPY_SQL = f"""{_WITH_POST_COUNTS}
    SELECT interest, entropy AS n_posts_entropy FROM entropies ORDER BY entropy
"""


def interest_evenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each interest's entropy, normalised by the maximum possible for its mention count.

    Normalising accounts for entropy growing with group size. Evenness is null for a single mention
    and 1 if every mention has a distinct post count.
    """
    probabilities = post_count_probabilities(spark, data_dir)
    entropies = probabilities.select(
        "interest", "mentions", shannon_entropy("probabilities").alias("entropy")
    )
    return entropies.withColumn("evenness", F.try_divide("entropy", F.log("mentions")))


INTEREST_EVENNESS_SQL = f"""{_WITH_POST_COUNTS}
    SELECT interest, sum(frequency)::BIGINT AS mentions, sum(p * ln(1 / p)) AS entropy,
           entropy / nullif(ln(sum(frequency)), 0) AS evenness
    FROM bins GROUP BY interest
"""


def interest_entropy_per_member(
    spark: SparkSession,
    data_dir: str,
    measure: distributions.GroupMeasure = distributions.entropy_measure,
    schema: str = "entropy double",
) -> DataFrame:
    """Compute `measure` (entropy by default) per interest and add it to each member's row."""
    return distributions.with_group_measure(
        _load_interest_mentions(spark, data_dir), measure, schema
    )


INTEREST_ENTROPY_PER_MEMBER_SQL = f"""{_WITH_POST_COUNTS}
    SELECT m.*, entropy
    FROM mentions m JOIN entropies e ON m.interest IS NOT DISTINCT FROM e.interest
"""


def interest_member_standing(
    spark: SparkSession,
    data_dir: str,
    measure: distributions.MemberMeasure = distributions.standing_measure,
    schema: str = distributions.RELATIVE_SCORE_SCHEMA,
) -> DataFrame:
    """Compute `measure` (z-score and percentile by default) per member within each interest."""
    return distributions.with_member_measure(
        _load_interest_mentions(spark, data_dir), measure, schema
    )


INTEREST_MEMBER_STANDING_SQL = f"""{_WITH_POST_COUNTS}
    SELECT *, (n_posts - avg(n_posts) OVER own) / nullif(stddev_pop(n_posts) OVER own, 0) z_score,
           cume_dist() OVER (own ORDER BY n_posts) AS percentile
    FROM mentions WINDOW own AS (PARTITION BY interest)
"""


def post_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count histogram for each interest in `HISTOGRAM_INTERESTS`."""
    mentions = _load_interest_mentions(spark, data_dir).filter(
        F.col("interest").isin(HISTOGRAM_INTERESTS)
    )
    return distributions.compute_histogram(mentions).orderBy("interest", "n_posts")


POST_COUNT_DISTRIBUTION_SQL = f"""{_WITH_POST_COUNTS}
    SELECT interest, n_posts, frequency FROM bins
    WHERE interest IN ('Technology', 'Hobbies and activities') ORDER BY interest, n_posts
"""


def approx_post_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of each interest's skewed post counts."""
    return distributions.compute_approx_quantiles(
        _load_interest_mentions(spark, data_dir)
    )


def language_interest_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each (language, interest) segment's size and share of the language's influencers."""
    return segments.compute_segment_shares(read_table(spark, data_dir, "influencers"))


LANGUAGE_INTEREST_SHARES_SQL = f"""{_WITH_MEMBERS}
    SELECT language, interest, count(*) AS n_influencers, language_influencers,
           count(*) / language_influencers AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY language) AS language_influencers FROM speakers)
    JOIN members USING (influencer_id)
    GROUP BY language, interest, language_influencers
"""


def monthly_segment_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, gained and lost influencers by language, interest and month."""
    return segments.compute_monthly_churn(
        *read_accounts(spark, data_dir), TURNOVER_PERIOD
    )


MONTHLY_SEGMENT_TURNOVER_SQL = f"""{_WITH_MEMBERS},
    active AS (
        SELECT DISTINCT influencer_id, date_trunc('month', post_date)::DATE AS month_start, 1 AS now
        FROM posting_history),
    active_before AS (
        SELECT influencer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, 1 AS earlier
        FROM active)
    SELECT language, interest, month_start, count(now) AS n_active,
           count(*) FILTER (earlier IS NULL) AS n_gained, count(*) FILTER (now IS NULL) AS n_lost
    FROM (FROM active FULL JOIN active_before USING (influencer_id, month_start))
    JOIN speakers USING (influencer_id) JOIN members USING (influencer_id)
    WHERE month_start BETWEEN '2018-02-01' AND '2018-07-01' GROUP BY ALL
"""


def weekday_activity_by_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posting activity by interest and day of the week."""
    return segments.compute_weekday_activity(*read_accounts(spark, data_dir))


WEEKDAY_ACTIVITY_BY_INTEREST_SQL = f"""{_WITH_MEMBERS}
    SELECT interest, isodow(post_date)::INT AS weekday, count(*) AS n_posts,
           count(DISTINCT influencer_id) AS n_influencers,
           count(*) / sum(count(*)) OVER (PARTITION BY interest) AS share
    FROM posting_history JOIN members USING (influencer_id)
    WHERE post_date IS NOT NULL GROUP BY 1, 2
"""


def approx_monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active influencers per interest. Despite the name, the counts are exact."""
    return segments.compute_monthly_activity(*read_accounts(spark, data_dir))


APPROX_MONTHLY_ACTIVE_SQL = f"""{_WITH_MEMBERS}
    SELECT interest, date_trunc('month', post_date)::DATE AS month_start,
           count(*) AS n_posts, count(DISTINCT influencer_id) AS n_active
    FROM posting_history JOIN members USING (influencer_id)
    WHERE post_date IS NOT NULL GROUP BY ALL
"""


def audience_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-section audience report from the influencer and history catalog tables."""
    db = register_tables(spark, data_dir, "influencers", "posting_history")
    return run_audience_report(
        spark, f"{db}.influencers", f"{db}.posting_history"
    ).report


AUDIENCE_REPORT_JOB_SQL = f"""
    SELECT section, item, value::DOUBLE AS value FROM (
        SELECT 'languages' AS section, NULL::VARCHAR AS item, n_languages AS value
        FROM ({DISTINCT_LANGUAGE_COUNT_SQL})
        UNION ALL SELECT 'interest_frequency', interest, interest_frequency
        FROM ({INTEREST_FREQUENCY_SQL})
        UNION ALL SELECT 'july_not_june', NULL, count(*) FROM ({JULY_NOT_JUNE_INFLUENCERS_SQL})
        UNION ALL SELECT 'n_posts', influencer_id::VARCHAR, n_posts
        FROM ({INFLUENCER_POST_COUNTS_SQL})
        UNION ALL SELECT 'top_posters', influencer_id::VARCHAR, n_posts FROM ({TOP_POSTERS_SQL})
        UNION ALL SELECT 'entropy', interest, n_posts_entropy FROM ({INTEREST_ENTROPY_SQL}))
"""
