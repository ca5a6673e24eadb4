"""Queries that profile, validate, load and sample the input tables."""

from pyspark.sql import DataFrame, SparkSession

from postlens import defaults
from postlens.operators import quality
from postlens.operators.posts import (
    filter_by_page_language,
    sample_per_page,
    drop_null_messages,
)
from postlens.plans.activity_summary import merge_loads
from postlens.plans.history_load import load_history
from postlens.plans.post_clustering import save_handoff
from postlens.sources.catalog import register_tables
from postlens.sources.files import read_accounts, read_data_tables, read_table
from postlens.sources.schemas import DATA_TABLES
from postlens.sources.workspace import make_unique_path


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and null count of every input column.

    Use `quality.preview_tables` to see sample rows.
    """
    return quality.profile_tables(read_data_tables(spark, data_dir))


TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, position::INT AS position,
           CASE WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp'
                WHEN column_type = 'VARCHAR[]' THEN 'array<string>'
                WHEN column_type = 'VARCHAR' THEN 'string'
                WHEN column_type = 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type,
           (SELECT count(*) FROM {table}) AS n_rows,
           (SELECT count(*) FROM {table}) - n_filled AS n_null
    FROM (SELECT *, row_number() OVER () AS position FROM (DESCRIBE {table}))
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE n_filled) USING (column_name)
    """ for table in DATA_TABLES)


def input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per data quality check, the rows that queries would silently drop, default or fail on."""
    posts, pages = (
        read_table(spark, data_dir, name) for name in ("page_posts", "fan_pages")
    )
    account_checks = quality.check_accounts(*read_accounts(spark, data_dir))
    return account_checks.unionByName(quality.check_posts(posts, pages))


INPUT_CHECKS_SQL = r"""
    WITH counts AS (
        SELECT 'influencers' AS table_name, count(*) AS n_rows,
               count(*) FILTER (coalesce(len(interests), 0) = 0) AS no_interests,
               count(*) FILTER (coalesce(len(languages), 0) = 0) AS no_languages,
               count(*) FILTER (list_count(interests) < len(interests)
                                OR list_count(languages) < len(languages)) AS null_element,
               count(*) FILTER (influencer_id NOT IN (SELECT influencer_id FROM posting_history))
                   AS no_history
        FROM influencers
        UNION ALL BY NAME
        SELECT 'posting_history' AS table_name, count(*) AS n_rows,
               count(*) FILTER (post_date IS NULL) AS no_date,
               count(*) FILTER (post_date NOT BETWEEN '2018-01-01' AND '2018-08-01')
                   AS outside_period,
               count(*) FILTER (influencer_id NOT IN (SELECT influencer_id FROM influencers))
                   AS unknown_influencer
        FROM posting_history
        UNION ALL BY NAME
        SELECT 'page_posts' AS table_name, count(*) AS n_rows,
               count(*) FILTER (message IS NULL) AS null_message,
               count(*) FILTER (regexp_full_match(message, '[ \t-\r]*')) AS blank_message,
               count(*) FILTER (page_id NOT IN (SELECT page_id FROM fan_pages)) AS unknown_page,
               count(*) - count(DISTINCT post_id) AS repeated_post
        FROM page_posts)
    SELECT check_name, table_name, n_rows, n_failed
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows))
          INTO NAME check_name VALUE n_failed)
"""


def load_posting_history(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write valid history by day, quarantine invalid rows, and return counts by status and day."""
    database = database or register_tables(spark, data_dir)
    influencers, history = read_accounts(spark, data_dir)
    output_tables = f"{database}.history_by_day", f"{database}.history_quarantine"
    return load_history(history, influencers, *output_tables)


LOAD_POSTING_HISTORY_SQL = """
    SELECT CASE WHEN post_date IS NULL THEN 'no_date'
                WHEN post_date NOT BETWEEN '2018-01-01' AND '2018-08-01' THEN 'outside_period'
                WHEN i.influencer_id IS NULL THEN 'unknown_influencer'
                ELSE 'accepted' END AS status,
           post_date, count(*) AS n_rows, count(DISTINCT h.influencer_id) AS n_influencers
    FROM posting_history h LEFT JOIN influencers i ON h.influencer_id = i.influencer_id
    GROUP BY ALL
"""


def merge_activity_summary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each account's post count and first and last post dates, one load at a time."""
    history = read_table(spark, data_dir, "posting_history")
    return merge_loads(history, folder or make_unique_path(spark, "activity_summary"))


MERGE_ACTIVITY_SUMMARY_SQL = """
    SELECT influencer_id, count(*) AS n_posts,
           min(post_date) AS first_post, max(post_date) AS last_post,
           count(DISTINCT date_trunc('month', loaded_at))::INT AS n_loads
    FROM posting_history GROUP BY influencer_id
"""


def overwrite_handoff_table(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    partitions: int = defaults.OUTPUT_PARTITIONS,
) -> DataFrame:
    """Overwrite `table` with the posts from pages declared as English, and read it back."""
    posts, pages = (
        read_table(spark, data_dir, name) for name in ("page_posts", "fan_pages")
    )
    english_posts = filter_by_page_language(
        drop_null_messages(posts), pages, defaults.LANGUAGE
    )
    return save_handoff(
        english_posts,
        table or f"{register_tables(spark, data_dir)}.handoff",
        partitions,
    )


OVERWRITE_HANDOFF_TABLE_SQL = """
    SELECT page_id, message FROM page_posts JOIN fan_pages USING (page_id)
    WHERE page_language = 'en' AND message IS NOT NULL
"""


def sample_posts_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 100 posts per page so that no page dominates the corpus."""
    return sample_per_page(read_table(spark, data_dir, "page_posts"))
