"""Input table profiling and data quality checks for rows that the analyses would drop."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.arrays import list_length
from postlens.functions.dates import Period
from postlens.functions.text import is_empty_or_blank
from postlens.sources.schemas import type_name


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type, row count and null count, scanning each table once."""
    return reduce(
        DataFrame.unionByName,
        (_profile_table(name, table) for name, table in tables.items()),
    )


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(index + 1).alias("position"),
            F.lit(type_name(field.dataType)).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(f"`{field.name}`").isNull()).alias("n_null"),
        )
        for index, field in enumerate(table.schema)
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def preview_tables(tables: Mapping[str, DataFrame], rows: int = 5) -> DataFrame:
    """Return a few rows of each table as JSON for inspection before analysis."""
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")
    samples = [
        table.limit(rows).select(F.lit(name).alias("table_name"), as_json)
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, samples)


def check_accounts(
    influencers: DataFrame, history: DataFrame, period: Period = defaults.HISTORY_PERIOD
) -> DataFrame:
    """Count failures per quality check on profiles and posting history, scanning each once."""
    profiles = influencers.select(
        "influencer_id",
        F.lit(1).alias("profiles"),
        (list_length("interests") == 0).alias("no_interests"),
        (list_length("languages") == 0).alias("no_languages"),
        (F.exists("interests", F.isnull) | F.exists("languages", F.isnull)).alias(
            "null_element"
        ),
    )
    accounts = history.groupBy("influencer_id").agg(
        F.count("*").alias("posts"),
        F.count_if(F.isnull("post_date")).alias("no_date"),
        F.count_if(~period.contains("post_date")).alias("outside_period"),
    )
    profile_checks = {
        "no_interests": F.col("no_interests"),
        "no_languages": F.col("no_languages"),
        "null_element": F.col("null_element"),
        "no_history": F.isnull("posts"),
    }
    history_checks = {
        "no_date": F.col("no_date"),
        "outside_period": F.col("outside_period"),
        "unknown_influencer": F.when(F.isnull("profiles"), F.col("posts")),
    }
    return _run_checks(
        profiles.join(accounts, "influencer_id", "full"),
        _build_check_aggregates("influencers", "profiles", profile_checks)
        + _build_check_aggregates("posting_history", "posts", history_checks),
    )


def check_posts(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Count failures per quality check on crawled posts. Pages are joined after aggregating."""
    per_post = posts.groupBy("page_id", "post_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("message")).alias("null_message"),
        F.count_if(is_empty_or_blank(F.col("message"))).alias("blank_message"),
    )
    per_page = per_post.groupBy("page_id").agg(
        F.count("*").alias("posts"),
        *(
            F.sum(name).alias(name)
            for name in ("rows", "null_message", "blank_message")
        ),
    )
    known_pages = pages.select("page_id", F.lit(True).alias("known"))
    checks = {
        "null_message": F.col("null_message"),
        "blank_message": F.col("blank_message"),
        "unknown_page": F.when(F.isnull("known"), F.col("rows")),
        "repeated_post": F.col("rows") - F.col("posts"),
    }
    joined = per_page.join(known_pages, "page_id", "left")
    return _run_checks(joined, _build_check_aggregates("page_posts", "rows", checks))


def _build_check_aggregates(
    table_name: str, row_count_col: str, checks: Mapping[str, Column]
) -> list[Column]:
    """Build one aggregate per check from its failure flag or failed-row count. Null counts as 0."""

    def sum_or_zero(values: Column) -> Column:
        return F.coalesce(F.sum(values.cast("bigint")), F.lit(0))

    return [
        F.struct(
            F.lit(name).alias("check_name"),
            F.lit(table_name).alias("table_name"),
            sum_or_zero(F.col(row_count_col)).alias("n_rows"),
            sum_or_zero(failures).alias("n_failed"),
        )
        for name, failures in checks.items()
    ]


def _run_checks(rows: DataFrame, checks: list[Column]) -> DataFrame:
    return rows.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
