"""Filtering, sampling and tokenization of posts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.arrays import select_and_filter
from postlens.functions.draws import seeded_hash
from postlens.functions.text import TermFilter
from postlens.operators.joins import lookup_join
from postlens.operators.ranking import get_top_n_per_group
from postlens.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MessageCounts:
    """A post table's total row count and its count of null messages, which text jobs drop."""

    n_rows: int
    n_null: int

    def report(self, table_name: str) -> None:
        """Log the counts for a table, at warning level if any rows are dropped."""
        level = logging.WARNING if self.n_null else logging.INFO
        log.log(
            level,
            "Dropping %d of %d rows of %s: null message",
            self.n_null,
            self.n_rows,
            table_name,
        )


def report_null_messages(posts: DataFrame, table_name: str) -> MessageCounts:
    """Count and log the rows that `drop_null_messages` drops."""
    counts = MessageCounts(
        *posts.agg(F.count("*"), F.count_if(F.isnull("message"))).first()
    )
    counts.report(table_name)
    return counts


def drop_null_messages(posts: DataFrame) -> DataFrame:
    """Drop posts with a null message."""
    return posts.filter(F.isnotnull("message"))


def with_terms(posts: DataFrame, rule: TermFilter) -> DataFrame:
    """Add `terms`, dropping posts with a null message or fewer than `rule.min_terms` terms."""
    terms = rule.terms(F.col("message"))
    if rule.min_terms:
        terms = select_and_filter(terms, lambda arr: F.size(arr) >= rule.min_terms)
    return drop_null_messages(posts).withColumn("terms", terms)


def with_tokens(posts: DataFrame, rule: TermFilter) -> DataFrame:
    """Filter posts as `with_terms` does, but add `tokens`, which may still contain stop words.

    Array filters are interpreted rather than code-generated, so steps that already look up or
    explode tokens are faster if they skip stop words themselves.
    """
    if rule.min_terms:
        return with_terms(posts, rule).withColumnRenamed("terms", "tokens")
    return drop_null_messages(posts).withColumn("tokens", rule.tokens(F.col("message")))


def with_content_words(posts: DataFrame, rule: TermFilter) -> DataFrame:
    """Add the non-empty `terms` of each message, and the number of stop words as `n_removed`."""
    tokens = F.array_remove(rule.tokens(F.col("message")), "")
    return (
        drop_null_messages(posts)
        .withColumn("_tokens", tokens)
        .withColumn("terms", F.filter("_tokens", rule.is_term))
        .withColumn("n_removed", F.size("_tokens") - F.size("terms"))
        .drop("_tokens")
    )


def filter_by_page_language(
    posts: DataFrame, pages: DataFrame, language: str
) -> DataFrame:
    """Keep posts from pages whose `page_language` exactly matches `language`."""
    matching_pages = pages.filter(F.col("page_language") == language).select("page_id")
    return lookup_join(posts, matching_pages, "page_id", "left_semi")


def sample_per_page(posts: DataFrame, size: int = 100, seed: int = 1) -> DataFrame:
    """Sample up to `size` distinct posts per page, numbered by `draw`.

    Sampling uses only the IDs. For pages with at least `size` posts, the last sampled sort key is
    a threshold that filters out the other rows during the scan. Only sampled messages are shuffled,
    and that one shuffle on `post_id` serves both deduplication and the join to their ranks.
    """
    sort_key = F.struct(seeded_hash("post_id", seed, "sample").alias("lot"), "post_id")

    def sample_ids(df: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            df.select("page_id", "post_id").distinct(), ["page_id"], [sort_key], size
        )

    thresholds = (
        sample_ids(posts)
        .filter(F.col("position") == size)
        .select("page_id", sort_key.alias("last"))
    )
    posts = lookup_join(
        posts, materialize(thresholds, "last_places"), "page_id", "left"
    )
    sampled_posts = posts.filter(F.isnull("last") | (sort_key <= F.col("last")))
    ranked_ids = sample_ids(sampled_posts)
    messages = sampled_posts.select("post_id", "message").dropDuplicates(["post_id"])
    return ranked_ids.join(messages, "post_id").select(
        "page_id", F.col("position").alias("draw"), "post_id", "message"
    )


def page_text_features(
    pages: DataFrame, posts: DataFrame, rule: TermFilter
) -> DataFrame:
    """Return post and term statistics for each page, along with its category and fan count.

    Each post is exploded into one row per distinct term, plus a null-term sentinel row for the
    post-level counts. Grouping by page and term first spreads large pages across tasks, and the
    text is tokenized only once.
    """
    tokenized = posts.select("page_id", rule.terms(F.col("message")).alias("terms"))
    has_min_terms = F.array_size("terms") >= rule.min_terms
    valid_terms = F.when(has_min_terms, F.col("terms")).otherwise(F.array())
    exploded = tokenized.select(
        "page_id",
        F.array_size("terms").alias("n_terms"),
        F.array_append(valid_terms, F.lit(None).cast("string")).alias("entries"),
    ).select("page_id", "n_terms", F.explode_outer("entries").alias("term"))

    is_post_row = F.isnull("term")
    n_terms = F.col("n_terms")
    counts = exploded.groupBy(
        "page_id", "term", F.when(is_post_row, n_terms).alias("n_terms")
    ).count()
    n_valid_posts = F.when(n_terms >= rule.min_terms, F.col("count"))
    per_page = counts.groupBy("page_id").agg(
        F.sum(F.when(is_post_row, F.col("count"))).alias("n_posts"),
        F.sum(F.when(is_post_row & n_terms.isNull(), F.col("count"))).alias("n_null"),
        F.sum(n_valid_posts).alias("n_kept"),
        (F.sum(n_valid_posts * n_terms) / F.sum(n_valid_posts)).alias("mean_terms"),
        F.count("term").alias("distinct_terms"),
    )
    return (
        pages.select("page_id", "category", "fan_count")
        .join(per_page, "page_id", "left")
        .fillna(0, ["n_posts", "n_null", "n_kept", "distinct_terms"])
    )
