"""Exact and approximate case-sensitive word counts for cleaned messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import words


def count_words(posts: DataFrame) -> DataFrame:
    """Return one row with exact `distinct_words` and `total_words`, including empty strings."""
    counts = (
        posts.select(F.explode(words("message")).alias("word")).groupBy("word").count()
    )
    return counts.agg(
        F.count("*").alias("distinct_words"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_words"),
    )


def estimate_words(posts: DataFrame, precision: int = 14) -> DataFrame:
    """Count `total_words` and estimate `distinct_words` per page and overall (null `page_id`).

    Only HyperLogLog sketches of at most 2^`precision` registers are shuffled, never words, and the
    overall row merges the per-page sketches. The default precision has a standard error of 0.8%.
    """
    # Hash the words first because the sketch ignores empty strings.
    hashes = posts.select("page_id", F.explode(words("message")).alias("word")).select(
        "page_id", F.xxhash64("word").alias("hash")
    )
    per_page = hashes.groupBy("page_id").agg(
        F.count("*").alias("total_words"),
        F.hll_sketch_agg("hash", precision).alias("sketch"),
    )
    estimate = F.hll_sketch_estimate("sketch").alias("distinct_words")
    overall = per_page.agg(
        F.coalesce(F.sum("total_words"), F.lit(0)).alias("total_words"),
        F.hll_union_agg("sketch", True).alias("sketch"),
    )
    combined = per_page.unionByName(overall, allowMissingColumns=True)
    return combined.select("page_id", "total_words", estimate)
