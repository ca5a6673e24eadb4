"""Term statistics for a corpus of posts, with `message` tokenized according to a term filter.

Terms are aggregated map-side before the shuffle, so even a very frequent term shuffles only one
row per task.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.arrays import select_and_filter
from postlens.functions.draws import uniform_hash
from postlens.functions.text import TermFilter
from postlens.operators.joins import lookup_join, with_global_aggregate
from postlens.operators.posts import with_terms, with_tokens
from postlens.operators.ranking import SMALL_LIMIT, get_top_n
from postlens.sources.workspace import materialize

# Number of intermediate groups that task-level sketches are merged into before the final merge.
_SKETCH_GROUPS = 256

# Maximum number of top terms inlined into the query plan as literals.
_INLINE_TERMS = 1000


def term_frequency_order() -> list[Column]:
    """Return the vocabulary sort order: `occurrences` descending, then `term` by code point."""
    return [F.desc("occurrences"), F.asc("term")]


def _rank_top_terms(counts: DataFrame, size: int) -> DataFrame:
    """Return the `size` most frequent terms with their rank as `position`.

    Most terms are rare, so for a large size a histogram of the counts is used to find a minimum
    frequency, and only terms that meet it are sorted.
    """
    if size > SMALL_LIMIT:
        counts = materialize(counts, "term_totals")
        histogram = (
            counts.groupBy("occurrences")
            .count()
            .orderBy(F.desc("occurrences"))
            .take(size)
        )
        cumulative = zip(
            histogram, accumulate(row["count"] for row in histogram), strict=True
        )
        min_count = next(
            (row.occurrences for row, n_terms in cumulative if n_terms >= size), 0
        )
        counts = counts.filter(F.col("occurrences") >= min_count)
    return get_top_n(counts, term_frequency_order(), size)


def _explode_terms(
    posts: DataFrame, rule: TermFilter, tokens: Column, columns: Sequence[str] = ()
) -> DataFrame:
    # With a plain explode, Spark infers a filter on the array and tokenizes each post twice.
    exploded = with_tokens(posts, rule).select(
        *columns, F.explode_outer(tokens).alias("term")
    )
    return exploded.filter(F.isnotnull("term") & rule.is_term(F.col("term")))


def explode_term_occurrences(
    posts: DataFrame, rule: TermFilter, *columns: str
) -> DataFrame:
    """Return one row per `term` occurrence, with the given columns from its post."""
    return _explode_terms(posts, rule, F.col("tokens"), columns)


def _compute_document_frequencies(posts: DataFrame, rule: TermFilter) -> DataFrame:
    distinct_post_terms = _explode_terms(posts, rule, F.array_distinct("tokens"))
    return distinct_post_terms.groupBy("term").agg(F.count("*").alias("doc_freq"))


def _post_count_subquery(posts: DataFrame, rule: TermFilter) -> Column:
    return with_terms(posts, rule).agg(F.count("*")).scalar()


def term_counts(posts: DataFrame, rule: TermFilter) -> DataFrame:
    """Count the `occurrences` of each term."""
    return (
        explode_term_occurrences(posts, rule)
        .groupBy("term")
        .agg(F.count("*").alias("occurrences"))
    )


def term_statistics(posts: DataFrame, rule: TermFilter) -> DataFrame:
    """Compute each term's `occurrences` and `doc_freq`, the number of posts containing it.

    Sorting each post's terms makes duplicates adjacent, so both counts are computed in one pass
    without shuffling post ids.
    """
    exploded = (
        with_terms(posts, rule)
        .select(F.sort_array("terms").alias("sorted"))
        .select("sorted", F.posexplode_outer("sorted").alias("place", "term"))
    )
    is_duplicate = F.col("term").eqNullSafe(F.get("sorted", F.col("place") - 1))
    return (
        exploded.filter(F.isnotnull("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(~is_duplicate).alias("doc_freq"),
        )
    )


def top_vocabulary(
    posts: DataFrame, rule: TermFilter, size: int = defaults.VOCABULARY_SIZE
) -> DataFrame:
    """Return the `size` most frequent terms with a zero-based `term_index`."""
    return _rank_top_terms(term_statistics(posts, rule), size).select(
        (F.col("position") - 1).alias("term_index"), "term", "occurrences", "doc_freq"
    )


def collect_top_terms(
    posts: DataFrame, rule: TermFilter, size: int = defaults.VOCABULARY_SIZE
) -> dict[str, int]:
    """Collect the top `size` terms and their counts, in vocabulary order, for use in a model."""
    top = _rank_top_terms(term_counts(posts, rule), size).toArrow().sort_by("position")
    return dict(
        zip(top["term"].to_pylist(), top["occurrences"].to_pylist(), strict=True)
    )


def term_idf(posts: DataFrame, rule: TermFilter) -> DataFrame:
    """Compute each term's `doc_freq` and `idf`, defined as ln((posts + 1) / (doc_freq + 1))."""
    idf = F.log((_post_count_subquery(posts, rule) + 1) / (F.col("doc_freq") + 1))
    return _compute_document_frequencies(posts, rule).withColumn("idf", idf)


def widespread_terms(
    posts: DataFrame, rule: TermFilter, min_share: float = 0.05
) -> DataFrame:
    """Return terms found in at least `min_share` of posts, with post and page counts and `share`.

    Distinct pages are counted in a second pass over just these terms, because counting them for
    all terms would shuffle nearly the whole corpus.
    """
    share = F.try_divide(F.col("doc_freq"), _post_count_subquery(posts, rule))
    shares = _compute_document_frequencies(posts, rule).withColumn("share", share)
    common_terms = materialize(
        shares.filter(F.col("share") >= min_share), "widespread_terms"
    )
    return (
        lookup_join(
            explode_term_occurrences(posts, rule, "page_id"), common_terms, "term"
        )
        .groupBy("term", "doc_freq", "share")
        .agg(F.count_distinct("page_id").alias("n_pages"))
        .select("term", F.col("doc_freq").alias("n_posts"), "n_pages", "share")
    )


def _get_best_term_ranks(
    posts: DataFrame, rule: TermFilter, key: str, ranked: DataFrame, rank_cutoff: int
) -> DataFrame:
    """Return each post's best term rank, excluding posts with a term in the top `rank_cutoff`.

    `best_position` is null if none of the post's terms is ranked. Nearly every post contains a top
    term, so few posts remain to be exploded and joined.
    """
    top_terms = [
        row.term for row in ranked.filter(F.col("position") <= rank_cutoff).collect()
    ]

    def has_no_top_terms(tokens: Column) -> Column:
        return ~F.exists(tokens, lambda token: token.isin(top_terms))

    exploded = (
        with_tokens(posts, rule)
        .select(key, select_and_filter(F.col("tokens"), has_no_top_terms).alias("rare"))
        .select(key, F.explode_outer("rare").alias("term"))
    )
    positions = lookup_join(exploded, ranked.select("term", "position"), "term", "left")
    return positions.groupBy(key).agg(F.min("position").alias("best_position"))


def compute_vocabulary_coverage(
    posts: DataFrame, rule: TermFilter, key: str, limits: Sequence[int]
) -> DataFrame:
    """Compute term coverage and the number of posts left empty for each vocabulary size.

    Each vocabulary is a prefix of the same ranking, so a post's best-ranked term determines
    whether it is empty at every size. `key` must uniquely identify a post.
    """
    counts = with_global_aggregate(
        term_counts(posts, rule), "total_terms", F.sum("occurrences")
    )
    ranked = materialize(_rank_top_terms(counts, max(limits)), "ranked_terms")
    best_ranks = _get_best_term_ranks(
        posts, rule, key, ranked, min(*limits, _INLINE_TERMS)
    )

    def build_summary(limit: int) -> Column:
        in_vocabulary = F.col("position") <= limit
        n_covered = F.coalesce(
            F.sum(F.when(in_vocabulary, F.col("occurrences"))), F.lit(0)
        )
        return F.struct(
            F.lit(limit).alias("vocab_limit"),
            F.count_if(in_vocabulary).cast("int").alias("vocab_size"),
            n_covered.alias("occurrences"),
            F.try_divide(n_covered, F.max("total_terms")).alias("coverage"),
            (F.count(key) - F.count_if(F.col("best_position") <= limit)).alias(
                "empty_posts"
            ),
        )

    # Missing columns are null after the union, so each aggregate sees only term or post rows.
    terms_and_posts = ranked.unionByName(best_ranks, allowMissingColumns=True)
    summaries = terms_and_posts.agg(
        F.array(*map(build_summary, limits)).alias("summaries")
    )
    return summaries.select(F.inline_outer("summaries"))


def estimate_frequent_terms(
    posts: DataFrame,
    rule: TermFilter,
    size: int = defaults.VOCABULARY_SIZE,
    max_tracked: int = 190_000,
) -> DataFrame:
    """Estimate the top `size` terms with a frequent-items sketch; `total_terms` is exact.

    Each task stores and shuffles at most about `max_tracked` terms, regardless of cardinality. The
    default sketch has 2^18 slots, so its error is at most 3.5 / 2^18, or 0.0000134, times
    `total_terms`. If fewer than `size` terms exceed that error bound, the rest are effectively
    tied, and the remaining positions are filled from a sample of them, with exact counts.
    """
    sketches = (
        explode_term_occurrences(posts, rule)
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
            F.count("*").alias("total_terms"),
        )
    )
    # Group by a constant: a global aggregate would fail on sketches emitted by empty partitions.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total_terms").alias("total_terms"),
    )
    estimates = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_tracked})")).alias(
            "term", "occurrences"
        ),
        "total_terms",
    )
    top = materialize(
        get_top_n(estimates, term_frequency_order(), size), "frequent_terms"
    )
    if top.count() < size:
        sampled = _sample_term_counts(posts, rule, size).join(
            F.broadcast(top), "term", "left_anti"
        )
        top = get_top_n(
            top.drop("position").unionByName(sampled), term_frequency_order(), size
        )
    return top.select("position", *estimates.columns)


def _sample_term_counts(
    posts: DataFrame, rule: TermFilter, min_terms: int
) -> DataFrame:
    """Count a sample of a few times `min_terms` terms (all, if fewer exist), with `total_terms`.

    Terms are sampled by hash before aggregation, so only sampled terms are shuffled.
    """
    terms = explode_term_occurrences(posts, rule)
    total, n_distinct = terms.agg(F.count("*"), F.approx_count_distinct("term")).first()
    sampled = terms.filter(
        uniform_hash("term", 0, "open positions") * n_distinct < 3 * min_terms + 100
    )
    return sampled.groupBy("term").agg(
        F.count("*").alias("occurrences"),
        F.lit(total).cast("bigint").alias("total_terms"),
    )
