"""Text queries for cleaning, tokenization, vocabulary building and vectorization."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.functions.arrays import array_literal
from postlens.functions.vectors import sparse_indices, sparse_values
from postlens.models.vectorizer import Corpus, Vectorizer, compute_bucket_stats
from postlens.operators import posts, vocabulary, words
from postlens.queries._shared import (
    CLEAN_MESSAGE,
    WITH_CORPUS_POSTS,
    WITH_KEPT_POSTS,
    load_crawled_posts,
    build_hashed_corpus,
    tokenize_sql,
    topic_corpus,
)
from postlens.sources.files import read_table, spread
from postlens.sources.stop_words import (
    EXTRA_LIST,
    content_rule,
    load_stop_words,
    topic_rule,
)

COVERAGE_LIMITS = (100, 1000, 10_000, 262_144)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each punctuation mark in the corpus with a space."""
    cleaned_message = text.strip_punctuation("message").alias("message")
    return read_table(spark, data_dir, "topic_corpus").select(
        "entry_id", "page_id", cleaned_message
    )


STRIP_PUNCTUATION_SQL = (
    f"SELECT entry_id, page_id, {CLEAN_MESSAGE} AS message FROM topic_corpus"
)


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and distinct words in the cleaned corpus."""
    return words.count_words(spread(read_table(spark, data_dir, "topic_corpus")))


DISTINCT_WORD_COUNT_SQL = f"""
    SELECT count(DISTINCT word) AS distinct_words, count(word) AS total_words
    FROM (SELECT unnest(string_split({CLEAN_MESSAGE}, ' ')) AS word FROM topic_corpus)
"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per page and overall, without shuffling individual words."""
    return words.estimate_words(spread(read_table(spark, data_dir, "topic_corpus")))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw posts into lowercase tokens, dropping null messages and logging their count."""
    raw_posts = read_table(spark, data_dir, "page_posts")
    posts.report_null_messages(raw_posts, "page_posts")
    tokens = text.tokens(F.col("message")).alias("words")
    tokenized = posts.drop_null_messages(spread(raw_posts)).select(
        "post_id", "page_id", tokens
    )
    return tokenized.withColumn("n_words", F.size("words"))


TOKENIZE_POSTS_SQL = f"""
    SELECT post_id, page_id, {tokenize_sql("message")} AS words, len(words)::INT AS n_words
    FROM page_posts WHERE message IS NOT NULL
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove standard and user-defined stop words from each post."""
    cleaned_posts = posts.with_content_words(
        *topic_corpus(spark, data_dir, content_rule)
    )
    return cleaned_posts.select("entry_id", "terms", "n_removed")


REMOVE_STOP_WORDS_SQL = f"""
    SELECT entry_id, list_filter(tokens, lambda t: NOT list_contains(stop, t)) AS terms,
           len(list_filter(tokens, lambda t: list_contains(stop, t)))::INT AS n_removed
    FROM (SELECT entry_id, list_filter({tokenize_sql(CLEAN_MESSAGE)}, lambda t: t <> '') AS tokens,
                 (SELECT coalesce(list(word), []) FROM stop_words) AS stop
          FROM topic_corpus WHERE message IS NOT NULL)
"""


def drop_short_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop posts with too few terms for clustering, and log the number of null messages."""
    posts.report_null_messages(read_table(spark, data_dir, "page_posts"), "page_posts")
    filtered_posts = posts.with_terms(*load_crawled_posts(spark, data_dir))
    return filtered_posts.select(
        "post_id", "page_id", "terms", F.size("terms").alias("n_terms")
    )


DROP_SHORT_POSTS_SQL = f"""{WITH_KEPT_POSTS}
    SELECT post_id, page_id, terms, len(terms)::INT AS n_terms FROM kept_posts
"""


def page_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's attributes with its post counts and term statistics."""
    pages = read_table(spark, data_dir, "fan_pages")
    return posts.page_text_features(pages, *load_crawled_posts(spark, data_dir))


PAGE_TEXT_FEATURES_SQL = f"""{WITH_KEPT_POSTS}
    SELECT page_id, category, fan_count,
           (SELECT count(*) FROM all_posts WHERE page_id = p.page_id) AS n_posts,
           (SELECT count(*) - count(message) FROM all_posts WHERE page_id = p.page_id) AS n_null,
           (SELECT count(*) FROM kept_posts WHERE page_id = p.page_id) AS n_kept,
           (SELECT avg(len(terms)) FROM kept_posts WHERE page_id = p.page_id) AS mean_terms,
           (SELECT count(DISTINCT term) FROM kept_terms WHERE page_id = p.page_id) AS distinct_terms
    FROM fan_pages p
"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that appear in at least 5% of posts and are too common to distinguish topics."""
    corpus, rule = topic_corpus(spark, data_dir, partial(topic_rule, keep_empty=False))
    extra_stop_words = load_stop_words(
        read_table(spark, data_dir, "stop_words"), EXTRA_LIST
    )
    is_listed = F.col("term").isin(list(extra_stop_words))
    return vocabulary.widespread_terms(corpus, rule).withColumn(
        "already_listed", is_listed
    )


STOP_WORD_CANDIDATES_SQL = f"""{WITH_CORPUS_POSTS}
    SELECT * FROM (
        SELECT term, count(DISTINCT entry_id) AS n_posts, count(DISTINCT page_id) AS n_pages,
               count(DISTINCT entry_id) / (SELECT count(*) FROM corpus_posts) AS share,
               term IN (SELECT word FROM stop_words WHERE list_name = 'extra') AS already_listed
        FROM corpus_terms WHERE term <> '' GROUP BY term)
    WHERE 20 * n_posts >= (SELECT count(*) FROM corpus_posts)
"""


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic model's vocabulary: the 1000 most frequent terms and their indices."""
    return vocabulary.top_vocabulary(*topic_corpus(spark, data_dir))


TOP_VOCABULARY_SQL = f"""{WITH_CORPUS_POSTS}
    SELECT term_index, term, occurrences, doc_freq FROM ranked_terms WHERE term_index < 1000
"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1000 most frequent terms with a sketch, for high-cardinality vocabularies."""
    return vocabulary.estimate_frequent_terms(*topic_corpus(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus coverage for four candidate vocabulary sizes."""
    corpus, rule = topic_corpus(spark, data_dir)
    return vocabulary.compute_vocabulary_coverage(
        corpus, rule, "entry_id", COVERAGE_LIMITS
    )


VOCABULARY_COVERAGE_SQL = WITH_CORPUS_POSTS + " UNION ALL ".join(f"""
    SELECT {limit} AS vocab_limit, count(DISTINCT term)::INT AS vocab_size, count(*) AS occurrences,
           count(*) / nullif((SELECT count(*) FROM corpus_terms), 0) AS coverage,
           (SELECT count(*) FROM corpus_posts) - count(DISTINCT entry_id) AS empty_posts
    FROM corpus_terms JOIN ranked_terms USING (term) WHERE term_index < {limit}
    """ for limit in COVERAGE_LIMITS)


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency (IDF) of each term in the corpus."""
    return vocabulary.term_idf(*topic_corpus(spark, data_dir))


TERM_IDF_SQL = f"{WITH_CORPUS_POSTS} SELECT term, doc_freq, idf FROM ranked_terms"


def term_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post as a sparse count vector over the fitted 1000-term vocabulary."""
    corpus, rule = topic_corpus(spark, data_dir)
    count_vectors = Vectorizer.over_commonest(corpus, rule).count(corpus)
    return count_vectors.select(
        "entry_id",
        sparse_indices("counts").alias("term_indices"),
        sparse_values("counts").cast("array<int>").alias("counts"),
    )


TERM_COUNT_VECTORS_SQL = f"""{WITH_CORPUS_POSTS}
    SELECT entry_id, coalesce(term_indices, []) AS term_indices, coalesce(counts, []) AS counts
    FROM corpus_posts LEFT JOIN (
        SELECT entry_id, list(term_index ORDER BY term_index) AS term_indices,
               list(n ORDER BY term_index) AS counts
        FROM vocabulary_counts GROUP BY entry_id) USING (entry_id)
"""


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's L2-normalised TF-IDF vector (the topic model input) as terms and weights."""
    corpus, rule = topic_corpus(spark, data_dir)
    vectorizer = Vectorizer.over_commonest(corpus, rule)
    vocab_terms = array_literal(vectorizer.vocabulary, "string")
    return Corpus.of(corpus, vectorizer, ["entry_id"]).vectors.select(
        "entry_id",
        F.transform(sparse_indices("features"), lambda index: vocab_terms[index]).alias(
            "terms"
        ),
        sparse_values("features").alias("weights"),
    )


TFIDF_VECTORS_SQL = f"""{WITH_CORPUS_POSTS},
    scaled AS (
        SELECT *, sqrt(sum(tfidf * tfidf) OVER (PARTITION BY entry_id)) AS norm
        FROM vocabulary_counts)
    SELECT entry_id, coalesce(vectors.terms, []) AS terms, coalesce(weights, []) AS weights
    FROM corpus_posts LEFT JOIN (
        SELECT entry_id, list(term ORDER BY term_index) AS terms,
               list(CASE WHEN norm > 0 THEN tfidf / norm ELSE 0 END ORDER BY term_index) AS weights
        FROM scaled GROUP BY entry_id) vectors USING (entry_id)
"""


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each filtered post as sparse counts over 1000 hash buckets, without a vocabulary."""
    crawled_posts, rule = load_crawled_posts(spark, data_dir)
    count_vectors = Vectorizer(rule).count(crawled_posts)
    return count_vectors.select(
        "post_id",
        sparse_indices("counts").alias("buckets"),
        sparse_values("counts").cast("array<int>").alias("counts"),
    )


def hashed_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filtered post's L2-normalised hashed TF-IDF vector (the clustering input)."""
    return build_hashed_corpus(spark, data_dir, "post_id").vectors.select(
        "post_id",
        sparse_indices("features").alias("buckets"),
        sparse_values("features").alias("weights"),
    )


def hash_bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report term collisions per hash bucket, to interpret centroids and tune the bucket count."""
    return compute_bucket_stats(*load_crawled_posts(spark, data_dir))
