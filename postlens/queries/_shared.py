"""Shared helpers that load the two text corpora and their term filters for the text queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.text import TermFilter
from postlens.models.vectorizer import Corpus, Vectorizer
from postlens.sources.files import read_table, spread
from postlens.sources.stop_words import build_clustering_rule, topic_rule


def load_crawled_posts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TermFilter]:
    """Load the raw multilingual posts and the term filter used for clustering."""
    term_filter = build_clustering_rule(read_table(spark, data_dir, "stop_words"))
    return spread(read_table(spark, data_dir, "page_posts")), term_filter


def build_hashed_corpus(spark: SparkSession, data_dir: str, *columns: str) -> Corpus:
    """Build a corpus of `columns` and hashed TF-IDF vectors from the retained crawled posts."""
    posts, term_filter = load_crawled_posts(spark, data_dir)
    return Corpus.of(posts, Vectorizer(term_filter), columns)


def topic_corpus(
    spark: SparkSession,
    data_dir: str,
    filter_factory: Callable[[DataFrame], TermFilter] = topic_rule,
) -> tuple[DataFrame, TermFilter]:
    """Load the mostly English corpus and a term filter for topic modelling."""
    term_filter = filter_factory(read_table(spark, data_dir, "stop_words"))
    return spread(read_table(spark, data_dir, "topic_corpus")), term_filter


# Equivalent preprocessing in DuckDB SQL. `kept_posts` and `corpus_posts` have one row per post with
# its `terms`; `kept_terms` and `corpus_terms` have one row per occurrence of a `term`.
CLEAN_MESSAGE = "translate(message, '().|?,:;!><', repeat(' ', 11))"


def tokenize_sql(text_expr: str) -> str:
    """Return a DuckDB expression that tokenizes `text_expr`."""
    return rf"""
        CASE WHEN regexp_full_match({text_expr}, '[ \t-\r]+') THEN []::VARCHAR[]
             ELSE string_split(rtrim(regexp_replace(lower({text_expr}), '[\t-\r]', ' ', 'g'), ' '), ' ')
        END"""


_STOP_WORDS_SUBQUERY = "(SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'standard') AS stop"

WITH_KEPT_POSTS = f"""
    WITH all_posts AS (
        SELECT post_id, page_id, message,
               list_filter({tokenize_sql("message")}, lambda t: NOT list_contains(stop, t)) AS terms
        FROM (SELECT *, {_STOP_WORDS_SUBQUERY} FROM page_posts)),
    kept_posts AS (SELECT * FROM all_posts WHERE len(terms) >= 10),
    kept_terms AS (SELECT post_id, page_id, unnest(terms) AS term FROM kept_posts)"""

WITH_CORPUS_POSTS = f"""
    WITH corpus_posts AS (
        SELECT entry_id, page_id,
               list_filter({tokenize_sql(CLEAN_MESSAGE)}, lambda t: NOT list_contains(stop, t)) terms
        FROM (SELECT *, {_STOP_WORDS_SUBQUERY} FROM topic_corpus) WHERE message IS NOT NULL),
    corpus_terms AS (SELECT entry_id, page_id, unnest(terms) AS term FROM corpus_posts),
    ranked_terms AS (
        SELECT (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index, term,
               count(*) AS occurrences, count(DISTINCT entry_id) AS doc_freq,
               ln(((SELECT count(*) FROM corpus_posts) + 1) / (count(DISTINCT entry_id) + 1)) AS idf
        FROM corpus_terms GROUP BY term),
    vocabulary_counts AS (
        SELECT entry_id, term_index, term, count(*)::INT AS n, count(*) * any_value(idf) AS tfidf
        FROM corpus_terms JOIN ranked_terms USING (term) WHERE term_index < 1000 GROUP BY ALL)"""
