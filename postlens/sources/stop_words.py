"""Stop word lists and the term filters that text jobs build from them."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.text import TermFilter
from postlens.sources.catalog import read_catalog_table
from postlens.sources.schemas import STOP_WORDS, to_ddl
from postlens.sources.workspace import create_local_dataframe

STANDARD_LIST = "standard"
EXTRA_LIST = "extra"

# Limit the list size because stop words are serialized into every task and saved model.
MAX_STOP_WORDS = 100_000


def read_stop_words(spark: SparkSession, table_name: str | None) -> DataFrame:
    """Read stop words from a catalog table, or use MLlib's English list as the standard list."""
    if table_name is not None:
        return read_catalog_table(spark, table_name, STOP_WORDS)
    default_words = StopWordsRemover.loadDefaultStopWords("english")
    return create_local_dataframe(
        spark, [(word, STANDARD_LIST) for word in default_words], to_ddl(STOP_WORDS)
    )


def load_stop_words(
    stop_words: DataFrame, list_name: str | None = None, max_words: int = MAX_STOP_WORDS
) -> tuple[str, ...]:
    """Collect the words from one list or all lists, raising if there are more than `max_words`."""
    if list_name is not None:
        stop_words = stop_words.filter(F.col("list_name") == list_name)
    rows = stop_words.select("word").take(max_words + 1)
    if len(rows) > max_words:
        raise ValueError(f"A stop list may hold at most {max_words} words.")
    return tuple(sorted(row.word for row in rows))


def build_clustering_rule(
    stop_words: DataFrame, min_terms: int = defaults.MIN_TERMS
) -> TermFilter:
    """Build the clustering term filter, which preserves punctuation and excludes short posts."""
    return TermFilter(load_stop_words(stop_words, STANDARD_LIST), min_terms=min_terms)


def topic_rule(stop_words: DataFrame, keep_empty: bool = True) -> TermFilter:
    """Build the topic modelling term filter, which splits on punctuation and keeps all posts."""
    standard_words = load_stop_words(stop_words, STANDARD_LIST)
    return TermFilter(standard_words, cut_at_punctuation=True, keep_empty=keep_empty)


def content_rule(stop_words: DataFrame) -> TermFilter:
    """Build a term filter that drops punctuation, empty tokens and stop words from all lists."""
    return TermFilter(
        load_stop_words(stop_words), cut_at_punctuation=True, keep_empty=False
    )
