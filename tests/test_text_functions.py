"""Check text cleaning and tokenization against plain Python and MLlib transformers."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators.posts import MessageCounts, report_null_messages
from postlens.queries.text import drop_short_posts, tokenize_posts
from postlens.sources.files import read_table
from postlens.sources.stop_words import STANDARD_LIST, load_stop_words, read_stop_words
from postlens.sources.workspace import create_local_dataframe
from tests import brute_force
from tests.tables import EDGE_CASE_MESSAGES

MESSAGES = [message for message in EDGE_CASE_MESSAGES if message is not None]
EDGE_CASE_TEXT = st.text(
    "aBIİΣσß \t\n\x0b\x0c\r\x1c\x85\xa0 .:(|'\\\U0001f389", max_size=12
)


def create_messages_df(spark, messages):
    return create_local_dataframe(
        spark, [(message,) for message in messages], "message string"
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT, min_size=50, max_size=50))
@example(MESSAGES)
@example(["ΟΔΟΣ.ΚΑΙ", "İSTANBUL I"])
def test_tokens_and_words_match_python_reference(spark, messages):
    message = F.col("message")
    result = create_messages_df(spark, messages).select(
        message, text.tokens(message), text.tokens(message, True), text.words(message)
    )
    for raw, tokens, cleaned_tokens, words in result.collect():
        assert tokens == brute_force.tokens(raw)
        assert cleaned_tokens == brute_force.tokens(brute_force.clean_message(raw))
        assert words == brute_force.clean_message(raw).split(" ")


def test_terms_match_mllib_tokenizer_and_stop_words_remover(spark, small):
    posts = read_table(spark, small.dir, "page_posts").filter("message IS NOT NULL")
    term_filter = text.TermFilter(
        tuple(StopWordsRemover.loadDefaultStopWords("english"))
    )
    tokenized = Tokenizer(inputCol="message", outputCol="tokens").transform(posts)
    filtered = StopWordsRemover(inputCol="tokens", outputCol="expected").transform(
        tokenized
    )
    assert filtered.filter(
        F.col("expected") != term_filter.terms(F.col("message"))
    ).isEmpty()


def test_lower_case_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    lowercased = create_messages_df(spark, ["DIŞ"]).select(text.lower_case("message"))
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert lowercased.first()[0] == "diş"
    finally:
        locale.setDefault(original_locale)


def test_null_messages_are_counted(spark):
    posts = create_messages_df(spark, [None, "", "a", None])
    assert report_null_messages(posts, "posts") == MessageCounts(n_rows=4, n_null=2)


@pytest.mark.parametrize("query", [tokenize_posts, drop_short_posts])
def test_dropped_null_messages_are_logged(spark, odd, caplog, query):
    query(spark, odd.dir)
    n_null = sum(post.message is None for post in odd.rows("page_posts"))
    assert f"Dropping {n_null} of {len(odd.rows('page_posts'))} rows" in caplog.text


def test_default_stop_words_match_standard_list(spark, small):
    default_stop_words = load_stop_words(read_stop_words(spark, None), STANDARD_LIST)
    assert set(default_stop_words) == brute_force.stop_words(small, "standard")


def test_rejects_oversized_stop_word_list(spark, odd):
    with pytest.raises(ValueError, match="at most 3 words"):
        load_stop_words(read_table(spark, odd.dir, "stop_words"), max_words=3)
