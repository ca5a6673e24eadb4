"""Text normalization, tokenization and stop word filtering."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation characters replaced with spaces during cleaning.
PUNCTUATION = "().|?,:;!><"

# Tab, line feed, vertical tab, form feed and carriage return. Java matches a character class twice
# as fast when its members are listed explicitly rather than mixed with a range.
_CONTROL_SPACES = r"\t\n\x0B\f\r"


def _replace_with_spaces(text: Column | str, characters: str) -> Column:
    return F.regexp_replace(text, f"[{characters}]", " ")


def strip_punctuation(text: Column | str) -> Column:
    """Replace each punctuation character with a space, preserving the string length."""
    return _replace_with_spaces(text, PUNCTUATION)


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode collation, since plain `lower` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def words(text: Column | str) -> Column:
    """Replace punctuation with spaces and split on spaces, preserving case and empty strings."""
    return F.split(strip_punctuation(text), " ")


def tokens(text: Column, split_on_punctuation: bool = False) -> Column:
    """Lowercase the text and split it on each ASCII whitespace character.

    Leading and interior empty tokens are kept and trailing ones are dropped, so whitespace-only
    text has no tokens and an empty string has one. This matches `pyspark.ml.feature.Tokenizer` but
    is several times faster: with separators normalized to spaces, the split needs no regex.
    """
    separators = _CONTROL_SPACES + (PUNCTUATION if split_on_punctuation else "")
    raw_tokens = F.split(
        F.rtrim(lower_case(_replace_with_spaces(text, separators))), " "
    )
    is_blank = text.rlike(rf"\A[ {separators}]++\z")
    return F.when(is_blank, F.array().cast("array<string>")).otherwise(raw_tokens)


def is_empty_or_blank(text: Column) -> Column:
    """Return whether the text is empty or only ASCII whitespace, or null for null input."""
    return text.rlike(rf"\A[ {_CONTROL_SPACES}]*+\z")


@dataclass(frozen=True)
class TermFilter:
    """Rules for filtering tokens into terms, and the minimum term count required to keep a post."""

    stop_words: tuple[str, ...] = ()
    cut_at_punctuation: bool = False
    keep_empty: bool = True
    min_terms: int = 0

    def is_term(self, token: Column) -> Column:
        """Return whether a token passes the filter. Stop words match whole tokens only."""
        excluded_tokens = (
            [*self.stop_words] if self.keep_empty else [*self.stop_words, ""]
        )
        return ~token.isin(excluded_tokens)

    def tokens(self, text: Column) -> Column:
        """Tokenize the text without filtering."""
        return tokens(text, self.cut_at_punctuation)

    def terms(self, text: Column) -> Column:
        """Return the tokens that pass the filter, preserving order and duplicates."""
        return F.filter(self.tokens(text), self.is_term)
