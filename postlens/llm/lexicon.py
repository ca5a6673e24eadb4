"""Select terms that are predictive of a document class and vectorize texts as term counts."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import (
    build_list_array,
    map_slices,
    iter_slices,
    expand_ranges,
)
from postlens.models.batches import SparseBatch

# Words also match their shorter prefixes of these lengths, to cover inflections and compounds.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Term id shared by all out-of-vocabulary words.
OTHER_WORDS = 0

# Minimum support. For a rare class, any word in a single example would otherwise look significant.
_MIN_HITS = 3


class _WordCounts(NamedTuple):
    """Word counts in coordinate (COO) format.

    `words[codes[i]]` occurs `counts[i]` times in text `rows[i]`. A (row, code) pair may repeat.
    """

    words: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_WordCounts":
        """Tokenize `texts` into lowercase runs of letters, marks and digits, and count them."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        pairs = (
            pc.list_parent_indices(tokens).to_numpy() << 32 | encoded.indices.to_numpy()
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        # Run the expensive regex only once per distinct token.
        parts = pc.split_pattern_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+"
        )
        words = parts.flatten().dictionary_encode()
        token_ids = pairs & 0xFFFFFFFF
        n_parts = parts.value_lengths().to_numpy()[token_ids]
        codes = words.indices.to_numpy()[
            expand_ranges(parts.offsets.to_numpy()[token_ids], n_parts)
        ]
        valid = pc.binary_length(words.dictionary).to_numpy()[codes] > 0
        rows = (pairs >> 32).repeat(n_parts)
        counts = counts.repeat(n_parts)
        return cls(
            words.dictionary.cast(pa.string()), rows[valid], codes[valid], counts[valid]
        )

    def forms(self) -> list[pa.Array]:
        """Return the words and their stems. Stems end in `*` and are null for too-short words."""
        forms = [self.words]
        lengths = pc.utf8_length(self.words)
        for length in STEM_LENGTHS:
            longer_words = pc.if_else(pc.greater(lengths, length), self.words, None)
            forms.append(pc.utf8_replace_slice(longer_words, length, sys.maxsize, "*"))
        return forms


class Lexicon:
    """A vocabulary of words and stems, indexed from 1. Unknown words map to `OTHER_WORDS`."""

    def __init__(self, terms: list[str]):
        self.terms = terms

    def __len__(self) -> int:
        return len(self.terms) + 1

    def count(self, texts: pa.Array) -> SparseBatch:
        """Count terms in each full text, assigning each word to its first match in the lexicon."""
        words = _WordCounts.of(texts)
        vocabulary = pa.array(self.terms, pa.string())
        indices = pc.min_element_wise(
            *(pc.index_in(form, vocabulary) for form in words.forms())
        )
        term_ids = indices.fill_null(OTHER_WORDS - 1).to_numpy() + 1
        pairs, inverse = np.unique(
            words.rows << 32 | term_ids[words.codes], return_inverse=True
        )
        lengths = np.bincount(pairs >> 32, minlength=len(texts))
        return SparseBatch(
            lengths, pairs & 0xFFFFFFFF, np.bincount(inverse, words.counts) * 1.0
        )

    def counts_of(self, text_col: str) -> Column:
        """Apply `count` to `text_col`, returning a struct column of `terms` and `counts` arrays."""

        def count_terms(texts: pa.Array) -> pa.Array:
            lengths, term_ids, counts = self.count(texts)
            fields = [
                build_list_array(lengths, term_ids),
                build_list_array(lengths, counts),
            ]
            return pa.StructArray.from_arrays(fields, ["terms", "counts"])

        return map_slices(
            count_terms, text_col, "terms array<bigint>, counts array<double>"
        )


def select_lexicon(
    examples: DataFrame, base_rate: float, max_terms: int, min_z_score: float
) -> Lexicon:
    """Select terms whose rate of label 1 in `examples` (text, label) far exceeds `base_rate`.

    A term must occur in at least `_MIN_HITS` positive examples, have a positive rate at least
    halfway between `base_rate` and 1, and have a z-score of at least `min_z_score`. The top
    `max_terms` terms by z-score are returned.
    """
    counts = (
        examples.select("text", "label")
        .mapInArrow(_count_term_occurrences, "term string, n bigint, hits double")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        .filter(F.col("hits") >= _MIN_HITS)
    )
    n, hits = F.col("n"), F.col("hits")
    z_score = F.try_divide(
        hits - n * base_rate, F.sqrt(n * base_rate * (1 - base_rate))
    )
    candidates = counts.filter(
        (z_score >= min_z_score) & (hits >= n * (1 + base_rate) / 2)
    )
    top_terms = candidates.orderBy(z_score.desc(), "term").limit(max_terms)
    return Lexicon([row.term for row in top_terms.collect()])


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per slice, overall (`n`) and for label 1 (`hits`)."""
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            words = _WordCounts.of(batch["text"][rows])
            labels = batch["label"][rows].to_numpy()
            forms = words.forms()
            terms = pa.concat_arrays(forms).dictionary_encode()
            codes = (
                terms.indices.fill_null(-1)
                .to_numpy()
                .reshape(len(forms), -1)[:, words.codes]
            )
            pairs, _ = np.unique(
                (words.rows << 32 | codes)[codes >= 0], return_counts=True
            )
            term_ids = pairs & 0xFFFFFFFF
            n_terms = len(terms.dictionary)
            n = np.bincount(term_ids, minlength=n_terms)
            hits = np.bincount(term_ids, labels[pairs >> 32], minlength=n_terms) * 1.0
            yield pa.record_batch({"term": terms.dictionary, "n": n, "hits": hits})
