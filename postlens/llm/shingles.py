"""Word-shingle sets and their MinHash signatures."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import (
    build_list_array,
    map_slices,
    lengths_to_offsets,
    iter_slices,
    expand_ranges,
)

N_MINHASHES = 128

# A sketch keeps two bits of each MinHash, so different values collide with probability 1/4.
SKETCH_COLLISION_PROBABILITY = 1 / 4
_SKETCH_WORDS = N_MINHASHES // 64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_PRODUCT = 2**22


def _hash_words(words: pa.Array) -> np.ndarray:
    # `to_pylist` returns the same bytes but is slower, as it creates an Arrow scalar per word.
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))


class ShingleSets(NamedTuple):
    """Distinct shingles for a batch of texts, stored as 64-bit hashes sorted within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of `width`-word shingles. A shorter text yields one shingle of all its words.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with no
        words yields an empty set.
        """
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        encoded = tokens.flatten().dictionary_encode()
        vocab = encoded.dictionary.cast(pa.large_binary())
        word_hashes = _hash_words(vocab)
        codes = encoded.indices.to_numpy()
        is_word = pc.binary_length(vocab).to_numpy()[codes] > 0
        n_words = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])

        # Zero-pad each text so that a short text still fills one shingle.
        starts = lengths_to_offsets(n_words + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[expand_ranges(starts[:-1], n_words)] = word_hashes[codes[is_word]]
        hashes = np.zeros(starts[-1], np.uint64)
        for step in range(width):
            hashes = (hashes ^ padded[step : step + len(hashes)]) * _ODD_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        hashes = hashes[expand_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)

        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def intersections(self) -> np.ndarray:
        """Return the square matrix of pairwise intersection sizes."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes)
        _, counts = np.unique(self.hashes, return_counts=True)
        rows = np.repeat(np.arange(n_sets), self.sizes)[
            order[np.repeat(counts > 1, counts)]
        ]
        shared_counts = counts[counts > 1]
        bounds = lengths_to_offsets(shared_counts)
        chunk_size = _CELLS_PER_PRODUCT // n_sets
        intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
        for start in range(0, len(shared_counts), chunk_size):
            chunk_counts = shared_counts[start : start + chunk_size]
            incidence = np.zeros((n_sets, len(chunk_counts)), np.float32)
            chunk_rows = rows[bounds[start] : bounds[start + len(chunk_counts)]]
            incidence[
                chunk_rows, np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            ] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersection_sizes, self.sizes)
        return intersection_sizes

    def minhashes(self, seed: int) -> np.ndarray:
        """Return each set's minimum under `N_MINHASHES` random permutations, or zeros if empty."""
        multipliers = np.random.default_rng(seed).integers(
            2**32, size=N_MINHASHES, dtype=np.uint32
        )
        values = self.hashes.astype(np.uint32)
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        minima = np.zeros((len(non_empty), N_MINHASHES), np.uint32)
        for i, multiplier in enumerate(multipliers | 1):
            np.multiply(values, multiplier, out=permuted)
            minima[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return minima


def compute_signatures(docs: DataFrame, width: int, seed: int) -> DataFrame:
    """Return doc_id, n_shingles, digest (of the full set), minhashes and sketch per document."""

    def build_signatures(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, width)
        digests = [
            xxhash.xxh3_128_digest(sets.hashes[a:b]) for a, b in pairwise(sets.offsets)
        ]
        minima = sets.minhashes(seed)
        top_bits = (minima * _ODD_MULTIPLIER >> np.uint64(62)).astype(np.uint8)
        sketches = np.packbits(np.hstack((top_bits & 1, top_bits >> 1)), axis=1)
        fields = {
            "n_shingles": sets.sizes,
            "digest": pa.array(digests, pa.binary()),
            "minhashes": build_list_array(
                np.full(len(texts), N_MINHASHES), minima.view(np.int32).ravel()
            ),
            "sketch": pa.array(map(bytes, sketches), pa.binary()),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "n_shingles bigint, digest binary, minhashes array<int>, sketch binary"
    result = docs.select(
        "doc_id", map_slices(build_signatures, "text", schema).alias("signature")
    )
    return result.select("doc_id", "signature.*")


def count_exclusive_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Count the shingles unique to each document as (doc_id, n_private), omitting zero counts."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                sets = ShingleSets.of(batch["text"][rows], width)
                hashes, first_idx, n = np.unique(
                    sets.hashes, return_index=True, return_counts=True
                )
                doc_ids = batch["doc_id"][rows].to_numpy().repeat(sets.sizes)[first_idx]
                yield pa.record_batch(
                    {"shingle": hashes.view(np.int64), "doc_id": doc_ids, "n": n}
                )

    return (
        docs.mapInArrow(count_shingles, "shingle bigint, doc_id bigint, n bigint")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("n").alias("n"))
        .filter(F.col("n") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )


def sketch_words(sketches: pa.Array) -> np.ndarray:
    """Convert an array of sketches to a matrix with one row of 64-bit words per sketch."""
    fixed_width = sketches.cast(pa.binary(16 * _SKETCH_WORDS))
    words = np.frombuffer(fixed_width.buffers()[1], np.uint64).reshape(
        -1, 2 * _SKETCH_WORDS
    )
    return words[fixed_width.offset : fixed_width.offset + len(fixed_width)]


def count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching two-bit MinHash values for each pair of `sketch_words` rows."""
    diff_bits = left ^ right
    mismatches = diff_bits[:, :_SKETCH_WORDS] | diff_bits[:, _SKETCH_WORDS:]
    return N_MINHASHES - np.bitwise_count(mismatches).sum(axis=1, dtype=np.int64)
