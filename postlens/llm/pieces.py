"""Tokenization cache that encodes each distinct piece once, since most words in a corpus repeat."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from postlens.llm.batches import build_list_array, utf8_bytes

# Bytes that can start a whitespace character: ASCII controls, the space, and the UTF-8 lead bytes
# of the no-break, typographic and ideographic spaces.
_SPACE_STARTS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_LETTERS = [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
_WORD_ENDS = "\n,.;:!?"

# Tokenizer pipeline steps that are known to respect these piece boundaries.
_PLAIN_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_PIECES_PER_CALL = 20_000


def _byte_mask(members: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def supports_piece_cache(spec: dict) -> bool:
    """Return whether the tokenizer in `spec` can encode each `PieceCache` piece independently.

    Two kinds of byte-level tokenizer qualify: those that split raw text with the built-in regex,
    and those that normalize it and then keep only words, digits and punctuation.
    """
    normalizer = spec["normalizer"] or {"normalizers": []}
    splitter = spec["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer])
    *splits, byte_level = splitter.get("pretokenizers", [splitter])
    if byte_level.get("use_regex", True):
        is_supported = not normalizers and not splits
    else:
        is_supported = splits == [_WORD_SPLIT] and all(
            n in _PLAIN_NORMALIZERS for n in normalizers
        )
    return (
        is_supported
        and byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(f" {_WORD_ENDS}")
            for token in spec["added_tokens"]
        )
    )


class PieceCache:
    """Splits texts into roughly word-sized pieces and calls `encode` only on cache misses.

    Texts are split before a space that precedes a word, and between a letter and closing
    punctuation. When the cache exceeds `capacity` bytes, the newest entries are evicted, since
    common words tend to appear early. Eviction costs time but does not change the token ids.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.ListArray],
        special_tokens: Iterable[str],
        capacity: int,
    ):
        self.encode, self.room = encode, capacity
        special_starts = [token.encode()[0] for token in special_tokens]
        self.opens_word = ~_byte_mask([*_SPACE_STARTS, *special_starts])
        self.is_letter = _byte_mask(_LETTERS)
        self.ends_word = _byte_mask(_WORD_ENDS.encode())
        self.pieces = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text, treating null as empty."""
        if self.pieces.nbytes + self.ids.nbytes > self.room:
            half = len(self.pieces) // 2
            self.pieces, self.ids = self.pieces[:half], self.ids[:half]
        pieces, text_offsets = self._cut(texts)
        n_cached = len(self.pieces)
        encoded = pa.concat_arrays([self.pieces, pieces]).dictionary_encode()
        starts = range(n_cached, len(encoded.dictionary), _PIECES_PER_CALL)
        misses = (
            encoded.dictionary.slice(start, _PIECES_PER_CALL).to_pylist()
            for start in starts
        )
        self.ids = pa.concat_arrays([self.ids, *map(self.encode, misses)])
        self.pieces = encoded.dictionary
        token_ids = self.ids.take(encoded.indices[n_cached:])
        return build_list_array(
            np.diff(token_ids.offsets.to_numpy()[text_offsets]), token_ids.flatten()
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split `texts` and return a flat array of pieces with each text's offset into it."""
        content, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self.is_letter[content[:-1]] & self.ends_word[content[1:]]
        is_boundary[:-2] |= (content[:-1] == ord(" ")) & self.opens_word[content[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(bounds), pa.py_buffer(content)
        return pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *buffers
        ), bounds.searchsorted(offsets)
