"""Byte-pair encoding and decoding of documents with a pretrained vocabulary."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from postlens.llm.batches import build_list_array, map_slices, lengths_to_offsets
from postlens.llm.merges import MergeTable
from postlens.llm.pieces import PieceCache, supports_piece_cache
from postlens.llm.rows import pack_rows, unpack_rows
from postlens.llm.token_files import pack_ids

# Byte-level vocabularies map printable bytes to the same Unicode code points, and the
# remaining bytes, in order, to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODE_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, start=0x100)
)

# During encoding, special tokens are single-character words with code points starting here.
_FIRST_SPECIAL_CODE = max(_CODE_TO_BYTE) + 1


class BpeCodec:
    """Byte-level BPE codec that matches the `tokenizers` library for a given `tokenizer.json`.

    The file is read on the driver and serialized with the tasks. The library runs the normalizer
    and pre-tokenizer once per distinct piece of text; merging and decoding are implemented here.
    The codec does not insert tokens, pad or truncate, and requires no shuffle.
    """

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model, decoder = spec["model"], spec["decoder"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or not supports_piece_cache(spec)
            or any(model.get(option) for option in unsupported_options)
            or (decoder and decoder["type"] != "ByteLevel")
            or (
                spec["normalizer"]
                and any(token["normalized"] for token in spec["added_tokens"])
            )
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )
        self._encoder = _Encoder(spec)
        self._decoder = _Decoder(spec)

    def batch_encoder(self, cache_bytes: int = 8 * 2**20) -> PieceCache:
        """Return the callable that tasks use to encode an Arrow string array as token ID lists."""
        return PieceCache(self._encoder, self._encoder.special_codes, cache_bytes)

    def encode(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "token_ids"
    ) -> DataFrame:
        """Encode each full text as an array of token IDs, adding or replacing `output_col`.

        Null or empty text yields an empty array. Special tokens in the text map to their IDs. Rows
        are encoded independently, so duplicate rows and other columns are preserved.
        """
        return docs.withColumn(
            output_col, map_slices(self.batch_encoder(), text_col, "array<int>")
        )

    def decode(
        self, docs: DataFrame, ids_col: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Decode each array of token IDs into `output_col`, including special tokens.

        Null and unknown IDs are skipped, and a null array yields an empty string. If the tokenizer
        has no decoder, tokens are joined with spaces; otherwise invalid UTF-8 becomes U+FFFD.
        """
        return docs.withColumn(output_col, map_slices(self._decoder, ids_col, "string"))

    def round_trip(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Add `token_ids` and `decoded` in one UDF, using half the workers of `encode` + `decode`.

        If `packed` is true, the IDs are stored as binary (little-endian unsigned 32-bit integers).
        """
        encode = self.batch_encoder()
        decode = self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            fields = [pack_ids(ids) if packed else ids, decode(ids)]
            return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

        schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
        result = pack_rows(
            docs, map_slices(encode_and_decode, "text", schema).alias("coded")
        )
        return unpack_rows(result.select("row", "coded.*"), "token_ids", "decoded")


class _Encoder:
    """Encodes pieces of text as lists of token IDs."""

    def __init__(self, spec: dict):
        tokenizer = Tokenizer.from_str(json.dumps(spec))
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        model = spec["model"]
        special_tokens = spec["added_tokens"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeTable(
            np.array(
                [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
            )
        )

        # Token ID lookup by code point: row 0 for non-final characters, row 1 for word-final ones.
        self.symbols = np.zeros(
            (2, _FIRST_SPECIAL_CODE + len(special_tokens)), np.int32
        )
        for code in _CODE_TO_BYTE:
            self.symbols[:, code] = (
                vocabulary[chr(code)],
                vocabulary[chr(code) + suffix],
            )
        self.symbols[:, _FIRST_SPECIAL_CODE:] = [
            token["id"] for token in special_tokens
        ]
        self.special_codes = {
            token["content"]: chr(code)
            for code, token in enumerate(special_tokens, _FIRST_SPECIAL_CODE)
        }
        longest_first = sorted(self.special_codes, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, pieces: list[str]) -> pa.ListArray:
        words, piece_offsets = [], [0]
        for piece in pieces:
            for part in self.special_pattern.split(piece):
                words += self._words(part)
            piece_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        is_word_end = np.zeros(len(codes), np.intp)
        is_word_end[lengths_to_offsets(lengths)[1:] - 1] = 1
        ids, offsets = self.merges.apply(self.symbols[is_word_end, codes], lengths)
        return build_list_array(np.diff(offsets[piece_offsets]), ids)

    def _words(self, part: str) -> list[str]:
        if part in self.special_codes:
            return [self.special_codes[part]]
        if self.normalizer is not None:
            part = self.normalizer.normalize_str(part)
        return [word for word, _ in self.splitter.pre_tokenize_str(part)]


class _Decoder:
    """Decodes lists of token IDs into strings."""

    def __init__(self, spec: dict):
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self.joins_bytes = spec["decoder"] is not None
        if self.joins_bytes:
            id_to_token = {
                token_id: _token_to_bytes(token)
                for token_id, token in id_to_token.items()
            }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = build_list_array(np.diff(offsets), tokens.drop_null())
        if not self.joins_bytes:
            return pc.binary_join(token_lists, " ")
        byte_strings = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in byte_strings], pa.string()
        )


def _token_to_bytes(token: str) -> bytes:
    if all(ord(character) in _CODE_TO_BYTE for character in token):
        return token.translate(_CODE_TO_BYTE).encode("latin-1")
    return token.encode()
