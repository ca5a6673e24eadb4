"""Tests for byte-pair encoding and token files against `tokenizers` output on full texts."""

import json
import zlib
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from postlens.llm.bpe import BpeCodec
from postlens.llm.inputs import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_input,
    tokenizer_file,
)
from postlens.llm.merges import SHORT_WORD_LENGTH, MergeTable
from postlens.llm.queries import bpe_round_trip, token_file_contents
from postlens.llm.token_files import read_token_files, write_token_files
from postlens.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    with_conflicting_columns,
)

BOTH_TOKENIZERS = pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'!<as1é\u00a0\u2003\u0301Σ",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)
SYMBOLS = st.lists(st.integers(0, 1), max_size=3 * SHORT_WORD_LENGTH)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def codec(name: str) -> BpeCodec:
    return BpeCodec(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@given(st.lists(SYMBOLS, max_size=8), st.integers(1, 9))
def test_merges_apply_by_rank_then_left_to_right(words, repeats):
    merges = [
        (0, 0, 2),
        (1, 0, 3),
        (2, 2, 4),
        (3, 1, 5),
        (2, 1, 6),
        (1, 1, 7),
        (4, 7, 8),
    ]
    rank_by_pair = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    words = [word * repeats for word in words]
    symbols = np.array(sum(words, []), int)
    lengths = np.array(list(map(len, words)), int)
    ids, offsets = MergeTable(np.array(merges)).apply(symbols, lengths)
    for i, word in enumerate(words):
        while candidates := [
            (rank_by_pair[pair], position)
            for position, pair in enumerate(zip(word, word[1:], strict=False))
            if pair in rank_by_pair
        ]:
            rank, position = min(candidates)
            word[position : position + 2] = [merges[rank][2]]
        assert ids[offsets[i] : offsets[i + 1]].tolist() == word


@BOTH_TOKENIZERS
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    actual = codec(name).batch_encoder()(pa.array(texts))
    assert actual.to_pylist() == [reference_token_ids(name, text) for text in texts]


@pytest.mark.parametrize("room", [0, 2**20])
def test_token_ids_are_independent_of_cache_size(room):
    encode = codec(BYTE_TOKENIZER).batch_encoder(room)
    texts = pa.array(EDGE_CASE_TEXTS[:-1])
    for start in range(len(texts)):
        expected = [
            reference_token_ids(BYTE_TOKENIZER, text)
            for text in texts[start : start + 3].to_pylist()
        ]
        assert encode(texts[start : start + 3]).to_pylist() == expected


@BOTH_TOKENIZERS
def test_edge_case_round_trip_matches_reference_tokenizer(spark, name):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        "token_ids",
    )
    result = codec(name).decode(codec(name).encode(docs))
    rows = result.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.token_ids == reference_token_ids(name, row.text)
        assert row.decoded == library(name).decode(
            row.token_ids, skip_special_tokens=False
        )
        assert name == WORD_TOKENIZER or row.decoded == (row.text or "")
    assert_extra_columns_preserved(result)
    assert_same_rows(codec(name).round_trip(docs), rows)
    assert (
        codec(name).decode(codec(name).encode(make_documents(spark, []))).collect()
        == []
    )


@BOTH_TOKENIZERS
def test_decoding_skips_null_and_unknown_ids(spark, name):
    encoded = create_local_dataframe(
        spark, [[[500, None, 10**6, -1, 158]], [None]], "token_ids array<int>"
    )
    decoded = [row.decoded for row in codec(name).decode(encoded).collect()]
    assert decoded == [library(name).decode([500, 158]), ""]


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(library(BYTE_TOKENIZER).to_str())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not a plain"):
        BpeCodec(str(tmp_path / "other.json"))


def test_full_table_round_trip_digests_match_reference(spark, small):
    expected = []
    for row in read_input(spark, small.dir, "documents").collect():
        ids = reference_token_ids(WORD_TOKENIZER, row.text)
        decoded = (
            library(WORD_TOKENIZER).decode(ids, skip_special_tokens=False).encode()
        )
        digests = (
            sha256(content).hexdigest() for content in (np.array(ids, "<u4"), decoded)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, small.dir), expected)


def test_full_table_token_file_checksums_match_reference(spark, small):
    expected, offset = [], 0
    for row in sorted(read_input(spark, small.dir, "documents").collect()):
        ids = np.array([*reference_token_ids(BYTE_TOKENIZER, row.text), 0], "<u4")
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(token_file_contents(spark, small.dir), expected)


def test_shards_are_flat_arrays_in_id_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    ids = [2**40 - 3 * n for n in range(len(EDGE_CASE_TEXTS))]
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[0], "no id"], [*ids, ids[0], None]
    )
    output_dir = tmp_path / "the corpus"
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    shards = sorted(
        write_token_files(
            with_conflicting_columns(docs, "shard"), tokenizer_path, str(output_dir), 7
        ).collect()
    )
    expected = [
        [*reference_token_ids(BYTE_TOKENIZER, text), 7]
        for text in reversed(EDGE_CASE_TEXTS)
    ]
    start_offsets = list(accumulate(map(len, expected), initial=0))[:-1]

    def memmap_shard(shard, suffix: str, dtype: str) -> np.ndarray:
        return np.memmap(output_dir / f"{shard.name}.{suffix}", dtype, "r")

    assert len(shards) > 1
    assert [token for s in shards for token in memmap_shard(s, "tokens", "<u2")] == sum(
        expected, []
    )
    assert [
        s.base + offset
        for s in shards
        for offset in memmap_shard(s, "offsets", "<u8")[:-1]
    ] == start_offsets
    # Orphaned files from failed tasks are not in the manifest, so they are not read.
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"\1")
    expected_rows = zip(
        sorted(ids), start_offsets, map(len, expected), expected, strict=True
    )
    assert sorted(
        map(tuple, read_token_files(spark, str(output_dir)).collect())
    ) == list(expected_rows)
    with pytest.raises(FileExistsError):
        write_token_files(docs, tokenizer_path, str(output_dir), 7)


def test_token_files_support_any_tokenizer_and_32_bit_ids(spark, tmp_path: Path):
    tokenizer = Tokenizer(models.WordLevel({"?": 1, "wide": 70_000}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(1)
    tokenizer.save(tokenizer_path := str(tmp_path / "words.json"))
    write_token_files(
        make_documents(spark, ["a wide id"]),
        tokenizer_path,
        str(tmp_path / "corpus"),
        0,
    )
    assert read_token_files(spark, str(tmp_path / "corpus")).first().token_ids == [
        1,
        70_000,
        1,
        0,
    ]


def test_empty_table_has_no_shards(spark, tmp_path):
    write_token_files(
        make_documents(spark, []), tokenizer_file(BYTE_TOKENIZER), str(tmp_path), 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
