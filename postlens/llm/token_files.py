"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

A corpus is a directory of shards in ascending doc_id order. Each shard consists of three
headerless, little-endian files:

    <name>.tokens    uint16, or uint32 if needed: the concatenated token ids
    <name>.offsets   uint64: each document's start offset, followed by the shard's token count
    <name>.ids       int64: the doc_id of each document

The Parquet table `manifest` lists each shard with its `base`, the token count of all preceding
shards. Each task attempt writes under a unique name and the manifest is written last, so a failed
or retried task can leave orphaned files but cannot corrupt the corpus.
"""

import json
import os
import uuid
from array import array
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    cache_per_worker,
    iter_slices,
    slices_by_offsets,
)
from postlens.llm.pieces import PieceCache, supports_piece_cache
from postlens.llm.rows import deduplicate_by_id
from postlens.sources.paths import qualify_path
from postlens.sources.workspace import (
    create_local_dataframe,
    require_no_existing_output,
)

_SHARD_SCHEMA = (
    "shard bigint, name string, dtype string, n_docs bigint, n_tokens bigint"
)
_SUFFIXES = ("tokens", "offsets", "ids")
_TEXTS_PER_CALL = 256
_CACHE_BYTES = 32 * 2**20


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into the empty `folder`, and return the manifest.

    Full texts are encoded with the `tokenizers` library, without padding, truncation or adding
    special tokens. `end_id` is appended to each document, so a null or empty text yields only that
    id. Rows with a null doc_id are dropped, the rest are deduplicated by doc_id, and other columns
    are ignored. Empty input produces no shards. `folder` must be on a file system that both Spark
    and PyArrow can access from every executor.
    """
    spark = docs.sparkSession
    require_no_existing_output(spark, folder)
    folder_uri = qualify_path(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    get_encoder = cache_per_worker(spark, lambda: _build_text_encoder(tokenizer_json))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoded = (
                (batch["doc_id"][rows], get_encoder()(batch["text"][rows]))
                for batch in chain([first_batch], batches)
                for rows in iter_slices(batch["text"])
            )
            yield pa.RecordBatch.from_pylist(
                [_write_shard(encoded, folder_uri, dtype, end_id)]
            )

    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = sorted(sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA).collect())
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    rows = [(*shard, base) for shard, base in zip(shards, base_offsets, strict=False)]
    create_local_dataframe(spark, rows, f"{_SHARD_SCHEMA}, base bigint").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens and token_ids.

    token_ids is an array or, if `packed` is true, a binary value of little-endian uint32 ids.
    """
    folder_uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard, folder_uri, packed)

    manifest = spark.read.parquet(f"{folder}/manifest")
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}"
    return manifest.repartitionByRange(max(manifest.count(), 1), "shard").mapInArrow(
        read_partition, schema
    )


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder from texts to token ids, using `PieceCache` if the tokenizer supports it."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    spec = json.loads(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: list[str]) -> pa.ListArray:
        token_ids, lengths = array("i"), []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                token_ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return build_list_array(lengths, np.array(token_ids, np.int32))

    if supports_piece_cache(spec):
        special_tokens = [token["content"] for token in spec["added_tokens"]]
        return PieceCache(encode, special_tokens, _CACHE_BYTES)
    return lambda texts: encode(texts.fill_null("").to_pylist())


def _write_shard(
    encoded: Iterator[tuple[pa.Array, pa.ListArray]],
    folder_uri: str,
    dtype: str,
    end_id: int,
) -> dict:
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
    n_docs = 0
    n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{folder}/{name}.{suffix}")
            )
            for suffix in _SUFFIXES
        )
        for doc_ids, token_ids in encoded:
            bounds = token_ids.offsets.to_numpy().astype(np.int64)
            terminated = np.insert(
                token_ids.flatten().to_numpy().astype(dtype), bounds[1:], end_id
            )
            token_file.write(terminated)
            offset_file.write(
                (n_tokens + bounds[:-1] + np.arange(len(doc_ids))).astype("<u8")
            )
            id_file.write(doc_ids.to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(terminated)
        offset_file.write(np.array([n_tokens], "<u8"))
    return {
        "shard": shard,
        "name": name,
        "dtype": dtype,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _read_shard(shard: dict, folder_uri: str, packed: bool) -> Iterator[pa.RecordBatch]:
    """Read a shard in batches, memory-mapping local files and using range reads for remote ones."""
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    open_file = pa.memory_map if is_local else file_system.open_input_file
    dtype = np.dtype(shard["dtype"])
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(open_file(f"{folder}/{shard['name']}.{suffix}"))
            for suffix in _SUFFIXES
        )
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(id_file.read_buffer(), "<i8")
        for rows in slices_by_offsets(offsets):
            bounds = offsets[rows.start : rows.stop + 1]
            token_file.seek(int(bounds[0]) * dtype.itemsize)
            content = token_file.read_buffer(
                int(bounds[-1] - bounds[0]) * dtype.itemsize
            )
            lengths = np.diff(bounds)
            token_ids = build_list_array(
                lengths, np.frombuffer(content, dtype).astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": lengths,
                    "token_ids": pack_ids(token_ids) if packed else token_ids,
                }
            )


def pack_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian uint32 values, treating null as empty."""
    offsets = 4 * lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    content = token_ids.flatten().to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(token_ids), buffers).cast(
        pa.binary()
    )
