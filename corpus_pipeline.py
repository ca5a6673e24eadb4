"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Edge cases follow the underlying operators:
null and empty texts pass the toxicity filter and are then treated as duplicates of each other;
exact deduplication drops rows with a null doc_id and repeats of the same doc_id; a null source is
treated as a separate source; and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.bpe import BpeCodec
from postlens.llm.exact_dedup import DigestIndex
from postlens.llm.inputs import WORD_TOKENIZER, read_input, tokenizer_file
from postlens.llm.mixing import mix_sources, word_count
from postlens.llm.near_dedup import NearDuplicateDetector
from postlens.llm.rows import pack_rows, unpack_rows
from postlens.llm.toxicity import fit_toxicity
from postlens.sources.workspace import materialize, make_unique_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over labelled examples."""
    return fit_toxicity(docs, read_input(spark, sf_dir, "labels")).keep_clean(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the first."""
    return DigestIndex(spark, make_unique_path(spark, "digest_index")).keep_first(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return NearDuplicateDetector().keep_first(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy."""
    return unpack_rows(
        mix_sources(
            pack_rows(docs, "doc_id", "source"), n_tokens=word_count("row.text")
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing `text` with `token_ids` and the token count `n_tokens`."""
    encoded = BpeCodec(tokenizer_file(WORD_TOKENIZER)).encode(docs).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
