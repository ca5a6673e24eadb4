"""Queries that run each operator on its full input table with the standard settings.

Every public function takes a SparkSession and the input data directory. Where a result can be
expressed in SQL, a constant next to the function holds the equivalent DuckDB query.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.bpe import BpeCodec
from postlens.llm.exact_dedup import DigestIndex
from postlens.llm.inputs import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_input,
    tokenizer_file,
)
from postlens.llm.language import LanguageModel, fit_language_classifier
from postlens.llm.main_text import extract_main_text
from postlens.llm.mixing import mix_sources
from postlens.llm.near_dedup import NearDuplicateDetector
from postlens.llm.token_files import read_token_files, write_token_files
from postlens.llm.toxicity import ToxicityModel, fit_toxicity
from postlens.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from postlens.llm.urls import extract_host_links
from postlens.llm.vector_search import VectorIndex, quantize
from postlens.models.saved import save_if_absent
from postlens.sources.workspace import make_unique_path

Model = TypeVar("Model", LanguageModel, ToxicityModel)

URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _load_or_fit_model(
    spark: SparkSession,
    kind: type[Model],
    fit: Callable[[], Model],
    model_dir: str | None,
) -> Model:
    if model_dir is None:
        return fit()
    return kind.load(
        spark, save_if_absent(spark, model_dir, lambda path: fit().save(spark, path))
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out for evaluation.

    If `model_dir` is set, the first run saves the model there. Later runs load it and do not
    require labels.
    """
    docs = read_input(spark, data_dir, "documents")
    held_out = _in_fold(1, n_folds=3)

    def fit() -> ToxicityModel:
        return fit_toxicity(
            docs, read_input(spark, data_dir, "labels").filter(~held_out)
        )

    scored = _load_or_fit_model(spark, ToxicityModel, fit, model_dir).score(
        docs.select("doc_id", "text")
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"
    )


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, text_sha256
FROM digests WINDOW equal AS (PARTITION BY text_sha256)
"""


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map every document to its canonical copy, using a new index unless `index_dir` is set."""
    index = DigestIndex(spark, index_dir or make_unique_path(spark, "digest_index"))
    return index.add(read_input(spark, data_dir, "documents"))


def document_languages(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict every document's language, with a quarter of the documents held out for evaluation.

    If `model_dir` is set, the first run saves the model there. Later runs load it and do not
    require the `lang` column.
    """
    docs = read_input(spark, data_dir, "documents")
    held_out = _in_fold(2, n_folds=4)
    model = _load_or_fit_model(
        spark,
        LanguageModel,
        lambda: fit_language_classifier(docs.filter(~held_out)),
        model_dir,
    )
    predictions = model.predict(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page URL as allowed or blocked using `URL_RULES` and the host link graph."""
    pages = read_input(spark, data_dir, "pages")
    rules = create_rule_table(spark, URL_RULES)
    return classify_urls(
        pages.select("page_id", "url"), rules, extract_host_links(pages)
    ).drop("url")


def token_file_contents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    folder = folder or make_unique_path(spark, "token_files")
    docs = read_input(spark, data_dir, "documents")
    write_token_files(docs, tokenizer_file(BYTE_TOKENIZER), folder, end_id=0)
    tokenized = read_token_files(spark, folder, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    codec = BpeCodec(tokenizer_file(WORD_TOKENIZER))
    round_tripped = codec.round_trip(
        read_input(spark, data_dir, "documents"), packed=True
    )
    return round_tripped.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same size with flatter source weights, one row per occurrence."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")


NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM usable query JOIN usable other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by inner product."""
    embeddings = read_input(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, using a Jaccard threshold of 0.85."""
    return NearDuplicateDetector(similarity=0.85).components(
        read_input(spark, data_dir, "documents")
    )
