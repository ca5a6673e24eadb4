"""Sparse term count and TF-IDF vectors for posts, using feature hashing or a vocabulary.

`Vectorizer` maps terms to vector indices. `Corpus.of` tokenizes posts once, materializes their term
counts and fits the IDF weights, so models and reports can read that table instead of the raw text.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.text import TermFilter
from postlens.functions.vectors import sparse_indices
from postlens.operators.posts import with_terms, with_tokens
from postlens.operators.vocabulary import collect_top_terms
from postlens.sources.workspace import create_local_dataframe, materialize

# Placeholder for an empty vocabulary. Tokens never contain whitespace, so it cannot match.
_NO_TERM = " "

_SAVED_SCHEMA = (
    "rule struct<stop_words: array<string>, cut_at_punctuation: boolean, keep_empty: boolean, "
    "min_terms: int>, size int, vocabulary array<string>, idf array<double>"
)


def _hashed_counts(posts: DataFrame, buckets: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=buckets
    ).transform(posts)


def _vocabulary_counts(posts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    # `CountVectorizerModel.from_vocabulary` makes one JVM call per term (about 30 seconds for a
    # large vocabulary), so pass the terms as a single string and split it in the JVM.
    jvm = posts.sparkSession._jvm
    java_terms = jvm.java.util.regex.Pattern.compile("\n").split(
        "\n".join(vocabulary or [_NO_TERM]), -1
    )
    model = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
    counts_df = model.setInputCol("tokens").setOutputCol("counts").transform(posts)
    return counts_df.withMetadata("counts", {})


@dataclass(frozen=True, eq=False)
class Vectorizer:
    """Converts messages to sparse vectors of length `size`.

    A term's index is its position in `vocabulary`, or its MurmurHash3 bucket if there is no
    vocabulary. Vectors hold L2-normalized TF-IDF if `idf` is set, and raw term counts otherwise.
    """

    rule: TermFilter
    size: int = defaults.HASH_BUCKETS
    vocabulary: tuple[str, ...] | None = None
    idf: np.ndarray | None = None

    @classmethod
    def over(cls, vocabulary: Iterable[str], rule: TermFilter) -> "Vectorizer":
        """Build a vectorizer from a vocabulary. Vector size is at least 1, even with no terms."""
        terms = tuple(vocabulary)
        return cls(rule, max(len(terms), 1), terms)

    @classmethod
    def over_commonest(
        cls, posts: DataFrame, rule: TermFilter, size: int = defaults.VOCABULARY_SIZE
    ) -> "Vectorizer":
        """Build a vectorizer from the `size` most frequent terms in `posts`."""
        return cls.over(collect_top_terms(posts, rule, size), rule)

    def count(self, posts: DataFrame) -> DataFrame:
        """Filter posts by `rule` and add their term count vector as `counts`."""
        if self.vocabulary is None:
            return _hashed_counts(with_terms(posts, self.rule), self.size).drop("terms")
        return _vocabulary_counts(with_tokens(posts, self.rule), self.vocabulary).drop(
            "tokens"
        )

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Convert `counts` to `features`, preserving zero-weight entries and zero vectors."""
        if self.idf is None:
            return counts_df.withColumnRenamed("counts", "features")
        idf = Vectors.dense(self.idf)
        scaler = ElementwiseProduct(
            inputCol="counts", outputCol="_scaled", scalingVec=idf
        )
        normalizer = Normalizer(inputCol="_scaled", outputCol="features")
        return normalizer.transform(scaler.transform(counts_df)).drop(
            "counts", "_scaled"
        )

    def transform(self, posts: DataFrame) -> DataFrame:
        """Filter posts by `rule` and add a `features` vector. Supports streaming DataFrames."""
        return self.weigh(self.count(posts))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vectorizer to a new directory as a single Parquet row."""
        row = (astuple(self.rule), self.size, self.vocabulary, self.idf)
        create_local_dataframe(spark, [row], _SAVED_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vectorizer":
        """Load a vectorizer written by `save`."""
        row = spark.read.schema(_SAVED_SCHEMA).parquet(path).first()
        stop_words, *options = row.rule
        return cls(
            TermFilter(tuple(stop_words), *options),
            row.size,
            None if row.vocabulary is None else tuple(row.vocabulary),
            None if row.idf is None else np.array(row.idf),
        )


@dataclass(frozen=True, eq=False)
class Corpus:
    """Materialized term `counts` for `n_posts` posts, and the vectorizer that weights them.

    Counts need one seventh of the storage of weighted vectors, so weights are applied on read.
    """

    vectorizer: Vectorizer
    counted: DataFrame
    n_posts: int

    @classmethod
    def of(
        cls,
        posts: DataFrame,
        vectorizer: Vectorizer,
        columns: Sequence[str] = (),
        weighted: bool = True,
    ) -> "Corpus":
        """Materialize `columns` and term counts of the filtered posts; fit IDF if `weighted`."""
        counts_df = materialize(
            vectorizer.count(posts).select(*columns, "counts"), "term_counts"
        )
        if not weighted:
            return cls(replace(vectorizer, idf=None), counts_df, counts_df.count())
        # Append a sentinel index to every post to get the total post count in the same pass.
        indices = F.explode(
            F.array_append(sparse_indices("counts"), vectorizer.size)
        ).alias("slot")
        index_counts = counts_df.select(indices).groupBy("slot").count().toArrow()
        doc_counts = np.zeros(vectorizer.size + 1, dtype=np.int64)
        doc_counts[index_counts["slot"].to_numpy()] = index_counts["count"].to_numpy()
        doc_freq = doc_counts[:-1]
        n_posts = int(doc_counts[-1])
        idf = np.log((n_posts + 1) / (doc_freq + 1))
        return cls(replace(vectorizer, idf=idf), counts_df, n_posts)

    @property
    def vectors(self) -> DataFrame:
        """The stored columns and `features` vector of each post."""
        return self.vectorizer.weigh(self.counted)


def compute_bucket_stats(
    posts: DataFrame, rule: TermFilter, buckets: int = defaults.HASH_BUCKETS
) -> DataFrame:
    """Return term counts, document frequency and the top term for each non-empty hash bucket.

    Terms and buckets are counted together in a single scan of the posts that pass `rule`. Only
    the distinct terms are then rehashed to map each one to its bucket.
    """
    hashed_df = _hashed_counts(with_terms(posts, rule), buckets).select(
        F.col("terms").alias("term"), sparse_indices("counts").alias("used")
    )
    counts_df = (
        hashed_df.select(F.inline(F.arrays_zip("term", "used")))
        .groupingSets([["term"], ["used"]], "term", "used")
        .count()
        .filter(F.isnotnull("term") | F.isnotnull("used"))
        .withColumn("terms", F.array_compact(F.array("term")))
    )
    bucket = F.coalesce("used", F.get(sparse_indices("counts"), 0)).alias("bucket")
    occurrences = F.when(F.isnotnull("term"), F.col("count"))
    frequency_order = F.when(F.isnotnull("term"), F.struct(-F.col("count"), "term"))
    return (
        _hashed_counts(counts_df, buckets)
        .groupBy(bucket)
        .agg(
            F.count("term").alias("distinct_terms"),
            F.sum(occurrences).alias("occurrences"),
            F.sum(F.when(F.isnull("term"), F.col("count"))).alias("doc_freq"),
            F.min_by("term", frequency_order).alias("top_term"),
            (F.max(occurrences) / F.sum(occurrences)).alias("top_share"),
        )
    )
