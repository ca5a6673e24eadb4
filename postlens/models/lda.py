"""Online LDA that runs each iteration as one aggregation over the stored term counts.

MLlib runs inference one post at a time, allocating a random generator and many small matrices for
each, and caches all vectors per fit. Here tasks process whole batches and nothing is cached. The
parameters, sampling and updates match MLlib's `LDA`, so a seed gives the same model in both.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.vectors import sparse_indices, sparse_values
from postlens.models.batches import SparseBatch
from postlens.models.mixes import TopicInferencer, compute_term_affinity
from postlens.models.vectorizer import Corpus

# Topic distributions are initialized from a gamma distribution with this shape and mean 1.
_INIT_GAMMA_SHAPE = 100.0

# Tasks emit partial sums in chunks of this many values, which are shuffled and summed by chunk.
_CHUNK_CELLS = 16_384
_CHUNK_SCHEMA = "piece bigint, task bigint, sums binary"

# Approximate size in bytes of each inference batch of sampled posts.
_BATCH_BYTES = 8 * 2**20


def init_random_model(spark: SparkSession, lda: LDA, n_terms: int) -> LocalLDAModel:
    """Return the randomly initialized, untrained model that a fit starts from."""
    zeros = array_to_vector(F.array_repeat(F.col("id").cast("double"), n_terms))
    dummy_df = spark.range(1, numPartitions=1).select(zeros.alias("features"))
    return lda.fit(dummy_df, {lda.maxIter: 0})


def _init_topic_distributions(
    spark: SparkSession, seed: int, n_seeds: int, n_topics: int
) -> np.ndarray:
    """Reproduce MLlib's initial per-post topic distributions for consecutive seeds."""
    mersenne_twister = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    rand_basis = spark._jvm.breeze.stats.distributions.RandBasis
    gamma = spark._jvm.breeze.stats.distributions.Gamma
    rng = mersenne_twister(0)
    # Pass each seed as two 32-bit words, since a small value would select the `int` overload.
    seed_array = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    sampler = gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, rand_basis(rng))
    distributions = []
    for seed_words in (
        (seed + np.arange(n_seeds)).astype(">i8").view(">i4").reshape(-1, 2).tolist()
    ):
        seed_array[0], seed_array[1] = seed_words
        rng.setSeed(seed_array)
        distributions.append(sampler.sample(n_topics).mkString(" ").split())
    return np.array(distributions, float)


def _apply_tf_idf(posts: SparseBatch, idf: np.ndarray | None) -> SparseBatch:
    """Apply the same weighting as `Vectorizer.weigh` without building a vector object per post."""
    if idf is None:
        return posts
    values = posts.values * idf.take(posts.indices)
    norms = np.sqrt(posts.row_sums(values**2))
    return posts._replace(
        values=values / posts.per_entry(np.where(norms > 0, norms, 1))
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches so that inference blocks are fuller and need less padding."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _sum_chunks(pieces: pa.Table) -> pa.Table:
    """Sum one chunk across all tasks, in task order so that rounding is deterministic."""
    pieces = pieces.sort_by("task")
    sums = sum(
        np.frombuffer(partial_sums.as_buffer()) for partial_sums in pieces["sums"]
    )
    return pa.table(pieces.slice(0, 1).to_pydict() | {"sums": [sums.tobytes()]})


def _expected_counts(
    sample_df: DataFrame,
    idf: np.ndarray | None,
    topics: np.ndarray,
    prior: float,
    initial_gammas: np.ndarray,
) -> np.ndarray:
    """Compute the expected topic-term counts in one pass over the sampled posts."""
    broadcast = sample_df.sparkSession.sparkContext.broadcast(
        (idf, compute_term_affinity(topics), initial_gammas)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_weights, affinity, partition_gammas = broadcast.value
        partition_id = TaskContext.get().partitionId()
        inferencer = TopicInferencer(affinity, prior, partition_gammas[partition_id])
        totals = np.zeros(affinity.shape)
        for batch in _coalesce_batches(batches):
            # Deduplicate so that inference runs only once for a post sampled several times.
            _, first_indices, sample_counts = np.unique(
                batch["post"], return_index=True, return_counts=True
            )
            unique_batch = batch.take(first_indices)
            posts = _apply_tf_idf(
                SparseBatch.of(unique_batch["indices"], unique_batch["values"]),
                term_weights,
            )
            for sums, entry_counts in zip(
                totals, inferencer.share_out(posts, sample_counts), strict=True
            ):
                sums += np.bincount(posts.indices, entry_counts, len(sums))
        split_points = range(_CHUNK_CELLS, totals.size, _CHUNK_CELLS)
        for chunk_id, sums in enumerate(np.split(totals.ravel(), split_points)):
            row = {"piece": chunk_id, "task": partition_id, "sums": sums.tobytes()}
            yield pa.RecordBatch.from_pylist([row])

    try:
        grouped_chunks = sample_df.mapInArrow(
            aggregate_partition, _CHUNK_SCHEMA
        ).groupBy("piece")
        summed_chunks = (
            grouped_chunks.applyInArrow(_sum_chunks, _CHUNK_SCHEMA)
            .toArrow()
            .sort_by("piece")
        )
    finally:
        broadcast.destroy()
    return np.frombuffer(b"".join(summed_chunks["sums"].to_pylist())).reshape(
        topics.shape
    )


def _to_mllib_model(spark: SparkSession, lda: LDA, topics: np.ndarray) -> LocalLDAModel:
    """Build an MLlib model from `topics` in the JVM, since PySpark has no such constructor."""
    n_topics, n_terms = topics.shape
    matrix = _py2java(
        spark.sparkContext, DenseMatrix(n_terms, n_topics, topics.ravel())
    )
    priors = _py2java(
        spark.sparkContext, DenseVector(lda.getDocConcentration() * n_topics)
    )
    jvm = spark._jvm.org.apache.spark
    term_prior = lda.getTopicConcentration()
    mllib_model = jvm.mllib.clustering.LocalLDAModel(
        matrix, priors, term_prior, _INIT_GAMMA_SHAPE
    )
    java_model = jvm.ml.clustering.LocalLDAModel(
        lda.uid, n_terms, mllib_model, spark._jsparkSession
    )
    model = lda._copyValues(LocalLDAModel(java_model))
    model._transfer_params_to_java()
    return model


def fit_lda(lda: LDA, corpus: Corpus) -> LocalLDAModel:
    """Fit the same model as `lda.fit(corpus.vectors)`, assuming fixed, symmetric priors.

    Sampling depends on partitioning and row order, so both must be fixed for the corpus.
    """
    spark = corpus.counted.sparkSession
    vectorizer = corpus.vectorizer
    fraction, (prior,) = lda.getSubsamplingRate(), lda.getDocConcentration()
    scale = corpus.n_posts / math.ceil(fraction * corpus.n_posts)
    posts = corpus.counted.select(
        F.monotonically_increasing_id().alias("post"),
        sparse_indices("counts").alias("indices"),
        sparse_values("counts").alias("values"),
    )
    n_partitions = posts.rdd.getNumPartitions()
    topics = init_random_model(spark, lda, vectorizer.size).topicsMatrix().toArray().T
    steps = 0
    seed_rng = spark._jvm.java.util.Random(lda.getSeed())
    seed_rng.nextLong()  # Skip the seed consumed by random initialization.
    for _ in range(lda.getMaxIter()):
        sample_df = posts.sample(True, fraction, seed_rng.nextLong())
        if sample_df.isEmpty():
            continue
        steps += 1
        initial_gammas = _init_topic_distributions(
            spark, seed_rng.nextLong(), n_partitions, len(topics)
        )
        counts = _expected_counts(
            sample_df, vectorizer.idf, topics, prior, initial_gammas
        )
        if counts.any():
            rate = (lda.getLearningOffset() + steps) ** -lda.getLearningDecay()
            topics = (1 - rate) * topics + rate * (
                counts * scale + lda.getTopicConcentration()
            )
    return _to_mllib_model(spark, lda, topics)


def with_dominant_topic(vectors: DataFrame, model: LocalLDAModel) -> DataFrame:
    """Add `dominant_topic` and `topic_probability`, inferred from sparse `features`.

    Ties go to the lowest topic index. The UDF returns only these two values, not the full
    distribution. Both are 0 for a zero vector.
    """
    spark = vectors.sparkSession
    seed = model._java_obj.oldLocalModel().seed()
    (initial_gamma,) = _init_topic_distributions(spark, seed, 1, model.getK())
    prior = float(model.estimatedDocConcentration()[0])
    inferencer = TopicInferencer(
        compute_term_affinity(model.topicsMatrix().toArray().T), prior, initial_gamma
    )
    field_names = ["dominant_topic", "topic_probability"]

    @F.arrow_udf("struct<dominant_topic: int, topic_probability: double>")
    def infer_dominant_topic(indices: pa.Array, values: pa.Array) -> pa.Array:
        gammas = inferencer.mixes(SparseBatch.of(indices, values))
        totals = sum(gammas)
        probability = gammas.max(axis=0) / np.where(totals > 0, totals, 1)
        topic = gammas.argmax(axis=0).astype(np.int32)
        return pa.StructArray.from_arrays([topic, probability], field_names)

    prediction = infer_dominant_topic(
        sparse_indices("features"), sparse_values("features")
    )
    fields = {name: F.col("_likeliest")[name] for name in field_names}
    return (
        vectors.withColumn("_likeliest", prediction)
        .withColumns(fields)
        .drop("_likeliest")
    )
