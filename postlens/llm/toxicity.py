"""k-nearest-neighbour toxicity scoring, with the neighbouring labelled examples as evidence.

Over the full vocabulary, cosine similarity mostly reflects a shared language and topic. The
vectors here therefore have one dimension per term associated with toxic examples, plus a single
down-weighted dimension for all other words. Similar texts use the same insults at similar rates.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.draws import uniform_hash
from postlens.llm.batches import build_list_array, map_slices, lengths_to_offsets
from postlens.llm.block_max import BlockMaxIndex, take_vectors
from postlens.llm.calibration import Sigmoid
from postlens.llm.leaders import TopKResults
from postlens.llm.lexicon import OTHER_WORDS, Lexicon, select_lexicon
from postlens.llm.rows import pack_rows, unpack_rows
from postlens.llm.shingles import N_MINHASHES, compute_signatures
from postlens.models.batches import SparseBatch
from postlens.sources.workspace import create_local_dataframe, materialize

THRESHOLD = 0.7

# Added to every distance so that an exact match does not receive all of the vote weight.
_SMOOTHING = 0.02

# MinHashes (of five-word shingles) per LSH band. Examples that share a band are near-duplicates.
_BAND_SIZE = 5

_EVIDENCE_TYPE = (
    "array<struct<doc_id bigint, cosine double, toxic double, weight double>>"
)
_SETTINGS_SCHEMA = "terms array<string>, term_weights array<double>, k int, slope double, intercept double"


@dataclass(frozen=True)
class Examples:
    """Indexed examples. Identical vectors share one entry, identified by their smallest doc_id."""

    index: BlockMaxIndex
    doc_ids: np.ndarray
    sizes: np.ndarray
    n_toxic: np.ndarray

    def to_table(self) -> pa.Table:
        """Return one row per entry: doc_id, size, n_toxic, and the vector's terms and weights."""
        lengths, terms, weights = self.index.vectors()
        vectors = {
            "terms": build_list_array(lengths, terms),
            "weights": build_list_array(lengths, weights),
        }
        counts = {"size": self.sizes, "n_toxic": self.n_toxic}
        return pa.table({"doc_id": self.doc_ids, **counts, **vectors})

    @classmethod
    def from_table(cls, table: pa.Table) -> "Examples":
        """Rebuild the index from the output of `to_table`, preserving row order."""
        vectors = SparseBatch.of(
            *(table[name].combine_chunks() for name in ("terms", "weights"))
        )
        columns = (table[name].to_numpy() for name in ("doc_id", "size", "n_toxic"))
        return cls(BlockMaxIndex(vectors), *columns)

    def tallies(self, neighbours: TopKResults) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and toxic example counts at each position of a search result."""
        sizes, n_toxic = np.zeros((2, *neighbours.ids.shape))
        entry_ids = neighbours.ids[neighbours.filled]
        sizes[neighbours.filled], n_toxic[neighbours.filled] = (
            self.sizes[entry_ids],
            self.n_toxic[entry_ids],
        )
        return sizes, n_toxic


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by `fit_toxicity`. It is shipped to the tasks, so scoring needs no shuffle."""

    lexicon: Lexicon
    term_weights: np.ndarray
    examples: Examples
    k: int
    calibration: Sigmoid

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new `folder` as the Parquet tables `examples` and `settings`."""
        examples = self.examples.to_table()
        examples = examples.append_column("entry", pa.array(np.arange(len(examples))))
        spark.createDataFrame(examples).write.parquet(f"{folder}/examples")
        settings = (self.lexicon.terms, self.term_weights, self.k, *self.calibration)
        create_local_dataframe(spark, [settings], _SETTINGS_SCHEMA).write.parquet(
            f"{folder}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a model written by `save`. It keeps the IDF weights of the training corpus."""
        terms, weights, k, *sigmoid_params = spark.read.parquet(
            f"{folder}/settings"
        ).first()
        table = spark.read.parquet(f"{folder}/examples").toArrow().sort_by("entry")
        examples = Examples.from_table(table)
        return cls(
            Lexicon(terms), np.array(weights), examples, k, Sigmoid(*sigmoid_params)
        )

    def vectors(self, texts: pa.Array) -> SparseBatch:
        """Return the L2-normalised TF-IDF vector of each full text."""
        return _tf_idf(self.lexicon.count(texts), self.term_weights)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score` (0 to 1), `predicted` (1 if score >= `threshold`) and `evidence` to each row.

        `evidence` lists the voting entries, nearest first, with their `doc_id`, `cosine`, fraction
        of `toxic` labels and vote `weight`. Only `text` is read, so duplicate rows get the same
        score. Text that is null or has no words gets no evidence and is scored as having no toxic
        votes. Other columns are preserved unless their names collide with an output column.
        """
        verdict = map_slices(
            self._judge, "text", f"score double, evidence {_EVIDENCE_TYPE}"
        )
        scored = pack_rows(docs, verdict.alias("verdict")).select("row", "verdict.*")
        scored = scored.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )
        return unpack_rows(scored, "score", "predicted", "evidence")

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        scored = self.score(pack_rows(docs, "text"), threshold)
        return unpack_rows(scored.filter(F.col("predicted") == 0))

    def _judge(self, texts: pa.Array) -> pa.Array:
        vectors = self.vectors(texts)
        unique_indices, inverse = _deduplicate_vectors(vectors)
        neighbours = self.examples.index.search(
            take_vectors(vectors, unique_indices), self.k
        )
        weights, toxic_rates = _compute_knn_votes(
            neighbours.scores, *self.examples.tallies(neighbours), self.k
        )
        has_vote = weights > 0
        neighbour_ids = self.examples.doc_ids[neighbours.ids[has_vote]]
        evidence = pa.StructArray.from_arrays(
            [
                neighbour_ids,
                neighbours.scores[has_vote],
                toxic_rates[has_vote],
                weights[has_vote],
            ],
            ["doc_id", "cosine", "toxic", "weight"],
        )
        scores = self.calibration((weights * toxic_rates).sum(axis=1))
        fields = [scores, build_list_array(has_vote.sum(axis=1), evidence)]
        return pa.StructArray.from_arrays(fields, ["score", "evidence"]).take(inverse)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 20,
    max_examples: int = 100_000,
    max_terms: int = 4096,
    min_z_score: float = 4.5,
    other_words_weight: float = 0.25,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a calibrated k-NN toxicity model on the labelled `docs` (doc_id, text).

    `labels` has `doc_id` and `toxic`. Null labels and labels without a document are ignored;
    conflicting labels resolve to toxic. A random sample of at most `max_examples` labelled
    documents is indexed. The same sample, without duplicates and near-duplicates, is used for term
    selection (see `select_lexicon`). Document frequencies come from all of `docs`. Votes of the `k`
    nearest examples are weighted by inverse squared cosine distance; examples tied at the cutoff
    share the remaining votes. The score is calibrated on leave-one-out votes. If there are no toxic
    examples, no score exceeds 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sample = _sample_labels(docs, labels, max_examples, seed)
    deduplicated = _drop_near_duplicates(docs, sample, seed)
    base_rate = deduplicated.agg(F.avg("label")).first()[0] or 0.0
    labelled = docs.join(F.broadcast(deduplicated), "doc_id")
    lexicon = select_lexicon(labelled, base_rate, max_terms, min_z_score)

    nested_counts = docs.select("doc_id", lexicon.counts_of("text").alias("counted"))
    term_counts = materialize(
        nested_counts.select("doc_id", "counted.*"), "term_counts"
    )
    term_weights = _compute_idf(term_counts, len(lexicon))
    term_weights[OTHER_WORDS] *= other_words_weight

    table = (
        term_counts.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct("terms", "counts")).alias("counted"))
        .select("doc_id", "label", "counted.*")
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids, toxic_labels, terms, frequencies = (
        column.combine_chunks() for column in table.columns
    )
    vectors = _tf_idf(SparseBatch.of(terms, frequencies), term_weights)
    unique_indices, entry_ids = _deduplicate_vectors(vectors)
    vectors = take_vectors(vectors, unique_indices)
    sizes = np.bincount(entry_ids)
    n_toxic = np.bincount(entry_ids, toxic_labels.to_numpy())
    examples = Examples(
        BlockMaxIndex(vectors), doc_ids.to_numpy()[unique_indices], sizes, n_toxic
    )
    return ToxicityModel(
        lexicon, term_weights, examples, k, _calibrate(examples, vectors, k)
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample at most `limit` (doc_id, label) rows."""
    valid_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    valid_labels = materialize(valid_labels, "labels")
    # Pre-sample so the task that merges each partition's top rows gets only about 2 * limit rows.
    sample_key = uniform_hash("doc_id", seed, "toxicity examples")
    presampled = valid_labels.filter(sample_key * valid_labels.count() < 2 * limit)
    return materialize(
        presampled.orderBy(sample_key, "doc_id").limit(limit), "examples"
    )


def _drop_near_duplicates(docs: DataFrame, sample: DataFrame, seed: int) -> DataFrame:
    """Keep the rows of `sample` that share no LSH band with a lower doc_id of the same label.

    Otherwise every word in a heavily duplicated toxic text would appear to indicate toxicity.
    """
    signatures = compute_signatures(
        docs.join(F.broadcast(sample), "doc_id"), width=5, seed=seed
    )
    band_starts = range(1, N_MINHASHES - _BAND_SIZE + 2, _BAND_SIZE)
    bands = F.array(
        *(
            F.xxhash64(F.lit(n), F.slice("minhashes", n, _BAND_SIZE))
            for n in band_starts
        )
    )
    first_per_band = (
        signatures.join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", F.explode(bands).alias("band"))
        .groupBy("label", "band")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    deduplicated = (
        first_per_band.groupBy("doc_id", "label")
        .count()
        .filter(F.col("count") >= len(band_starts))
    )
    return materialize(deduplicated.drop("count"), "original_examples")


def _compute_idf(term_counts: DataFrame, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms)
    for term, n_docs in (
        term_counts.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = n_docs
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_frequencies))


def _tf_idf(counts: SparseBatch, term_weights: np.ndarray) -> SparseBatch:
    """Compute L2-normalised TF-IDF vectors with square-root term frequencies.

    The square root dampens repeated terms and leaves the vector unchanged if its text is doubled.
    """
    weights = np.sqrt(counts.values) * term_weights[counts.indices]
    return counts._replace(
        values=weights / counts.per_entry(np.sqrt(counts.row_sums(weights**2)))
    )


def _deduplicate_vectors(vectors: SparseBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct vector and the inverse indices, as in `np.unique`.

    Distinct vectors are sorted by terms and then by weights, so similar vectors are adjacent.
    """
    terms = vectors.indices.tolist()
    weights = vectors.values.tolist()
    keys = np.fromiter(
        (
            (terms[a:b], weights[a:b])
            for a, b in pairwise(lengths_to_offsets(vectors.lengths).tolist())
        ),
        dtype=object,
    )
    return np.unique(keys, return_index=True, return_inverse=True)[1:]


def _compute_knn_votes(
    cosines: np.ndarray, sizes: np.ndarray, n_toxic: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's normalised k-NN vote weight and its fraction of toxic labels."""
    n_votes = np.clip(k - (sizes.cumsum(axis=1) - sizes), 0, sizes)
    weights = n_votes / (1 - cosines + _SMOOTHING) ** 2
    totals = weights.sum(axis=1, keepdims=True)
    return weights / np.where(totals > 0, totals, 1), n_toxic / np.maximum(sizes, 1)


def _calibrate(examples: Examples, vectors: SparseBatch, k: int) -> Sigmoid:
    """Fit a sigmoid that maps leave-one-out k-NN votes to the probability of a toxic label."""
    vote_shares = np.zeros((2, vectors.size))
    for entry_ids in np.array_split(np.arange(vectors.size), vectors.size // 1024 + 1):
        neighbours = examples.index.search(take_vectors(vectors, entry_ids), k + 1)
        sizes, n_toxic = examples.tallies(neighbours)
        is_self = neighbours.ids == entry_ids[:, None]
        for label in (0, 1):
            weights, toxic_rates = _compute_knn_votes(
                neighbours.scores, sizes - is_self, n_toxic - label * is_self, k
            )
            vote_shares[label, entry_ids] = (weights * toxic_rates).sum(axis=1)
    zeros = np.zeros(vectors.size)
    positives = np.concatenate((zeros, examples.n_toxic))
    negatives = np.concatenate((examples.sizes - examples.n_toxic, zeros))
    return Sigmoid.fit(vote_shares.ravel(), positives, negatives)
