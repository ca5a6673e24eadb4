"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams of the
full text. An SVM for two related languages can focus on the features that distinguish them, and no
SVM is needed for pairs of languages from different families.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.draws import seeded_hash
from postlens.llm.batches import build_list_array, map_slices, utf8_bytes
from postlens.llm.rows import pack_rows, unpack_rows
from postlens.llm.svm import fit_calibrated_svm
from postlens.models.batches import SparseBatch
from postlens.operators.joins import lookup_join
from postlens.operators.ranking import get_top_n_per_group
from postlens.sources.workspace import create_local_dataframe, materialize

UNDETERMINED = "und"

# Language families, by ISO 639-1 code. Each unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

NGRAM_LENGTHS = (2, 3, 4)
_FEATURE_BITS = 13
N_FEATURES = 2**_FEATURE_BITS

# One bitmask per n-gram length, used to extract the n-gram from a four-byte window.
_NGRAM_MASKS = np.array([[256**length - 1] for length in NGRAM_LENGTHS], np.uint32)

# Process long texts in chunks so that the hashes fit in the CPU cache.
_WINDOWS_PER_PART = 2**15

# Keep slices small because their features are held in a dense matrix.
_SLICE_ROWS = 256

_SPARSE_FEATURES = "grams array<int>, values array<float>"

# Level key of the family classifier.
_TOP_LEVEL = ""


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's n-gram frequencies as a unit vector.

    Texts are lowercased, and non-letter ASCII characters are treated as spaces.
    """
    padded = pc.binary_join_element_wise(
        "", texts.fill_null("").cast(pa.string()), "  ", " "
    )
    content, offsets = utf8_bytes(pc.utf8_lower(padded))
    is_letter = (content >= 0x80) | ((content >= ord("a")) & (content <= ord("z")))
    content = np.maximum(content * is_letter, np.uint8(ord(" ")))
    # N-grams start at or just before a letter; padding stops them from crossing text boundaries.
    is_start = is_letter[:-3] | is_letter[1:-2]
    windows = np.ndarray(len(content) - 3, "<u4", content, strides=(1,))
    counts = np.empty((len(texts), N_FEATURES), np.float32)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        counts[row] = _count_ngrams(windows[start:end][is_start[start:end]])
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _count_ngrams(windows: np.ndarray) -> np.ndarray:
    """Hash the n-grams at the start of each window and return the count per feature."""
    if len(windows) > _WINDOWS_PER_PART:
        return sum(map(_count_ngrams, np.array_split(windows, 2)))
    hashes = windows & _NGRAM_MASKS
    hashes *= np.uint32(0x9E3779B1)
    hashes >>= 32 - _FEATURE_BITS
    return np.bincount(hashes.ravel(), minlength=N_FEATURES)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A one-vs-one linear classifier over the class labels in `rivals`.

    `machines` has one weight row per class pair, in order. A positive margin favours the first.
    """

    rivals: list[str]
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and probability of the class with the most pairwise votes, per row.

        Ties are broken by highest probability, then by lowest index.
        """
        n_classes = len(self.rivals)
        first, second = np.triu_indices(n_classes, 1)
        margins = np.zeros((len(features), n_classes, n_classes))
        margins[:, first, second] = features @ self.machines.T
        margins[:, second, first] = -margins[:, first, second]
        probs = np.exp(-np.logaddexp.reduce(-margins, axis=2))
        predictions = ((margins > 0).sum(axis=2) + probs).argmax(axis=1)
        return predictions, probs[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifiers to a new Parquet directory, with the family classifier first."""
        classifiers = enumerate([self.families, *self.languages])
        rows = [(index, clf.rivals, clf.machines.ravel()) for index, clf in classifiers]
        schema = "number int, rivals array<string>, machines array<double>"
        create_local_dataframe(spark, rows, schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        families, *languages = (
            OneVsOneClassifier(row.rivals, np.reshape(row.machines, (-1, N_FEATURES)))
            for row in sorted(spark.read.parquet(path).collect())
        )
        return cls(families, languages)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, the product of the family and language probabilities.

        Uses only `text`, without truncation. Null texts and texts without letters get `und` with
        score 0, as do all texts if the model is empty. Duplicate rows get the same prediction.
        Other columns are preserved unless their names match an output column.
        """
        prediction = map_slices(
            self._guess, "text", "lang_pred string, score double", _SLICE_ROWS
        )
        predictions = pack_rows(docs, prediction.alias("guess")).select(
            "row", "guess.*"
        )
        return unpack_rows(predictions, "lang_pred", "score")

    def _guess(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            has_letter = has_letter.to_numpy(zero_copy_only=False)
            features = extract_ngram_features(texts)
            family_ids, family_probs = self.families.decide(features)
            for family_id, classifier in enumerate(self.languages):
                mask = has_letter & (family_ids == family_id)
                language_ids, language_probs = classifier.decide(features[mask])
                labels[mask] = np.array(classifier.rivals, object)[language_ids]
                scores[mask] = family_probs[mask] * language_probs
        fields = [pa.array(labels, pa.string()), scores]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def fit_language_classifier(
    docs: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    max_examples: int = 1500,
    cost: float = 1.0,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, fitting the pairwise SVMs in parallel.

    Each SVM uses a random sample of at most `max_examples` distinct texts per class; a family is
    sampled evenly across its languages. Rows with no label or no letters are ignored, and a text
    with conflicting labels uses its most frequent one. `cost` is the SVM penalty parameter C,
    which trades off training errors against margin width.
    """
    examples = _sample_examples(docs, max_examples, seed)
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    members: dict[str, list[str]] = {}
    for (language,) in sorted(examples.select("lang").distinct().collect()):
        members.setdefault(family_by_lang.get(language, f"only {language}"), []).append(
            language
        )

    hierarchy = {_TOP_LEVEL: members}
    hierarchy |= {
        family: {code: [code] for code in codes} for family, codes in members.items()
    }
    assignments = [
        (level, pair_id, language, sign, max(max_examples // len(class_languages), 1))
        for level, classes in hierarchy.items()
        for pair_id, pair in enumerate(combinations(classes.values(), 2))
        for sign, class_languages in zip((1, -1), pair, strict=True)
        for language in class_languages
    ]
    schema = "level string, duel int, lang string, sign int, quota int"
    assignments = create_local_dataframe(docs.sparkSession, assignments, schema)

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("position", "ascending"), ("lang", "ascending")])
        vectors = SparseBatch.of(
            rows["grams"].combine_chunks(), rows["values"].combine_chunks()
        )
        weights = fit_calibrated_svm(vectors, rows["sign"].to_numpy(), N_FEATURES, cost)
        return rows.select(["level", "duel"])[:1].append_column(
            "weights", pa.array([weights])
        )

    svms = (
        examples.join(F.broadcast(assignments), "lang")
        .filter(F.col("position") <= F.col("quota"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "level", "duel")
        .groupBy("level", "duel")
        .applyInArrow(train, "level string, duel int, weights array<double>")
        .toArrow()
        .sort_by("duel")
    )

    def build_classifier(level: str) -> OneVsOneClassifier:
        coefs = pc.list_flatten(svms.filter(pc.field("level") == level)["weights"])
        return OneVsOneClassifier(
            list(hierarchy[level]), coefs.to_numpy().reshape(-1, N_FEATURES)
        )

    return LanguageModel(
        build_classifier(_TOP_LEVEL), [build_classifier(name) for name in members]
    )


def _sample_examples(docs: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to `limit` texts per language and return their features and sample `position`.

    Sampling operates on hashes, so only the selected texts are shuffled. Feature vectors are
    bounded in size regardless of text length.
    """
    valid_docs = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        "lang", "text", seeded_hash("text", seed, "language examples").alias("draw")
    )
    text_hashes = valid_docs.groupBy("draw", "lang").count().groupBy("draw")
    text_hashes = text_hashes.agg(
        F.max_by("lang", F.struct("count", "lang")).alias("lang")
    )
    text_hashes = materialize(text_hashes, "text_hashes")
    # Prefilter so that each language's ranking task gets only about the 2 * limit lowest hashes.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = lookup_join(text_hashes, text_hashes.groupBy("lang").count(), "lang")
    candidates = candidates.filter(approx_rank < 2 * limit + 100).drop("count")
    sample = materialize(
        get_top_n_per_group(candidates, ["lang"], ["draw"], limit), "drawn_texts"
    )
    texts = lookup_join(valid_docs.drop("lang"), sample, "draw")
    features = map_slices(_sparse_features, "text", _SPARSE_FEATURES, _SLICE_ROWS)
    examples = (
        texts.select("lang", "position", "text")
        .distinct()
        .withColumn("features", features)
    )
    return materialize(
        examples.select("lang", "position", "features.*"), "language_examples"
    )


def _sparse_features(texts: pa.Array) -> pa.Array:
    features = extract_ngram_features(texts)
    is_nonzero = features > 0
    lengths = is_nonzero.sum(axis=1)
    indices = is_nonzero.nonzero()[1].astype(np.int32)
    fields = [
        build_list_array(lengths, indices),
        build_list_array(lengths, features[is_nonzero]),
    ]
    return pa.StructArray.from_arrays(fields, ["grams", "values"])
