"""Exact ROC curves and AUC, for any number of scorers in one pass.

Examples are first counted per distinct score. Cumulative sums are then computed in two stages:
in parallel within narrow score ranges (bands), and then across the band totals.
There are about 700 bands between 0 and 1, and 45,000 up to the largest 64-bit integer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BANDS_PER_LOG_UNIT = 1024


def _count_classes_by_score(
    examples: DataFrame, score: Column, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Count `positives` and `negatives` per distinct `score` and assign a non-decreasing `band`."""
    counts = examples.groupBy(*keys, score.alias("score")).agg(
        F.sum(weight * F.col("label")).alias("positives"),
        F.sum(weight * (1 - F.col("label"))).alias("negatives"),
    )
    signed_log = F.signum("score") * F.log1p(F.abs("score"))
    return counts.withColumn("band", F.floor(signed_log * _BANDS_PER_LOG_UNIT))


def _merge_score_groups(
    groups: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge ascending score groups, counting each positive and lower negative as concordant."""
    cum_negatives = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy(order_col)
    )
    n_concordant = F.col("wins") + F.col("positives").cast("double") * (
        cum_negatives - F.col("negatives")
    )
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    return groups.withColumn("wins", n_concordant).groupBy(*keys).agg(*totals)


def compute_roc_auc(
    scored: DataFrame, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and `auc` per group from `score` and `label`.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null unless both classes are present. The pairs are never enumerated.
    `weight` names a column holding the number of examples each row represents.
    """
    counts = _count_classes_by_score(
        scored, F.col("score"), keys, F.col(weight) if weight else F.lit(1)
    )
    n_pairs = F.col("positives").cast("double") * F.col("negatives")
    bands = _merge_score_groups(
        counts.withColumn("wins", n_pairs / 2), [*keys, "band"], "score"
    )
    return _merge_score_groups(bands, keys, "band").select(
        *keys,
        F.coalesce("positives", F.lit(0)).alias("n_positive"),
        F.coalesce("negatives", F.lit(0)).alias("n_negative"),
        F.try_divide("wins", n_pairs).alias("auc"),
    )


def compute_feature_aucs(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the univariate ROC AUC of numeric features. Always returns one row per `feature`."""
    scores = examples.unpivot("label", list(features), "feature", "score")
    names = examples.sparkSession.range(1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    aucs = names.join(compute_roc_auc(scores, ["feature"]), "feature", "left")
    return aucs.fillna({"n_positive": 0, "n_negative": 0})


def compute_roc_curve(scored: DataFrame) -> DataFrame:
    """Return one ROC point per distinct `score`, predicting positive at or above that `threshold`.

    `tpr` is null if there are no positives, and `fpr` is null if there are no negatives.
    """
    counts = _count_classes_by_score(scored, F.col("score"), [], F.lit(1))
    bands = counts.groupBy("band").agg(
        F.sum("positives").alias("p"), F.sum("negatives").alias("n")
    )
    desc_window = Window.orderBy(F.desc("band"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = bands.select(
        "band",
        (F.sum("p").over(desc_window) - F.col("p")).alias("positives_above"),
        (F.sum("n").over(desc_window) - F.col("n")).alias("negatives_above"),
        F.sum("p").over(full_window).alias("all_positives"),
        F.sum("n").over(full_window).alias("all_negatives"),
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("score"))
    true_positives = F.col("positives_above") + F.sum("positives").over(band_window)
    false_positives = F.col("negatives_above") + F.sum("negatives").over(band_window)
    return counts.join(offsets, "band").select(
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, F.col("all_positives")).alias("tpr"),
        F.try_divide(false_positives, F.col("all_negatives")).alias("fpr"),
    )


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted probabilities with outcomes in each non-empty, equal-width `score` bin.

    A calibrated model's `mean_score` is close to the `positive_rate`. `precision` and `recall` use
    the bin's `min_score` as an inclusive decision threshold.
    """
    min_score = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)) / bins
    bin_stats = scored.groupBy(min_score.alias("min_score")).agg(
        F.count("*").alias("n_rows"),
        F.sum("label").alias("n_positive"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("positive_rate"),
    )
    desc_window = Window.orderBy(F.desc("min_score"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("n_positive").over(desc_window)
    return bin_stats.select(
        "*",
        (true_positives / F.sum("n_rows").over(desc_window)).alias("precision"),
        F.try_divide(true_positives, F.sum("n_positive").over(full_window)).alias(
            "recall"
        ),
    ).orderBy("min_score")
