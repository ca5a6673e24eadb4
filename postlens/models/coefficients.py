"""Logistic regression coefficients for interpreting the label, fitted to convergence."""

import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.models.classifiers import fit_logistic
from postlens.models.training import TrainingSet
from postlens.sources.workspace import create_local_dataframe

# Replaces the infinite intercept produced when all examples belong to one class.
_SATURATED_LOG_ODDS = 30.0

# An example is an outlier if any feature exceeds its typical magnitude by this factor.
_OUTLIER_FACTOR = 1000

# A loss this small counts as a perfect prediction.
_LOSS_EPSILON = 1e-9


def _fit_maximum_likelihood(training: TrainingSet) -> dict[str, float]:
    model = fit_logistic(
        training, penalty=0.0, log_scale=False, tolerance=1e-11
    ).predictor
    slopes = zip(
        training.features.numeric, model.coefficients.toArray().tolist(), strict=True
    )
    intercept = model.intercept
    if math.isinf(intercept):
        intercept = math.copysign(_SATURATED_LOG_ODDS, intercept)
    return dict(slopes, intercept=intercept)


def _log_loss(training: TrainingSet, coefficients: Mapping[str, float]) -> Column:
    log_odds = F.lit(coefficients["intercept"])
    for name in training.features.numeric:
        log_odds += F.expr(training.filled(name)) * coefficients[name]
    neg_margin = log_odds * (1 - 2 * F.col("label"))
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))


def _is_inlier(training: TrainingSet) -> Column:
    in_range = F.lit(True)
    for name in training.features.numeric:
        scale = max(
            abs(training.quantile(name, 0.1)), abs(training.quantile(name, 0.9)), 1
        )
        in_range &= F.abs(F.expr(training.filled(name))) <= _OUTLIER_FACTOR * scale
    return in_range


def logistic_coefficients(training: TrainingSet) -> DataFrame:
    """Fit an unregularized logistic regression on the unscaled numeric features of all examples.

    Returns one row per `feature` and one for the intercept, with the model's mean `log_loss`.

    MLlib scales features by their standard deviation, so one account with billions of posts hides
    that feature from its optimizer. Such outliers are included only if the model does not already
    predict them perfectly. The result is exact: zero-loss examples cannot change the optimum.
    """
    is_included = _is_inlier(training)
    while True:
        coefficients = _fit_maximum_likelihood(
            replace(training, cells=training.cells.filter(is_included))
        )
        loss = _log_loss(training, coefficients)
        is_mispredicted = ~is_included & (loss > _LOSS_EPSILON)
        totals_df = training.cells.agg(
            F.sum(loss * F.col("weight")), F.count_if(is_mispredicted)
        )
        total_loss, n_mispredicted = totals_df.first()
        if n_mispredicted == 0:
            break
        is_included |= is_mispredicted

    log_loss = total_loss / training.n_examples if training.n_examples else None
    return create_local_dataframe(
        training.cells.sparkSession,
        [
            (*coefficient, training.n_examples, log_loss)
            for coefficient in coefficients.items()
        ],
        "feature string, coefficient double, n_rows bigint, log_loss double",
    )
