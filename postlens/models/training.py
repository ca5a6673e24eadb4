"""Pre-aggregated training data shared by all classifiers.

The features (counts, day intervals and a category) have low cardinality, so a single aggregation
reduces the examples to far fewer weighted rows. Decision trees and regressions train on these rows
directly; random forests expand them again because they resample individual examples.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.arrays import array_literal
from postlens.operators.categories import CodeTable
from postlens.sources.workspace import create_local_dataframe, materialize

# Quantiles computed for each numeric feature, and their precision in bits.
_QUANTILE_LEVELS = [0.1, 0.5, 0.9]
_QUANTILE_BITS = 12


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric feature columns and optional unordered categorical column.

    Each category value seen in training, including null, gets its own feature index.
    """

    numeric: tuple[str, ...]
    category: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature column names."""
        return (*self.numeric, self.category) if self.category else self.numeric


BASIC_FEATURES = FeatureSet(("num_interests", "num_languages"))
INTEREST_FEATURES = FeatureSet(BASIC_FEATURES.numeric, "interest")
HISTORY_FEATURES = FeatureSet(
    (*BASIC_FEATURES.numeric, "time_from_last_post", "number_of_posts")
)
ALL_FEATURES = FeatureSet((*HISTORY_FEATURES.numeric, "age"), "interest")
RHYTHM_FEATURES = FeatureSet(
    (
        *HISTORY_FEATURES.numeric,
        "posts_7d",
        "posts_30d",
        "active_days",
        "active_target_weekdays",
        "mean_gap",
        "longest_gap",
        "current_streak",
    )
)


def count_examples(
    examples: DataFrame, features: FeatureSet, *group_cols: Column | str
) -> DataFrame:
    """Group examples by features and `label`, and materialize the counts as `weight`.

    Extra `group_cols`, such as a fold or day, let many training subsets share one aggregation.
    """
    counts_df = examples.groupBy(*group_cols, *features.columns, "label").agg(
        F.count("*").alias("weight")
    )
    return materialize(counts_df, "cells")


@dataclass(frozen=True)
class TrainingSet:
    """Weighted training rows, with quantiles and categories computed from those rows only."""

    features: FeatureSet
    cells: DataFrame
    n_cells: int
    n_examples: int
    quantiles: Mapping[str, Sequence[float]]
    categories: tuple[str, ...]

    @classmethod
    def of(cls, examples: DataFrame, features: FeatureSet) -> "TrainingSet":
        """Build a training set from raw examples. This is the only time training scans them."""
        return cls.of_cells(count_examples(examples, features), features)

    @classmethod
    def of_cells(cls, counts_df: DataFrame, features: FeatureSet) -> "TrainingSet":
        """Build a training set from any subset of the `count_examples` output."""
        counts_df = counts_df.select(*features.columns, "label", "weight")
        levels = array_literal(_QUANTILE_LEVELS, "double")
        n_rows, n_examples, *quantile_values = counts_df.agg(
            F.count("*"),
            F.sum("weight"),
            *(
                F.percentile(_reduce_precision(name), levels, F.col("weight"))
                for name in features.numeric
            ),
        ).first()
        if n_rows == 0:
            # MLlib rejects empty input. A single all-null negative example makes models predict 0.
            null_features = [None] * len(features.columns)
            counts_df = create_local_dataframe(
                counts_df.sparkSession,
                [(*null_features, 0, 1)],
                counts_df.schema.toDDL(),
            )
        quantiles = {
            name: values or [0.0] * len(_QUANTILE_LEVELS)
            for name, values in zip(features.numeric, quantile_values, strict=True)
        }
        categories = (
            _collect_categories(counts_df, features.category)
            if features.category
            else ()
        )
        return cls(features, counts_df, n_rows, n_examples or 0, quantiles, categories)

    def quantile(self, name: str, level: float) -> float:
        """Return a quantile of a numeric feature. `level` must be 0.1, 0.5 or 0.9."""
        return self.quantiles[name][_QUANTILE_LEVELS.index(level)]

    def filled(self, name: str) -> str:
        """Return a SQL expression that imputes nulls in a numeric feature with its median."""
        return f"coalesce(double({name}), {self.quantile(name, 0.5)!r}D)"


def _reduce_precision(name: str) -> Column:
    """Round to the leading bits to limit the distinct values `percentile` merges in one task."""
    value = F.col(name).cast("double")
    step = F.pow(2.0, F.floor(F.log2(F.abs(value))) - _QUANTILE_BITS)
    return F.coalesce(F.rint(F.try_divide(value, step)) * step, value)


def _collect_categories(counts_df: DataFrame, column: str) -> tuple[str, ...]:
    """Collect category values in index order. Like a vocabulary, they are part of the model."""
    codes = CodeTable.fit(counts_df, column, weight="weight").codes.dropna().toArrow()
    return tuple(codes.sort_by(f"{column}_index")[column].to_pylist())
