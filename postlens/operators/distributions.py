"""How post counts are distributed within each interest.

Most measures start from the histogram of counts. It stays small however popular an interest is:
d different counts take at least d(d+1)/2 posts, so a trillion posts give under 1.5 million rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.joins import lookup_join
from postlens.sources.workspace import materialize

GroupMeasure = Callable[[pd.DataFrame], dict]
MemberMeasure = Callable[[pd.DataFrame], pd.DataFrame]

RELATIVE_SCORE_SCHEMA = "z_score double, percentile double"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def explode_interests(counted: DataFrame) -> DataFrame:
    """One row per element of `interests`, null and repeated ones included, with its `n_posts`."""
    return counted.select(
        "influencer_id", F.explode("interests").alias("interest"), "n_posts"
    )


def compute_histogram(mentions: DataFrame) -> DataFrame:
    """The `frequency` of each `n_posts` value within each interest."""
    return mentions.groupBy("interest", "n_posts").agg(F.count("*").alias("frequency"))


def compute_probability_distributions(mentions: DataFrame) -> DataFrame:
    """Per interest, its different `post_counts`, ascending, and their `probabilities`."""
    share = F.col("frequency") / F.sum("frequency").over(Window.partitionBy("interest"))
    lists = (
        compute_histogram(mentions)
        .withColumn("probability", share)
        .groupBy("interest")
        .agg(
            F.sum("frequency").alias("mentions"),
            F.sort_array(F.collect_list(F.struct("n_posts", "probability"))).alias(
                "bins"
            ),
        )
    )
    return lists.select(
        "interest",
        "mentions",
        F.col("bins.n_posts").alias("post_counts"),
        F.col("bins.probability").alias("probabilities"),
    )


def entropy(mentions: DataFrame) -> DataFrame:
    """`n_posts_entropy` per interest, in nats and without bias correction.

    With p = f / n, -sum(p ln p) equals (n ln n - sum(f ln f)) / n: two plain sums, and exactly 0
    for a single value.
    """
    frequency = F.col("frequency")
    total = F.sum(frequency)
    nats = (total * F.log(total) - F.sum(frequency * F.log(frequency))) / total
    return (
        compute_histogram(mentions)
        .groupBy("interest")
        .agg(nats.alias("n_posts_entropy"))
    )


def entropy_measure(bins: pd.DataFrame) -> dict:
    """The default group measure: the entropy of a histogram."""
    frequencies = bins["frequency"].to_numpy()
    shares = frequencies / frequencies.sum()
    return {"entropy": float(shares @ np.log(1 / shares))}


def standing_measure(bins: pd.DataFrame) -> pd.DataFrame:
    """The default member measure: a count's `z_score`, null if all are equal, and `percentile`."""
    counts = bins["n_posts"].to_numpy()
    frequencies = bins["frequency"].to_numpy()
    deviations = counts - np.average(counts, weights=frequencies)
    spread = np.sqrt(np.average(deviations**2, weights=frequencies))
    z_scores = deviations / spread if len(bins) > 1 else np.nan
    percentiles = frequencies.cumsum() / frequencies.sum()
    return pd.DataFrame({"z_score": z_scores, "percentile": percentiles})


def _collect_histograms(mentions: DataFrame) -> DataFrame:
    """One row per interest, with its `n_posts`, ascending, and their `frequency` as lists."""
    bins = F.sort_array(F.collect_list(F.struct("n_posts", "frequency"))).alias("bins")
    # Histograms are tiny but slow to measure, so their tasks are not left to be sized by bytes.
    return (
        compute_histogram(mentions)
        .repartition(mentions.sparkSession.sparkContext.defaultParallelism, "interest")
        .groupBy("interest")
        .agg(bins)
        .select("interest", "bins.n_posts", "bins.frequency")
    )


def with_group_measure(
    mentions: DataFrame,
    measure: GroupMeasure = entropy_measure,
    schema: str = "entropy double",
) -> DataFrame:
    """Run a calculation of your own on every interest and put its values beside each mention.

    `measure` returns one value for each column that `schema` declares. It receives the interest's
    histogram (`interest`, `n_posts` ascending, `frequency`) as a pandas frame. That says all there
    is to say about the group's counts, and fits in memory when the members would not.
    """

    def measure_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [
                measure(pd.DataFrame(group)) for group in batch.to_dict("records")
            ]
            yield pd.DataFrame(values, dtype=object).assign(interest=batch["interest"])

    mentions = materialize(mentions, "mentions")
    groups = _collect_histograms(mentions)
    measures = groups.mapInPandas(measure_groups, f"interest string, {schema}")
    return lookup_join(mentions, materialize(measures, "measures"), "interest")


def with_member_measure(
    mentions: DataFrame,
    measure: MemberMeasure = standing_measure,
    schema: str = RELATIVE_SCORE_SCHEMA,
) -> DataFrame:
    """Like `with_group_measure`, for a calculation whose results differ between the members.

    `measure` returns a frame with the columns that `schema` declares, and a row for each row of the
    histogram, in the same order. Every mention gets the row of its own `n_posts`.
    """

    def measure_bins(group: dict) -> pd.DataFrame:
        values = measure(pd.DataFrame(group))
        interest = group["interest"]
        if len(values) != len(group["n_posts"]):
            raise ValueError(
                f"The measure must return one row per count of {interest!r}."
            )
        return values.assign(interest=interest, n_posts=group["n_posts"])

    def measure_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat(map(measure_bins, batch.to_dict("records")))

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_bin", F.struct("interest", "n_posts"))

    mentions = materialize(mentions, "mentions")
    columns = f"interest string, n_posts bigint, {schema}"
    measures = keyed(_collect_histograms(mentions).mapInPandas(measure_groups, columns))
    measures = materialize(measures.drop("interest", "n_posts"), "measures")
    return lookup_join(keyed(mentions), measures, "_bin").drop("_bin")


def compute_approx_quantiles(mentions: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Per interest, exact count, mean and maximum, and quantiles from a mergeable sketch.

    Each quantile is a value that occurs, and its rank is off by at most 1/`accuracy` of the group.
    """
    summary = mentions.groupBy("interest").agg(
        F.count("*").alias("mentions"),
        F.avg("n_posts").alias("mean_posts"),
        F.max("n_posts").alias("max_posts"),
        F.percentile_approx("n_posts", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    named = {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    return summary.withColumns(named).drop("quantiles")
