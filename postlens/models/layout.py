"""Deterministic partitioning for seeded MLlib fits, which depend on partitioning and row order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.workspace import checkpoint_preserving_order

MAX_ROWS_PER_TASK = 200_000

# Copies of a row are assigned to partitions in runs of at most this length.
_RUN_LENGTH = 1000


def task_count(n_rows: int, overhead_rows: float) -> int:
    """Choose a task count, given that each task's result costs as much as `overhead_rows` rows.

    The optimum grows with the square root of the row count until `MAX_ROWS_PER_TASK` applies.
    """
    return math.ceil(
        max(math.sqrt(n_rows / overhead_rows), n_rows / MAX_ROWS_PER_TASK, 1)
    )


def _repartition_by_content(df: DataFrame, tasks: int) -> DataFrame:
    return df.repartition(tasks, *df.columns).sortWithinPartitions(*df.columns)


def repartition_deterministically(df: DataFrame, tasks: int) -> DataFrame:
    """Partition and sort distinct rows by content, independent of input files and core count."""
    return checkpoint_preserving_order(_repartition_by_content(df, tasks))


def expand_and_repartition(weighted_df: DataFrame, tasks: int) -> DataFrame:
    """Like `repartition_deterministically`, but repeat each row `weight` times.

    Heavily duplicated rows are spread across partitions to avoid skew.
    """
    weight, start = F.col("weight"), F.col("start")
    run_offsets = F.sequence(F.lit(0), weight - 1, F.lit(_RUN_LENGTH))
    runs_df = weighted_df.withColumn("start", F.explode(run_offsets))
    copy_indices = F.sequence(F.lit(1), F.least(weight - start, F.lit(_RUN_LENGTH)))
    expanded_df = _repartition_by_content(runs_df, tasks).withColumn(
        "start", F.explode(copy_indices)
    )
    return checkpoint_preserving_order(expanded_df.drop("start", "weight"))
