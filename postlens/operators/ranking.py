"""Distributed ranking that avoids sorting a whole table or a large group in one task.

Every function adds a 1-based `position` column. The sort order must have no ties.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.arrays import array_literal
from postlens.sources.workspace import materialize

Order = Sequence[Column | str]

# Up to this limit, a single task can merge the top rows of all partitions.
SMALL_LIMIT = 2000

# `monotonically_increasing_id` stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: Order) -> DataFrame:
    """Assign consecutive row numbers in the given order.

    Rows are range-partitioned, sorted and numbered within each partition, then materialized to
    freeze the sampled range boundaries. Per-partition row counts give the offsets to add.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized = materialize(
        ordered.withColumn("_id", F.monotonically_increasing_id()), "sorted"
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(array_literal(list(offsets), "bigint"), partition_id)
    return materialized.withColumn(
        "position", offset + F.col("_id") % 2**_ROW_BITS
    ).drop("_id")


def get_top_n(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows in the given order."""
    if limit > SMALL_LIMIT:
        top_rows = number_rows(df, order).filter(F.col("position") <= limit)
        return top_rows.withColumn("position", F.col("position").cast("int"))
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group in the given order.

    The limit is applied within each input partition first, so even a heavily skewed group sends at
    most `limit` rows per partition to its task. For small limits Spark plans that step itself
    (a partial `WindowGroupLimit`); for larger ones it is applied explicitly.
    """

    def rank_and_limit(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        return input_df.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_slice", F.spark_partition_id())
        df = rank_and_limit(with_partition_id, [*keys, "_slice"]).drop(
            "_slice", "position"
        )
    return rank_and_limit(df, keys)
