"""Join helpers for enriching rows that cannot be pre-aggregated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.sources.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_TASK = 2_000_000

# Only the most frequent keys are salted. Any key beyond this limit has under 1/10,000 of the rows.
_MAX_SPLIT_KEYS = 10_000

# Rows sampled per `rows_per_task` input rows, which estimates key counts to within about 10%.
_SAMPLES_PER_TASK = 100


def with_global_aggregate(rows: DataFrame, name: str, aggregate: Column) -> DataFrame:
    """Add a global aggregate to every row without shuffling the data into a single partition."""
    return rows.withColumn(name, rows.agg(aggregate).scalar())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`; null keys match each other. The lookup
    table is scanned for its size first, so it should be cheap to read twice. A small table is
    broadcast. Otherwise both sides are shuffled, with each hot key salted in proportion to its
    row count.
    """
    n_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    lookup_bytes, has_null_key = lookup.agg(n_bytes, F.bool_or(F.isnull(key))).first()
    lookup = lookup.withColumnRenamed(key, "_lookup_key")
    # Null-safe equality becomes a compound join key, which is slower to hash and to sort.
    left_key = F.col(key)
    right_key = F.col("_lookup_key")
    keys_match = (
        left_key.eqNullSafe(right_key) if has_null_key else left_key == right_key
    )
    if (lookup_bytes or 0) <= max_broadcast_bytes:
        return rows.join(F.broadcast(lookup), keys_match, how).drop("_lookup_key")

    hot_keys = F.broadcast(_find_hot_keys(rows, key, rows_per_task))
    n_salts = F.coalesce("_salts", F.lit(1))
    # Salt by input partition rather than row content so that duplicate rows are also spread out.
    salted_rows = (
        rows.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
        .withColumn("_salt", F.spark_partition_id() % n_salts)
        .drop("_hot_key", "_salts")
    )
    salted_lookup = (
        lookup.join(
            hot_keys, F.col("_lookup_key").eqNullSafe(F.col("_hot_key")), "left"
        )
        .withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .drop("_hot_key", "_salts")
    )
    salts_match = F.col("_salt") == F.col("_lookup_salt")
    joined = salted_rows.join(salted_lookup, keys_match & salts_match, how)
    return joined.drop("_lookup_key", "_salt", "_lookup_salt")


def _find_hot_keys(rows: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Find keys with too many rows for one task.

    The result is materialized so that both sides of the join use the same salt counts. Row counts
    are estimated from a sample, which affects only partitioning, never the join result.
    """
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    hot_keys = (
        rows.select(F.col(key).alias("_hot_key"))
        .sample(fraction, seed=0)
        .groupBy("_hot_key")
        .agg(
            F.ceil(F.count("*") / fraction / rows_per_task).cast("int").alias("_salts")
        )
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_SPLIT_KEYS)
    )
    return materialize(hot_keys, "hot_keys")
