"""Incrementally update the per-account activity summary from monthly loads."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import day_literal
from postlens.sources.summary_table import SummaryTable
from postlens.sources.workspace import make_unique_path


def get_activity_summary_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the summary table. Each load updates most accounts, so it writes a full snapshot."""
    schema = {
        "influencer_id": "bigint",
        "n_posts": "bigint",
        "first_post": "date",
        "last_post": "date",
        "n_loads": "int",
    }
    measures = {
        "n_posts": F.sum,
        "first_post": F.min,
        "last_post": F.max,
        "n_loads": F.sum,
    }
    return SummaryTable(spark, path, schema, measures, snapshot_every=1)


def _is_loaded_since(load_month: int) -> Column:
    """Match rows loaded in or after `load_month` (YYYYMM); a plain comparison allows pruning."""
    if load_month < 0:
        return F.lit(True)
    return F.col("loaded_at") >= day_literal(date(*divmod(load_month, 100), 1)).cast(
        "timestamp_ntz"
    )


def _has_unmerged_rows(summary: SummaryTable, changes: DataFrame) -> bool:
    """Check whether the latest load, re-aggregated as `changes`, contains unmerged rows."""
    last_load = summary.last_batch()
    n_posts = F.col("n_posts")
    deltas = (
        changes.select("influencer_id", n_posts)
        .union(summary.read(before=last_load).select("influencer_id", n_posts))
        .union(summary.read().select("influencer_id", -n_posts))
        .groupBy("influencer_id")
        .agg(F.sum(n_posts).alias("n_posts"))
    )
    has_new, has_missing = deltas.agg(
        F.bool_or(n_posts > 0), F.bool_or(n_posts < 0)
    ).first()
    if has_missing:
        raise ValueError(
            f"Load {last_load} lacks rows that were merged earlier; pass all of its rows."
        )
    return has_new


def merge_loads(history: DataFrame, path: str) -> DataFrame:
    """Merge pending loads into the summary at `path`, oldest first, and return the summary.

    A load consists of the rows received so far for one calendar month of `loaded_at`. Loads before
    the last merged one are skipped, so `history` may contain just the new load or all loads, and
    rerunning an interrupted call resumes it. If the last merged load has new rows, it is reapplied
    to the preceding state; if it is missing rows, a ValueError is raised.
    """
    spark = history.sparkSession
    summary = get_activity_summary_table(spark, path)
    load_month = (F.year("loaded_at") * 100 + F.month("loaded_at")).alias("load")
    changes = (
        history.filter(_is_loaded_since(summary.last_batch()))
        .groupBy("influencer_id", load_month)
        .agg(
            F.count("*").alias("n_posts"),
            F.min("post_date").alias("first_post"),
            F.max("post_date").alias("last_post"),
            F.lit(1).alias("n_loads"),
        )
    )
    # Aggregate all pending loads in one pass; each merge then reads only its own partition.
    staging_path = make_unique_path(spark, "loads")
    changes.write.partitionBy("load").parquet(staging_path)
    pending = spark.read.schema(changes.schema).parquet(staging_path)
    for (month,) in sorted(pending.select("load").distinct().collect()):
        batch = pending.filter(F.col("load") == month)
        if not summary.merge(month, batch) and _has_unmerged_rows(summary, batch):
            summary.redo_last(batch)
    return summary.read()
