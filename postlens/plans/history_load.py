"""Validate the raw posting history, write it partitioned by day and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.dates import Period
from postlens.operators.joins import lookup_join
from postlens.sources import schemas
from postlens.sources.catalog import replace_table
from postlens.sources.workspace import materialize

ACCEPTED = "accepted"


def with_status(
    history: DataFrame, influencers: DataFrame, period: Period
) -> DataFrame:
    """Add the first matching `status`: no date, outside period, unknown influencer or accepted.

    The history is joined to the small set of accounts without a profile rather than to all
    profiles, which avoids shuffling it even when the profiles are too large to broadcast.
    """
    accounts = history.select("influencer_id").distinct()
    unmatched = accounts.join(influencers, "influencer_id", "left_anti")
    unmatched = materialize(unmatched, "unknown_accounts").withColumn(
        "_unknown", F.lit(True)
    )
    status = (
        F.when(F.isnull("post_date"), "no_date")
        .when(~period.contains("post_date"), "outside_period")
        .when(F.col("_unknown"), "unknown_influencer")
        .otherwise(ACCEPTED)
    )
    joined = lookup_join(history, unmatched, "influencer_id", "left")
    return joined.withColumn("status", status).drop("_unknown")


def load_history(
    history: DataFrame,
    influencers: DataFrame,
    accepted_table: str,
    quarantine_table: str,
    period: Period = defaults.HISTORY_PERIOD,
) -> DataFrame:
    """Overwrite both catalog tables and return row and influencer counts per status and day.

    Accepted rows are written unchanged, partitioned by `post_date`; quarantined rows keep their
    status. Both tables are fully overwritten, so the load is idempotent, even after a failed run.
    """
    history = schemas.enforce_schema(
        history, schemas.POSTING_HISTORY, "posting history"
    )
    validated = with_status(history, influencers, period)
    is_accepted = F.col("status") == ACCEPTED
    # Rebalance to avoid small files while still splitting days that are too large for one task.
    by_day = validated.filter(is_accepted).drop("status").hint("rebalance", "post_date")
    accepted = replace_table(by_day, accepted_table, ["post_date"])
    quarantined = replace_table(
        validated.filter(~is_accepted).hint("rebalance"), quarantine_table
    )

    counts = F.count("*").alias("n_rows"), F.count_distinct("influencer_id").alias(
        "n_influencers"
    )
    accepted_counts = (
        accepted.groupBy("post_date").agg(*counts).withColumn("status", F.lit(ACCEPTED))
    )
    return (
        quarantined.groupBy("status", "post_date")
        .agg(*counts)
        .unionByName(accepted_counts)
    )
