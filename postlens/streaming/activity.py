"""Streaming jobs over the posting history. See `runner` for `folder` and `interval`."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.dates import day_literal
from postlens.operators.features import (
    account_activity,
    filter_accounts_with_posts,
    with_recency,
)
from postlens.operators.segments import daily_activity
from postlens.sources.day_feed import DayFeed
from postlens.sources.schemas import DATED_POSTS
from postlens.sources.summary_table import SummaryTable
from postlens.streaming.runner import merge_into_table, result_path, run_stream


def track_recency_frequency(
    history: DataFrame,
    folder: str,
    cutoff: date = defaults.CUTOFF,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each account's frequency, recency and next-day label in a summary table.

    An account that has posted only on the label date is also stored, so its label is correct if an
    older post arrives late. It is excluded from the result until then.
    """
    schema = {
        "influencer_id": "bigint",
        "number_of_posts": "bigint",
        "last_post": "date",
        "label": "int",
    }
    measures = {"number_of_posts": F.sum, "last_post": F.max, "label": F.max}
    table = SummaryTable(history.sparkSession, result_path(folder), schema, measures)
    aggregate_batch = partial(account_activity, cutoff=cutoff)
    accounts = merge_into_table(history, aggregate_batch, table, folder, interval)
    return with_recency(
        filter_accounts_with_posts(accounts), day_literal(cutoff)
    ).select(
        "influencer_id", "number_of_posts", "last_post", "time_from_last_post", "label"
    )


def feed_active_days(
    history: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Append each account's active days to a feed exactly once, including late-arriving data.

    Lateness is unbounded, so a watermark cannot limit streaming state. Rows are deduplicated
    against the feed itself instead, using compacted snapshots in the `seen` subfolder.
    """
    spark = history.sparkSession
    posts = history.select(*DATED_POSTS)
    feed = DayFeed(spark, result_path(folder), f"{folder}/seen")
    writer = posts.writeStream.foreachBatch(
        lambda batch_df, batch_id: feed.append(batch_id, batch_df)
    )
    run_stream(spark, writer, folder, interval)
    return feed.read()


def track_daily_interest_activity(
    history: DataFrame, influencers: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain post counts by date and interest; late posts count toward their post date."""
    schema = {
        "post_date": "date",
        "interest": "string",
        "n_posts": "bigint",
        "n_late": "bigint",
    }
    measures = {"n_posts": F.sum, "n_late": F.sum}
    table = SummaryTable(history.sparkSession, result_path(folder), schema, measures)
    return merge_into_table(
        history, partial(daily_activity, influencers), table, folder, interval
    )
