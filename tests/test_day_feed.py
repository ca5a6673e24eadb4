"""Test that the active-day feed stays correct when batches read snapshots, not the full history."""

from datetime import date

import pytest

from postlens.sources.day_feed import DayFeed
from postlens.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows

BATCHES = [
    [(1, date(2018, 1, 31)), (1, date(2018, 1, 1)), (2, date(1970, 1, 1)), (2, None)],
    [],
    [(1, date(2018, 1, 31)), (1, date(2018, 1, 30)), (1, date(2018, 2, 1))],
    [(2, date(2018, 1, 31))] * 3,
    [
        (2, date(1970, 1, 1)),
        (1, date(2018, 1, 30)),
        (2, date(2018, 1, 31)),
        (3, date(2018, 2, 1)),
    ],
]


def posts(spark, rows):
    return create_local_dataframe(spark, rows, "influencer_id bigint, post_date date")


@pytest.fixture
def feed(spark, tmp_path):
    return DayFeed(spark, f"{tmp_path}/feed", f"{tmp_path}/snapshots", snapshot_every=2)


def test_deduplicates_days_across_snapshots_and_replays(spark, feed):
    for batch_id in (0, 1, 2, 2, 3, 4):
        feed.append(batch_id, posts(spark, BATCHES[batch_id]))
    assert_same_rows(
        feed.read(), list({row for rows in BATCHES for row in rows if row[1]})
    )
    input_dirs = {
        path.split("/")[-3].partition("-")[0] for path in feed.known_days().inputFiles()
    }
    assert input_dirs == {f"before={4:012d}", f"arrival={4:012d}"}


def test_ignores_incomplete_snapshot(spark, feed, tmp_path):
    feed.append(0, posts(spark, BATCHES[2]))
    (tmp_path / "snapshots" / f"before={2:012d}-stopped").mkdir(parents=True)
    feed.append(2, posts(spark, BATCHES[2]))
    assert_same_rows(feed.read(), BATCHES[2])


def test_feed_without_batches_is_empty(feed):
    assert feed.read().collect() == []
