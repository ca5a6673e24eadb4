"""Helpers for running streaming queries with exactly-once output.

Each job uses one `folder` on shared storage, with its output in `result` and its progress in
`checkpoint`. Restarting with the same folder resumes the job. Without a trigger `interval`, it
processes the available files and returns; with one, such as "5 minutes", it runs until stopped.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postlens.sources.paths import find_paths
from postlens.sources.summary_table import SummaryTable

# Duplicates can arrive arbitrarily late, so state is never evicted and must be on disk, not heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def result_path(folder: str) -> str:
    """Return the output path within a job's `folder`."""
    return f"{folder}/result"


def _checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> None:
    """Start a streaming query from its checkpoint in `folder` and wait for it to terminate."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", _checkpoint_path(folder)).trigger(
        **trigger
    )
    # A query copies the session config at startup. Values set by the caller take precedence.
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        query = writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_folder(
    stream: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Append a stream to Parquet files, and return all rows committed so far."""
    spark = stream.sparkSession
    path = result_path(folder)
    run_stream(
        spark,
        stream.writeStream.format("parquet").option("path", path),
        folder,
        interval,
    )
    return spark.read.schema(stream.schema).parquet(path)


def merge_into_table(
    stream: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    table: SummaryTable,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate each micro-batch, upsert it into `table`, and return the table's contents.

    The table stores the running aggregates, so they need no streaming state or watermark, and
    late-arriving rows are always counted.
    """
    if table.last_batch() >= 0 and not find_paths(
        stream.sparkSession, _checkpoint_path(folder)
    ):
        # Batch IDs would restart at 0, so new batches would be mistaken for replays.
        raise FileNotFoundError(
            f"{folder} has a result but no checkpoint; start in a new folder."
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            table.merge(batch_id, aggregate_batch(batch_df))
        else:
            # A replayed batch must still run so that upstream stateful operators commit.
            batch_df.write.format("noop").mode("append").save()

    run_stream(
        stream.sparkSession,
        stream.writeStream.foreachBatch(upsert_batch),
        folder,
        interval,
    )
    return table.read()


def deduplicate_stream(stream: DataFrame, key_column: str) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Streaming deduplication has no map-side combine, so all rows for a hot key would go to one task.
    Deduplicating within each Arrow batch first reduces this skew. Only the keys are sent to Python
    workers, which return one boolean per row.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pa.array(pc.index_in(keys, keys).to_numpy() == np.arange(len(keys)))

    return stream.filter(
        is_first_in_batch.asNondeterministic()(key_column)
    ).dropDuplicates([key_column])
