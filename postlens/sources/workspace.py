"""The shared workspace for intermediate tables and job output.

Its location is set by `spark.checkpoint.dir`, and data written there survives executor loss.
This module never deletes files because the returned DataFrames read from them. Cleanup is left to
the folder's retention policy.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.sources.paths import find_paths

log = logging.getLogger(__name__)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared workspace."""
    return f"{get_checkpoint_root(spark)}/postlens/{label}-{uuid.uuid4().hex}"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared workspace and read it back, truncating its lineage.

    Compared with caching, this provides column pruning for downstream reads, accurate size
    statistics for the optimizer, and resilience to executor loss.
    """
    return _write_and_read(df, make_unique_path(df.sparkSession, label))


def checkpoint_preserving_order(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared workspace, preserving its partitions and their row order.

    Use this for the input to seeded MLlib fits, which depend on row order and evaluate their input
    multiple times.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_root(df.sparkSession))
    return df.checkpoint()


def require_no_existing_output(spark: SparkSession, output_dir: str | None) -> None:
    """Fail fast if `output_dir` is not empty, rather than at the end of a long job."""
    if output_dir and find_paths(spark, f"{output_dir}/*"):
        raise FileExistsError(
            f"{output_dir} is not empty; give each run its own output folder."
        )


def output_path(spark: SparkSession, name: str, output_dir: str | None) -> str:
    """Return the path for a named result under `output_dir`, defaulting to the shared workspace."""
    path = f"{output_dir}/{name}" if output_dir else make_unique_path(spark, name)
    log.info("Delivering %s to %s", name, path)
    return path


def deliver(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write a result as Parquet and read it back. Fail if the output already exists."""
    return _write_and_read(df, output_path(df.sparkSession, name, output_dir))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
