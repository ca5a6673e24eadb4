"""Readers for Parquet input tables at `<data_dir>/<name>.parquet`, either a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.paths import is_file
from postlens.sources.schemas import DATA_TABLES, TABLES, Schema, enforce_schema, to_ddl

# Cap the micro-batch size so that an interruption does not lose all progress on a backlog.
BYTES_PER_BATCH = 500 * 2**30

# By default, the file source silently skips files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, raising `SchemaError` if it does not match its declared schema."""
    return enforce_schema(
        spark.read.parquet(table_path(data_dir, table_name)),
        TABLES[table_name],
        table_name,
    )


def read_accounts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the influencer profiles and their posting history."""
    influencers = read_table(spark, data_dir, "influencers")
    return influencers, read_table(spark, data_dir, "posting_history")


def read_data_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all data tables for inspection, without schema validation."""
    return {
        name: spark.read.parquet(table_path(data_dir, name)) for name in DATA_TABLES
    }


def stream_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet file or folder at `path` as a stream with an explicit schema.

    Each micro-batch is limited by `files_per_batch` if set, otherwise by `bytes_per_batch`.
    """
    reader = spark.readStream.schema(to_ddl(schema)).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if is_file(spark, path):
        # The file source rejects a single-file path but accepts a glob matching only that file.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_files(spark, table_path(data_dir, table_name), TABLES[table_name])


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has at most half that many partitions.

    Intended for CPU-intensive inputs such as text. Large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
