"""Helpers for registering, reading and writing Spark catalog tables."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from postlens.sources.files import table_path
from postlens.sources.paths import find_paths
from postlens.sources.schemas import Schema, enforce_schema
from postlens.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

_FINISHED_BY_PROPERTY = "postlens.finished_by"
_WHOLE_TABLE_PART = "table"


@dataclass(frozen=True)
class InputSummary:
    """Schema and row count of a job's input table."""

    table: str
    schema: str
    n_rows: int


def read_catalog_table(spark: SparkSession, table: str, schema: Schema) -> DataFrame:
    """Read a catalog table, raising an error if it does not match the declared schema."""
    return enforce_schema(spark.table(table), schema, table)


def report_input(spark: SparkSession, table: str) -> InputSummary:
    """Log and return the schema and row count of a catalog table."""
    df = spark.table(table)
    summary = InputSummary(table, df.schema.simpleString(), df.count())
    log.info("Input %s has %d rows of %s", table, summary.n_rows, summary.schema)
    return summary


def register_tables(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Register Parquet inputs as external tables in a new database, and return its name.

    No data is copied. The database is in the shared directory and can hold a run's output tables.
    """
    database = f"postlens_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{folder}}",
        folder=make_unique_path(spark, "tables"),
    )
    for name in table_names:
        # Use absolute paths: the catalog resolves relative ones against the database location.
        paths = find_paths(spark, table_path(data_dir, name))
        if not paths:
            raise FileNotFoundError(table_path(data_dir, name))
        spark.catalog.createTable(f"{database}.{name}", paths[0], "parquet")
        if find_paths(spark, f"{paths[0]}/*=*"):
            spark.catalog.recoverPartitions(f"{database}.{name}")
    return database


def replace_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a catalog table, and return a DataFrame that reads from it.

    Spark registers the table only after writing its files, so an interrupted run can leave
    orphaned files that block the default table location. Files not tracked by the catalog are
    unsafe to delete, so in that case the table is written to a new sibling directory.
    """
    spark = df.sparkSession
    writer = df.write.format("parquet").mode("overwrite").partitionBy(*partition_by)
    try:
        writer.saveAsTable(table)
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        existing_location = error.getMessageParameters()["location"].strip("'")
        log.warning(
            "%s holds files that the catalog does not know; leaving them",
            existing_location,
        )
        writer.option("path", f"{existing_location}-{uuid.uuid4().hex}").saveAsTable(
            table
        )
    return spark.table(table)


def overwrite_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Overwrite one partition with the matching rows of `df`, creating the table if needed."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        replace_table(df.limit(0), table, [column])
    partition_df = (
        df.filter(df[column] == value).select(*spark.table(table).columns).drop(column)
    )
    statement = (
        f"INSERT OVERWRITE IDENTIFIER({{table}}) PARTITION ({column} = {{value}})"
    )
    spark.sql(
        f"{statement} TABLE {{part}}", table=table, value=value, part=partition_df
    )


def mark_finished(
    spark: SparkSession, table: str, run_id: str, part: str = _WHOLE_TABLE_PART
) -> None:
    """Mark a table or a `part` of it as written by a run. Overwriting the table clears all markers."""
    statement = "ALTER TABLE IDENTIFIER({table}) SET TBLPROPERTIES ({key} = {run})"
    spark.sql(statement, table=table, key=f"{_FINISHED_BY_PROPERTY}.{part}", run=run_id)


def is_finished(
    spark: SparkSession, table: str, run_id: str, part: str = _WHOLE_TABLE_PART
) -> bool:
    """Return whether the table exists and it or its `part` was last marked finished by `run_id`."""
    if not spark.catalog.tableExists(table):
        return False
    properties = spark.sql("SHOW TBLPROPERTIES IDENTIFIER({table})", table=table)
    return dict(properties.collect()).get(f"{_FINISHED_BY_PROPERTY}.{part}") == run_id
