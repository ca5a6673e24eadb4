"""Tests for schema validation, catalog tables, the checkpoint directory and the summary table."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from postlens.operators.quality import preview_tables
from postlens.queries.inputs import input_checks
from postlens.sources import catalog, schemas
from postlens.sources.files import read_data_tables, read_table, spread
from postlens.sources.summary_table import SummaryTable
from postlens.sources.workspace import (
    create_local_dataframe,
    materialize,
    get_checkpoint_root,
)
from tests.compare import assert_same_rows
from tests.tables import write_tables


def test_schema_error_lists_missing_columns_and_type_mismatches(spark):
    history = spark.sql("SELECT 1L AS influencer_id, '2018-01-01' AS post_date")
    expected_error = "post_date is string, not date; loaded_at is missing"
    with pytest.raises(schemas.SchemaError, match=expected_error):
        schemas.enforce_schema(history, schemas.POSTING_HISTORY, "history")


def test_input_checks_reject_invalid_schema(spark, tmp_path):
    tables = write_tables(tmp_path)
    spark.sql("SELECT 'one' AS page_id").toPandas().to_parquet(
        tmp_path / "fan_pages.parquet"
    )
    with pytest.raises(schemas.SchemaError, match="fan_pages"):
        input_checks(spark, tables.dir)


def test_timezone_aware_timestamps_are_read_as_utc(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    df = spark.sql("SELECT TIMESTAMP '2018-07-31 23:30:00Z' AS loaded_at")
    conformed = schemas.enforce_schema(df, {"loaded_at": "timestamp_ntz"}, "history")
    assert conformed.first().loaded_at == datetime(2018, 7, 31, 23, 30)


def test_preview_limits_rows_per_table(spark, odd):
    counts = (
        preview_tables(read_data_tables(spark, odd.dir), rows=2)
        .groupBy("table_name")
        .count()
    )
    assert dict(counts.collect()) == dict.fromkeys(schemas.DATA_TABLES, 2)


def test_only_inputs_with_few_partitions_are_repartitioned(spark):
    assert spread(spark.range(0, 100, numPartitions=1)).rdd.getNumPartitions() == 4
    partitioned_df = spark.range(0, 100, numPartitions=50)
    assert spread(partitioned_df) is partitioned_df


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        urlparse(get_checkpoint_root(spark)).path in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_partitioned_files_can_be_registered(spark, odd, tmp_path):
    pages = read_table(spark, odd.dir, "fan_pages")
    pages.write.partitionBy("category").parquet(str(tmp_path / "fan_pages.parquet"))
    db = catalog.register_tables(spark, str(tmp_path), "fan_pages")
    assert_same_rows(spark.table(f"{db}.fan_pages").select(*pages.columns), pages)


class TestReplaceTable:
    @pytest.fixture
    def db(self, spark, empty):
        return catalog.register_tables(spark, empty.dir)

    def test_orphaned_files_are_ignored_and_preserved(self, spark, db):
        table_dir = (
            Path(urlparse(spark.catalog.getDatabase(db).locationUri).path) / "numbers"
        )
        spark.range(100, 105).write.parquet(str(table_dir))
        orphaned_files = set(table_dir.iterdir())
        for size in (3, 2):
            replaced = catalog.replace_table(spark.range(size), f"{db}.numbers")
            assert_same_rows(replaced, spark.range(size))
        assert set(table_dir.iterdir()) == orphaned_files

    def test_completion_marker_is_scoped_to_run_and_cleared_on_replace(self, spark, db):
        table, run_id = f"{db}.numbers", "it's {monday}"
        assert not catalog.is_finished(spark, table, run_id)
        catalog.replace_table(spark.range(3), table)
        assert not catalog.is_finished(spark, table, run_id)
        catalog.mark_finished(spark, table, run_id)
        assert catalog.is_finished(spark, table, run_id)
        assert not catalog.is_finished(spark, table, "tuesday")
        catalog.replace_table(spark.range(4), table)
        assert not catalog.is_finished(spark, table, run_id)


class TestSummaryTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = {"key": "string", "total": "bigint", "latest": "int"}
        measures = {"total": F.sum, "latest": F.max}
        return SummaryTable(spark, str(tmp_path), schema, measures, snapshot_every=3)

    def merge(self, table, batch_id, rows):
        return table.merge(
            batch_id,
            create_local_dataframe(table.spark, rows, schemas.to_ddl(table.schema)),
        )

    def test_aggregates_are_correct_across_deltas_and_snapshots(self, table):
        assert table.read().collect() == [] and table.last_batch() == -1
        for batch_id in range(5):
            assert self.merge(
                table, batch_id, [(None, 2, 9 - batch_id), (f"new {batch_id}", 1, None)]
            )
            inserted = [(f"new {n}", 1, None) for n in range(batch_id + 1)]
            assert_same_rows(table.read(), [(None, 2 * batch_id + 2, 9), *inserted])
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 3

    def test_merge_is_idempotent(self, table):
        self.merge(table, 7, [("a", 1, 1)])
        assert not self.merge(table, 7, [("a", 1, 1)])
        assert_same_rows(table.read(), [("a", 1, 1)])

    def test_uncommitted_batch_is_ignored_and_can_be_retried(self, table, tmp_path):
        self.merge(table, 0, [("a", 1, 1)])
        self.merge(table, 1, [("a", 10, 2)])
        max(tmp_path.glob("*/_SUCCESS")).unlink()
        assert_same_rows(table.read(), [("a", 1, 1)])
        assert self.merge(table, 1, [("a", 10, 2)])
        assert_same_rows(table.read(), [("a", 11, 2)])
