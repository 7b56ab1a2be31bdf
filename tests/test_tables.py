"""Tests for table writes under failure and concurrency, and for scratch storage."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askledger.sources import commits
from askledger.sources.files import Location
from askledger.sources.layout import FILE_INDEX_COLUMN
from askledger.sources.merge import insert_missing, null_safe_key, upsert
from askledger.sources.scratch import get_shared_dir, staging
from askledger.sources.tables import Table, TableSpec
from tests.builders import create_df, write_parquet_file
from tests.comparison import assert_rows_equal
from tests.two_days import MON, TUE


def key():
    return ["timestamp", null_safe_key("name")]


@pytest.fixture(scope="module")
def spec(spark):
    return TableSpec(
        StructType.fromDDL("timestamp timestamp, name string, n long"), "timestamp"
    )


@pytest.fixture
def open_table(spark, spec, tmp_path):
    return lambda: Table(spark, tmp_path / "table", spec)


@pytest.fixture
def rows(spark, spec):
    columns = spec.schema.names
    return lambda *values: create_df(
        spark, [dict(zip(columns, row)) for row in values], spec.schema
    )


def assert_table_rows(table, *expected):
    """Assert that both `Table.read` and a direct Parquet read return the expected rows."""
    assert_rows_equal(table.read().drop("log_date"), list(expected))
    if table.exists:
        assert_rows_equal(
            table.spark.read.parquet(table.root.path).drop("log_date"), list(expected)
        )


def test_missing_and_new_tables_read_as_empty(spark, open_table):
    table = open_table()
    assert not table.exists
    assert_table_rows(table)
    table.create()
    assert open_table().exists
    assert_table_rows(open_table())
    assert spark.read.parquet(table.root.path).select("name").isEmpty()


def test_failed_write_leaves_no_partial_output(open_table, rows):
    table = open_table()
    table.append(rows((MON, "a", 1)))
    invalid_df = rows((MON, "b", 2), (None, "undated", 3))
    with pytest.raises(ValueError, match="needs a timestamp"):
        table.replace(invalid_df)
    assert_table_rows(open_table(), (MON, "a", 1))
    assert table.root.names("*") == ["log_date=2024-01-01"]


def test_stale_lock_expires_and_orphaned_files_are_retired(
    open_table, rows, spec, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "LEASE_SECONDS", 1.0)
    orphaned_file = (
        tmp_path / "table/_staging-dead/rows/log_date=2024-01-01/part-0.parquet"
    )
    write_parquet_file(
        orphaned_file, [{"timestamp": MON, "name": "half written"}], spec.schema
    )
    (tmp_path / "table/_lock").mkdir()
    (tmp_path / "table/_lock/dead.holder").touch()
    open_table().append(rows((MON, "a", 1)))
    assert_table_rows(open_table(), (MON, "a", 1))
    assert open_table().root.names("*") == ["log_date=2024-01-01"]
    assert len(list((tmp_path / "table.retired").rglob("part-0.parquet"))) == 1


def test_active_lock_holder_renews_lease(open_table, rows, monkeypatch):
    monkeypatch.setattr(commits, "LEASE_SECONDS", 2.0)
    with ThreadPoolExecutor() as pool, open_table().locked():
        blocked_append = pool.submit(open_table().append, rows((MON, "a", 1)))
        assert wait([blocked_append], timeout=4).not_done and not open_table().exists
    assert_table_rows(open_table(), (MON, "a", 1))


def test_writer_cannot_commit_after_losing_lock(open_table, rows, tmp_path):
    table = open_table()
    with table.locked(), pytest.raises(RuntimeError, match="ran out"):
        (tmp_path / "table/_lock").rename(tmp_path / "taken over")
        table.append(rows((MON, "a", 1)))
    assert not table.exists


@pytest.mark.parametrize("moves", [1, 2, 4])
def test_next_reader_completes_interrupted_replace(
    open_table, rows, spec, tmp_path, stop_next_write, moves
):
    for day in (MON, TUE):
        file = tmp_path / f"table/log_date={day.date()}/theirs.parquet"
        write_parquet_file(file, [{"timestamp": day, "name": "old"}], spec.schema)
    with stop_next_write(moves=moves):
        open_table().replace(rows((MON, "new", 1), (TUE, "new", 1)))
    assert_table_rows(open_table(), (MON, "new", 1), (TUE, "new", 1))


def test_external_files_are_retired_instead_of_deleted(
    spark, open_table, rows, spec, tmp_path
):
    external_file = tmp_path / "table/log_date=2024-01-01/theirs.parquet"
    write_parquet_file(
        external_file, [{"timestamp": MON, "name": "theirs"}], spec.schema
    )
    original_bytes = external_file.read_bytes()
    with pytest.raises(PermissionError):
        Location(spark, external_file).remove()
    open_table().append(rows((MON, "ours", 1)))
    open_table().replace(rows((TUE, "new", 1)))
    assert_table_rows(open_table(), (TUE, "new", 1))
    [retired_file] = (tmp_path / "table.retired").rglob("*.parquet")
    assert retired_file.read_bytes() == original_bytes


def test_concurrent_inserts_create_no_duplicates(open_table, rows):
    insert_args = [
        (open_table(), rows((MON, None, 0), (TUE, name, 0))) for name in "abc"
    ]
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda args: insert_missing(*args, key()), insert_args))
    assert_table_rows(
        open_table(), (MON, None, 0), (TUE, "a", 0), (TUE, "b", 0), (TUE, "c", 0)
    )


def test_upsert_rewrites_only_changed_partitions(open_table, rows):
    table = open_table()
    upsert(table, rows((MON, "a", 1), (TUE, "a", 1), (TUE, None, 1)), key())
    [monday_file] = table.read([date(2024, 1, 1)]).inputFiles()
    upsert(table, rows((TUE, None, 2), (TUE, "b", 2)), key())
    assert_table_rows(
        open_table(), (MON, "a", 1), (TUE, "a", 1), (TUE, None, 2), (TUE, "b", 2)
    )
    assert monday_file in table.read().inputFiles()


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(open_table, rows):
    open_table().append(rows((MON, "a", 1)))
    open_table().append(rows((TUE, "b", 2)).withColumn("extra", F.lit("x")))
    evolved_df = open_table().read_all_columns().drop("log_date")
    assert_rows_equal(evolved_df, [(MON, "a", 1, None), (TUE, "b", 2, "x")])
    with pytest.raises(ValueError, match="stored as bigint"):
        open_table().append(rows((TUE, "c", 3)).withColumn("n", F.lit("three")))
    with pytest.raises(ValueError, match="rename the column"):
        open_table().append(
            rows((TUE, "c", 3)).withColumn(FILE_INDEX_COLUMN, F.lit("any"))
        )


def test_unpartitioned_parquet_is_read_only(open_table, rows, spec, tmp_path):
    write_parquet_file(
        tmp_path / "table/theirs.parquet", [{"timestamp": MON, "n": 1}], spec.schema
    )
    with pytest.raises(ValueError, match="only read"):
        open_table().replace(rows((TUE, "a", 1)))
    assert_table_rows(open_table(), (MON, None, 1))


def test_staging_writes_to_shared_dir_and_cleans_up(spark):
    with staging(spark.range(3)) as staged_df:
        assert_rows_equal(staged_df, [(0,), (1,), (2,)])
        files = [Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()]
    shared_dir = Path(get_shared_dir(spark).uri().removeprefix("file:"))
    assert all(file.is_relative_to(shared_dir) and not file.exists() for file in files)
    assert shared_dir.exists()


def test_cluster_without_shared_dir_does_not_fall_back_to_local_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()
