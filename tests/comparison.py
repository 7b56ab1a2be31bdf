"""Helpers for comparing Spark results against expected rows and DuckDB queries."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from askledger.schemas import LOG_ENTRY_SCHEMA
from tests.builders import create_logs_df


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order, with UTC-aware timestamps and lists converted to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(value.items())
    if isinstance(value, list):
        return tuple(value)
    # Round floats, since the last digits of a sum depend on the order of addition.
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def assert_entries_equal(df: DataFrame, entries: list[dict]) -> None:
    """Assert that the log columns of `df` contain exactly the given entries."""
    assert_rows_equal(
        df.select(LOG_ENTRY_SCHEMA.names),
        collect_rows(create_logs_df(df.sparkSession, entries)),
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a snapshot."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the result of the DuckDB statement."""
    expected = run_sql(statement, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, collect_rows(expected))
