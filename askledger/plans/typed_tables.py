"""Typed tables for the two log families with payloads, so that charts need not parse JSON.

Parsing dominates the cost of a view and is otherwise repeated for every chart on every refresh.
With these tables each payload is parsed once, and a view reads a few narrow columns of one family.
"""

from pyspark.sql import DataFrame, SparkSession

from askledger.operators.typed_logs import TypedLogs
from askledger.schemas import LOG_ENTRY_SCHEMA
from askledger.sources.merge import insert_entries
from askledger.sources.scratch import held
from askledger.sources.tables import Table, TableSpec, create_empty_df


def typed_tables(spark: SparkSession, path: str) -> dict[str, Table]:
    """Return the `activity` and `inspections` tables under `path`."""
    families = _select_typed_families(
        TypedLogs(create_empty_df(spark, LOG_ENTRY_SCHEMA))
    )
    return {name: _open(path, name, rows) for name, rows in families.items()}


def store_typed_rows(logs: TypedLogs, path: str) -> None:
    """Insert the typed API calls and inspections from archived entries, skipping existing rows.

    The rows are parsed once and reused for file sizing, key lookup and writing.
    """
    for name, rows in _select_typed_families(logs).items():
        with held(rows):
            insert_entries(_open(path, name, rows), rows)


def _select_typed_families(logs: TypedLogs) -> dict[str, DataFrame]:
    """Select the data to store. `day` is omitted and derived from the partition to allow pruning."""
    return {
        "activity": logs.activity_with_texts.drop("day", "json_payload"),
        "inspections": logs.inspections.drop("day"),
    }


def _open(path: str, name: str, rows: DataFrame) -> Table:
    spec = TableSpec(rows.schema, "timestamp", log_entries=True)
    return Table(rows.sparkSession, f"{path}/{name}", spec)
