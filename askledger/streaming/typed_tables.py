"""Incrementally update the tables in `askledger.plans.typed_tables` from the archive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from askledger.operators.typed_logs import TypedLogs
from askledger.plans.typed_tables import store_typed_rows
from askledger.streaming.batches import start_foreach_batch
from askledger.vocabulary import DEFAULT_NAMING, LogNaming


def start_typed_tables(
    archived: DataFrame,
    path: str,
    checkpoint_path: str,
    every: timedelta | None = None,
    naming: LogNaming = DEFAULT_NAMING,
) -> StreamingQuery:
    """Parse each entry from `stream_archive` once and write it to the typed tables at `path`."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        store_typed_rows(TypedLogs(batch_df, naming), path)

    return start_foreach_batch(archived, write_batch, checkpoint_path, every)
