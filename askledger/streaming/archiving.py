"""Streaming job that archives logs as they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from askledger.operators.families import filter_archivable
from askledger.sources.merge import insert_entries
from askledger.sources.tables import ARCHIVE_TABLE, Table
from askledger.streaming.batches import start_foreach_batch
from askledger.vocabulary import DEFAULT_NAMING, LogNaming


def start_archiving(
    logs: DataFrame,
    archive_path: str,
    checkpoint_path: str,
    every: timedelta | None = None,
    naming: LogNaming = DEFAULT_NAMING,
) -> StreamingQuery:
    """Insert each micro-batch's archivable entries that are not yet in the archive.

    The stream tracks new files, so it needs no lookback window and never drops late entries.
    Entries are deduplicated against the archive itself, reading only the batch's date partitions.
    """

    def archive_batch(batch_df: DataFrame, _: int) -> None:
        insert_entries(
            Table(logs.sparkSession, archive_path, ARCHIVE_TABLE),
            filter_archivable(batch_df, naming),
        )

    return start_foreach_batch(logs, archive_batch, checkpoint_path, every)
