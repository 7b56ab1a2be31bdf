"""Trigger and checkpoint setup shared by all streaming jobs."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and ID to `process_batch`.

    `every` is the trigger interval; with None, the query processes all available data and stops.
    Restarting with the same `checkpoint_path` resumes the query and may replay the last batch, so
    `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.foreachBatch(process_batch).start()
