"""Streaming job that labels questions as they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from askledger.plans.labelling import Labeller, label_questions
from askledger.streaming.batches import start_foreach_batch
from askledger.vocabulary import DEFAULT_NAMING, LogNaming


def start_labelling(
    logs: DataFrame,
    labels_path: str,
    checkpoint_path: str,
    labeller: Labeller,
    every: timedelta | None = None,
    naming: LogNaming = DEFAULT_NAMING,
) -> StreamingQuery:
    """Run `label_questions` on each micro-batch.

    No watermark is used, because it would drop late questions. A replayed batch makes no model
    calls, since its questions are already labelled.
    """

    def label_batch(batch_df: DataFrame, _: int) -> None:
        label_questions(batch_df, labels_path, labeller, naming)

    return start_foreach_batch(logs, label_batch, checkpoint_path, every)
