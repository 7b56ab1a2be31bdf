"""Call a language model from Spark tasks. This is the only step that runs Python per row."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


@dataclass(frozen=True)
class GenerationOptions:
    """Decoding options. Defaults disable sampling and cap output for short, reproducible labels."""

    temperature: float = 0.0
    max_output_tokens: int = 100


DEFAULT_OPTIONS = GenerationOptions()


class LanguageModel(Protocol):
    """Interface for prompt completion. Implementations are pickled and sent to every task."""

    def complete(
        self, prompts: Sequence[str], options: GenerationOptions
    ) -> Sequence[str | None]:
        """Return one reply per prompt, in order.

        None means that the model has no reply, and the prompt is not retried. Raise an exception
        for retryable failures instead.
        """


def generate_replies(
    prompts: DataFrame,
    model: LanguageModel,
    options: GenerationOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Replace `prompt` with the model's `reply`; other columns pass through.

    Every action on the result calls the model again, so write it to storage before reusing it.
    """

    def complete_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = model.complete(batch.column("prompt").to_pylist(), options)
            if len(replies) != batch.num_rows:
                raise ValueError(
                    f"{len(replies)} replies came back for {batch.num_rows} prompts"
                )
            with_replies = batch.append_column("reply", pa.array(replies, pa.string()))
            yield with_replies.drop_columns("prompt")

    passthrough = [field for field in prompts.schema if field.name != "prompt"]
    return prompts.mapInArrow(
        complete_batches, StructType(passthrough).add("reply", StringType())
    )
