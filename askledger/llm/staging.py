"""Intermediate tables in the folder that `spark.checkpoint.dir` names.

A written table survives the loss of any executor. The shuffles that made it are never read again,
so they are released at once, and a job needs disk for its largest step rather than for all steps.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from askledger.sources.scratch import create_scratch_dir, get_shared_dir

Materializer = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Several copies of each Arrow batch are held off-heap while it is sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back. The table lasts until the application ends."""
    return _materialize_parquet(
        rows, f"{create_scratch_dir(rows.sparkSession, 'corpus')}/rows"
    )


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `stored` whose tables are deleted when the context exits."""
    with get_shared_dir(spark).temporary_child("askledger-corpus") as temp_dir:
        table_ids = count()
        yield lambda rows: _materialize_parquet(
            rows, f"{temp_dir.path}/{next(table_ids)}"
        )


def run_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run and materialize the stages in order, deleting each table once the next is written."""
    with ExitStack() as previous_stack:
        for stage in stages[:-1]:
            with ExitStack() as current_stack:
                rows = current_stack.enter_context(temporary_store(rows.sparkSession))(
                    stage(rows)
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return stored(stages[-1](rows))


def _materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    original_conf = {key: spark.conf.get(key, None) for key in _WRITE_CONF}
    try:
        for key, value in _WRITE_CONF.items():
            spark.conf.set(key, value)
        rows.write.parquet(path, compression="zstd")
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(rows.schema).parquet(path)
