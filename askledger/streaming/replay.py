"""Replay stored rows as files to backfill or test a streaming job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askledger.functions.text import percent_decode
from askledger.sources.files import Location
from askledger.sources.logs import stream_logs
from askledger.sources.scratch import create_scratch_dir

StartJob = Callable[[DataFrame, str], StreamingQuery]


def replay_logs(logs: DataFrame, start_job: StartJob, num_deliveries: int = 3) -> None:
    """Replay `logs` in arrival order, running the job to completion after each delivery.

    `start_job(stream, checkpoint_path)` starts the job, which resumes from its checkpoint for each
    delivery, like a scheduled job. Rows with the same receive timestamp are delivered together.

    Each delivery is written with a separate scan, because a single partitioned write would make
    every task sort all of its input rows.
    """
    spark = logs.sparkSession
    work_dir = Location(spark, create_scratch_dir(spark, "replay"))
    input_dir = work_dir / "inbox"
    delivery_col = _assign_delivery_number(logs, num_deliveries)
    non_empty_deliveries = {
        number for (number,) in logs.select(delivery_col).distinct().collect()
    }
    input_dir.make_folder()
    stream = stream_logs(spark, input_dir.path, schema=logs.schema)
    for number in range(num_deliveries):
        if number in non_empty_deliveries:
            logs.where(delivery_col == number).write.parquet(
                f"{input_dir.path}/delivery-{number}"
            )
            start_job(stream, f"{work_dir.path}/checkpoint").awaitTermination()


def _assign_delivery_number(logs: DataFrame, num_deliveries: int) -> Column:
    """Bucket rows into equal-width intervals of `receive_timestamp`."""
    arrival_micros = F.unix_micros("receive_timestamp")
    [(min_ts, max_ts)] = logs.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).collect()
    if min_ts is None:
        return F.lit(0)
    return F.call_function(
        "div", arrival_micros - min_ts, F.lit((max_ts - min_ts) // num_deliveries + 1)
    )


def write_line_files(lines: DataFrame, output_dir: str) -> None:
    """Write `(file_name, raw_line)` rows back to text files, leaving the lines unchanged.

    Each file becomes a directory of part files, so no single task has to write a very large file.
    """
    # URL-encode and prefix the name so it is a non-empty, valid directory name on any file system.
    partition_value = F.concat(F.lit("of-"), F.url_encode("file_name"))
    rebalanced_df = lines.select("raw_line", partition_value.alias("parts")).hint(
        "rebalance", "parts"
    )
    rebalanced_df.write.partitionBy("parts").text(output_dir)


def extract_original_file_name(part_path: Column) -> Column:
    """Extract the original `file_name` from a part file path written by `write_line_files`."""
    return F.url_decode(
        percent_decode(F.regexp_extract(part_path, "^parts=of-([^/]*)/", 1))
    )
