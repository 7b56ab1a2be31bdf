"""Streaming hourly guardrail counts, for monitoring attacks in real time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askledger.functions.times import DAY, EPOCH, HOUR, floor_to, shift_timestamp
from askledger.operators.families import in_log
from askledger.operators.inspections import parse_inspections
from askledger.operators.reshaping import first_per_key
from askledger.schemas import HOURLY_GUARDRAIL_SCHEMA, ENTRY_KEY_COLUMNS
from askledger.sources.merge import upsert
from askledger.sources.tables import Table, TableSpec
from askledger.streaming.batches import start_foreach_batch
from askledger.vocabulary import DEFAULT_NAMING, LogNaming

COUNTS_TABLE = TableSpec(HOURLY_GUARDRAIL_SCHEMA, "hour_start", clustered=True)

DEFAULT_MAX_DELAY = timedelta(hours=3)

_SMALL_FILE_BYTES = 8 << 20


def start_guardrail_counts(
    logs: DataFrame,
    table_path: str,
    checkpoint_path: str,
    every: timedelta | None = None,
    max_delay: timedelta = DEFAULT_MAX_DELAY,
    naming: LogNaming = DEFAULT_NAMING,
) -> StreamingQuery:
    """Maintain an hourly `COUNTS_TABLE` of user-traffic inspections, counting only first deliveries.

    A delivery is dropped as late if it arrives more than `max_delay` after its own timestamp. A
    watermark would make that depend on other rows and on batch boundaries. Flags of on-time
    deliveries are stored alongside the checkpoint, and each batch recomputes only the affected
    hours, so batch order and replays do not change the result. When a new day first appears, the
    small files of the now inactive partition from two days earlier are compacted.
    """
    spark = logs.sparkSession
    is_on_time = F.col("receive_timestamp") <= shift_timestamp("timestamp", max_delay)
    flags = _extract_inspection_flags(
        logs.where(in_log(naming.guardrail_log) & is_on_time), naming
    )
    deliveries_spec = TableSpec(flags.schema, "timestamp", clustered=True)

    def update_hourly_counts(batch_df: DataFrame, _: int) -> None:
        deliveries_table = Table(
            spark, f"{checkpoint_path}/deliveries", deliveries_spec
        )
        existing_days = set(deliveries_table.partitions())
        hours = [
            row.hour
            for row in deliveries_table.append(batch_df)
            .select("hour")
            .distinct()
            .collect()
        ]
        days = {(EPOCH + hour * HOUR).date() for hour in hours}
        counts = _aggregate_hourly_counts(
            deliveries_table.read(days).where(F.col("hour").isin(hours))
        )
        upsert(Table(spark, table_path, COUNTS_TABLE), counts, ["hour_start"], days)
        _compact_partitions(
            deliveries_table, {day - 2 * DAY for day in days - existing_days}
        )

    return start_foreach_batch(flags, update_hourly_counts, checkpoint_path, every)


def _extract_inspection_flags(logs: DataFrame, naming: LogNaming) -> DataFrame:
    inspections = parse_inspections(logs, naming).where("user_traffic")
    hour = (
        (F.unix_seconds(floor_to("timestamp", HOUR)) / HOUR.seconds)
        .cast("int")
        .alias("hour")
    )
    return inspections.select(
        *ENTRY_KEY_COLUMNS,
        "receive_timestamp",
        hour,
        "match_found",
        "block_verdict",
        "prompt_injection",
    )


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    return first_per_key(deliveries, ENTRY_KEY_COLUMNS, ["receive_timestamp"])


def _aggregate_hourly_counts(deliveries: DataFrame) -> DataFrame:
    return (
        _deduplicate_deliveries(deliveries)
        .groupBy(floor_to("timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("checks"),
            F.count_if("match_found").alias("matches"),
            F.count_if("block_verdict").alias("block_verdicts"),
            F.count_if("prompt_injection").alias("injection_attempts"),
        )
    )


def _compact_partitions(deliveries_table: Table, days: set[date]) -> None:
    sizes = deliveries_table.file_sizes(days)
    fragmented_days = [
        day for day in sizes if sum(size < _SMALL_FILE_BYTES for size in sizes[day]) > 1
    ]
    if fragmented_days:
        deliveries_table.replace(
            _deduplicate_deliveries(deliveries_table.read(fragmented_days)),
            fragmented_days,
        )
