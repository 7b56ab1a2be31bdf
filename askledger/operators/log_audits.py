"""Data quality audits for the raw logs and the assumptions that archiving relies on."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from askledger.functions.ratios import total
from askledger.functions.times import HOUR, ceil_to, shift_timestamp, utc_day
from askledger.operators.activity import is_turn
from askledger.operators.families import (
    filter_archivable,
    get_guardrail_entries,
    in_log,
    is_self_traffic,
    is_turn_event,
)
from askledger.operators.reshaping import broadcast_if_small, aggregate_trailing_days
from askledger.schemas import ENTRY_KEY_COLUMNS
from askledger.sources.scratch import materialize
from askledger.vocabulary import DEFAULT_NAMING, REDACTION_MARKER, LogNaming


def volume_by_family(logs: DataFrame, naming: LogNaming = DEFAULT_NAMING) -> DataFrame:
    """Return the row count and payload bytes per log family, and whether it is archived."""
    family = (
        F.when(in_log(naming.activity_log), "activity")
        .when(is_turn_event(), "turn_event")
        .when(in_log(naming.api_error_log), "api_error")
        .when(is_self_traffic(naming), "guardrail_other")
        .when(in_log(naming.guardrail_log), "guardrail_user")
        .otherwise("unrelated")
    )
    payload_bytes = total(F.octet_length("json_payload")) + total(
        F.octet_length("text_payload")
    )
    return (
        logs.groupBy(family.alias("family"))
        .agg(F.count("*").alias("row_count"), payload_bytes.alias("payload_bytes"))
        .withColumn("archived", ~F.col("family").isin("guardrail_other", "unrelated"))
    )


def audit_entry_keys(logs: DataFrame) -> DataFrame:
    """Return a one-row summary of insert ID reuse, exact duplicates and conflicting entry keys.

    A single scan is aggregated by entry key, then by insert ID, then overall. Rows are compared by
    a 64-bit fingerprint to avoid shuffling payloads, and only within the same entry key.
    """
    content_schema = logs.drop(*ENTRY_KEY_COLUMNS, "receive_timestamp").schema
    key_stats = (
        logs.withColumn(
            "fingerprint",
            F.xxhash64(
                *_null_safe_hash_inputs(F.struct(content_schema.names), content_schema)
            ),
        )
        .groupBy(*ENTRY_KEY_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            _has_multiple_values("fingerprint").alias("conflicting"),
            _has_multiple_values("receive_timestamp").alias("redelivered"),
        )
    )
    is_duplicate_key = F.col("copies") > 1
    collision_counts = {
        "colliding_keys": F.count_if(is_duplicate_key),
        "colliding_rows": F.sum(F.when(is_duplicate_key, F.col("copies"))),
        "identical_keys": F.count_if(
            is_duplicate_key & ~F.col("conflicting") & ~F.col("redelivered")
        ),
        "conflicting_keys": F.count_if("conflicting"),
    }
    insert_id_stats = key_stats.groupBy("insert_id").agg(
        F.sum("copies").alias("rows"),
        _has_multiple_values("timestamp").alias("many_times"),
        _has_multiple_values("log_name").alias("many_logs"),
        *(count.alias(name) for name, count in collision_counts.items()),
    )
    is_reused_id = F.col("insert_id").isNotNull() & (F.col("rows") > 1)
    return insert_id_stats.agg(
        total("rows").alias("total_rows"),
        total(F.when(F.col("insert_id").isNull(), F.col("rows"))).alias("null_id_rows"),
        F.count_if(is_reused_id).alias("reused_ids"),
        total(F.when(is_reused_id, F.col("rows"))).alias("reused_id_rows"),
        F.count_if(is_reused_id & F.col("many_times")).alias("ids_across_timestamps"),
        F.count_if(is_reused_id & F.col("many_logs")).alias("ids_across_logs"),
        *(total(name).alias(name) for name in collision_counts),
    )


def _null_safe_hash_inputs(value: Column, data_type: DataType) -> Iterator[Column]:
    """Flatten a value into hash inputs, adding null flags because Spark's hashes skip nulls."""
    yield value.isNull()
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _null_safe_hash_inputs(value[field.name], field.dataType)
    else:
        yield F.to_json(value) if isinstance(data_type, (ArrayType, MapType)) else value


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def self_traffic_daily(
    logs: DataFrame, naming: LogNaming = DEFAULT_NAMING
) -> DataFrame:
    """Count daily inspections triggered by the system itself, by users and by other clients.

    A `growth` that stays above 1 indicates a feedback loop, in which a job consumes the logs
    generated by its own model calls.
    """
    is_own_client = F.col("client_name").eqNullSafe(naming.own_client)
    counts = {
        "self_rows": F.count_if(is_own_client),
        "user_rows": F.count_if("user_traffic"),
        "other_rows": F.count_if(~is_own_client & ~F.col("user_traffic")),
    }
    daily_counts = (
        get_guardrail_entries(logs, naming)
        .groupBy("day")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )

    def get_lagged_value(lag_days: int, column: str) -> Column:
        return F.max(F.when(F.col("age") == lag_days, F.col(column)))

    growth = F.try_divide(
        get_lagged_value(0, "self_rows"), get_lagged_value(1, "self_rows")
    )
    return aggregate_trailing_days(
        daily_counts,
        1,
        *(get_lagged_value(0, name).alias(name) for name in counts),
        growth.alias("growth"),
    )


def extraction_coverage(activity: DataFrame) -> DataFrame:
    """Count daily unreadable calls and masked, answered or unanswered turns to explain missing text."""
    outcome = (
        F.when(F.col("user_id") == REDACTION_MARKER, "masked")
        .when(F.col("answer_text").isNotNull(), "answered")
        .otherwise("unanswered")
    )
    return (
        activity.withColumn("outcome", F.when(is_turn(), outcome))
        .groupBy("day")
        .agg(
            F.count("*").alias("activity_rows"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            F.count("engine_id").alias("with_engine"),
            F.count("outcome").alias("turns"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in ("masked", "answered", "unanswered")
            ),
        )
    )


def find_archive_gaps(
    live_logs: DataFrame,
    archive: DataFrame,
    cutoff: datetime,
    naming: LogNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Count archivable live entries per day by status: archived, pending or stranded.

    `cutoff` is the lower timestamp bound of the next archive run. Missing entries older than it
    are `stranded` and will never be archived.
    """
    live_keys = filter_archivable(live_logs, naming).select(
        *ENTRY_KEY_COLUMNS, F.lit(True).alias("is_live")
    )
    archived_keys = archive.select(*ENTRY_KEY_COLUMNS, F.lit(False).alias("is_live"))
    is_missing = F.col("only_live")
    return (
        live_keys.unionByName(archived_keys)
        .groupBy(*ENTRY_KEY_COLUMNS)
        .agg(
            F.bool_or("is_live").alias("in_live"),
            F.bool_and("is_live").alias("only_live"),
        )
        .where("in_live")
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(~is_missing).alias("archived"),
            F.count_if(is_missing & (F.col("timestamp") >= cutoff)).alias("pending"),
            F.count_if(is_missing & (F.col("timestamp") < cutoff)).alias("stranded"),
        )
    )


def estimate_lookback_losses(
    live_logs: DataFrame,
    lookback_hours: Sequence[int],
    naming: LogNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Estimate how many late-arriving entries hourly archive runs would miss, per lookback and day.

    An entry is first visible to the run at the next full hour. It is lost if its timestamp is
    older than the high-water mark of the previous runs minus the lookback.
    """
    entries = (
        filter_archivable(live_logs, naming)
        .groupBy(*ENTRY_KEY_COLUMNS)
        .agg(ceil_to(F.min("receive_timestamp"), HOUR).alias("run"))
        .select("timestamp", "run")
    )
    # This unpartitioned window only holds one row per hour of retention, regardless of log volume.
    previous_runs_window = Window.orderBy("run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = materialize(
        entries.groupBy("run")
        .agg(F.max("timestamp").alias("newest"))
        .select("run", F.max("newest").over(previous_runs_window).alias("mark"))
    )
    loss_counts = [
        F.struct(
            F.lit(hours).cast("long").alias("lookback_hours"),
            F.count_if(
                F.col("timestamp") < shift_timestamp("mark", -hours * HOUR)
            ).alias("lost"),
        )
        for hours in lookback_hours
    ]
    return (
        entries.join(broadcast_if_small(high_water_marks), "run")
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(F.count("*").alias("entries"), F.array(*loss_counts).alias("losses"))
        .select("day", "entries", F.inline("losses"))
        .select("lookback_hours", "day", "entries", "lost")
    )
