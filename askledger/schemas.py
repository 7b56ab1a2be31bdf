"""Explicit schemas. Readers always pass one, to avoid scanning data for schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_TIMESTAMP = TimestampType()
_LONG = LongType()


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Fields of a log entry and its `resource` struct that hold JSON strings.
JSON_COLUMNS = ("labels", "json_payload")

LOG_ENTRY_SCHEMA = _build_struct(
    timestamp=_TIMESTAMP,
    receive_timestamp=_TIMESTAMP,
    log_name=_STRING,
    insert_id=_STRING,
    severity=_STRING,
    trace=_STRING,
    labels=_STRING,
    resource=_build_struct(type=_STRING, labels=_STRING),
    json_payload=_STRING,
    text_payload=_STRING,
    http_request=_build_struct(
        request_method=_STRING, request_url=_STRING, status=IntegerType()
    ),
)

# Composite key of a log entry. Producers reuse insert ids, so `insert_id` alone is not unique.
ENTRY_KEY_COLUMNS = ("log_name", "timestamp", "insert_id")

# The partition column of written log tables: the UTC date of `timestamp`.
LOG_DATE_COLUMN = "log_date"

# Question labels. The timestamp is the only join key to the question, whose text is never stored.
LABEL_FIELDS = ("topic", "intent", "sentiment")
LABEL_SCHEMA = _build_struct(
    timestamp=_TIMESTAMP,
    day=_TIMESTAMP,
    topic=_STRING,
    intent=_STRING,
    sentiment=_STRING,
)

MODEL_REPLY_SCHEMA = _build_struct(
    run_id=LongType(), timestamp=_TIMESTAMP, reply=_STRING, status=_STRING
)

MODEL_RULE_SCHEMA = _build_struct(rule_id=LongType(), cue=_STRING, reply=_STRING)

FILE_LINE_SCHEMA = _build_struct(
    line_id=LongType(), file_name=_STRING, raw_line=_STRING
)

AGENT_SCHEMA = _build_struct(
    agent_id=_STRING, display_name=_STRING, created_at=_TIMESTAMP
)

APP_SETTINGS_SCHEMA = _build_struct(
    engine_id=_STRING,
    display_name=_STRING,
    observability_enabled=BooleanType(),
    sensitive_logging_enabled=BooleanType(),
)

LOADED_ENTRY_SCHEMA = StructType(
    [*LOG_ENTRY_SCHEMA, *_build_struct(file_name=_STRING, file_path=_STRING)]
)

REJECTED_LINE_SCHEMA = _build_struct(
    file_name=_STRING,
    status=_STRING,
    raw_line=_STRING,
    file_path=_STRING,
    loaded_at=_TIMESTAMP,
)

LOADED_FILE_SCHEMA = _build_struct(
    file_path=_STRING, finished=BooleanType(), loaded_at=_TIMESTAMP
)

DAILY_METRICS_SCHEMA = _build_struct(
    day=_TIMESTAMP,
    queries=_LONG,
    active_users=_LONG,
    failures=_LONG,
    total=_LONG,
    answers=_LONG,
    grounded_answers=_LONG,
    blocked=_LONG,
)

DAILY_USAGE_SCHEMA = _build_struct(
    day=_TIMESTAMP,
    engine_id=_STRING,
    queries=_LONG,
    agent_calls=_LONG,
    active_users=_LONG,
    batch_id=_LONG,
)

HOURLY_GUARDRAIL_SCHEMA = _build_struct(
    hour_start=_TIMESTAMP,
    checks=_LONG,
    matches=_LONG,
    block_verdicts=_LONG,
    injection_attempts=_LONG,
)

TRACKED_TURN_SCHEMA = _build_struct(
    trace=_STRING,
    agent_id=_STRING,
    request_ts=_TIMESTAMP,
    response_ts=_TIMESTAMP,
    batch_id=_LONG,
    written_at=_TIMESTAMP,
)
