"""Classify log entries by family and select the entries to archive.

Families are identified by the `log_name` suffix. `endswith` is pushed down to the Parquet reader,
which can skip the row groups of other families in an archive clustered by log name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.json_values import label_of
from askledger.functions.reuse import reused
from askledger.functions.times import utc_midnight, utc_day
from askledger.schemas import LOG_DATE_COLUMN
from askledger.vocabulary import (
    DEFAULT_NAMING,
    REQUEST_EVENT,
    RESPONSE_EVENT,
    LogNaming,
)

# Substring shared by the names of all of a service's model event logs, including tool messages.
MODEL_EVENT_MARKER = "2Fgen_ai"


@reused
def in_log(suffix: str) -> Column:
    """Check whether the entry's log name ends with `suffix`."""
    return F.col("log_name").endswith(suffix)


@reused
def is_turn_event() -> Column:
    """Check whether the entry is in the request log or the response log."""
    return in_log(REQUEST_EVENT) | in_log(RESPONSE_EVENT)


def is_model_event() -> Column:
    """Check whether the entry is in any of a service's model event logs."""
    return F.col("log_name").contains(MODEL_EVENT_MARKER)


def is_assistant_entry(naming: LogNaming = DEFAULT_NAMING) -> Column:
    """Check whether the entry is an assistant API call, turn event or indexing error."""
    return in_log(naming.activity_log) | is_turn_event() | in_log(naming.api_error_log)


def with_day(logs: DataFrame) -> DataFrame:
    """Add `day`, derived from the partition column when present to enable partition pruning."""
    is_partitioned = LOG_DATE_COLUMN in logs.columns
    return logs.withColumn(
        "day", utc_midnight(LOG_DATE_COLUMN) if is_partitioned else utc_day("timestamp")
    )


def extract_client_name(naming: LogNaming = DEFAULT_NAMING) -> Column:
    """Extract the guardrail client name from the entry's labels."""
    return label_of("labels", naming.client_label)


@reused
def is_user_traffic(naming: LogNaming = DEFAULT_NAMING) -> Column:
    """Check whether the guardrail client is user-facing; false, not null, if the client is missing."""
    return F.coalesce(
        extract_client_name(naming).startswith(naming.user_client_prefix), F.lit(False)
    )


def is_self_traffic(naming: LogNaming = DEFAULT_NAMING) -> Column:
    """Check whether the entry is an inspection that was not triggered by a user.

    The guardrail also inspects the labelling job's own model calls, which can outnumber user calls
    by orders of magnitude. Only the client label distinguishes the two.
    """
    return in_log(naming.guardrail_log) & ~is_user_traffic(naming)


def filter_archivable(logs: DataFrame, naming: LogNaming = DEFAULT_NAMING) -> DataFrame:
    """Return the entries the dashboard needs: assistant logs and user-triggered inspections."""
    relevant_logs = logs.where(
        is_assistant_entry(naming) | in_log(naming.guardrail_log)
    )
    return relevant_logs.where(~is_self_traffic(naming))


def get_guardrail_entries(
    logs: DataFrame, naming: LogNaming = DEFAULT_NAMING
) -> DataFrame:
    """Return inspections with `day`, `client_name` and `user_traffic`, without parsing payloads."""
    entries = with_day(logs.where(in_log(naming.guardrail_log)))
    return entries.withColumns(
        {
            "client_name": extract_client_name(naming),
            "user_traffic": is_user_traffic(naming),
        }
    )


def api_errors(logs: DataFrame, naming: LogNaming = DEFAULT_NAMING) -> DataFrame:
    """Return indexing error entries with a `day` column."""
    return with_day(logs.where(in_log(naming.api_error_log)))
