"""Build turns from the request and response events that share a trace ID.

Traces are aggregated using only counts and maxima. These support map-side aggregation, so an
account that reuses one trace ID for everything shuffles just one row per task.

`agent_id` here identifies the assistant that served the turn. It is unrelated to the user-selected
agents in the activity log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.json_values import label_of
from askledger.functions.times import millis_between, utc_day
from askledger.operators.families import is_model_event, is_turn_event
from askledger.vocabulary import REQUEST_EVENT, RESPONSE_EVENT


def turn_events(logs: DataFrame) -> DataFrame:
    """Return `(trace, timestamp, event, agent_id)` for traced request and response entries."""
    return _parse_events(logs.where(is_turn_event()))


def model_events(logs: DataFrame) -> DataFrame:
    """Return the same columns as `turn_events` for all of a service's model event logs."""
    return _parse_events(logs.where(is_model_event()))


def _parse_events(entries: DataFrame) -> DataFrame:
    return entries.where("trace IS NOT NULL").select(
        "trace",
        "timestamp",
        label_of("labels", "event.name").alias("event"),
        label_of("resource.labels", "agent_id").alias("agent_id"),
    )


def aggregate_by_trace(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by `trace`.

    `max` on a string column uses sort-based aggregation, and trace IDs share a long prefix.
    Grouping by their hash first lets the sort compare integers instead.
    """
    return (
        df.groupBy(F.xxhash64("trace").alias("_hash"), "trace")
        .agg(*aggregates)
        .drop("_hash")
    )


def turn_aggregates() -> list[Column]:
    """Return aggregates for a trace's assistant ID and latest request and response timestamps."""
    return [
        F.max("agent_id").alias("agent_id"),
        F.max(F.when(F.col("event") == REQUEST_EVENT, F.col("timestamp"))).alias(
            "request_ts"
        ),
        F.max(F.when(F.col("event") == RESPONSE_EVENT, F.col("timestamp"))).alias(
            "response_ts"
        ),
    ]


def with_latency(turns: DataFrame) -> DataFrame:
    """Add `latency_ms`: negative if the response precedes the request, null if either is missing."""
    return turns.withColumn("latency_ms", millis_between("request_ts", "response_ts"))


def has_valid_latency() -> Column:
    """Return a predicate for turns that have a request and a response at or after it."""
    return F.col("response_ts") >= F.col("request_ts")


def trace_turns(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per trace, including incomplete and out-of-order turns."""
    agent_id, request_ts, response_ts = turn_aggregates()
    turns = aggregate_by_trace(
        events,
        agent_id,
        F.count_if(F.col("event") == REQUEST_EVENT).alias("requests"),
        F.count_if(F.col("event") == RESPONSE_EVENT).alias("responses"),
        request_ts,
        response_ts,
    )
    return with_latency(turns)


def timed_turns(events: DataFrame) -> DataFrame:
    """Return turns with a valid latency, deriving `day` from the response timestamp."""
    return (
        trace_turns(events)
        .where(has_valid_latency())
        .withColumn("day", utc_day("response_ts"))
    )
