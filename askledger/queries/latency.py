"""Response latency queries over the dashboard window."""

from pyspark.sql import DataFrame, SparkSession

from askledger.operators import latency, summaries, traces
from askledger.plans.summaries import upsert_summaries
from askledger.queries.snapshot import Snapshot


def trace_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trace in the full archive with its request, response and latency."""
    return traces.trace_turns(Snapshot(spark, data_dir).history().turn_events)


def response_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50 and p95 latency per day and serving assistant."""
    return latency.response_latency_daily(
        Snapshot(spark, data_dir).window().timed_turns
    )


def latency_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst daily p95 latency and the latest day's p95."""
    return latency.latency_slo_summary(response_latency_daily(spark, data_dir))


def user_agent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turn count and mean latency per day, user and serving assistant."""
    logs = Snapshot(spark, data_dir).window()
    return latency.user_latency_daily(logs.activity, logs.model_events)


def chosen_agent_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency per user-selected agent, to identify slow agents."""
    logs = Snapshot(spark, data_dir).window()
    return latency.chosen_agent_latency(logs.activity, logs.timed_turns)


def period_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and overall latency percentiles by merging stored daily sketches."""
    snapshot = Snapshot(spark, data_dir)
    daily_sketches = summaries.build_latency_sketches(snapshot.window().timed_turns)
    return summaries.estimate_weekly_latency(
        upsert_summaries(daily_sketches, snapshot.new_path("latency_summaries"))
    )
