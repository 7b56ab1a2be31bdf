"""Ad-hoc reports on the live logs, with no time window or deduplication."""

from pyspark.sql import DataFrame, SparkSession

from askledger.plans.live_reports import (
    ACTIVITY_REPORTS,
    GUARDRAIL_REPORTS,
    build_live_reports,
    to_long_format,
)
from askledger.queries.snapshot import Snapshot


def live_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ten live reports in one long-format table."""
    return to_long_format(build_live_reports(Snapshot(spark, data_dir).live()))


def live_daily_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live queries per day across all apps."""
    return ACTIVITY_REPORTS["daily_queries"](Snapshot(spark, data_dir).live().activity)


def live_queries_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live searches and assistant turns per day."""
    return ACTIVITY_REPORTS["daily_queries_by_method"](
        Snapshot(spark, data_dir).live().activity
    )


def live_agent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live assistant turns per day."""
    return ACTIVITY_REPORTS["daily_agent_calls"](
        Snapshot(spark, data_dir).live().activity
    )


def live_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 users by live query count."""
    return ACTIVITY_REPORTS["live_top_users"](Snapshot(spark, data_dir).live().activity)


def live_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per day in the live logs."""
    return ACTIVITY_REPORTS["daily_active_users"](
        Snapshot(spark, data_dir).live().activity
    )


def live_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily API call failure rate in the live logs."""
    return ACTIVITY_REPORTS["daily_failure_rate"](
        Snapshot(spark, data_dir).live().api_calls
    )


def live_answer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live assistant turns per day and answer state."""
    return ACTIVITY_REPORTS["answer_state_daily"](
        Snapshot(spark, data_dir).live().activity
    )


def live_hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live queries per weekday and hour."""
    return ACTIVITY_REPORTS["hourly_heatmap"](Snapshot(spark, data_dir).live().activity)


def live_block_rate_all_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live filter matches per day and operation, including the system's own traffic."""
    inspections = Snapshot(spark, data_dir).live().inspections
    return GUARDRAIL_REPORTS["live_block_rate_all_clients"](inspections)


def live_threats_all_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live harmful-content findings per day, including the system's own traffic."""
    return GUARDRAIL_REPORTS["live_threats_all_clients"](
        Snapshot(spark, data_dir).live().findings
    )
