"""Usage and reliability queries over the dashboard window."""

from pyspark.sql import DataFrame, SparkSession

from askledger.operators import accounts, summaries, usage
from askledger.periods import ALL_TIME, Period
from askledger.plans.summaries import upsert_summaries
from askledger.queries.snapshot import Snapshot
from askledger.sources.scratch import materialize


def daily_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and assistant turns per day and app."""
    return usage.daily_queries(Snapshot(spark, data_dir).window().activity)


def daily_queries_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily queries, split into keyword searches and assistant turns."""
    return usage.daily_queries_by_method(Snapshot(spark, data_dir).window().activity)


def daily_agent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assistant turns per day."""
    return usage.daily_agent_calls(Snapshot(spark, data_dir).window().activity)


def queries_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and assistant turns per user."""
    return usage.queries_per_user(Snapshot(spark, data_dir).window().activity)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user count and queries per user for each day."""
    return usage.daily_active_users(Snapshot(spark, data_dir).window().activity)


def daily_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily API call failure rate."""
    return usage.daily_failure_rate(Snapshot(spark, data_dir).window().api_calls)


def answer_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assistant turns per day and answer state."""
    return usage.answer_state_daily(Snapshot(spark, data_dir).window().activity)


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queries per weekday and hour."""
    return usage.hourly_heatmap(Snapshot(spark, data_dir).window().activity)


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot query counts to one row per weekday and one column per hour."""
    return usage.heatmap_matrix(hourly_heatmap(spark, data_dir))


def rolling_unique_users(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Estimate distinct users in a rolling window over the full archive, from stored sketches."""
    snapshot = Snapshot(spark, data_dir)
    daily_sketches = summaries.build_user_sketches(snapshot.history().activity)
    stored_sketches = upsert_summaries(
        daily_sketches, snapshot.new_path("user_summaries")
    )
    return summaries.estimate_rolling_users(stored_sketches, days)


def account_profiles(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Profile each account's volume, request timing and failures in the archive over `period`."""
    activity = period.restrict(Snapshot(spark, data_dir).history().activity)
    return accounts.account_profiles(activity)


def suspicious_user_detection(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the accounts flagged for automated or probing behaviour, with the reasons."""
    return accounts.flag_suspicious_accounts(
        materialize(account_profiles(spark, data_dir, period))
    )
