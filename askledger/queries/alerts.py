"""Daily alerts and root cause drill-downs."""

from pyspark.sql import DataFrame, SparkSession

from askledger.operators import alerts, content, conversations, latency, usage
from askledger.operators.alerts import DEFAULT_THRESHOLDS, AlertThresholds
from askledger.queries.snapshot import Snapshot


def threshold_breaches(
    spark: SparkSession, data_dir: str, limits: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return days when failure rate, p95 latency or negative sentiment exceeded its threshold."""
    snapshot = Snapshot(spark, data_dir)
    logs = snapshot.window()
    return alerts.find_threshold_breaches(
        usage.daily_failure_rate(logs.api_calls),
        latency.exact_p95_daily(logs.timed_turns),
        content.sentiment_daily(snapshot.labels()),
        limits,
    )


def negative_spike_alerts(
    spark: SparkSession, data_dir: str, baseline_days: int = 7, factor: float = 1.5
) -> DataFrame:
    """Compare each day's share of negative questions with a trailing baseline."""
    return alerts.flag_negative_spikes(
        Snapshot(spark, data_dir).labels(), baseline_days, factor
    )


def negative_day_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative questions and their answers for days with a sentiment alert."""
    snapshot = Snapshot(spark, data_dir)
    questions = conversations.user_questions(snapshot.window().activity_with_texts)
    return alerts.negative_day_questions(questions, snapshot.labels())


def failure_day_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps and methods that failed on days with a failure alert."""
    logs = Snapshot(spark, data_dir).window()
    return alerts.failure_day_causes(logs.activity, logs.api_errors)
