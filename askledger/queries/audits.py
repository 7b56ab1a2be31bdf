"""Data quality checks for the logs, archive and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from askledger.operators import label_audits, log_audits
from askledger.plans.archiving import audit_gaps
from askledger.queries.snapshot import Snapshot


def volume_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live row counts and payload bytes per log family, and whether it is archived."""
    return log_audits.volume_by_family(Snapshot(spark, data_dir).read("live_logs"))


def identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether log name, timestamp and insert ID uniquely identify a live entry."""
    return log_audits.audit_entry_keys(Snapshot(spark, data_dir).read("live_logs"))


def self_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume and growth of the system's own guardrail traffic."""
    return log_audits.self_traffic_daily(Snapshot(spark, data_dir).read("live_logs"))


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable calls and turns with no answer per archived day."""
    return log_audits.extraction_coverage(
        Snapshot(spark, data_dir).history().activity_with_texts
    )


def archive_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live entries per day that are archived, due in the next run or outside its lookback."""
    snapshot = Snapshot(spark, data_dir)
    return audit_gaps(snapshot.read("live_logs"), snapshot.path("log_archive"))


def lookback_sizing(
    spark: SparkSession, data_dir: str, lookback_hours: Sequence[int] = (0, 3, 48)
) -> DataFrame:
    """Estimate the late arrivals per day that hourly archive runs would miss with each lookback."""
    return log_audits.estimate_lookback_losses(
        Snapshot(spark, data_dir).read("live_logs"), lookback_hours
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled and missed questions per day, along with orphaned and duplicate labels."""
    snapshot = Snapshot(spark, data_dir)
    return label_audits.label_coverage(snapshot.all_logs().questions, snapshot.labels())
