"""Guardrail findings in user traffic over the dashboard window."""

from pyspark.sql import DataFrame, SparkSession

from askledger.operators import safety
from askledger.operators.inspections import FLAT_INSPECTION_COLUMNS
from askledger.queries.snapshot import Snapshot


def guardrail_block_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filter matches per day, separately for prompts and answers."""
    return safety.block_daily(Snapshot(spark, data_dir).window().user_inspections)


def guardrail_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filter matches per day, client and policy template."""
    return safety.block_by_client(Snapshot(spark, data_dir).window().user_inspections)


def guardrail_verdict_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count block verdicts and prompt-injection attempts per day."""
    return safety.verdict_daily(Snapshot(spark, data_dir).window().user_inspections)


def guardrail_threats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count harmful-content findings per day, with one column per threat type."""
    return safety.threats_daily(Snapshot(spark, data_dir).window().user_findings)


def guardrail_threats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count harmful-content and prompt-injection findings, with one row per day and threat type."""
    return safety.threats_long(Snapshot(spark, data_dir).window().user_findings)


def threat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings per threat type, in descending order."""
    return safety.threat_totals(Snapshot(spark, data_dir).window().user_findings)


def inspections_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clients' inspections from the full archive, with one flag per threat type."""
    return (
        Snapshot(spark, data_dir).history().inspections.select(*FLAT_INSPECTION_COLUMNS)
    )
