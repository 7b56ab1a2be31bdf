"""Guardrail detection and blocking metrics, computed from parsed inspections.

The dashboard passes only user traffic; the live reports pass traffic from all clients. Threat
counts only require the cheaper `findings` view.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.functions.ratios import percentage
from askledger.operators.inspections import HARMFUL_CONTENT_THREATS, THREATS


def _compute_match_rate(inspections: DataFrame, *group_cols: str) -> DataFrame:
    return (
        inspections.groupBy(*group_cols)
        .agg(
            F.count_if("match_found").alias("blocked"), F.count("*").alias("inspected")
        )
        .withColumn("block_pct", percentage("blocked", "inspected"))
    )


def block_daily(inspections: DataFrame) -> DataFrame:
    """Count inspections per day and operation. `blocked` counts filter matches with any verdict."""
    return _compute_match_rate(inspections, "day", "operation")


def block_by_client(inspections: DataFrame) -> DataFrame:
    """Compute the `block_daily` metrics, also grouped by client and policy template."""
    return _compute_match_rate(
        inspections, "day", "client_name", "operation", "template_id"
    )


def verdict_daily(inspections: DataFrame) -> DataFrame:
    """Count inspections per day and operation. `blocked` counts only block verdicts."""
    return inspections.groupBy("day", "operation").agg(
        F.count("*").alias("checks"),
        F.count_if("block_verdict").alias("blocked"),
        F.count_if("prompt_injection").alias("injection_attempts"),
    )


def threats_daily(
    inspections: DataFrame, threats: Sequence[str] = HARMFUL_CONTENT_THREATS
) -> DataFrame:
    """Count daily detections, with one column per threat. An inspection can match several."""
    return inspections.groupBy("day").agg(
        *(F.count_if(name).alias(name) for name in threats)
    )


def threats_long(inspections: DataFrame) -> DataFrame:
    """Return daily threat counts in long format for charts, including prompt injection and zeros."""
    wide_counts = threats_daily(inspections, THREATS)
    return wide_counts.unpivot("day", list(THREATS), "threat_type", "threat_count")


def threat_totals(inspections: DataFrame) -> DataFrame:
    """Count detections per threat across all days, in descending order."""
    totals = (
        threats_long(inspections)
        .groupBy("threat_type")
        .agg(F.sum("threat_count").alias("n"))
    )
    return totals.orderBy(F.desc("n"), "threat_type")
