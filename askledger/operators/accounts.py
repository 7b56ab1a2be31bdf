"""Detect automated or abusive accounts and distinguish them from legitimate heavy users.

High volume alone does not flag an account. The detection rules are:

- `reused_trace`: calls share traces, whereas an app starts a new trace for each turn.
- `bursts`: peak calls per minute exceed what a person could type.
- `never_rests`: calls are evenly distributed over the day, regardless of time zone.
- `clockwork`: calls cluster on the same second of the minute, suggesting a scheduler.
- `failing`: the failure rate is far above that of other accounts, with statistical significance.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.ratios import total
from askledger.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    floor_to,
    micros_since_period_start,
)
from askledger.vocabulary import REDACTION_MARKER


@dataclass(frozen=True)
class SuspicionThresholds:
    """Thresholds for the automation and abuse detection rules."""

    calls_per_trace: float = 10
    calls_per_minute: int = 60
    # Minimum number of distinct active minutes before the timing rules apply.
    min_active_minutes: int = 100
    day_concentration: float = 0.15
    minute_concentration: float = 0.8
    failure_rate_factor: float = 3
    failure_standard_errors: float = 5


DEFAULT_SUSPICION_THRESHOLDS = SuspicionThresholds()


def account_profiles(activity: DataFrame) -> DataFrame:
    """Compute volume, timing and failure metrics for each non-null, unredacted user ID.

    Concentration ranges from 0 (calls evenly distributed over the day or minute) to 1 (all calls
    at the same offset). All metrics are derived from per-minute and per-trace aggregates, so the
    calls of a high-volume account are never sorted or collected.
    """
    calls = activity.where(F.col("user_id") != REDACTION_MARKER).select(
        "user_id",
        "trace",
        "timestamp",
        "failed",
        floor_to("timestamp", MINUTE).alias("minute"),
    )
    cycles = {"day": DAY, "minute": MINUTE}
    partial_aggregates = calls.groupingSets(
        [("user_id", "minute"), ("user_id", "trace")], "user_id", "minute", "trace"
    ).agg(
        F.count("*").alias("n"),
        F.count_if("failed").alias("failed_n"),
        *(
            F.sum(F.cos(_phase_angle(cycle))).alias(f"{name}_x")
            for name, cycle in cycles.items()
        ),
        *(
            F.sum(F.sin(_phase_angle(cycle))).alias(f"{name}_y")
            for name, cycle in cycles.items()
        ),
    )

    def sum_over_minutes(column: str) -> Column:
        return F.sum(F.when(F.col("minute").isNotNull(), F.col(column)))

    def compute_concentration(name: str) -> Column:
        return F.hypot(
            sum_over_minutes(f"{name}_x"), sum_over_minutes(f"{name}_y")
        ) / sum_over_minutes("n")

    return partial_aggregates.groupBy("user_id").agg(
        sum_over_minutes("n").alias("calls"),
        sum_over_minutes("failed_n").alias("failures"),
        F.count("minute").alias("active_minutes"),
        F.max(F.when(F.col("minute").isNotNull(), F.col("n"))).alias(
            "peak_calls_per_minute"
        ),
        F.round(F.avg(F.when(F.col("trace").isNotNull(), F.col("n"))), 2).alias(
            "calls_per_trace"
        ),
        *(
            F.round(compute_concentration(name), 3).alias(f"{name}_concentration")
            for name in cycles
        ),
    )


def _phase_angle(cycle: timedelta) -> Column:
    return micros_since_period_start("timestamp", cycle) * (
        math.tau / (cycle // MICROSECOND)
    )


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    return F.nvl(observed * F.log(F.try_divide(observed, expected)), F.lit(0))


def flag_suspicious_accounts(
    profiles: DataFrame, thresholds: SuspicionThresholds = DEFAULT_SUSPICION_THRESHOLDS
) -> DataFrame:
    """Return the profiles that match any rule, with their `reasons` and share of total calls.

    Materialize `profiles` beforehand: it is read twice, first to compute the global totals.
    """
    [(total_calls, total_failures)] = profiles.agg(
        total("calls"), total("failures")
    ).collect()
    calls = F.col("calls")
    failures = F.col("failures")
    # Use a leave-one-out rate so that a dominant account cannot skew its own baseline.
    baseline_rate = (total_failures - failures + 1) / (total_calls - calls + 2)
    max_failure_rate = baseline_rate * thresholds.failure_rate_factor
    # Unlike a normal approximation, the likelihood ratio also holds for small samples.
    log_likelihood_ratio = _log_likelihood_ratio_term(
        failures, calls * max_failure_rate
    )
    log_likelihood_ratio += _log_likelihood_ratio_term(
        calls - failures, calls * (1 - max_failure_rate)
    )
    is_significant = 2 * log_likelihood_ratio >= thresholds.failure_standard_errors**2
    has_min_activity = F.col("active_minutes") >= thresholds.min_active_minutes
    rules = {
        "reused_trace": F.col("calls_per_trace") >= thresholds.calls_per_trace,
        "bursts": F.col("peak_calls_per_minute") >= thresholds.calls_per_minute,
        "never_rests": has_min_activity
        & (F.col("day_concentration") <= thresholds.day_concentration),
        "clockwork": has_min_activity
        & (F.col("minute_concentration") >= thresholds.minute_concentration),
        "failing": (failures > calls * max_failure_rate) & is_significant,
    }
    reasons = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return (
        profiles.withColumns({"call_share": calls / total_calls, "reasons": reasons})
        .where(F.size("reasons") > 0)
        .orderBy(F.size("reasons").desc(), calls.desc(), "user_id")
        .select(
            *profiles.columns,
            "call_share",
            F.array_join("reasons", ", ").alias("reasons"),
        )
    )
