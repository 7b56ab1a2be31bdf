"""Standard ad-hoc reports computed directly from the live logs, for use without an archive.

Unlike the dashboard, they apply no time window, do not deduplicate redelivered entries, and
include guardrail traffic from all clients.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.operators import safety, usage
from askledger.operators.inspections import HARMFUL_CONTENT_THREATS
from askledger.operators.reshaping import union_by_name, top_n
from askledger.operators.typed_logs import TypedLogs
from askledger.sources.scratch import materialize

TOP_USERS = 50

Report = Callable[[DataFrame], DataFrame]

ACTIVITY_REPORTS: dict[str, Report] = {
    "daily_queries": lambda df: usage.daily_queries(df, per_app=False).orderBy("day"),
    "daily_queries_by_method": lambda df: usage.daily_queries_by_method(df).orderBy(
        "day", "method"
    ),
    "daily_agent_calls": lambda df: usage.daily_agent_calls(df).orderBy("day"),
    "live_top_users": lambda df: top_n(
        usage.queries_per_user(df), "user_id", "total_queries", TOP_USERS
    ),
    "daily_active_users": lambda df: usage.daily_active_users(df).orderBy("day"),
    "daily_failure_rate": lambda df: usage.daily_failure_rate(df).orderBy("day"),
    "answer_state_daily": lambda df: usage.answer_state_daily(df).orderBy(
        "day", "state"
    ),
    "hourly_heatmap": lambda df: usage.hourly_heatmap(df).orderBy(
        "hour_of_day", "weekday"
    ),
}

GUARDRAIL_REPORTS: dict[str, Report] = {
    "live_block_rate_all_clients": lambda df: safety.block_daily(df).orderBy(
        "day", "operation"
    ),
    "live_threats_all_clients": lambda df: safety.threats_daily(df).orderBy("day"),
}

_ACTIVITY_COLUMNS = ("timestamp", "day", "failed", "method", "user_id", "state")
_GUARDRAIL_COLUMNS = ("day", "operation", "match_found", *HARMFUL_CONTENT_THREATS)

# Grouping keys used by the reports, other than day and hour.
_DIMENSION_COLUMNS = ("method", "user_id", "state", "operation", "weekday")


def build_live_reports(logs: TypedLogs) -> dict[str, DataFrame]:
    """Build all ten reports, keyed by name. Each is sorted and has its own schema.

    Each of the two log families is parsed once and projected to the columns the reports need.
    """
    activity = materialize(logs.activity.select(*_ACTIVITY_COLUMNS))
    inspections = materialize(logs.inspections.select(*_GUARDRAIL_COLUMNS))
    return {
        **{
            name: build_report(activity)
            for name, build_report in ACTIVITY_REPORTS.items()
        },
        **{
            name: build_report(inspections)
            for name, build_report in GUARDRAIL_REPORTS.items()
        },
    }


def to_long_format(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the reports into `(report, day, item, hour_of_day, measure, amount)`."""
    return union_by_name(
        _unpivot_measures(name, report) for name, report in reports.items()
    )


def _unpivot_measures(report_name: str, report: DataFrame) -> DataFrame:
    def get_column_or_null(data_type: str, *candidates: str) -> Column:
        existing_columns = [column for column in candidates if column in report.columns]
        return (
            F.col(existing_columns[0])
            if existing_columns
            else F.lit(None).cast(data_type)
        )

    id_columns = [
        F.lit(report_name).alias("report"),
        get_column_or_null("timestamp", "day").alias("day"),
        get_column_or_null("string", *_DIMENSION_COLUMNS).alias("item"),
        get_column_or_null("long", "hour_of_day").alias("hour_of_day"),
    ]
    measures = [
        F.col(column).cast("double").alias(column)
        for column in report.columns
        if column not in ("day", "hour_of_day", *_DIMENSION_COLUMNS)
    ]
    return report.unpivot(id_columns, measures, "measure", "amount")
