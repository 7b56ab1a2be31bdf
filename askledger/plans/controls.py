"""Dashboard filters and cross-filter selections, applied only to views with matching columns."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.ratios import total
from askledger.operators.inspections import THREATS
from askledger.operators.reshaping import union_by_name
from askledger.operators.typed_logs import TypedLogs
from askledger.periods import ALL_TIME, Period, as_utc
from askledger.plans.views import build_all_views
from askledger.sources.logs import read_archive, read_labels
from askledger.sources.scratch import materialize
from askledger.vocabulary import DEFAULT_NAMING, LogNaming

# Maps column names to allowed values. Nulls match only if None is listed.
Selection = Mapping[str, Collection[object]]

# Maps each view on the dashboard page to the SQL expression summed for its total.
_VIEW_MEASURES = {
    "daily_queries": "queries",
    "daily_failure_rate": "failures",
    "agent_usage_daily": "calls",
    "agent_page_views": "views",
    "guardrail_block_daily": "blocked",
    "user_activity_detail": "source_count",
    "user_questions": "if(answer_text IS NULL, 0, 1)",
    "topic_distribution": "n",
    "queries_per_user": "total_queries",
    "hourly_heatmap": "queries",
    "grounding_sources": "citations",
}


@dataclass(frozen=True)
class DashboardFilters:
    """Optional filters on date range (whole UTC days), app and user."""

    days: Period = ALL_TIME
    engine_id: str | None = None
    user_id: str | None = None

    def apply(self, view: DataFrame) -> DataFrame:
        """Apply each filter whose column exists in the view."""
        if "day" in view.columns:
            view = self.days.whole_days().restrict(view, "day")
        filter_values = {"engine_id": self.engine_id, "user_id": self.user_id}
        selection = {
            name: [value] for name, value in filter_values.items() if value is not None
        }
        return view.where(_matches_selection(view, selection))


def build_filtered_views(
    spark: SparkSession,
    archive_path: str,
    labels_path: str,
    filters: DashboardFilters,
    naming: LogNaming = DEFAULT_NAMING,
) -> dict[str, DataFrame]:
    """Build all 25 views, keyed by name, with the dashboard filters applied.

    Only archive partitions in the date range are read, which also limits views with no day column.
    """
    logs = TypedLogs(read_archive(spark, archive_path, filters.days), naming)
    views = build_dashboard_views(logs, read_labels(spark, labels_path))
    return {name: filters.apply(view) for name, view in views.items()}


def build_dashboard_views(logs: TypedLogs, labels: DataFrame) -> dict[str, DataFrame]:
    """Build all 25 views, parsing the activity once for those that do not display text."""
    unused_columns = ("json_payload", "log_name", "insert_id", "receive_timestamp")
    activity = materialize(logs.activity.drop(*unused_columns))
    return build_all_views(logs.using(activity=activity, api_calls=activity), labels)


def build_shared_scan_views(logs: TypedLogs, labels: DataFrame) -> dict[str, DataFrame]:
    """Build the views for callers that read them all, sharing scans among the five safety views."""
    key_columns = ("day", "client_name", "template_id", "operation")
    outcome_columns = ("match_found", "block_verdict", "prompt_injection")
    materialized_logs = logs.using(
        user_inspections=materialize(
            logs.user_inspections.select(*key_columns, *outcome_columns)
        ),
        user_findings=materialize(logs.user_findings.select("day", *THREATS)),
    )
    return build_dashboard_views(materialized_logs, labels)


def compute_page_totals(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return `(view_name, row_count, total)` for each `build_filtered_views` view on the page."""
    return union_by_name(
        views[name].agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            total(F.expr(measure)).alias("total"),
        )
        for name, measure in _VIEW_MEASURES.items()
    )


def apply_cross_filter(
    views: Mapping[str, DataFrame], selection: Selection
) -> dict[str, DataFrame]:
    """Filter each view to the selected values, ignoring columns that the view does not have."""
    return {
        name: view.where(_matches_selection(view, selection))
        for name, view in views.items()
    }


def compute_selection_totals(
    views: Mapping[str, DataFrame], selections: Mapping[str, Selection]
) -> DataFrame:
    """Count the rows that `apply_cross_filter` keeps in each view, and sum their count columns.

    Each view is computed once for all the named selections.
    """

    def aggregate_view(view_name: str, view: DataFrame) -> DataFrame:
        count_columns = [
            name
            for name, dtype in view.dtypes
            if dtype == "bigint" and name != "hour_of_day"
        ]
        row_total = sum(map(F.col, count_columns), F.lit(0))
        aggregates = [
            F.struct(
                F.lit(name).alias("selection"),
                F.lit(view_name).alias("view_name"),
                F.count_if(_matches_selection(view, selection)).alias("row_count"),
                total(F.when(_matches_selection(view, selection), row_total)).alias(
                    "total"
                ),
            )
            for name, selection in selections.items()
        ]
        return view.agg(F.array(*aggregates).alias("figures")).select(
            F.inline("figures")
        )

    return union_by_name(aggregate_view(name, view) for name, view in views.items())


def _matches_selection(view: DataFrame, selection: Selection) -> Column:
    predicate = F.lit(True)
    for name in selection.keys() & set(view.columns):
        values = [
            _normalise_filter_value(value)
            for value in selection[name]
            if value is not None
        ]
        predicate &= F.coalesce(F.col(name).isin(values), F.lit(False)) | (
            F.col(name).isNull() & F.lit(None in selection[name])
        )
    return predicate


def _normalise_filter_value(value: object) -> object:
    """Convert datetimes to UTC, and dates to the UTC midnight timestamps used in day columns."""
    if isinstance(value, datetime):
        return as_utc(value)
    return Period.of_days(value, value).start if isinstance(value, date) else value
