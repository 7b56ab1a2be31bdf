"""End-to-end pipeline: archive logs, label questions, publish views and report KPIs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from askledger.operators.headlines import compute_daily_kpis
from askledger.operators.typed_logs import TypedLogs
from askledger.periods import DEFAULT_WINDOW_DAYS, Period
from askledger.plans.archiving import DEFAULT_LOOKBACK, archive_logs, validate_lookback
from askledger.plans.labelling import Labeller, label_questions
from askledger.plans.views import publish_views
from askledger.schemas import LABEL_SCHEMA
from askledger.sources.logs import read_archive, read_labels
from askledger.sources.tables import create_empty_df
from askledger.vocabulary import DEFAULT_NAMING, LogNaming


@dataclass(frozen=True)
class DashboardSettings:
    """Table locations and refresh options for a deployment, validated on construction.

    Labelling costs one model call per question, so it is disabled by default. Set
    `distrust_future` to stop future-dated entries (clock skew) from stalling archiving.
    """

    archive_path: str
    labels_path: str | None = None
    as_of: datetime | None = None
    window_days: int = DEFAULT_WINDOW_DAYS
    lookback: timedelta = DEFAULT_LOOKBACK
    archiving: bool = True
    labelling: bool = False
    labeller: Labeller | None = None
    naming: LogNaming = DEFAULT_NAMING
    distrust_future: bool = False
    database: str | None = None

    def __post_init__(self) -> None:
        Period.window(self.as_of, self.window_days)
        validate_lookback(self.lookback)
        if self.labelling and not (self.labels_path and self.labeller):
            raise ValueError("labelling needs both a label table and a model")
        if self.archive_path == self.labels_path:
            raise ValueError("the archive and the label table need separate folders")


def refresh_dashboard(live_logs: DataFrame, settings: DashboardSettings) -> DataFrame:
    """Update the archive and labels, publish the views and return the daily KPIs.

    Every stage is idempotent, so the whole call can be retried after a failure.
    """
    spark = live_logs.sparkSession
    naming = settings.naming
    archive_path = settings.archive_path
    labels_path = settings.labels_path
    if settings.archiving:
        archive_logs(
            live_logs,
            archive_path,
            settings.lookback,
            None,
            naming,
            settings.distrust_future,
        )
    if settings.labelling:
        label_questions(live_logs, labels_path, settings.labeller, naming)
    window_args = (settings.as_of, settings.window_days)
    publish_views(
        spark,
        archive_path,
        labels_path,
        *window_args,
        naming,
        database=settings.database
    )
    logs = TypedLogs(
        read_archive(spark, archive_path, Period.window(*window_args)), naming
    )
    labels = (
        read_labels(spark, labels_path)
        if labels_path
        else create_empty_df(spark, LABEL_SCHEMA)
    )
    return compute_daily_kpis(logs, labels)
