"""A snapshot of a deployment's tables, stored in one directory as `<table>.parquet`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askledger import schemas
from askledger.models.cue_model import CueModel
from askledger.operators.questions import pending_questions, find_unlabelled_timestamps
from askledger.operators.typed_logs import TypedLogs
from askledger.periods import Period, as_utc
from askledger.plans.labelling import Labeller
from askledger.sources.scratch import create_scratch_dir, materialize
from askledger.sources.tables import ARCHIVE_TABLE, LABELS_TABLE, Table, TableSpec

# Session config key for the time the snapshot was taken (ISO 8601), and its default.
AS_OF_CONFIG_KEY = "spark.askledger.asOf"
DEFAULT_AS_OF = datetime(2024, 5, 1, 6, tzinfo=UTC)

TABLE_SCHEMAS: dict[str, StructType] = {
    "live_logs": schemas.LOG_ENTRY_SCHEMA,
    "log_archive": schemas.LOG_ENTRY_SCHEMA,
    "content_topics": schemas.LABEL_SCHEMA,
    "model_replies": schemas.MODEL_REPLY_SCHEMA,
    "model_rules": schemas.MODEL_RULE_SCHEMA,
    "log_file_lines": schemas.FILE_LINE_SCHEMA,
    "agent_inventory": schemas.AGENT_SCHEMA,
    "engine_settings": schemas.APP_SETTINGS_SCHEMA,
}


class Snapshot:
    """Read access to the `TABLE_SCHEMAS` tables in `data_dir`, and scratch space for job output."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    @property
    def as_of(self) -> datetime:
        """The reference time for the dashboard's lookback window."""
        configured = self.spark.conf.get(AS_OF_CONFIG_KEY, None)
        return (
            as_utc(datetime.fromisoformat(configured)) if configured else DEFAULT_AS_OF
        )

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def live(self) -> TypedLogs:
        """Return the live logs, including redeliveries and unrelated entries."""
        return TypedLogs(self.read("live_logs"))

    def history(self) -> TypedLogs:
        """Return the full archive."""
        return TypedLogs(self.read("log_archive"))

    def window(self) -> TypedLogs:
        """Return the archive filtered to the dashboard window."""
        return TypedLogs(Period.window(self.as_of).restrict(self.read("log_archive")))

    def all_logs(self) -> TypedLogs:
        """Return the union of the archive and live logs, without deduplication."""
        return TypedLogs(self.read("log_archive").unionByName(self.read("live_logs")))

    def labels(self) -> DataFrame:
        return self.read("content_topics")

    def pending_questions(self) -> DataFrame:
        """Return the live questions that have no label yet."""
        live_logs = self.read("live_logs")
        return pending_questions(
            live_logs, materialize(find_unlabelled_timestamps(live_logs, self.labels()))
        )

    def stand_in_labeller(self) -> Labeller:
        return Labeller(CueModel.from_rules(self.read("model_rules")))

    def new_path(self, name: str) -> str:
        """Return a scratch path that does not exist yet."""
        return f"{create_scratch_dir(self.spark, name)}/{name}"

    def copy_archive(self) -> str:
        """Create a writable copy of the archive and return its path."""
        return self._copy("log_archive", ARCHIVE_TABLE)

    def copy_labels(self) -> str:
        """Create a writable copy of the label table and return its path."""
        return self._copy("content_topics", LABELS_TABLE)

    def _copy(self, table: str, spec: TableSpec) -> str:
        path = self.new_path(table)
        Table(self.spark, path, spec).append(self.read(table))
        return path
