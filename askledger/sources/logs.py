"""Batch and streaming readers for raw logs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from askledger.periods import ALL_TIME, Period
from askledger.schemas import JSON_COLUMNS, LOG_ENTRY_SCHEMA
from askledger.sources.commits import has_pending_commit
from askledger.sources.files import Location
from askledger.sources.tables import ARCHIVE_TABLE, LABELS_TABLE, Table

# By default Spark silently ignores files a week older than the newest one it has seen.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_logs(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    schema: StructType = LOG_ENTRY_SCHEMA,
) -> DataFrame:
    """Read raw logs from Parquet, ORC or JSON Lines files, or a catalog table (format `"table"`).

    `source` may also be a table written by a job, such as the file ingest table. Pass a wider
    `schema` to read extra columns; every job passes unknown columns through unchanged. Labels and
    payloads stored as VARIANT, maps or structs are serialised to JSON strings.
    """
    if file_format == "table":
        return _serialise_json_columns(spark.read.table(source))
    if file_format == "parquet" and has_pending_commit(Location(spark, source)):
        return _serialise_json_columns(
            Table(spark, source, replace(ARCHIVE_TABLE, schema=schema)).read()
        )
    return _serialise_json_columns(
        spark.read.format(file_format).schema(schema).load(source)
    )


def stream_logs(
    spark: SparkSession,
    source_dir: str,
    file_format: str = "parquet",
    schema: StructType = LOG_ENTRY_SCHEMA,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw logs from files arriving anywhere under `source_dir`, oldest file first."""
    reader = (
        spark.readStream.format(file_format).schema(schema).options(**STREAM_OPTIONS)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _serialise_json_columns(reader.load(source_dir))


def stream_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stream the archive's existing entries, followed by new ones as they are added.

    If a partition is purged or compacted while the stream runs, its rewritten files are read again,
    so consumers must deduplicate by entry key.
    """
    reader = spark.readStream.schema(LOG_ENTRY_SCHEMA).options(
        ignoreMissingFiles=True, **STREAM_OPTIONS
    )
    return reader.parquet(path)


def require_archive(spark: SparkSession, path: str) -> Table:
    """Return the archive table. Raise if it is missing, so a mistyped path does not read as empty."""
    archive = Table(spark, path, ARCHIVE_TABLE)
    if not archive.exists:
        raise FileNotFoundError(f"there is no archive at {path}")
    return archive


def read_archive(
    spark: SparkSession, path: str, period: Period = ALL_TIME, all_columns: bool = False
) -> DataFrame:
    """Read the archived entries in `period`, scanning only the matching partitions.

    With `all_columns`, file schemas are merged first to include undeclared columns.
    """
    archive = require_archive(spark, path)
    return period.restrict(
        (archive.read_all_columns if all_columns else archive.read)(period)
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored labels, or return an empty DataFrame if the table does not exist yet."""
    return Table(spark, path, LABELS_TABLE).read()


def _serialise_json_columns(logs: DataFrame) -> DataFrame:
    def needs_serialisation(struct_type: StructType, name: str) -> bool:
        return not isinstance(struct_type[name].dataType, StringType)

    schema = logs.schema
    json_columns = {
        name: F.to_json(name)
        for name in JSON_COLUMNS
        if needs_serialisation(schema, name)
    }
    if needs_serialisation(schema["resource"].dataType, "labels"):
        json_columns["resource"] = F.col("resource").withField(
            "labels", F.to_json("resource.labels")
        )
    return logs.withColumns(json_columns) if json_columns else logs
