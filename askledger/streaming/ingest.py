"""Streaming job that ingests exported JSON Lines log files into a typed log table."""

from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askledger.functions.json_values import with_json_fields
from askledger.operators.activity import payload_column
from askledger.operators.families import extract_client_name
from askledger.schemas import (
    LOADED_ENTRY_SCHEMA,
    LOADED_FILE_SCHEMA,
    REJECTED_LINE_SCHEMA,
)
from askledger.sources.log_lines import STATUS_OK, parse_lines, stream_lines
from askledger.sources.scratch import staging
from askledger.sources.tables import ARCHIVE_TABLE, Table, TableSpec
from askledger.streaming.batches import start_foreach_batch
from askledger.vocabulary import DEFAULT_NAMING, LogNaming

ENTRIES_TABLE = replace(ARCHIVE_TABLE, schema=LOADED_ENTRY_SCHEMA)
QUARANTINE_TABLE = TableSpec(REJECTED_LINE_SCHEMA, "loaded_at", monthly=True)
LEDGER_TABLE = TableSpec(LOADED_FILE_SCHEMA, "loaded_at", monthly=True)

# Caps the number of file paths collected to the driver. A larger backlog takes several batches.
FILES_PER_BATCH = 5000


def start_file_ingest(
    spark: SparkSession,
    source_dir: str,
    entries_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Ingest new files under `source_dir`, loading valid lines as entries and quarantining the rest.

    Duplicate entries in a file are preserved. Each file is identified by its full URI and loaded
    once, even if the checkpoint is lost: a small ledger in the quarantine directory records when
    each load starts and finishes. The target tables are checked only for files with an incomplete
    load. Lines from files that are already loaded are dropped before parsing.
    """
    entries = Table(spark, entries_path, ENTRIES_TABLE)
    quarantine = Table(spark, quarantine_path, QUARANTINE_TABLE)
    ledger = Table(spark, f"{quarantine_path}/_files/ledger", LEDGER_TABLE)
    is_accepted = F.col("status") == STATUS_OK

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        with ledger.locked():
            batch_paths = _collect_file_paths(batch_df)
            load_status_df = (
                ledger.read()
                .where(_file_path_in(batch_paths))
                .groupBy("file_path")
                .agg(F.max("finished"))
            )
            finished_by_path = dict(load_status_df.collect())
            pending_paths = {
                path for path in batch_paths if not finished_by_path.get(path)
            }
            if not pending_paths:
                return
            _append_to_ledger(ledger, pending_paths, finished=False)
            parsed_df = parse_lines(batch_df.where(_file_path_in(pending_paths)))
            with staging(
                parsed_df.withColumn("loaded_at", F.current_timestamp()), spark
            ) as staged_df:
                for table, condition in (
                    (entries, is_accepted),
                    (quarantine, ~is_accepted),
                ):
                    rows = staged_df.where(condition).select(table.spec.schema.names)
                    if retry_paths := pending_paths & finished_by_path.keys():
                        rows = rows.where(
                            ~_file_path_in(
                                _collect_file_paths(
                                    table.read().where(_file_path_in(retry_paths))
                                )
                            )
                        )
                    table.append(rows)
            _append_to_ledger(ledger, pending_paths, finished=True)

    lines = stream_lines(spark, source_dir, FILES_PER_BATCH)
    return start_foreach_batch(lines, ingest_batch, checkpoint_path, every)


def _collect_file_paths(df: DataFrame) -> set[str]:
    return {row.file_path for row in df.select("file_path").distinct().collect()}


def _file_path_in(paths: set[str]) -> Column:
    return F.col("file_path").isin(sorted(paths))


def _append_to_ledger(ledger: Table, paths: set[str], finished: bool) -> None:
    files_df = ledger.spark.createDataFrame(
        pa.table({"file_path": sorted(paths)})
    ).coalesce(1)
    ledger.append(
        files_df.withColumns({"finished": F.lit(finished), "loaded_at": F.now()})
    )


def build_ingest_report(
    spark: SparkSession,
    entries_path: str,
    quarantine_path: str,
    naming: LogNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Return one row per ingested line: reason and raw text if rejected, summary fields if accepted."""
    entries = Table(spark, entries_path, ENTRIES_TABLE).read()
    entries = with_json_fields(
        entries, "json_payload", {"method": payload_column("method")}
    )
    entries = entries.withColumn("client_name", extract_client_name(naming))
    summary_columns = (
        "timestamp",
        "receive_timestamp",
        "log_name",
        "insert_id",
        "severity",
        "trace",
    )
    accepted_df = entries.select(
        "file_name",
        F.lit(STATUS_OK).alias("status"),
        *summary_columns,
        "method",
        "client_name",
    )
    rejected_df = Table(spark, quarantine_path, QUARANTINE_TABLE).read()
    return rejected_df.drop("file_path", "loaded_at").unionByName(
        accepted_df, allowMissingColumns=True
    )
