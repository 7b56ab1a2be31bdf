"""Plain date-partitioned Parquet tables, in which any reader sees the same data as the jobs.

    <table>/log_date=2024-04-05/part-....parquet

There is no separate table metadata, so a table written by another tool can be maintained in
place. `askledger.sources.commits` makes the writes safe.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from askledger.functions.times import EPOCH, utc_date, utc_month
from askledger.periods import ALL_TIME, Period
from askledger.schemas import LABEL_SCHEMA, LOG_DATE_COLUMN, LOG_ENTRY_SCHEMA
from askledger.sources.commits import (
    VISIBLE_FILE_GLOB,
    commit_files,
    has_pending_commit,
    write_lock,
)
from askledger.sources.files import Location
from askledger.sources.layout import FILE_INDEX_COLUMN, FilePlan

# Selects partitions either by overlap with a period or by explicit dates.
Partitions = Period | Collection[date]

_PARTITION_PATTERN = re.compile(r"(\w+)=(\d{4}-\d\d-\d\d)")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the timestamp column from which its partition date is derived.

    With `log_entries`, rows are written using a `FilePlan`. Otherwise they are written without a
    shuffle, unless `clustered` is set, which rebalances them by date and sorts them by timestamp.
    """

    schema: StructType
    dated_by: str
    monthly: bool = False
    clustered: bool = False
    log_entries: bool = False

    @property
    def partition_column(self) -> str:
        return "log_month" if self.monthly else LOG_DATE_COLUMN

    def partition(self) -> Column:
        return utc_month(self.dated_by) if self.monthly else utc_date(self.dated_by)


ARCHIVE_TABLE = TableSpec(LOG_ENTRY_SCHEMA, "timestamp", log_entries=True)
LABELS_TABLE = TableSpec(LABEL_SCHEMA, "timestamp", monthly=True)


class Table:
    """A Parquet table. Reading one that does not exist yet returns an empty DataFrame.

    Tables that are not partitioned by date are read-only and always read in full. Daily tables
    expose their partition column as `log_date`, whatever its name on disk, and filters on it prune
    partitions.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.root = Location(spark, path)
        self._token: Location | None = None

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Hold the reentrant write lock, so data read in the block is still current at write time."""
        if self._token:
            yield
            return
        with write_lock(self.root) as self._token:
            try:
                yield
            finally:
                self._token = None

    @property
    def exists(self) -> bool:
        return bool(self._children()) or self.root.is_file()

    @property
    def folder_column(self) -> str | None:
        """The partition column name on disk, or None if the table is not partitioned by date."""
        return self._layout()[0]

    def partitions(self, partition_filter: Partitions = ALL_TIME) -> list[date]:
        """Return the existing partition dates that match the filter, in order."""
        return self._layout(partition_filter)[1]

    def partitions_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct partition dates of `df`. The result is bounded at one row per date."""
        return [row[0] for row in df.select(self.spec.partition()).distinct().collect()]

    def file_sizes(self, partitions: Partitions = ALL_TIME) -> dict[date, list[int]]:
        """Return file sizes in bytes, grouped by partition date."""
        partition_col, days = self._layout(partitions)
        return {
            day: [
                *(self.root / f"{partition_col}={day}")
                .sizes(VISIBLE_FILE_GLOB)
                .values()
            ]
            for day in days
        }

    def read(self, partitions: Partitions = ALL_TIME) -> DataFrame:
        """Read the declared columns from the given partitions, without listing files in the others."""
        partition_col, days = self._layout(partitions)
        if partition_col is None:
            return self.spark.read.schema(self.spec.schema).parquet(self.root.path)
        return self._scan(
            [f"{partition_col}={day}" for day in days], self.spec.schema, partition_col
        )

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read the declared columns from one or more file URIs, as returned by `inputFiles`."""
        return self.spark.read.schema(self.spec.schema).parquet(*map(unquote, files))

    def read_all_columns(self, partitions: Partitions = ALL_TIME) -> DataFrame:
        """Like `read`, but merge the file schemas so that a rewrite preserves every column."""
        partition_col, days = self._layout(partitions)
        partition_dirs = [f"{partition_col}={day}" for day in days]
        if not any(
            (self.root / directory).names(VISIBLE_FILE_GLOB)
            for directory in partition_dirs
        ):
            return self.read(partitions)
        return self._scan(
            partition_dirs,
            self._schema_of(partition_dirs, partition_col),
            partition_col,
        )

    def check_writable(self, schema: StructType) -> None:
        """Raise `ValueError` if the existing partition layout or stored schema is incompatible."""
        partition_col, days = self._layout()
        if partition_col is None:
            raise ValueError(
                f"{self.root.path} is not partitioned by date, and is only read"
            )
        if self.spec.monthly and any(day.day != 1 for day in days):
            raise ValueError(f"{self.root.path} is not partitioned by month")
        sample_file = next(self._files(partition_col, reversed(days)), None)
        stored_schema = (
            self._schema_of([sample_file], partition_col)
            if sample_file
            else StructType()
        )
        for name in set(stored_schema.names) & set(schema.names):
            if (
                stored_schema[name].dataType.simpleString()
                != schema[name].dataType.simpleString()
            ):
                raise ValueError(
                    f"{name} is stored as {stored_schema[name].dataType.simpleString()}"
                )
        if sample_file and (
            missing_columns := set(self.spec.schema.names) - set(stored_schema.names)
        ):
            raise ValueError(
                f"{self.root.path} lacks the columns {sorted(missing_columns)}"
            )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.append(create_empty_df(self.spark, self.spec.schema), arranged=True)

    def append(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Append `df`, creating the table if needed, and return the rows as stored.

        Set `arranged` to skip the shuffle when a `FilePlan` has already partitioned the rows.
        """
        return self.replace(df, [], arranged)

    def replace(
        self, df: DataFrame, partitions: Partitions = ALL_TIME, arranged: bool = False
    ) -> DataFrame:
        """Like `append`, but overwrite the given partitions."""
        schema = df.drop(
            self.spec.partition_column, *[FILE_INDEX_COLUMN] * arranged
        ).schema
        with self.locked():
            self.check_writable(schema)
            partition_col, existing_days = self._layout()
            if conflicts := {partition_col.lower(), FILE_INDEX_COLUMN} & {
                name.lower() for name in schema.names
            }:
                raise ValueError(
                    f"rename the column {conflicts.pop()}; the table's folders use it"
                )
            replaced_days = self._among(existing_days, partitions)

            def write_files(output_dir: Location) -> None:
                has_rows = self._write(
                    df if arranged else self._arranged(df), output_dir, partition_col
                )
                if not has_rows and len(replaced_days) == len(existing_days):
                    # Write a schema-only file so that any Parquet reader can open the empty table.
                    empty_df = create_empty_df(self.spark, schema)
                    empty_df.write.parquet(
                        f"{output_dir.path}/{partition_col}={EPOCH.date()}"
                    )

            written_files = commit_files(
                self.root,
                self._token,
                write_files,
                self._files(partition_col, replaced_days),
            )
        return self._scan(written_files, schema, partition_col)

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.spec.log_entries:
            return FilePlan(df).arrange(df)
        partition_col = self.spec.partition_column
        dated_df = df.withColumn(partition_col, self.spec.partition())
        if self.spec.clustered:
            return dated_df.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, self.spec.dated_by
            )
        return dated_df

    def _write(self, df: DataFrame, output_dir: Location, partition_col: str) -> bool:
        """Write `df` partitioned by date, and return whether any rows were written."""
        if self.spec.partition_column not in df.columns:
            df = df.withColumn(self.spec.partition_column, self.spec.partition())
        writer = df.withColumnRenamed(self.spec.partition_column, partition_col).write
        writer.partitionBy(
            partition_col, *{FILE_INDEX_COLUMN} & set(df.columns)
        ).parquet(output_dir.path)
        matches = [
            _PARTITION_PATTERN.fullmatch(name)
            for name in output_dir.names(VISIBLE_FILE_GLOB)
        ]
        if not all(matches):
            raise ValueError(
                f"every row needs a {self.spec.dated_by} within the calendar"
            )
        return bool(matches)

    def _children(self) -> list[str]:
        if not self._token and has_pending_commit(self.root):
            with self.locked():
                return self.root.names(VISIBLE_FILE_GLOB)
        return self.root.names(VISIBLE_FILE_GLOB)

    def _layout(
        self, partition_filter: Partitions = ALL_TIME
    ) -> tuple[str | None, list[date]]:
        matches = [_PARTITION_PATTERN.fullmatch(name) for name in self._children()]
        columns = {match and match[1] for match in matches} or {
            self.spec.partition_column
        }
        if len(columns) > 1 or None in columns or self.root.is_file():
            return None, []
        return columns.pop(), self._among(
            [date.fromisoformat(match[2]) for match in matches], partition_filter
        )

    def _among(self, days: list[date], partition_filter: Partitions) -> list[date]:
        if isinstance(partition_filter, Period) and self.spec.monthly:
            start = partition_filter.first_day.replace(day=1)
            end = partition_filter.last_day
            return [month for month in days if start <= month <= end]
        return [day for day in days if day in partition_filter]

    def _files(self, partition_col: str, days: Iterable[date]) -> Iterator[str]:
        for day in days:
            for name in (self.root / f"{partition_col}={day}").names(VISIBLE_FILE_GLOB):
                if "=" in name:
                    raise ValueError(
                        f"{self.root.path} is partitioned by more than the date"
                    )
                yield f"{partition_col}={day}/{name}"

    def _schema_of(self, relative_paths: list[str], partition_col: str) -> StructType:
        reader = self.spark.read.option(
            "mergeSchema", len(relative_paths) > 1 or "/" not in relative_paths[0]
        )
        return (
            reader.parquet(*[f"{self.root.path}/{path}" for path in relative_paths])
            .drop(partition_col)
            .schema
        )

    def _scan(
        self, relative_paths: list[str], schema: StructType, partition_col: str
    ) -> DataFrame:
        schema = StructType(list(schema)).add(partition_col, DateType())
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        paths = [f"{self.root.path}/{path}" for path in relative_paths]
        df = reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)
        return (
            df.drop(partition_col)
            if self.spec.monthly
            else df.withColumnRenamed(partition_col, LOG_DATE_COLUMN)
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
