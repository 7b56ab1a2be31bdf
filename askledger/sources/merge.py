"""Idempotent inserts and upserts by key."""

from collections.abc import Sequence, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.times import EPOCH, utc_date
from askledger.operators.reshaping import first_per_key
from askledger.periods import ALL_TIME, Period
from askledger.schemas import ENTRY_KEY_COLUMNS, LOG_DATE_COLUMN
from askledger.sources.layout import FilePlan
from askledger.sources.scratch import staging
from askledger.sources.tables import Partitions, Table

MergeKey = Sequence[Column | str]


def null_safe_key(column: str) -> Column:
    """Wrap a key column in an array so that nulls compare as equal."""
    return F.array(column)


def entry_key() -> MergeKey:
    """Return the merge key for log entries. The timestamp comes first because it sorts fastest."""
    return ["timestamp", "log_name", null_safe_key("insert_id")]


def insert_entries(
    table: Table, entries: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Append the first delivery of each log entry not yet in the table; return the rows as stored.

    Only partitions for the incoming dates are read, limited to `period` if the entries are known to
    fall within one. Entries with no existing partition skip the lookup join, so a backlog does not
    enlarge it. Full rows are shuffled once, by output file, and the same sort is used to drop
    duplicates and existing entries. Hot keys (more duplicates than fit in a file) are deduplicated
    beforehand, starting map-side, in a separate sort and shuffle that excludes the rest of the backlog.
    """
    entries, plan = entries.drop(LOG_DATE_COLUMN), FilePlan(entries)
    incoming_keys, key_columns = _with_key_columns(
        entries.select(*ENTRY_KEY_COLUMNS), entry_key()
    )
    if plan.has_hot_identity:
        in_hot_bucket = plan.may_be_hot()
        deduped_hot_df = first_per_key(
            entries.where(in_hot_bucket), ENTRY_KEY_COLUMNS, ["receive_timestamp"]
        )
        entries = entries.where(~in_hot_bucket).unionByName(deduped_hot_df)
    with table.locked():
        rows, order_by = entries, ["receive_timestamp"]
        if days := table.partitions(plan.days):
            existing_df, _ = _with_key_columns(
                period.restrict(table.read(days)), entry_key()
            )
            epoch_days = [(day - EPOCH.date()).days for day in days]
            incoming_keys = incoming_keys.where(
                F.unix_date(utc_date("timestamp")).isin(epoch_days)
            )
            matched_df = existing_df.join(
                incoming_keys.select(key_columns).distinct(), key_columns, "left_semi"
            )
            matched_keys = matched_df.select(
                *ENTRY_KEY_COLUMNS, F.lit(True).alias("_stored")
            )
            rows = entries.unionByName(matched_keys, allowMissingColumns=True)
            order_by = [F.desc("_stored"), *order_by]
        deduped_df = first_per_key(
            plan.arrange(rows, *order_by), [*plan.columns, *ENTRY_KEY_COLUMNS], order_by
        )
        new_entries = (
            deduped_df
            if rows is entries
            else deduped_df.where("_stored IS NULL").drop("_stored")
        )
        return table.append(new_entries, arranged=True)


def insert_missing(
    table: Table,
    rows: DataFrame,
    key: MergeKey,
    partitions: Partitions = ALL_TIME,
    checked: Set[str] | None = None,
) -> DataFrame:
    """Append the rows whose key is not yet in the table's `partitions`, and return them as stored.

    When inserting many small batches, pass as `checked` the table's `inputFiles` already known to
    contain none of the keys. Those files are skipped, and the remaining ones are not broadcast.
    """
    incoming_df, key_columns = _with_key_columns(rows, key)
    with table.locked():
        existing_df = table.read(partitions)
        if checked is not None:
            if not (unchecked_files := set(existing_df.inputFiles()) - checked):
                return table.append(rows)
            existing_df = table.read_files(unchecked_files).hint("merge")
        existing_df = (
            _with_key_columns(existing_df, key)[0].select(key_columns).distinct()
        )
        return table.append(
            incoming_df.join(existing_df, key_columns, "left_anti").select(rows.columns)
        )


def upsert(
    table: Table, rows: DataFrame, key: MergeKey, partitions: Partitions | None = None
) -> None:
    """Upsert rows by key, rewriting only the affected date partitions.

    A key must always map to the same date. The rows are computed once; passing `partitions` avoids
    staging them to determine which partitions are affected.
    """
    with table.locked():
        if not table.exists:
            table.append(rows)
        elif partitions is None:
            with staging(rows, table.spark) as staged_df:
                upsert(table, staged_df, key, table.partitions_of(staged_df))
        else:
            existing_df = (
                table.read(partitions)
                .select(rows.columns)
                .withColumn("_old", F.lit(True))
            )
            combined_df, key_columns = _with_key_columns(
                existing_df.unionByName(rows.withColumn("_old", F.lit(False))), key
            )
            table.replace(
                first_per_key(combined_df, key_columns, ["_old"]).select(rows.columns),
                partitions,
            )


def _with_key_columns(rows: DataFrame, key: MergeKey) -> tuple[DataFrame, list[str]]:
    key_columns = [
        part if isinstance(part, str) else f"_key_{i}" for i, part in enumerate(key)
    ]
    derived_columns = {
        name: part for name, part in zip(key_columns, key) if not isinstance(part, str)
    }
    return rows.withColumns(derived_columns), key_columns
