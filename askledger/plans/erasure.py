"""User erasure requests: delete users' API calls and cascade to related records."""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.operators.activity import parse_activity
from askledger.operators.families import in_log
from askledger.operators.reshaping import broadcast_if_small, union_by_name
from askledger.plans.maintenance import diff_row_counts, count_rows_by_day
from askledger.plans.typed_tables import typed_tables
from askledger.schemas import ENTRY_KEY_COLUMNS
from askledger.sources.logs import require_archive
from askledger.sources.scratch import staging
from askledger.sources.tables import LABELS_TABLE, Table
from askledger.vocabulary import DEFAULT_NAMING, LogNaming


def erase_users(
    spark: SparkSession,
    archive_path: str,
    labels_path: str,
    user_ids: Collection[str],
    naming: LogNaming = DEFAULT_NAMING,
    typed_path: str | None = None,
) -> DataFrame:
    """Delete the users' calls, the other entries in their traces, and their questions' labels.

    A call with a malformed payload matches if it contains a user ID in double quotes. Labels and
    trace events have no user ID, so they are deleted even if another user shares the timestamp or
    trace. The calls are the only link to those rows and are deleted last, so rerunning an
    interrupted erasure finds all remaining rows. Exports must be regenerated.

    Returns the `kept` and `removed` row counts per table, day and log name.
    """
    archive = require_archive(spark, archive_path)
    labels = Table(spark, labels_path, LABELS_TABLE)
    is_call = in_log(naming.activity_log)
    with archive.locked(), labels.locked():
        tables = {"log_archive": archive, "content_topics": labels}
        for table in tables.values():
            table.check_writable(table.spec.schema)
        counts_before = {
            name: count_rows_by_day(table) for name, table in tables.items()
        }
        with staging(_find_user_calls(archive.read(), user_ids, naming)) as calls:
            _delete_matching_rows(
                labels,
                [_hash_join_key("timestamp")],
                _hash_join_key("timestamp"),
                calls,
            )
            if typed_path:
                activity_table = typed_tables(spark, typed_path)["activity"]
                _delete_matching_rows(
                    activity_table,
                    [_hash_join_key(*ENTRY_KEY_COLUMNS)],
                    _hash_join_key(*ENTRY_KEY_COLUMNS),
                    calls,
                )
            match_by_trace = ~is_call & F.col("trace").isNotNull()
            row_key = F.when(match_by_trace, _hash_join_key("trace")).otherwise(
                _hash_join_key(*ENTRY_KEY_COLUMNS)
            )
            _delete_matching_rows(
                archive,
                [_hash_join_key("trace"), _hash_join_key(*ENTRY_KEY_COLUMNS)],
                row_key,
                calls,
            )
        report = union_by_name(
            diff_row_counts(counts_before[name], count_rows_by_day(table)).withColumn(
                "table_name", F.lit(name)
            )
            for name, table in tables.items()
        )
    return report.select("table_name", "day", "log_name", "kept", "removed")


def _find_user_calls(
    entries: DataFrame, user_ids: Collection[str], naming: LogNaming
) -> DataFrame:
    user_id_array = F.from_json(F.lit(json.dumps(list(user_ids))), "array<string>")
    payload, quote = F.col("json_payload"), F.lit('"')
    contains_user_id = F.exists(
        user_id_array, lambda user_id: payload.contains(F.concat(quote, user_id, quote))
    )
    matches_user = F.when(
        F.col("readable"), F.col("user_id").isin(list(user_ids))
    ).otherwise(contains_user_id)
    calls = parse_activity(entries, naming, ["readable", "user_id"])
    return calls.where(matches_user).select(*ENTRY_KEY_COLUMNS, "trace")


def _hash_join_key(*columns: str) -> Column:
    """Hash the columns' names and values into a null-safe join key."""
    values = [
        F.unix_micros(name).alias(name) if name == "timestamp" else name
        for name in columns
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def _delete_matching_rows(
    table: Table, call_keys: list[Column], row_key: Column, calls: DataFrame
) -> None:
    """Delete rows whose `row_key` matches any call's keys, rewriting only affected partitions."""
    delete_keys = calls.select(F.explode(F.array(*call_keys)).alias("_link")).distinct()
    # A sort-merge join would sort full table rows; a hash join holds only a partition of the keys.
    delete_keys = broadcast_if_small(delete_keys, "shuffle_hash")
    join_condition = row_key == F.col("_link")
    if partitions := table.partitions_of(
        table.read().join(delete_keys, join_condition, "left_semi")
    ):
        table.replace(
            table.read_all_columns(partitions).join(
                delete_keys, join_condition, "left_anti"
            ),
            partitions,
        )
