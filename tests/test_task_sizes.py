"""Tests that log-writing jobs sort at most one file's rows per task. All test data is synthetic."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from askledger import schemas
from askledger.queries import archiving, maintenance
from askledger.sources import layout, merge
from askledger.streaming.batches import start_foreach_batch
from askledger.streaming.replay import replay_logs
from tests.builders import make_inspection, search, write_parquet_file
from tests.two_days import MON

DAYS = 10
ROWS_PER_FILE = 12


def make_high_volume_logs(start_offset):
    """Build 11 entries per day, just under the per-file row limit, arriving within two hours."""
    days = [MON + timedelta(days=start_offset + i) for i in range(DAYS)]
    searches = [
        search(day, user=user) for day in days for user in ["bob", *["ann"] * 9]
    ]
    return searches + [
        make_inspection(day, client=None, delay=timedelta(hours=1)) for day in days
    ]


@pytest.fixture
def tables(tmp_path):
    write_parquet_file(tmp_path / "log_archive.parquet", make_high_volume_logs(0))
    write_parquet_file(tmp_path / "live_logs.parquet", make_high_volume_logs(DAYS))
    write_parquet_file(tmp_path / "content_topics.parquet", [], schemas.LABEL_SCHEMA)
    return str(tmp_path)


@pytest.fixture
def task_rows(monkeypatch):
    """Record the row count of each task produced by every `FilePlan.arrange` call."""
    original_arrange = layout.FilePlan.arrange
    row_counts = []

    def spy_arrange(*args):
        partitioned_df = original_arrange(*args)
        task_counts_df = (
            partitioned_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        row_counts.extend(task["count"] for task in task_counts_df.collect())
        return partitioned_df

    monkeypatch.setattr(layout, "ROWS_PER_FILE", ROWS_PER_FILE)
    monkeypatch.setattr(layout.FilePlan, "arrange", spy_arrange)
    return row_counts


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet."""
    original_parquet = DataFrameWriter.parquet
    written_dfs = []

    def spy_parquet(writer, *args):
        written_dfs.append(writer._df)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


@pytest.fixture
def looked_up(spark, monkeypatch):
    """Record the number of lookup keys on the right side of each join."""
    df_class = type(spark.range(0))
    original_join, key_counts = df_class.join, []

    def spy_join(df, keys_df, *args):
        key_counts.append(keys_df.count())
        return original_join(df, keys_df, *args)

    monkeypatch.setattr(df_class, "join", spy_join)
    return key_counts


def test_compaction_limits_rows_per_task(spark, tables, task_rows):
    assert maintenance.archive_compaction(spark, tables).count() == 11 * DAYS
    assert max(task_rows) <= ROWS_PER_FILE


def test_large_payloads_increase_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "PAYLOAD_BYTES_PER_FILE", 100_000)
    write_parquet_file(
        tmp_path / "live_logs.parquet", [search(MON, "q" * 5000) for _ in range(100)]
    )
    archived_df = archiving.archive_backfill(spark, str(tmp_path))
    assert archived_df.count() == 100 and len(archived_df.inputFiles()) == 6


def test_merge_limits_rows_per_task(spark, tables, task_rows):
    assert archiving.archive_incremental_merge(spark, tables).count() == 21 * DAYS
    assert max(task_rows) <= ROWS_PER_FILE


def test_run_after_outage_limits_rows_per_task(spark, tables, task_rows):
    run_times = [MON + timedelta(days=DAYS + 1), MON + timedelta(days=2 * DAYS)]
    assert (
        archiving.archive_scheduled_runs(spark, tables, run_times).count() == 10 * DAYS
    )
    # The runs overlap by one day, so its ten entries are sorted with their ten already stored keys.
    *other_counts, overlap_count = sorted(task_rows)
    assert overlap_count == 10 + 10 and max(other_counts) <= ROWS_PER_FILE


def test_purge_limits_rows_per_task(spark, tables, task_rows):
    report_df = maintenance.archive_self_traffic_purge(spark, tables)
    assert report_df.agg(F.sum("kept"), F.sum("removed")).first() == (10 * DAYS, DAYS)
    assert max(task_rows) <= ROWS_PER_FILE


def test_stream_limits_rows_per_task(spark, tables, task_rows):
    assert archiving.archive_stream(spark, tables).count() == 21 * DAYS
    assert max(task_rows) <= ROWS_PER_FILE


def test_adopted_table_rewrite_limits_rows_per_task(spark, tables, task_rows):
    report_df = maintenance.existing_archive_takeover(spark, tables)
    counts_by_stage = dict(report_df.groupBy("stage").sum("row_count").collect())
    assert counts_by_stage == {
        "adopted": 11 * DAYS,
        "merged": 21 * DAYS,
        "purged": 20 * DAYS,
    }
    assert max(task_rows) <= ROWS_PER_FILE


def test_user_erasure_limits_rows_per_task(spark, tables, task_rows):
    report_df = maintenance.user_erasure(spark, tables, ["bob"])
    assert report_df.agg(F.sum("kept"), F.sum("removed")).first() == (10 * DAYS, DAYS)
    assert max(task_rows) <= ROWS_PER_FILE


def test_file_ingestion_limits_rows_per_task(spark, tmp_path, task_rows):
    lines = [
        {
            "line_id": n,
            "file_name": "logs",
            "raw_line": json.dumps(entry, default=datetime.isoformat),
        }
        for n, entry in enumerate(make_high_volume_logs(0))
    ]
    write_parquet_file(
        tmp_path / "log_file_lines.parquet", lines, schemas.FILE_LINE_SCHEMA
    )
    report_df = archiving.log_files_ingest(spark, str(tmp_path))
    assert report_df.where("status = 'ok'").count() == 11 * DAYS
    assert max(task_rows) <= ROWS_PER_FILE


def test_replay_writes_each_batch_without_sorting(spark, tables, written, capsys):
    logs_df = spark.read.parquet(f"{tables}/log_archive.parquet")
    batch_sizes = []

    def start_query(stream_df, checkpoint):
        return start_foreach_batch(
            stream_df,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            checkpoint,
            None,
        )

    # The second of the three input batches is empty.
    replay_logs(
        logs_df.where(logs_df.timestamp.isin(MON, MON + timedelta(days=DAYS - 1))),
        start_query,
    )
    assert batch_sizes == [df.count() for df in written] == [11, 11]
    for df in written:
        df.explain()
    assert "Sort" not in capsys.readouterr().out


def test_table_to_adopt_is_written_with_one_task_per_day(
    spark, tables, task_rows, monkeypatch
):
    original_adopt = maintenance.adopt_archive
    observed = []

    def spy_adopt(session, path):
        observed.append((list(task_rows), session.read.parquet(path).columns))
        return original_adopt(session, path)

    monkeypatch.setattr(maintenance, "adopt_archive", spy_adopt)
    maintenance.existing_archive_takeover(spark, tables)
    assert observed == [([11] * DAYS, [*schemas.LOG_ENTRY_SCHEMA.names, "dt"])]


@pytest.mark.parametrize(
    "long",
    [{"labels": {"note": "n" * 5000}}, {"resource": {"labels": {"note": "n" * 5000}}}],
)
def test_large_non_payload_fields_increase_task_count(
    spark, tmp_path, task_rows, monkeypatch, long
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 1_000_000)
    monkeypatch.setattr(layout, "PAYLOAD_BYTES_PER_FILE", 100_000)
    raw_lines = [
        json.dumps(search(MON) | long, default=datetime.isoformat) for _ in range(100)
    ]
    lines = [
        {"line_id": n, "file_name": "logs", "raw_line": line}
        for n, line in enumerate(raw_lines)
    ]
    write_parquet_file(
        tmp_path / "log_file_lines.parquet", lines, schemas.FILE_LINE_SCHEMA
    )
    report_df = archiving.log_files_ingest(spark, str(tmp_path))
    assert report_df.where("status = 'ok'").count() == 100
    assert len(task_rows) == 6


def test_user_erasure_uses_shuffled_hash_join_above_broadcast_limit(
    spark, tables, written, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("askledger.operators.reshaping.BROADCAST_ROWS", 1)
    report_df = maintenance.user_erasure(spark, tables, ["bob"])
    assert report_df.agg(F.sum("kept"), F.sum("removed")).first() == (10 * DAYS, DAYS)
    for df in written:
        df.explain()
    plans = capsys.readouterr().out
    assert "ShuffledHashJoin" in plans and "SortMergeJoin" not in plans


def test_merge_looks_up_keys_only_for_existing_partitions(
    spark, tables, tmp_path, looked_up
):
    stored_entries = make_high_volume_logs(0)
    duplicates = [
        entry
        for entry in stored_entries
        if entry["timestamp"] == MON + timedelta(days=DAYS - 1)
    ]
    write_parquet_file(tmp_path / "log_archive.parquet", stored_entries)
    write_parquet_file(
        tmp_path / "live_logs.parquet", duplicates + make_high_volume_logs(DAYS)
    )
    assert archiving.archive_incremental_merge(spark, tables).count() == 21 * DAYS
    assert looked_up == [10]


def test_run_after_outage_skips_key_lookup_for_backlog(spark, tables, looked_up):
    run_times = [MON + timedelta(days=DAYS + 1), MON + timedelta(days=2 * DAYS)]
    assert (
        archiving.archive_scheduled_runs(spark, tables, run_times).count() == 10 * DAYS
    )
    assert looked_up == [10]


def test_hot_key_is_deduplicated_separately_from_backlog(
    spark, tables, tmp_path, task_rows, monkeypatch
):
    original_first_per_key = merge.first_per_key
    dedup_input_counts = []

    def spy_first_per_key(df, key, order):
        if key == schemas.ENTRY_KEY_COLUMNS:
            dedup_input_counts.append(df.count())
        return original_first_per_key(df, key, order)

    monkeypatch.setattr(merge, "first_per_key", spy_first_per_key)
    day = MON + timedelta(days=2 * DAYS)
    entry = search(day)
    duplicates = [
        entry | {"receive_timestamp": day + timedelta(seconds=50 - n)}
        for n in range(50)
    ]
    write_parquet_file(
        tmp_path / "live_logs.parquet", make_high_volume_logs(DAYS) + duplicates
    )
    inserted_df = archiving.archive_scheduled_runs(
        spark, tables, [day + timedelta(days=1)]
    )
    assert inserted_df.count() == 10 * DAYS + 1
    assert (
        inserted_df.where(
            F.col("receive_timestamp") == day + timedelta(seconds=1)
        ).count()
        == 1
    )
    assert dedup_input_counts == [50] and max(task_rows) <= ROWS_PER_FILE
