"""Test archive adoption, purge, compaction, expiry and erasure. All users and text are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from askledger.operators.typed_logs import TypedLogs
from askledger.plans.archiving import archive_logs
from askledger.plans.erasure import erase_users
from askledger.plans.maintenance import (
    CompactedDay,
    adopt_archive,
    compact_archive,
    expire_archive,
    read_long_term_metrics,
    purge_self_traffic,
)
from askledger.plans.typed_tables import store_typed_rows
from askledger.plans.views import publish_views
from askledger.sources.logs import read_archive, stream_archive
from askledger.sources.tables import ARCHIVE_TABLE, LABELS_TABLE, Table
from askledger.streaming.batches import start_foreach_batch
from tests.builders import (
    at,
    make_entry,
    make_inspection,
    label,
    create_labels_df,
    create_logs_df,
    make_request,
    search,
    make_turn,
    write_parquet_file,
)
from tests.comparison import assert_entries_equal, assert_rows_equal
from tests.two_days import ARCHIVED_ENTRIES, MON, NOON, MODEL_API_INSPECTION, TUE


def list_partition_files(table_path, day=""):
    return set(Path(table_path).glob(f"*{day}/*.parquet"))


def append(spark, archive, *entries):
    Table(spark, archive, ARCHIVE_TABLE).append(create_logs_df(spark, list(entries)))


def test_purge_removes_non_user_inspections_and_skips_unaffected_partitions(
    spark, filled
):
    append(
        spark, filled, MODEL_API_INSPECTION, make_inspection("2024-01-05", client=None)
    )
    unaffected_files = list_partition_files(filled, "2024-01-02")
    report_df = purge_self_traffic(spark, filled)
    assert_rows_equal(
        report_df.where("removed > 0").drop("log_name"),
        [(MON, 4, 1), (at("2024-01-05"), 0, 1)],
    )
    assert_entries_equal(read_archive(spark, filled), ARCHIVED_ENTRIES)
    assert unaffected_files and unaffected_files == list_partition_files(
        filled, "2024-01-02"
    )
    assert purge_self_traffic(spark, filled).where("removed > 0").isEmpty()


def test_interrupted_purge_preserves_all_rows(spark, filled, stop_next_write):
    append(spark, filled, MODEL_API_INSPECTION)
    with stop_next_write():
        purge_self_traffic(spark, filled)
    assert_entries_equal(
        read_archive(spark, filled), [*ARCHIVED_ENTRIES, MODEL_API_INSPECTION]
    )


def test_adopted_table_is_consistent_across_readers_after_each_write(
    spark, archive, tmp_path
):
    existing_entry = search(MON)
    unaffected_entry = search("2023-12-31")
    new_entry = search(NOON)
    write_parquet_file(
        Path(archive, "dt=2024-01-01/theirs.parquet"),
        [existing_entry, MODEL_API_INSPECTION],
    )
    write_parquet_file(
        Path(archive, "dt=2023-12-31/theirs.parquet"), [unaffected_entry]
    )
    assert adopt_archive(spark, archive) == [date(2023, 12, 31), date(2024, 1, 1)]
    publish_views(spark, archive)
    reader_session = spark.newSession()

    def assert_all_readers_return(*entries):
        expected_ids = [(entry["insert_id"],) for entry in entries]
        streamed_ids = []
        for df in (read_archive(spark, archive), spark.read.parquet(archive)):
            assert_entries_equal(df, list(entries))
        assert_rows_equal(
            reader_session.sql("SELECT insert_id FROM log_source_all"), expected_ids
        )
        checkpoint_path = str(tmp_path / f"stream-{len(list(tmp_path.iterdir()))}")
        stream_df = stream_archive(spark, archive).select("insert_id")
        query = start_foreach_batch(
            stream_df,
            lambda batch_df, _: streamed_ids.extend(batch_df.collect()),
            checkpoint_path,
            None,
        )
        query.awaitTermination()
        assert sorted(streamed_ids) == sorted(expected_ids)

    archive_logs(create_logs_df(spark, [existing_entry, new_entry]), archive)
    assert_all_readers_return(
        existing_entry, unaffected_entry, MODEL_API_INSPECTION, new_entry
    )
    compact_archive(spark, archive)
    assert_all_readers_return(
        existing_entry, unaffected_entry, MODEL_API_INSPECTION, new_entry
    )
    purge_self_traffic(spark, archive)
    assert_all_readers_return(existing_entry, unaffected_entry, new_entry)
    assert {path.name for path in Path(archive).iterdir()} == {
        "dt=2023-12-31",
        "dt=2024-01-01",
    }
    assert [file.name for file in list_partition_files(archive, "2023-12-31")] == [
        "theirs.parquet"
    ]


@pytest.mark.parametrize(
    ("place", "change", "complaint"),
    [
        ("", "*", "not partitioned by date"),
        ("dt=2024-01-02", "*", "UTC day"),
        ("dt=2024-01-01/hour=0", "*", "more than the date"),
        ("dt=2024-01-01", "* EXCEPT (trace)", "lacks the columns"),
        ("dt=2024-01-01", "* EXCEPT (trace), 1 AS trace", "stored as int"),
    ],
)
def test_adopt_archive_rejects_incompatible_partitioning_or_schema(
    spark, archive, place, change, complaint
):
    logs_df = create_logs_df(spark, [search(MON)])
    spark.sql(f"SELECT {change} FROM {{rows}}", rows=logs_df).write.parquet(
        f"{archive}/{place}"
    )
    paths_before = set(Path(archive).rglob("*"))
    with pytest.raises(ValueError, match=complaint):
        adopt_archive(spark, archive)
    assert set(Path(archive).rglob("*")) == paths_before


def test_compaction_merges_partition_files_and_preserves_rows_and_columns(
    spark, filled
):
    new_entry = search("2024-01-02 09:00")
    archive_logs(
        create_logs_df(spark, [new_entry]).withColumn("span_id", F.lit("s")), filled
    )
    expected_report = [CompactedDay(MON.date(), 1, 1), CompactedDay(TUE.date(), 2, 1)]
    assert compact_archive(spark, filled) == expected_report
    files = list_partition_files(filled)
    compact_archive(spark, filled)
    assert len(files) == 2 and list_partition_files(filled) == files
    assert_entries_equal(read_archive(spark, filled), [*ARCHIVED_ENTRIES, new_entry])
    assert_entries_equal(
        read_archive(spark, filled, all_columns=True).where("span_id = 's'"),
        [new_entry],
    )


def test_compaction_splits_large_partition_into_files_near_target_size(spark, archive):
    payload_col = F.sha2(F.col("insert_id"), 512)
    template_df = create_logs_df(spark, [search(MON)])
    id_col = F.explode(F.sequence(F.lit(1), F.lit(20_000)).cast("array<string>"))
    logs_df = template_df.withColumn("insert_id", id_col).withColumn(
        "text_payload", payload_col
    )
    Table(spark, archive, ARCHIVE_TABLE).append(logs_df)
    [compacted_day] = compact_archive(spark, archive, target_bytes=200_000)
    files = list_partition_files(archive)
    assert compacted_day.files_after == len(files) > 4
    assert all(100_000 < file.stat().st_size < 300_000 for file in files)
    compact_archive(spark, archive, target_bytes=200_000)
    assert list_partition_files(archive) == files
    assert (
        read_archive(spark, archive).select("text_payload").distinct().count() == 20_000
    )


def test_concurrent_archiving_and_compaction_do_not_lose_or_duplicate_rows(
    spark, filled
):
    first_entry = search("2024-01-02 09:00")
    second_entry = search("2024-01-02 09:30")
    archive_logs(create_logs_df(spark, [first_entry]), filled)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(compact_archive, spark, filled)]
        logs_df = create_logs_df(spark, [first_entry, second_entry])
        futures += [pool.submit(archive_logs, logs_df, filled) for _ in range(2)]
    for future in futures:
        future.result()
    assert_entries_equal(
        spark.read.parquet(filled), [*ARCHIVED_ENTRIES, first_entry, second_entry]
    )


def test_expiry_drops_whole_partitions_and_preserves_metrics(
    spark, filled, tmp_path, stop_next_write
):
    metrics_path = str(tmp_path / "figures")
    one_day = timedelta(days=1)
    append(spark, filled, make_request("2023-12-31", "only an event"))
    with stop_next_write(filled):
        expire_archive(spark, filled, metrics_path, one_day, at("2024-01-03 23:59"))
    assert (
        expire_archive(spark, filled, metrics_path, one_day, at("2024-01-03 23:59"))[-1]
        == MON.date()
    )
    append(spark, filled, search(NOON))
    assert expire_archive(spark, filled, metrics_path, one_day, at("2024-01-03")) == [
        MON.date()
    ]
    assert_entries_equal(
        spark.read.parquet(filled),
        [entry for entry in ARCHIVED_ENTRIES if entry["timestamp"] >= TUE],
    )
    assert_rows_equal(
        read_long_term_metrics(spark, filled, metrics_path),
        [
            (MON - one_day, True, 0, 0, 0, 0, 0, 0, 0, 0),
            (MON, True, 0, 4, 3, 1, 5, 3, 1, 2),
            (TUE, False, 5, 1, 0, 1, 2, 0, 0, 0),
        ],
    )
    assert expire_archive(spark, filled, metrics_path, one_day) == [TUE.date()]
    assert expire_archive(spark, filled, metrics_path, one_day) == []
    assert spark.read.parquet(filled).isEmpty()


def test_erasure_cascades_by_trace_and_timestamp_and_recovers_from_interruption(
    spark, archive, labels, tmp_path, stop_next_write
):
    erased_entries = [
        make_turn(MON, user="ann", trace="shared", insert_id=None),
        make_request(TUE, "shared"),
        make_entry("user_activity", NOON, '{"cut off": "bo", "userIam'),
    ]
    retained_entries = [
        make_turn(MON, user="Ann", trace="shared"),
        search(TUE, "ann", user="<elided>"),
        make_entry("user_activity", TUE, '{"cut off": "bob'),
        make_inspection(NOON),
        search("2024-01-05", user="cy"),
    ]
    typed_path = str(tmp_path / "typed")
    append(spark, archive, *erased_entries, *retained_entries)
    store_typed_rows(TypedLogs(read_archive(spark, archive)), typed_path)
    labels_df = create_labels_df(
        spark, [label(timestamp) for timestamp in (MON, MON, NOON, TUE)]
    )
    Table(spark, labels, LABELS_TABLE).append(labels_df)
    unaffected_files = list_partition_files(archive, "2024-01-05")
    with stop_next_write(archive):
        erase_users(spark, archive, labels, ["ann", "bo"])
    report_df = erase_users(
        spark, archive, labels, ["ann", "bo"], typed_path=typed_path
    )
    totals_df = report_df.groupBy("table_name").sum("kept", "removed")
    assert_rows_equal(totals_df, [("log_archive", 5, 3), ("content_topics", 1, 0)])
    assert_entries_equal(spark.read.parquet(archive), retained_entries)
    assert_rows_equal(spark.read.parquet(labels).select("timestamp"), [(TUE,)])
    assert (
        spark.read.parquet(f"{typed_path}/activity").where("user_id = 'ann'").isEmpty()
    )
    assert list_partition_files(archive, "2024-01-05") == unaffected_files
    assert erase_users(spark, archive, labels, []).where("removed > 0").isEmpty()
