"""Tests for the archive job, including reruns and maintenance."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from askledger.plans.archiving import archive_logs, audit_gaps
from askledger.sources import layout
from askledger.sources.files import Location
from askledger.sources.logs import read_archive
from tests.builders import at, make_inspection, create_logs_df, make_redelivery, search
from tests.comparison import assert_entries_equal, assert_rows_equal
from tests.two_days import ARCHIVED_ENTRIES, LIVE_ENTRIES, MON, NOON, TUE


def test_archiving_filters_deduplicates_and_is_idempotent(spark, archive):
    assert_entries_equal(
        archive_logs(create_logs_df(spark, LIVE_ENTRIES), archive), ARCHIVED_ENTRIES
    )
    assert archive_logs(create_logs_df(spark, LIVE_ENTRIES), archive).isEmpty()
    assert_entries_equal(read_archive(spark, archive), ARCHIVED_ENTRIES)


def test_files_are_partitioned_by_date_and_sorted_by_log_name(filled):
    files = list(Path(filled).rglob("*.parquet"))
    assert {file.parent.name for file in files} == {
        "log_date=2024-01-01",
        "log_date=2024-01-02",
    }
    for file in files:
        log_names = pq.ParquetFile(file).read(["log_name"])["log_name"].to_pylist()
        assert log_names == sorted(log_names)


def test_large_partition_has_balanced_files_clustered_by_log_name(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 200)
    entries = [
        *(search(MON) for _ in range(900)),
        *(make_inspection(MON) for _ in range(700)),
    ]
    archive_logs(create_logs_df(spark, [*entries, *entries[:1] * 800]), archive)
    names_per_file = [
        pq.ParquetFile(file).read()["log_name"]
        for file in Path(archive).rglob("*.parquet")
    ]
    assert (
        len(names_per_file) > 7
        and sum(len(names.unique()) > 1 for names in names_per_file) <= 1
    )
    assert max(map(len, names_per_file)) < 300
    new_entry = search(MON)
    assert_entries_equal(
        archive_logs(create_logs_df(spark, [*entries, new_entry]), archive), [new_entry]
    )
    assert_entries_equal(spark.read.parquet(archive), [*entries, new_entry])


def test_unknown_columns_are_preserved(spark, archive):
    archive_logs(create_logs_df(spark, []).withColumn("span_id", F.lit("s")), archive)
    assert spark.read.parquet(archive).select("span_id").isEmpty()
    archive_logs(
        create_logs_df(spark, [search(NOON)]).withColumn("span_id", F.lit("s")), archive
    )
    assert_rows_equal(
        read_archive(spark, archive, all_columns=True).select("span_id"), [("s",)]
    )


def test_lookback_is_inclusive_and_multi_day_gap_is_backfilled(spark, filled):
    eligible_entries = [
        search("2024-01-02 05:30:05"),
        search("2024-01-03"),
        search("2024-01-09"),
    ]
    source = create_logs_df(
        spark, [*LIVE_ENTRIES, *eligible_entries, search("2024-01-02 05:30:04")]
    )
    assert_rows_equal(
        audit_gaps(source, filled),
        [
            (MON, 15, 15, 0, 0),
            (TUE, 7, 5, 1, 1),
            (at("2024-01-03"), 1, 0, 1, 0),
            (at("2024-01-09"), 1, 0, 1, 0),
        ],
    )
    assert_entries_equal(archive_logs(source, filled), eligible_entries)


def test_deduplication_is_null_safe_and_keeps_first_delivery(spark, filled):
    null_id_entry, empty_id_entry = (
        search("2024-01-02 08:10", insert_id=insert_id) for insert_id in (None, "")
    )
    source = create_logs_df(
        spark,
        [
            make_redelivery(null_id_entry, severity="ERROR"),
            null_id_entry,
            empty_id_entry,
        ],
    )
    assert_entries_equal(archive_logs(source, filled), [null_id_entry, empty_id_entry])
    assert archive_logs(source, filled).isEmpty()


def test_archives_only_entries_received_by_run_time(spark, filled):
    early = search("2024-01-02 09:00")
    late = search("2024-01-02 09:00", delay=timedelta(hours=1))
    source = create_logs_df(spark, [early, late])
    assert_entries_equal(
        archive_logs(source, filled, run_time=at("2024-01-02 09:59")), [early]
    )
    assert_entries_equal(
        archive_logs(source, filled, run_time=at("2024-01-02 10:00")), [late]
    )


def test_future_timestamp_stalls_archiving_unless_distrust_future_is_set(spark, filled):
    archive_logs(create_logs_df(spark, [search("2999-01-01")]), filled)
    new_entry = search("2024-01-02 09:00")
    assert archive_logs(create_logs_df(spark, [new_entry]), filled).isEmpty()
    assert_entries_equal(
        archive_logs(create_logs_df(spark, [new_entry]), filled, distrust_future=True),
        [new_entry],
    )


def test_partitions_before_lower_bound_are_pruned(spark, filled):
    for file in Path(filled).rglob("log_date=2024-01-01/*.parquet"):
        file.write_text("corrupted on purpose, so that reading it would fail the test")
    new_entry = search("2024-01-02 09:00")
    assert_entries_equal(
        archive_logs(create_logs_df(spark, [*LIVE_ENTRIES, new_entry]), filled),
        [new_entry],
    )


@pytest.mark.parametrize("moves", [0, 2])
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    spark, filled, stop_next_write, moves
):
    new_entries = [search("2024-01-03"), search("2024-01-09")]
    with stop_next_write(moves=moves):
        archive_logs(create_logs_df(spark, new_entries), filled)
    archive_logs(create_logs_df(spark, new_entries), filled)
    assert_entries_equal(read_archive(spark, filled), [*ARCHIVED_ENTRIES, *new_entries])


def test_negative_lookback_is_rejected_before_writing(spark, archive):
    with pytest.raises(ValueError, match="lookback"):
        archive_logs(create_logs_df(spark, LIVE_ENTRIES), archive, timedelta(hours=-1))
    assert not Location(spark, archive).exists()


def test_reading_missing_archive_raises(spark, archive):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, archive)


@settings(max_examples=3)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 3)), min_size=20, max_size=40
    ),
    st.lists(st.integers(0, 33), min_size=2, max_size=2),
)
def test_any_schedule_archives_all_entries_arriving_within_lookback(
    spark, tmp_path_factory, deliveries, run_hours
):
    def make_delivery(hour, delay):
        return search(
            MON + timedelta(hours=hour), insert_id=None, delay=timedelta(hours=delay)
        )

    archive = str(tmp_path_factory.mktemp("schedule"))
    source = create_logs_df(spark, [make_delivery(*pair) for pair in deliveries])
    for hour in [*sorted(run_hours), 33]:
        archive_logs(source, archive, run_time=MON + timedelta(hours=hour))
    min_delay_by_hour = dict(sorted(deliveries, reverse=True))
    assert_entries_equal(
        read_archive(spark, archive),
        [make_delivery(*pair) for pair in min_delay_by_hour.items()],
    )
