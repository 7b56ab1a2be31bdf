"""Tests for streaming jobs with late data, restarts and batch replays. All test data is synthetic."""

import os
from datetime import timedelta

import pytest
from pyspark.sql.streaming import DataStreamWriter

from askledger.plans.archiving import archive_logs
from askledger.plans.labelling import Labeller
from askledger.plans.maintenance import compact_archive
from askledger.plans.views import publish_views
from askledger.sources.logs import (
    read_archive,
    read_labels,
    stream_archive,
    stream_logs,
)
from askledger.sources.tables import Table
from askledger.streaming.archiving import start_archiving
from askledger.streaming.guardrail import COUNTS_TABLE, start_guardrail_counts
from askledger.streaming.labelling import start_labelling
from askledger.streaming.latency import (
    compact_trace_latency,
    read_trace_latency,
    start_trace_latency,
)
from askledger.streaming.typed_tables import start_typed_tables
from askledger.streaming.usage import USAGE_TABLE, start_daily_usage
from tests.builders import (
    EchoModel,
    at,
    make_inspection,
    create_logs_df,
    make_redelivery,
    make_request,
    make_response,
    search,
    make_turn,
    write_parquet_file,
)
from tests.comparison import assert_rows_equal
from tests.two_days import (
    ARCHIVED_ENTRIES,
    EXPECTED_VIEWS,
    LIVE_ENTRIES,
    MON,
    NOON,
    TUE,
)


class LogFileSource:
    """An input directory for log files and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.folder = folder
        self.stream = stream_logs(spark, str(folder))

    def receive(self, *entries):
        file_index = len(list(self.folder.iterdir()))
        write_parquet_file(self.folder / f"{file_index}.parquet", list(entries))
        os.utime(
            self.folder / f"{file_index}.parquet", (file_index + 1, file_index + 1)
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return LogFileSource(spark, tmp_path / "inbox")


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def catch_up(table, tmp_path, monkeypatch):
    """Run a job on all available data; `replay` first fails its next batch before checkpointing."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    def run_job(start_job, stream_df, *extra_args, replay=False):
        args = (stream_df, table, str(tmp_path / "checkpoint"), *extra_args)
        if replay:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped by the"
            ):
                patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
                start_job(*args).awaitTermination()
        start_job(*args).awaitTermination()

    return run_job


def test_archiving_accepts_arbitrarily_late_entries_and_deduplicates(
    spark, inbox, table, catch_up
):
    inbox.receive(*LIVE_ENTRIES)
    catch_up(start_archiving, inbox.stream)
    late_entry = search("2023-06-01", delay=timedelta(days=300), insert_id=None)
    inbox.receive(
        late_entry,
        *(make_redelivery(entry, timedelta(days=9)) for entry in LIVE_ENTRIES),
    )
    catch_up(start_archiving, inbox.stream, replay=True)
    assert_rows_equal(
        read_archive(spark, table).select("insert_id", "receive_timestamp"),
        [
            (entry["insert_id"], entry["receive_timestamp"])
            for entry in (*ARCHIVED_ENTRIES, late_entry)
        ],
    )


def test_job_with_trigger_interval_stays_active(spark, inbox, table, tmp_path):
    trigger_interval = timedelta(milliseconds=200)
    query = start_archiving(
        inbox.stream, table, str(tmp_path / "checkpoint"), trigger_interval
    )
    try:
        query.processAllAvailable()
        create_logs_df(spark, [search(NOON)]).write.mode("append").parquet(
            str(inbox.folder)
        )
        query.processAllAvailable()
        assert query.isActive and read_archive(spark, table).count() == 1
    finally:
        query.stop()


def test_replayed_batch_does_not_call_model_again(
    spark, inbox, table, catch_up, tmp_path
):
    model = EchoModel(tmp_path / "calls.jsonl")
    inbox.receive(search(TUE, "first"))
    catch_up(start_labelling, inbox.stream, Labeller(model))
    inbox.receive(
        search(TUE, "at a labelled time"), search(MON, "late", delay=timedelta(days=5))
    )
    catch_up(start_labelling, inbox.stream, Labeller(model), replay=True)
    assert model.questions() == ["first", "late"]
    assert_rows_equal(
        read_labels(spark, table).select("day", "topic"),
        [(TUE, "first"), (MON, "late")],
    )


def test_daily_usage_counts_each_user_once_across_batches(
    spark, inbox, table, catch_up, tmp_path
):
    inbox.receive(search(MON), make_turn(NOON, user="bo"), search(MON, engine="quiet"))
    catch_up(start_daily_usage, inbox.stream)
    inbox.receive(
        search(NOON), make_turn(MON, user=""), search(TUE, user=None, engine=None)
    )
    catch_up(start_daily_usage, inbox.stream, replay=True)
    assert_rows_equal(
        Table(spark, table, USAGE_TABLE).read().drop("batch_id"),
        [(MON, "e1", 4, 2, 3), (MON, "quiet", 1, 0, 1), (TUE, None, 1, 0, 0)],
    )
    with pytest.raises(Exception, match="ahead of its checkpoint"):
        start_daily_usage(
            inbox.stream, table, str(tmp_path / "begun anew")
        ).awaitTermination()


def test_daily_usage_is_unaffected_by_archive_compaction(
    spark, archive, table, catch_up
):
    archive_logs(create_logs_df(spark, [search(MON)]), archive)
    catch_up(start_daily_usage, stream_archive(spark, archive))
    archive_logs(create_logs_df(spark, [search(NOON)]), archive)
    compact_archive(spark, archive)
    catch_up(start_daily_usage, stream_archive(spark, archive))
    assert_rows_equal(
        Table(spark, table, USAGE_TABLE).read().drop("batch_id"), [(MON, "e1", 2, 0, 1)]
    )


def test_typed_table_views_stay_current_without_reading_raw_payloads(
    spark, archive, table, catch_up, stop_next_write
):
    archive_logs(create_logs_df(spark, LIVE_ENTRIES), archive)
    publish_views(spark, archive, window_days=0, typed_path=table)
    with stop_next_write(f"{table}/inspections"):
        catch_up(start_typed_tables, stream_archive(spark, archive))
    catch_up(start_typed_tables, stream_archive(spark, archive), replay=True)
    for name in (
        "daily_queries",
        "daily_failure_rate",
        "user_questions",
        "guardrail_by_client",
    ):
        assert_rows_equal(spark.table(name), EXPECTED_VIEWS[name])
        assert not any(archive in file for file in spark.table(name).inputFiles())


def test_guardrail_counts_use_first_delivery_within_allowed_lateness(
    spark, inbox, table, catch_up
):
    injection_entry = make_inspection(
        "2024-01-01 12:59", threats=["prompt_injection"], stopped=True
    )
    future_dated_entry = make_inspection(TUE, delay=timedelta(hours=-12))
    inbox.receive(
        injection_entry,
        future_dated_entry,
        make_inspection(NOON, "MODEL_API"),
        make_inspection(MON),
    )
    catch_up(start_guardrail_counts, inbox.stream)
    inbox.receive(
        make_inspection(NOON, delay=timedelta(hours=3)),
        make_inspection(NOON, delay=timedelta(hours=3, microseconds=1)),
    )
    catch_up(start_guardrail_counts, inbox.stream, replay=True)
    expected = [(MON, 1, 0, 0, 0), (at(NOON), 2, 1, 1, 1), (TUE, 1, 0, 0, 0)]
    assert_rows_equal(
        Table(spark, table, COUNTS_TABLE).read().drop("log_date"), expected
    )
    inbox.receive(make_redelivery(injection_entry, json_payload="{}"))
    catch_up(start_guardrail_counts, inbox.stream)
    assert_rows_equal(
        Table(spark, table, COUNTS_TABLE).read().drop("log_date"), expected
    )


def test_late_events_complete_update_and_retract_turns(spark, inbox, table, catch_up):
    def at_second(offset):
        return MON + timedelta(seconds=offset)

    def read_latencies():
        return read_trace_latency(spark, table).select(
            "trace", "agent_id", "latency_ms"
        )

    pairs = [
        (make_request(at_second(0), trace), make_response(at_second(2), trace))
        for trace in ("b", "c", "d")
    ]
    inbox.receive(
        make_response(at_second(5), "a"), *(entry for pair in pairs for entry in pair)
    )
    catch_up(start_trace_latency, inbox.stream)
    assert_rows_equal(
        read_latencies(), [(trace, "core", 2000) for trace in ("b", "c", "d")]
    )
    inbox.receive(
        make_request(at_second(1), "a"),
        make_response(at_second(9), "b", agent="next"),
        make_request(at_second(3), "c"),
    )
    catch_up(start_trace_latency, inbox.stream, replay=True)
    assert_rows_equal(
        read_latencies(),
        [("a", "core", 4000), ("b", "next", 9000), ("d", "core", 2000)],
    )


@pytest.fixture
def rows_written(monkeypatch):
    """Record the number of rows written by each `Table.replace` call, in order."""
    original_replace, row_counts = Table.replace, []

    def spy_replace(*args):
        written_df = original_replace(*args)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(Table, "replace", spy_replace)
    return row_counts


def test_latency_batch_writes_only_changed_traces(
    spark, inbox, table, catch_up, rows_written
):
    for batch_id in range(10):
        inbox.receive(
            make_request(MON, f"t{batch_id}"), make_response(NOON, f"t{batch_id - 1}")
        )
    catch_up(
        start_trace_latency,
        stream_logs(spark, str(inbox.folder), max_files_per_batch=1),
    )
    assert rows_written == [2] * 10
    expected = [
        (f"t{batch_id}", "core", MON, at(NOON), 12 * 3_600_000) for batch_id in range(9)
    ]
    assert_rows_equal(read_trace_latency(spark, table), expected)
    assert (
        compact_trace_latency(spark, table) == spark.read.parquet(table).count() == 11
    )
    assert_rows_equal(read_trace_latency(spark, table), expected)


def test_guardrail_batch_recomputes_only_affected_hours(
    spark, inbox, table, catch_up, rows_written, tmp_path
):
    for batch_id in range(10):
        inbox.receive(
            make_inspection(MON + timedelta(days=batch_id // 2)),
            make_inspection("2023-06-01"),
        )
    catch_up(
        start_guardrail_counts,
        stream_logs(spark, str(inbox.folder), max_files_per_batch=1),
    )
    assert set(rows_written) == {2}
    assert sorted(row.checks for row in spark.read.parquet(table).collect()) == [
        2
    ] * 5 + [10]
    assert len(list(tmp_path.glob("checkpoint/deliveries/*=2024-01-01/*.parquet"))) == 1
