"""Test ingestion of exported log files. All lines, including malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from askledger.sources.log_lines import parse_lines
from askledger.sources.tables import Table
from askledger.streaming.ingest import (
    ENTRIES_TABLE,
    build_ingest_report,
    start_file_ingest,
)
from askledger.streaming.replay import extract_original_file_name, write_line_files
from tests.builders import at, create_df_from_columns
from tests.comparison import assert_rows_equal

ENTRY = {
    "timestamp": "2024-04-29T08:00:00.123456789+09:00",
    "receive_timestamp": "2024-04-28T23:00:01Z",
    "log_name": "projects/p/logs/user_activity",
    "labels": {"guardrail.example/client_name": "ASSISTANT_BUSINESS"},
    "resource": {"type": "api", "labels": {"service": "assist"}},
    "json_payload": {
        "logMetadata": {"methodName": "Search"},
        "rest": [1, {"한": None}, "a\nb"],
    },
    "http_request": {"status": 200},
    "unknown_key": True,
}


def make_json_line(**overrides):
    return json.dumps(ENTRY | overrides)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "exported files"


@pytest.fixture
def load(spark, folder, tmp_path):
    def run_ingest(checkpoint="checkpoint", folder=folder):
        table_paths = (str(tmp_path / "entries"), str(tmp_path / "quarantine"))
        query = start_file_ingest(
            spark, str(folder), *table_paths, str(tmp_path / checkpoint)
        )
        query.awaitTermination()
        return build_ingest_report(spark, *table_paths)

    return run_ingest


def test_invalid_lines_get_first_matching_rejection_reason(folder, load):
    rejection_reasons = {
        make_json_line()[:-1]: "malformed",
        make_json_line() + " trailing": "malformed",
        "[]": "malformed",
        "{}": "bad_time",
        make_json_line(timestamp="2024-04-31T10:00:00Z", log_name=""): "bad_time",
        make_json_line(receive_timestamp="2024-04-28 10:00"): "bad_time",
        make_json_line(log_name=""): "no_log_name",
        make_json_line(log_name=None): "no_log_name",
    }
    folder.mkdir()
    (folder / "a+b.jsonl").write_text(
        "\n".join([make_json_line(), "", *rejection_reasons, "  ", make_json_line()])
    )
    assert_rows_equal(
        load().select("file_name", "raw_line", "status", "method"),
        [("a+b.jsonl", None, "ok", "Search")] * 2
        + [("a+b.jsonl", *rejection, None) for rejection in rejection_reasons.items()],
    )


def test_ingest_preserves_entry_fields_and_loads_each_file_once(
    spark, folder, load, tmp_path
):
    folder.mkdir()
    (folder / "one.jsonl").write_text(f"{make_json_line()}\nbroken\n")
    load()
    [stored_entry] = (
        Table(spark, tmp_path / "entries", ENTRIES_TABLE).read().toArrow().to_pylist()
    )
    assert stored_entry["timestamp"] == at("2024-04-28 23:00:00.123456")
    assert stored_entry["log_date"] == stored_entry["timestamp"].date()
    assert json.loads(stored_entry["json_payload"]) == ENTRY["json_payload"]
    assert json.loads(stored_entry["resource"]["labels"]) == ENTRY["resource"]["labels"]
    assert stored_entry["http_request"] == {
        "request_method": None,
        "request_url": None,
        "status": 200,
    }

    (folder / "two.jsonl").write_text(make_json_line())
    expected = [("one.jsonl", "ok"), ("one.jsonl", "malformed"), ("two.jsonl", "ok")]
    assert_rows_equal(load().select("file_name", "status"), expected)
    assert_rows_equal(
        load(checkpoint="lost and begun anew").select("file_name", "status"), expected
    )


def test_ingest_loads_files_with_same_name_from_different_directories(folder, load):
    for region in ("east", "west"):
        (folder / region).mkdir(parents=True)
        (folder / region / "part-0.jsonl").write_text(
            f"{make_json_line(insert_id=region)}\n{region}"
        )
        load(region, folder / region)
    loaded_df = load("both at once").select(F.coalesce("insert_id", "raw_line"))
    assert_rows_equal(loaded_df, [("east",), ("west",)] * 2)


def test_ingest_recovers_from_failure_between_table_writes(
    folder, load, tmp_path, stop_next_write
):
    folder.mkdir()
    (folder / "one.jsonl").write_text(f"{make_json_line()}\nbroken\n")
    with stop_next_write(f"{tmp_path}/quarantine/_staging"):
        load()
    assert_rows_equal(load("begun anew").select("status"), [("ok",), ("malformed",)])


def test_parse_lines_preserves_non_object_payloads(spark):
    payloads = ['{"only": "looks nested"}', [1], None]
    lines_df = create_df_from_columns(
        spark, raw_line=[make_json_line(json_payload=payload) for payload in payloads]
    )
    expected = [(payload and json.dumps(payload),) for payload in payloads]
    assert_rows_equal(parse_lines(lines_df).select("json_payload"), expected)


def test_file_names_round_trip_through_replay_files(spark, folder, load):
    file_names = ["plain.jsonl", "", "001", "_a/b c+d%2F*=한.jsonl"]
    write_line_files(
        create_df_from_columns(spark, file_name=file_names, raw_line=[" x "] * 4),
        str(folder),
    )
    loaded_df = load().select(
        extract_original_file_name(F.col("file_name")), "raw_line"
    )
    assert_rows_equal(loaded_df, [(name, " x ") for name in file_names])
