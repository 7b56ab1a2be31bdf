"""Test reading raw logs from files and catalog tables."""

import pytest
from pyspark.sql import functions as F

from askledger.operators.typed_logs import TypedLogs
from askledger.plans.views import LOG_VIEWS
from askledger.sources.logs import read_logs
from tests.builders import create_logs_df
from tests.comparison import assert_rows_equal, collect_rows
from tests.two_days import ARCHIVED_ENTRIES, EXPECTED_VIEWS, LIVE_ENTRIES


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_logs_round_trip_through_each_file_format(spark, tmp_path, file_format):
    path = str(tmp_path / "logs")
    create_logs_df(spark, LIVE_ENTRIES).write.format(file_format).save(path)
    assert_rows_equal(
        read_logs(spark, path, file_format),
        collect_rows(create_logs_df(spark, LIVE_ENTRIES)),
    )


def test_reads_logs_from_catalog_table(spark):
    create_logs_df(spark, LIVE_ENTRIES).createOrReplaceTempView("raw_logs")
    assert_rows_equal(
        read_logs(spark, "raw_logs", "table"),
        collect_rows(create_logs_df(spark, LIVE_ENTRIES)),
    )


def test_reads_variant_and_map_columns_as_json(spark):
    def parse_as_map(column):
        return F.from_json(column, "map<string,string>")

    parsed_columns = {
        "json_payload": F.parse_json("json_payload"),
        "labels": parse_as_map("labels"),
        "resource": F.col("resource").withField(
            "labels", parse_as_map("resource.labels")
        ),
    }
    create_logs_df(spark, ARCHIVED_ENTRIES).withColumns(
        parsed_columns
    ).createOrReplaceTempView("parsed_logs")
    logs = TypedLogs(read_logs(spark, "parsed_logs", "table"))
    assert_rows_equal(
        LOG_VIEWS["guardrail_by_client"](logs), EXPECTED_VIEWS["guardrail_by_client"]
    )
