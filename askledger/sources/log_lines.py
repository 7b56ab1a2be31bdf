"""Read and parse exported log files: one JSON object per line, keyed by log column name."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

from askledger.functions.json_values import JsonPath, document, with_json_fields
from askledger.functions.reuse import reused
from askledger.functions.text import percent_decode
from askledger.functions.times import parse_instant
from askledger.schemas import JSON_COLUMNS, LOG_ENTRY_SCHEMA
from askledger.sources.files import Location
from askledger.sources.logs import STREAM_OPTIONS

STATUS_OK = "ok"

_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(//[^/]*)?"


def stream_lines(
    spark: SparkSession, source_dir: str, max_files_per_batch: int
) -> DataFrame:
    """Stream the text files under `source_dir`, with one `raw_line` per row.

    `file_path` is the source file's full URI, and `file_name` is its path relative to `source_dir`.
    """
    options = {
        "lineSep": "\n",
        "maxFilesPerTrigger": max_files_per_batch,
        **STREAM_OPTIONS,
    }
    lines = spark.readStream.options(**options).text(source_dir)
    decoded_path = percent_decode(
        F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    )
    base_path = re.sub(_SCHEME_AND_HOST_PATTERN, "", Location(spark, source_dir).uri())
    file_name = F.substr(decoded_path, F.lit(len(f"{base_path}/") + 1))
    raw_line = F.col("value").alias("raw_line")
    return lines.select(file_name.alias("file_name"), "_metadata.file_path", raw_line)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line with the log schema and add a validation `status`.

    The status is the first match among `malformed` (not exactly one JSON object), `bad_time`
    (either timestamp is missing or not valid RFC 3339), `no_log_name` and `ok`. Only rejected lines
    keep their `raw_line`.
    """
    non_blank_lines = lines.where(F.trim("raw_line") != "")
    status = (
        F.when(~F.col("is_object"), "malformed")
        .when(
            F.col("timestamp").isNull() | F.col("receive_timestamp").isNull(),
            "bad_time",
        )
        .when(F.coalesce("log_name", F.lit("")) == "", "no_log_name")
        .otherwise(STATUS_OK)
    )
    return (
        with_json_fields(non_blank_lines, "raw_line", _entry_fields())
        .withColumn("status", status)
        .withColumn("raw_line", F.when(F.col("status") != STATUS_OK, F.col("raw_line")))
        .drop("is_object")
    )


@reused
def _entry_fields() -> dict[str, Column]:
    return {
        "is_object": document().is_object(),
        **_extract_struct_fields(document(), LOG_ENTRY_SCHEMA),
    }


def _extract_struct_fields(record: JsonPath, schema: StructType) -> dict[str, Column]:
    return {
        field.name: (
            record.key(field.name).as_json()
            if field.name in JSON_COLUMNS
            else _cast_json_value(record.key(field.name), field.dataType)
        )
        for field in schema
    }


def _cast_json_value(value: JsonPath, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            column.alias(name)
            for name, column in _extract_struct_fields(value, data_type).items()
        ]
        return F.when(value.is_object(), F.struct(*fields))
    if isinstance(data_type, TimestampType):
        return parse_instant(value.cast("string"))
    return value.text().try_cast(data_type)
