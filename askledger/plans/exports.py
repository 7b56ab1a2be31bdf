"""Activity exports: unmasked for auditors and masked for analysts."""

from pyspark.sql import DataFrame, SparkSession

from askledger.operators.activity import parse_activity
from askledger.operators.conversations import compliance_records
from askledger.operators.privacy import mask_activity
from askledger.periods import ALL_TIME, Period
from askledger.sources.logs import read_archive
from askledger.sources.tables import Table, TableSpec
from askledger.vocabulary import DEFAULT_NAMING, LogNaming


def export_conversations(
    spark: SparkSession,
    archive_path: str,
    period: Period,
    export_path: str,
    naming: LogNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Export the users, questions and answers for a period, regardless of its age.

    Reads only the period's partitions and returns the stored export. A rerun overwrites it.
    """
    activity = parse_activity(read_archive(spark, archive_path, period), naming)
    return _overwrite_export(export_path, "conversations", compliance_records(activity))


def export_masked_activity(
    spark: SparkSession,
    archive_path: str,
    app_settings: DataFrame,
    export_path: str,
    period: Period = ALL_TIME,
    naming: LogNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Write and return a shareable copy of the activity, masked except for approved apps.

    A rerun overwrites the export, so no text remains from an app whose approval was revoked.
    """
    activity = parse_activity(read_archive(spark, archive_path, period), naming)
    return _overwrite_export(
        export_path, "masked_activity", mask_activity(activity, app_settings)
    )


def _overwrite_export(path: str, export_type: str, df: DataFrame) -> DataFrame:
    """Overwrite any previous export of the same type, raising if the path holds other data."""
    table = Table(
        df.sparkSession, path, TableSpec(df.schema, "timestamp", monthly=True)
    )
    marker_file = table.root / f"_export_of_{export_type}"
    with table.locked():
        if not marker_file.exists():
            if table.exists:
                raise FileExistsError(
                    f"{path} holds something other than an export of {export_type}"
                )
            marker_file.write_text("")
        return table.replace(df)
