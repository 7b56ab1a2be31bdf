"""Incrementally load the archive, a durable, deduplicated copy of the entries the dashboard needs.

Live logs expire and are mostly unrelated traffic. The archive is retained longer, partitioned by
day and clustered by log name, so a chart scans only the days and log family it needs.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.functions.times import EPOCH
from askledger.operators.families import filter_archivable
from askledger.operators.log_audits import find_archive_gaps
from askledger.periods import ALL_TIME, Period, as_utc
from askledger.sources.logs import read_archive
from askledger.sources.merge import insert_entries
from askledger.sources.tables import ARCHIVE_TABLE, Table
from askledger.vocabulary import DEFAULT_NAMING, LogNaming

DEFAULT_LOOKBACK = timedelta(hours=3)


def archive_logs(
    source: DataFrame,
    archive_path: str,
    lookback: timedelta = DEFAULT_LOOKBACK,
    run_time: datetime | None = None,
    naming: LogNaming = DEFAULT_NAMING,
    distrust_future: bool = False,
) -> DataFrame:
    """Archive new and late-arriving entries from `source`, and return them as stored.

    The first run creates the archive with a full load. Later runs start `lookback` before the
    high-water mark rather than the current time, so the run after an outage backfills the gap.
    Late entries older than that are skipped, as are entries received after `run_time`, if set.

    A single future-dated entry caused by clock skew would advance the high-water mark and stall
    the archive. With `distrust_future`, the high-water mark ignores entries dated after the run.
    """
    validate_lookback(lookback)
    archive = Table(source.sparkSession, archive_path, ARCHIVE_TABLE)
    if run_time is not None:
        source = source.where(F.col("receive_timestamp") <= as_utc(run_time))
    with archive.locked():
        load_period = ALL_TIME
        if archive.exists:
            trusted_period = (
                Period(end=run_time or datetime.now(UTC))
                if distrust_future
                else ALL_TIME
            )
            load_period = Period(
                start=_get_high_water_mark(archive, trusted_period) - lookback
            )
        return insert_entries(
            archive,
            filter_archivable(load_period.restrict(source), naming),
            load_period,
        )


def validate_lookback(lookback: timedelta) -> None:
    """Reject a negative lookback, which would skip entries newer than the high-water mark."""
    if lookback < timedelta(0):
        raise ValueError(f"the lookback cannot be negative: {lookback}")


def _get_high_water_mark(archive: Table, period: Period = ALL_TIME) -> datetime:
    """Return the latest archived timestamp in `period`, or the epoch if there is none."""
    # Scan partitions newest first until one has rows. Unpartitioned Parquet is read in full.
    for partitions in [[day] for day in reversed(archive.partitions(period))] or [[]]:
        if max_timestamp := Period.covering(
            period.restrict(archive.read(partitions))
        ).last_instant:
            return max_timestamp
    return EPOCH


def audit_gaps(
    source: DataFrame,
    archive_path: str,
    lookback: timedelta = DEFAULT_LOOKBACK,
    naming: LogNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Count `source` entries per day that are archived, pending for the next run, or missed."""
    spark = source.sparkSession
    cutoff = _get_high_water_mark(Table(spark, archive_path, ARCHIVE_TABLE)) - lookback
    archived_entries = read_archive(spark, archive_path, Period.covering(source))
    return find_archive_gaps(source, archived_entries, cutoff, naming)
