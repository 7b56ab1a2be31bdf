"""Time ranges and the filters that enable partition pruning by date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.functions.times import DAY, EPOCH, MICROSECOND
from askledger.schemas import LOG_DATE_COLUMN

DEFAULT_WINDOW_DAYS = 90


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are interpreted as UTC, not local time."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """A time range from `start` (inclusive) to `end` (exclusive). Either side may be unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and as_utc(self.end) < as_utc(self.start):
            raise ValueError(
                f"the period ends at {self.end}, before its start at {self.start}"
            )

    @classmethod
    def of_days(cls, start_date: date, end_date: date) -> Period:
        """Return the period of full UTC days from `start_date` to `end_date`, inclusive."""
        return cls(
            datetime.combine(start_date, time(), UTC),
            datetime.combine(end_date + DAY, time(), UTC),
        )

    @classmethod
    def window(
        cls, as_of: datetime | None = None, days: int = DEFAULT_WINDOW_DAYS
    ) -> Period:
        """Return the dashboard window, from `days` days before `as_of` onward; 0 is unbounded."""
        if days < 0:
            raise ValueError(
                f"the window must be 0 (unbounded) or more days, not {days}"
            )
        if days == 0:
            return cls()
        return cls(start=as_utc(as_of or datetime.now(UTC)) - timedelta(days=days))

    @classmethod
    def covering(cls, df: DataFrame) -> Period:
        """Return the shortest period containing every `timestamp`; unbounded if `df` is empty."""
        # Collect epoch microseconds, because Spark returns timestamps in the driver's local time.
        micros = F.unix_micros("timestamp")
        [(min_micros, max_micros)] = df.agg(F.min(micros), F.max(micros)).collect()
        if min_micros is None:
            return cls()
        return cls(
            EPOCH + min_micros * MICROSECOND, EPOCH + (max_micros + 1) * MICROSECOND
        )

    @property
    def last_instant(self) -> datetime | None:
        return self.end and as_utc(self.end) - MICROSECOND

    @property
    def first_day(self) -> date:
        return as_utc(self.start).date() if self.start else date.min

    @property
    def last_day(self) -> date:
        return self.last_instant.date() if self.end else date.max

    def whole_days(self) -> Period:
        """Return the period with its start truncated to midnight, for filtering a `day` column."""
        return Period(
            self.start and datetime.combine(self.first_day, time(), UTC), self.end
        )

    def __contains__(self, day: date) -> bool:
        """Return whether the given UTC day overlaps the period."""
        return self.first_day <= day <= self.last_day

    def restrict(self, df: DataFrame, column: str = "timestamp") -> DataFrame:
        """Filter `df` to the rows within the period.

        Spark cannot derive a partition filter from a timestamp filter, so the bounds are
        also applied to the partition column if `df` has one.
        """
        has_partition_col = LOG_DATE_COLUMN in df.columns
        if self.start:
            df = df.where(F.col(column) >= as_utc(self.start))
            if has_partition_col:
                df = df.where(F.col(LOG_DATE_COLUMN) >= self.first_day)
        if self.end:
            df = df.where(F.col(column) < as_utc(self.end))
            if has_partition_col:
                df = df.where(F.col(LOG_DATE_COLUMN) <= self.last_day)
        return df


ALL_TIME = Period()
