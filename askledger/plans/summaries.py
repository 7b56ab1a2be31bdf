"""Persist the daily sketches built by `askledger.operators.summaries`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from askledger.functions.times import DAY
from askledger.operators.summaries import build_latency_sketches, build_user_sketches
from askledger.operators.typed_logs import TypedLogs
from askledger.periods import Period
from askledger.sources.logs import read_archive
from askledger.sources.merge import upsert
from askledger.sources.tables import Table, TableSpec
from askledger.vocabulary import DEFAULT_NAMING, LogNaming


def upsert_summaries(summaries: DataFrame, path: str) -> DataFrame:
    """Upsert the summaries by day and return the full table."""
    table = Table(
        summaries.sparkSession, path, TableSpec(summaries.schema, "day", monthly=True)
    )
    upsert(table, summaries, ["day"])
    return table.read()


def summarise_days(
    spark: SparkSession,
    archive_path: str,
    first_day: date,
    last_day: date,
    path: str,
    naming: LogNaming = DEFAULT_NAMING,
) -> dict[str, DataFrame]:
    """Recompute the nightly summaries for a date range; return the `users` and `latency` tables.

    Turns can cross midnight, so the events of the day before and the day after are read as well.
    """
    period = Period.of_days(first_day, last_day)
    entries = read_archive(
        spark, archive_path, Period.of_days(first_day - DAY, last_day + DAY)
    )
    summaries = {
        "users": build_user_sketches(
            TypedLogs(period.restrict(entries), naming).activity
        ),
        "latency": build_latency_sketches(
            period.restrict(TypedLogs(entries).timed_turns, "day")
        ),
    }
    return {
        name: upsert_summaries(df, f"{path}/{name}") for name, df in summaries.items()
    }
