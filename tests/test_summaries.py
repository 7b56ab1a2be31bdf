"""Compare estimates from the daily sketches with exact results."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from askledger.operators import summaries
from askledger.periods import Period
from askledger.plans.archiving import archive_logs
from askledger.plans.summaries import upsert_summaries, summarise_days
from askledger.queries.latency import period_latency_percentiles
from askledger.queries.sql import build_query_sql
from askledger.queries.usage import rolling_unique_users
from tests.builders import create_df_from_columns
from tests.comparison import assert_rows_equal, collect_rows, run_sql
from tests.two_days import MON, TUE


def day(number):
    return MON + timedelta(days=int(number))


def assert_percentiles(latencies_ms, response_count, *estimates):
    """Assert that the count is exact and the p50 and p95 estimates are within 2% rank error."""
    sorted_ms = sorted(latencies_ms)
    assert response_count == len(sorted_ms)
    for quantile, estimate_seconds in zip((0.5, 0.95), estimates):
        min_rank = max(math.floor((quantile - 0.02) * response_count), 1)
        max_rank = min(math.ceil((quantile + 0.02) * response_count), response_count)
        assert (
            sorted_ms[min_rank - 1] / 1000
            <= estimate_seconds
            <= sorted_ms[max_rank - 1] / 1000
        )


def test_merged_latency_sketches_weight_days_by_volume(spark, tmp_path):
    rng = np.random.default_rng(3)
    days = np.repeat([0, 6, 7], [60_000, 500, 1])
    latencies_ms = (rng.lognormal(7, 1, len(days)) * (1 + days)).astype("int64")
    turns_df = create_df_from_columns(
        spark, day=list(map(day, days)), latency_ms=latencies_ms
    )
    sketches_df = upsert_summaries(
        summaries.build_latency_sketches(turns_df), str(tmp_path / "latency")
    )

    latencies_by_period = {
        "2024-01-01": latencies_ms[days < 7],
        "2024-01-08": latencies_ms[days == 7],
        "all": latencies_ms,
    }
    weekly_stats = {
        period: stats
        for period, *stats in collect_rows(
            summaries.estimate_weekly_latency(sketches_df)
        )
    }
    assert weekly_stats.keys() == latencies_by_period.keys()
    for period, latencies in latencies_by_period.items():
        assert_percentiles(latencies, *weekly_stats[period])
    weekend = Period.of_days(date(2024, 1, 6), date(2024, 1, 8))
    assert_percentiles(
        latencies_ms[days > 0],
        *collect_rows(summaries.estimate_period_latency(sketches_df, weekend))[0],
    )
    assert_rows_equal(
        summaries.estimate_period_latency(sketches_df, Period(end=MON)),
        [(0, None, None)],
    )
    assert sketches_df.where("length(latencies) > 64000").isEmpty()


def test_rolling_user_counts_deduplicate_across_days(spark, tmp_path):
    rng = np.random.default_rng(5)
    visits = [
        (d, f"u{n}") for d in (0, 1, 27, 28) for n in rng.integers(0, 40_000, 20_000)
    ]
    visits += [(70, None), (100, ""), (100, None)]
    activity_df = create_df_from_columns(
        spark,
        day=[day(offset) for offset, _ in visits],
        user_id=[user for _, user in visits],
        method=["Search"] * len(visits),
    )
    sketches_df = upsert_summaries(
        summaries.build_user_sketches(activity_df), str(tmp_path / "users")
    )
    rolling_counts = collect_rows(summaries.estimate_rolling_users(sketches_df))
    assert len(rolling_counts) == 6
    for window_end, queries, users, user_days in rolling_counts:
        window_visits = [
            visit for visit in visits if 0 <= (window_end - MON).days - visit[0] < 28
        ]
        distinct_user_days = {visit for visit in window_visits if visit[1] is not None}
        assert queries == len(window_visits)
        assert users == pytest.approx(
            len({user for _, user in distinct_user_days}), rel=0.03
        )
        assert user_days == pytest.approx(len(distinct_user_days), rel=0.03)
    assert_rows_equal(
        summaries.estimate_period_users(sketches_df, Period(start=day(60))), [(3, 1, 1)]
    )
    assert_rows_equal(
        summaries.estimate_period_users(sketches_df, Period(end=MON)), [(0, 0, 0)]
    )


def test_summary_upsert_replaces_only_recomputed_day(spark, two_days, tmp_path):
    path = str(tmp_path / "users")
    upsert_summaries(summaries.build_user_sketches(two_days.activity), path)
    updates_df = summaries.build_user_sketches(
        two_days.activity.where("user_id = 'u1'")
    )
    assert_rows_equal(
        upsert_summaries(updates_df, path).select("day", "queries"),
        [(MON, 2), (TUE, 1)],
    )


def test_nightly_run_includes_turns_started_on_previous_day(
    spark, two_days, archive, tmp_path
):
    archive_logs(two_days.entries, archive)
    sketches = summarise_days(
        spark, archive, TUE.date(), TUE.date(), str(tmp_path / "sketches")
    )
    assert_rows_equal(
        summaries.estimate_period_latency(sketches["latency"], Period()),
        [(1, 4.0, 4.0)],
    )
    assert_rows_equal(
        summaries.estimate_period_users(sketches["users"], Period()), [(1, 0, 0)]
    )


def test_snapshot_percentiles_are_within_tolerance(spark, snapshot):
    turns = collect_rows(
        run_sql(build_query_sql("ranked_latencies"), snapshot).select(
            ["day", "latency_ms"]
        )
    )
    latencies_by_period = {}
    for turn_day, latency_ms in turns:
        for period in (
            str(turn_day.date() - timedelta(days=turn_day.weekday())),
            "all",
        ):
            latencies_by_period.setdefault(period, []).append(latency_ms)
    result = collect_rows(period_latency_percentiles(spark, snapshot))
    assert sorted(period for period, *_ in result) == sorted(latencies_by_period)
    for period, *stats in result:
        assert_percentiles(latencies_by_period[period], *stats)


def test_snapshot_user_counts_are_within_tolerance(spark, snapshot):
    exact_rows = sorted(
        collect_rows(run_sql(build_query_sql("exact_rolling_users"), snapshot))
    )
    estimated_rows = sorted(collect_rows(rolling_unique_users(spark, snapshot)))
    for estimated, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)
