"""Tests for suspicious account detection, using synthetic normal and suspicious accounts."""

import random
from datetime import timedelta

from askledger.operators.accounts import account_profiles, flag_suspicious_accounts
from askledger.operators.activity import parse_activity
from askledger.periods import Period
from askledger.queries.usage import suspicious_user_detection
from tests.builders import create_logs_df, search, write_parquet_file
from tests.comparison import assert_rows_equal
from tests.two_days import MON, NOON


def test_account_profiles_match_expected_metrics(spark):
    entries = [
        search("2024-01-01 00:00:00", trace="t1"),
        search("2024-01-01 00:00:00", trace="t1", severity="ERROR"),
        search("2024-01-01 12:00:00", trace="t2"),
        search("2024-01-02 00:00:00"),
        search(NOON, user="<elided>"),
        search(NOON, user=None),
    ]
    profiles = account_profiles(parse_activity(create_logs_df(spark, entries)))
    assert_rows_equal(profiles, [("ann", 4, 1, 3, 2, 1.5, 0.5, 1.0)])


def test_flags_each_bot_pattern_but_not_heavy_users(spark):
    rng = random.Random(11)

    def random_office_time():
        return MON + timedelta(days=rng.randrange(20), hours=rng.uniform(9, 18))

    def make_searches(
        user, count, timestamp_fn=random_office_time, error_rate=0.04, trace=None
    ):
        return [
            search(
                timestamp_fn(),
                user=user,
                trace=trace or f"{user}-{i}",
                severity="ERROR" if rng.random() < error_rate else "INFO",
            )
            for i in range(count)
        ]

    entries = [
        *(entry for i in range(40) for entry in make_searches(f"person{i}", 30)),
        *make_searches("keen", 2500),
        *make_searches(
            "night shift", 300, lambda: random_office_time() + timedelta(hours=12)
        ),
        *make_searches("unlucky newcomer", 3, error_rate=1),
        *make_searches("<elided>", 200, trace="shared"),
        *make_searches("batch", 60, trace="one"),
        *make_searches(
            "flood", 80, lambda: MON + timedelta(seconds=rng.uniform(0, 59))
        ),
        *make_searches("poller", 600, lambda: MON + timedelta(days=rng.uniform(0, 20))),
        *make_searches("timer", 150, lambda: random_office_time().replace(second=0)),
        *make_searches("prober", 80, error_rate=0.7),
        *make_searches("brief prober", 19, error_rate=1),
    ]
    profiles = account_profiles(parse_activity(create_logs_df(spark, entries)))
    assert_rows_equal(
        flag_suspicious_accounts(profiles).select("user_id", "reasons"),
        [
            ("batch", "reused_trace"),
            ("flood", "bursts"),
            ("poller", "never_rests"),
            ("timer", "clockwork"),
            ("prober", "failing"),
            ("brief prober", "failing"),
        ],
    )


def test_detection_includes_accounts_before_window_by_default(spark, tmp_path):
    entries = [search("2020-01-01", user="long gone", trace="one") for _ in range(12)]
    write_parquet_file(tmp_path / "log_archive.parquet", entries)
    assert_rows_equal(
        suspicious_user_detection(spark, str(tmp_path)).select("user_id"),
        [("long gone",)],
    )
    assert suspicious_user_detection(spark, str(tmp_path), Period(start=MON)).isEmpty()


def test_flags_only_batch_account_in_snapshot(spark, snapshot):
    flagged_df = suspicious_user_detection(spark, snapshot).select("user_id", "reasons")
    assert_rows_equal(flagged_df, [("svc-batch@corp.example", "reused_trace")])
