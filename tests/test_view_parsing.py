"""Tests that published views prefilter payloads before parsing. All test data is synthetic."""

from askledger.operators.typed_logs import TypedLogs
from askledger.plans.views import LOG_VIEWS, publish_views
from askledger.sources.tables import ARCHIVE_TABLE, Table
from tests.builders import (
    make_inspection,
    create_logs_df,
    make_page_view,
    reply,
    search,
    make_turn,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.two_days import MON

SEARCH_TERMS_BY_VIEW = {
    "daily_queries": "Search",
    "search_queries": "Search",
    "daily_agent_calls": "StreamAssist",
    "agent_page_views": "WriteUserEvent",
    "agent_usage_daily": "agentSpecs",
    "grounding_sources": "references",
    "guardrail_threats_daily": "MATCH_FOUND",
}


def respelled(entry):
    """Return an equivalent entry with compact label JSON and a Unicode escape in each search term."""
    payload = entry["json_payload"]
    for term in SEARCH_TERMS_BY_VIEW.values():
        payload = payload.replace(f'"{term}"', f'"\\u{ord(term[0]):04x}{term[1:]}"')
    return entry | {
        "json_payload": payload,
        "labels": entry.get("labels", "{}").replace(" ", ""),
    }


def test_views_prefilter_payloads_without_dropping_escaped_terms(
    spark, archive, capsys
):
    entries = [
        search(MON, "StreamAssist"),
        make_turn(
            MON,
            "Search",
            agents=["a"],
            replies=[reply("yes", citations=[{"domain": "wiki"}])],
        ),
        make_page_view(MON, "a"),
        make_inspection(MON, threats=["csam"]),
        make_inspection("2024-01-02"),
    ]
    logs_df = create_logs_df(spark, [*entries, *map(respelled, entries)])
    Table(spark, archive, ARCHIVE_TABLE).append(logs_df)
    publish_views(spark, archive, window_days=0)
    for name, term in SEARCH_TERMS_BY_VIEW.items():
        spark.table(name).explain()
        assert f', "{term}")' in capsys.readouterr().out, name
        assert_rows_equal(
            spark.table(name), collect_rows(LOG_VIEWS[name](TypedLogs(logs_df)))
        )


def test_labels_with_duplicate_keys_are_treated_as_malformed(spark, archive):
    valid_entry = respelled(make_inspection(MON))
    # Intentionally malformed: the key "a" is duplicated.
    malformed_entry = valid_entry | {
        "labels": valid_entry["labels"].replace("{", '{"a":"1","a":"2",')
    }
    Table(spark, archive, ARCHIVE_TABLE).append(
        create_logs_df(spark, [valid_entry, malformed_entry])
    )
    publish_views(spark, archive, window_days=0)
    assert_rows_equal(spark.table("guardrail_block_daily").select("inspected"), [(1,)])
