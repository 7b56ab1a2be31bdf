"""Publish the dashboard views to the catalog for SQL clients and reporting tools."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.operators import (
    agents,
    content,
    conversations,
    grounding,
    latency,
    safety,
    usage,
)
from askledger.operators.typed_logs import TypedLogs
from askledger.periods import DEFAULT_WINDOW_DAYS, Period, as_utc
from askledger.plans.typed_tables import typed_tables
from askledger.plans.view_sql import (
    ACTIVITY_SUBSETS,
    LABEL_VIEW_SQL,
    LOG_VIEW_SQL,
    SHARED_VIEWS,
    TEXT_SUBSETS,
    Family,
    build_parsed_families,
    with_family_ctes,
)
from askledger.schemas import LOG_DATE_COLUMN
from askledger.sources.scratch import held
from askledger.sources.tables import ARCHIVE_TABLE, LABELS_TABLE, Table
from askledger.vocabulary import DEFAULT_NAMING, LogNaming

LOG_VIEWS: dict[str, Callable[[TypedLogs], DataFrame]] = {
    "daily_queries": lambda logs: usage.daily_queries(logs.activity),
    "daily_queries_by_method": lambda logs: usage.daily_queries_by_method(
        logs.activity
    ),
    "daily_agent_calls": lambda logs: usage.daily_agent_calls(logs.activity),
    "queries_per_user": lambda logs: usage.queries_per_user(logs.activity),
    "daily_active_users": lambda logs: usage.daily_active_users(logs.activity),
    "daily_failure_rate": lambda logs: usage.daily_failure_rate(logs.api_calls),
    "answer_state_daily": lambda logs: usage.answer_state_daily(logs.activity),
    "hourly_heatmap": lambda logs: usage.hourly_heatmap(logs.activity),
    "user_activity_detail": lambda logs: conversations.activity_detail(logs.activity),
    "search_queries": lambda logs: conversations.search_queries(
        logs.activity_with_texts
    ),
    "user_questions": lambda logs: conversations.user_questions(
        logs.activity_with_texts
    ),
    "guardrail_block_daily": lambda logs: safety.block_daily(logs.user_inspections),
    "guardrail_threats_daily": lambda logs: safety.threats_daily(logs.user_findings),
    "guardrail_threats_long": lambda logs: safety.threats_long(logs.user_findings),
    "guardrail_by_client": lambda logs: safety.block_by_client(logs.user_inspections),
    "guardrail_verdict_daily": lambda logs: safety.verdict_daily(logs.user_inspections),
    "agent_usage_daily": lambda logs: agents.usage_daily(logs.activity),
    "agent_page_views": lambda logs: agents.page_views(logs.activity),
    "response_latency_daily": lambda logs: latency.response_latency_daily(
        logs.timed_turns
    ),
    "user_agent_trace": lambda logs: latency.user_latency_daily(
        logs.activity, logs.model_events
    ),
    "grounding_sources": lambda logs: grounding.cited_sources(logs.activity),
    "grounding_coverage_daily": lambda logs: grounding.coverage_daily(logs.activity),
}

LABEL_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "topic_distribution": lambda labels: content.label_distribution(labels, "topic"),
    "intent_distribution": lambda labels: content.label_distribution(labels, "intent"),
    "sentiment_daily": content.sentiment_daily,
}


def build_all_views(logs: TypedLogs, labels: DataFrame) -> dict[str, DataFrame]:
    """Return the 25 metric views as DataFrames, keyed by view name."""
    log_views = {name: build_view(logs) for name, build_view in LOG_VIEWS.items()}
    return log_views | {
        name: build_view(labels) for name, build_view in LABEL_VIEWS.items()
    }


def publish_views(
    spark: SparkSession,
    archive_path: str,
    labels_path: str | None = None,
    as_of: datetime | None = None,
    window_days: int = DEFAULT_WINDOW_DAYS,
    naming: LogNaming = DEFAULT_NAMING,
    typed_path: str | None = None,
    database: str | None = None,
) -> list[str]:
    """Create or replace the views in a catalog database and return their names.

    `log_source_all` covers the full archive, which is created if missing. `log_source` covers the
    last `window_days` (0 for all), so a chart without a date filter does not scan years of data.
    `LOG_VIEWS` read from `log_source`. `LABEL_VIEWS` read all labels and are only published if the
    label table exists.

    The views are visible to every session that shares the catalog. They are not materialized and
    list their files on every read, so they reflect later changes from any writer, and a filter on
    `day` prunes files. The window is relative to query time unless pinned by `as_of` or
    `set_read_time`. If `typed_path` is set, the views read the typed tables at that path instead of
    parsing payloads.
    """
    Period.window(as_of, window_days)
    archive = Table(spark, archive_path, ARCHIVE_TABLE)
    archive.create()
    is_partitioned = archive.folder_column is not None
    day_expr = (
        f"timestamp({LOG_DATE_COLUMN})"
        if is_partitioned
        else "date_trunc('day', timestamp)"
    )
    families, shared_views = build_parsed_families(naming, day_expr), SHARED_VIEWS
    if typed_path:
        families |= _build_typed_families(spark, typed_path, window_days)
        shared_views = ("parsed_events",)
    statements = {
        "log_source_all": _table_sql(archive),
        "log_source": f"SELECT * FROM log_source_all WHERE {_window_filter_sql(window_days, is_partitioned)}",
        **{name: families[name].select() for name in shared_views},
        **{
            name: with_family_ctes(statement, families)
            for name, statement in LOG_VIEW_SQL.items()
        },
    }
    labels = Table(spark, labels_path, LABELS_TABLE) if labels_path else None
    if labels and labels.exists:
        statements |= {"label_source": _table_sql(labels), **LABEL_VIEW_SQL}

    set_read_time(spark, as_of, database)
    view_session = create_view_session(spark, database)
    for name, statement in statements.items():
        _create_view_if_changed(view_session, name, statement)
    for name in {"label_source", *LABEL_VIEWS, *SHARED_VIEWS} - statements.keys():
        view_session.sql(f"DROP VIEW IF EXISTS {name}")
    return [
        "log_source_all",
        "log_source",
        *LOG_VIEWS,
        *filter(statements.get, LABEL_VIEWS),
    ]


def set_read_time(
    spark: SparkSession, as_of: datetime | None, database: str | None = None
) -> None:
    """Pin the reference time for a database's windowed views; None uses the query time."""
    time_expr = (
        f"TIMESTAMP '{as_utc(as_of).isoformat()}'" if as_of else "current_timestamp()"
    )
    _create_view_if_changed(
        create_view_session(spark, database),
        "dashboard_clock",
        f"SELECT {time_expr} AS read_time",
    )


def _create_view_if_changed(session: SparkSession, name: str, statement: str) -> None:
    """Create or replace a view only if it is new or changed, to avoid a needless file listing."""
    digest = sha256(statement.encode()).hexdigest()
    catalog = session.catalog
    if not catalog.tableExists(name) or catalog.getTable(name).description != digest:
        session.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{digest}' AS {statement}")


def create_view_session(
    spark: SparkSession, database: str | None = None
) -> SparkSession:
    """Create a session configured for a database's views.

    The session uses UTC because a view retains the time zone it was created in. Partition
    discovery runs one task per core instead of one per daily partition.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)
    session.catalog.setCurrentDatabase(database or spark.catalog.currentDatabase())
    return session


def _table_sql(table: Table) -> str:
    columns = table.spec.schema.fieldNames()
    if table.folder_column and not table.spec.monthly:
        columns.append(f"date({table.folder_column}) AS {LOG_DATE_COLUMN}")
    return f"SELECT {', '.join(columns)} FROM parquet.`{table.root.uri().replace('`', '``')}`"


def _window_filter_sql(days: int, is_partitioned: bool) -> str:
    if not days:
        return "true"
    start = f"(SELECT read_time FROM dashboard_clock) - INTERVAL {days} DAYS"
    return (
        f"timestamp >= {start}"
        + f" AND {LOG_DATE_COLUMN} >= date({start})" * is_partitioned
    )


def _build_typed_families(
    spark: SparkSession, path: str, window_days: int
) -> dict[str, Family]:
    def build_family(table: Table, condition: str) -> Family:
        table.create()
        from_clause = f"({_table_sql(table)}) WHERE {condition} AND {_window_filter_sql(window_days, True)}"
        stored_columns = {name: name for name in table.spec.schema.names}
        return Family(
            from_clause, stored_columns | {"day": f"timestamp({LOG_DATE_COLUMN})"}
        )

    tables = typed_tables(spark, path)
    calls = build_family(tables["activity"], "true")
    inspections = build_family(tables["inspections"], "user_traffic")
    return {
        **dict.fromkeys(
            ["log_calls", "log_activity", *ACTIVITY_SUBSETS, *TEXT_SUBSETS], calls
        ),
        **dict.fromkeys(["log_inspections", "log_findings"], inspections),
    }


@contextmanager
def parsed_once(spark: SparkSession, database: str | None = None) -> Iterator[None]:
    """Cache a database's shared views so that dependent views reuse their scans and parsing.

    Until the context exits, those views return the data as of entry, in every session of this
    application. Reading a single view is cheaper without caching.
    """
    prefix = f"{database}." if database else ""
    with ExitStack() as stack:
        for name in SHARED_VIEWS:
            if spark.catalog.tableExists(prefix + name):
                stack.enter_context(held(spark.table(prefix + name)))
        yield


def view_row_counts(
    spark: SparkSession, names: Iterable[str], database: str | None = None
) -> DataFrame:
    """Return `(view_name, row_count)` to verify a deployment, using SQL as a reporting tool would.

    All views are counted in a single aggregation to avoid an extra stage and shuffle per view.
    """
    prefix, names = f"{database}." if database else "", list(names)
    selects = (
        f"SELECT {i} AS number FROM {prefix}{name}" for i, name in enumerate(names)
    )
    count_exprs = (
        F.count_if(F.col("number") == i).alias(name) for i, name in enumerate(names)
    )
    wide_counts = spark.sql(" UNION ALL ".join(selects)).agg(*count_exprs)
    return wide_counts.unpivot([], None, "view_name", "row_count")
