"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from askledger.models.cue_model import CueModel
from askledger.models.generation import DEFAULT_OPTIONS, GenerationOptions
from askledger.models.hosted_model import HostedModel
from askledger.operators.questions import MAX_QUESTION_CHARS, extract_unmasked_questions
from askledger.operators.summaries import estimate_weekly_latency
from askledger.periods import DEFAULT_WINDOW_DAYS, Period
from askledger.plans import archiving, labelling, maintenance
from askledger.plans.dashboard import DashboardSettings, refresh_dashboard
from askledger.plans.erasure import erase_users
from askledger.plans.exports import export_conversations, export_masked_activity
from askledger.plans.summaries import summarise_days
from askledger.plans.training import train_classifiers
from askledger.plans.views import publish_views, create_view_session
from askledger.queries.catalog import all_queries
from askledger.schemas import (
    APP_SETTINGS_SCHEMA,
    LABEL_FIELDS,
    LOG_DATE_COLUMN,
    MODEL_RULE_SCHEMA,
)
from askledger.session import session_builder
from askledger.sources.logs import (
    read_archive,
    read_labels,
    read_logs,
    stream_archive,
    stream_logs,
)
from askledger.sources.scratch import scratch_database
from askledger.streaming.archiving import start_archiving
from askledger.streaming.guardrail import start_guardrail_counts
from askledger.streaming.ingest import start_file_ingest
from askledger.streaming.labelling import start_labelling
from askledger.streaming.latency import compact_trace_latency, start_trace_latency
from askledger.streaming.typed_tables import start_typed_tables
from askledger.streaming.usage import start_daily_usage
from askledger.vocabulary import DEFAULT_NAMING, LogNaming

Command = Callable[[SparkSession, Namespace], None]

_CLI_OPTIONS = {
    "logs": {"help": "raw logs: files, or the name of a catalog table"},
    "archive": {"help": "folder of the archive"},
    "labels": {"help": "folder of the label table"},
    "table": {"help": "folder of the table"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "files": {"help": "folder of exported JSON-lines files"},
    "quarantine": {"help": "folder of the table for rejected lines"},
    "app_settings": {"help": "Parquet table of each app's logging settings"},
    "first_day": {"type": date.fromisoformat, "help": "first UTC day, as 2024-03-01"},
    "last_day": {"type": date.fromisoformat, "help": "last UTC day, included"},
    "hold_out_from": {
        "type": datetime.fromisoformat,
        "help": "later questions are the test set",
    },
    "models": {"help": "new folder for the trained models"},
    "figures": {"help": "folder of the table that keeps the expired days' figures"},
    "days": {"type": int, "help": "how many days of logs to keep"},
    "users": {"nargs": "+", "help": "the users, spelled exactly as in the logs"},
    "statement": {"help": "SQL over the published views"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "see `askledger list`",
    },
    "data_dir": {"help": "folder of a snapshot's tables"},
    "--labels": {"help": "folder of the label table"},
    "--typed": {
        "help": "folder of the typed tables, to read instead of parsing payloads"
    },
    "--format": {"default": "parquet", "help": "parquet (default), orc, json or table"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to act as of; default: now",
    },
    "--window-days": {
        "type": int,
        "default": DEFAULT_WINDOW_DAYS,
        "help": "0 is unbounded",
    },
    "--lookback-hours": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "default": archiving.DEFAULT_LOOKBACK,
        "dest": "lookback",
        "help": "how late an entry may be and still get archived",
    },
    "--every-minutes": {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "dest": "every",
        "help": "keep running at this interval; default: stop when caught up",
    },
    "--distrust-future": {
        "action": "store_true",
        "help": "do not let an entry dated in the future move the lookback",
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "--no-archiving": {
        "action": "store_false",
        "dest": "archiving",
        "help": "skip archiving",
    },
    "--model-url": {"help": "chat-completions endpoint of a hosted model"},
    "--model-name": {"help": "the model to ask for at that endpoint"},
    "--key-variable": {
        "help": "the executors' environment variable that holds the API key"
    },
    "--model-rules": {
        "help": "Parquet table of cue rules, to use instead of a hosted model"
    },
    "--model-tasks": {"type": int, "help": "how many tasks call the model at once"},
    "--questions-per-task": {
        "type": int,
        "default": labelling.Labeller.questions_per_task,
        "help": "store the labels each time every task has asked this many questions",
    },
    "--question-chars": {
        "type": int,
        "default": MAX_QUESTION_CHARS,
        "help": "how much of a question the model is shown; 0 is all of it",
    },
    "--reply-tokens": {
        "type": int,
        "default": DEFAULT_OPTIONS.max_output_tokens,
        "help": "how long a reply of the model may be",
    },
    "--database": {
        "help": "the catalog's database for the views; default: the current one"
    },
    "--file-megabytes": {
        "type": float,
        "default": 128,
        "help": "the file size to aim for",
    },
    "--naming": {
        "type": lambda text: LogNaming(**json.loads(text)),
        "default": DEFAULT_NAMING,
        "help": "JSON object of the log and client names that differ from the defaults",
    },
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
}
_MODEL_OPTIONS = (
    "--model-url --model-name --key-variable --model-rules --model-tasks --questions-per-task "
    "--question-chars --reply-tokens"
)
_OUTPUT_OPTIONS = "--output --rows"
_STREAM_OPTIONS = "checkpoint --every-minutes"
_LOG_STREAM_OPTIONS = f"{_STREAM_OPTIONS} --format --files-per-batch"

_COMMANDS: dict[Command, list[str]] = {}


def _register_command(options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options.split()
        return handler

    return register


@_register_command(
    "logs archive --format --lookback-hours --as-of --distrust-future --naming"
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive new log entries and late arrivals within the lookback window."""
    logs = read_logs(spark, args.logs, args.format)
    archived_df = archiving.archive_logs(
        logs, args.archive, args.lookback, args.as_of, args.naming, args.distrust_future
    )
    print(f"archived {archived_df.count()} entries")


@_register_command(f"logs labels --format {_MODEL_OPTIONS} --naming")
def label(spark: SparkSession, args: Namespace) -> None:
    """Label the questions that have no label yet."""
    logs = read_logs(spark, args.logs, args.format)
    new_labels = labelling.label_questions(
        logs, args.labels, _build_labeller(spark, args), args.naming
    )
    print(f"labelled {new_labels.count()} questions")


@_register_command(
    "logs archive --labels --format --as-of --window-days --lookback-hours --no-archiving "
    f"--distrust-future --database {_MODEL_OPTIONS} --naming {_OUTPUT_OPTIONS}"
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Archive logs, label questions if a model is configured, and report daily KPIs."""
    has_model = bool(args.model_url or args.model_rules)
    settings = DashboardSettings(
        archive_path=args.archive,
        labels_path=args.labels,
        as_of=args.as_of,
        window_days=args.window_days,
        lookback=args.lookback,
        archiving=args.archiving,
        labelling=has_model,
        labeller=_build_labeller(spark, args) if has_model else None,
        naming=args.naming,
        distrust_future=args.distrust_future,
        database=args.database,
    )
    _write_or_show(
        refresh_dashboard(read_logs(spark, args.logs, args.format), settings), args
    )


@_register_command("archive --labels --typed --as-of --window-days --naming --database")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard views to the catalog for all sessions that share it."""
    print(f"published {len(_publish(spark, args, args.database))} views")


@_register_command(
    f"archive statement --labels --typed --as-of --window-days --naming {_OUTPUT_OPTIONS}"
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against a copy of the dashboard views in a scratch database."""
    with scratch_database(spark) as database:
        _publish(spark, args, database)
        _write_or_show(create_view_session(spark, database).sql(args.statement), args)


@_register_command(f"name data_dir {_OUTPUT_OPTIONS}")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report or job on a snapshot without modifying it."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


@_register_command("archive first_day last_day table --naming")
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the questions and answers for a date range."""
    period = Period.of_days(args.first_day, args.last_day)
    exported_df = export_conversations(
        spark, args.archive, period, args.table, args.naming
    )
    print(f"exported {exported_df.count()} queries")


@_register_command("archive app_settings table --naming")
def mask(spark: SparkSession, args: Namespace) -> None:
    """Write a shareable copy of the activity, with user identities and text masked."""
    settings = spark.read.schema(APP_SETTINGS_SCHEMA).parquet(args.app_settings)
    masked_df = export_masked_activity(
        spark, args.archive, settings, args.table, naming=args.naming
    )
    print(f"wrote {masked_df.count()} calls")


@_register_command(f"archive first_day last_day table --naming {_OUTPUT_OPTIONS}")
def summarise(spark: SparkSession, args: Namespace) -> None:
    """Write user and latency sketches for a date range, and report weekly latency percentiles."""
    date_range = (args.first_day, args.last_day)
    sketches = summarise_days(spark, args.archive, *date_range, args.table, args.naming)
    _write_or_show(estimate_weekly_latency(sketches["latency"]).orderBy("period"), args)


@_register_command("archive labels hold_out_from models --naming --rows")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate topic, intent and sentiment classifiers using the stored labels."""
    questions = extract_unmasked_questions(
        read_archive(spark, args.archive), args.naming
    )
    labels = read_labels(spark, args.labels)
    evaluation = train_classifiers(
        questions, labels, LABEL_FIELDS, args.hold_out_from, args.models
    )
    evaluation.accuracy().show()
    evaluation.precision_and_recall().orderBy("stored", ascending=False).show(args.rows)


@_register_command("archive --naming")
def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete archived inspections that were not triggered by a user."""
    report = maintenance.purge_self_traffic(spark, args.archive, args.naming)
    report.groupBy().sum("kept", "removed").show()


@_register_command("archive")
def adopt(spark: SparkSession, args: Namespace) -> None:
    """Check that a Parquet table from another tool can be maintained as the archive."""
    print(f"adopted {len(maintenance.adopt_archive(spark, args.archive))} days")


@_register_command("archive first_day last_day --file-megabytes")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by frequent runs in a range of past archive partitions."""
    period = Period.of_days(args.first_day, args.last_day)
    target_bytes = int(args.file_megabytes * 2**20)
    for result in maintenance.compact_archive(
        spark, args.archive, period, target_bytes
    ):
        print(f"{result.day}: {result.files_before} files became {result.files_after}")


@_register_command("archive figures days --as-of --naming")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete archive partitions past the retention period, keeping their anonymous metrics."""
    retention_args = (timedelta(days=args.days), args.as_of)
    expired_days = maintenance.expire_archive(
        spark, args.archive, args.figures, *retention_args, args.naming
    )
    print(f"expired {len(expired_days)} days")


@_register_command("archive labels users --typed --naming")
def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the given users' archived calls, along with their trace events and labels."""
    report = erase_users(
        spark, args.archive, args.labels, args.users, args.naming, args.typed
    )
    report.groupBy("table_name").sum("kept", "removed").show()


@_register_command("logs archive labels --format --naming")
def repair(spark: SparkSession, args: Namespace) -> None:
    """Remove orphaned and duplicate rows from the label table."""
    archived_df = read_archive(spark, args.archive).drop(LOG_DATE_COLUMN)
    logs = archived_df.unionByName(
        read_logs(spark, args.logs, args.format), allowMissingColumns=True
    )
    print(labelling.repair_labels(logs, args.labels, args.naming))


@_register_command("table")
def compact_latency(spark: SparkSession, args: Namespace) -> None:
    """Drop superseded rows from the watch-latency output table."""
    print(f"kept {compact_trace_latency(spark, args.table)} traces")


@_register_command(f"files table quarantine {_STREAM_OPTIONS}")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load exported JSON-lines log files and quarantine invalid lines."""
    paths = (args.table, args.quarantine, args.checkpoint)
    start_file_ingest(spark, args.files, *paths, args.every).awaitTermination()


@_register_command(f"logs archive {_LOG_STREAM_OPTIONS} --naming")
def watch_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive log files as they arrive, with no cutoff for late entries."""
    logs = _read_log_stream(spark, args)
    start_archiving(
        logs, args.archive, args.checkpoint, args.every, args.naming
    ).awaitTermination()


@_register_command(f"logs labels {_LOG_STREAM_OPTIONS} {_MODEL_OPTIONS} --naming")
def watch_labels(spark: SparkSession, args: Namespace) -> None:
    """Label questions as they arrive."""
    logs = _read_log_stream(spark, args)
    labeller = _build_labeller(spark, args)
    stream = start_labelling(
        logs, args.labels, args.checkpoint, labeller, args.every, args.naming
    )
    stream.awaitTermination()


@_register_command(f"archive table {_STREAM_OPTIONS} --naming")
def watch_typed(spark: SparkSession, args: Namespace) -> None:
    """Parse archived entries once into typed tables, for `sql --typed` to read."""
    logs = stream_archive(spark, args.archive)
    stream = start_typed_tables(
        logs, args.table, args.checkpoint, args.every, args.naming
    )
    stream.awaitTermination()


@_register_command(f"archive table {_STREAM_OPTIONS} --naming")
def watch_usage(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update daily usage per app from the archive."""
    logs = stream_archive(spark, args.archive)
    start_daily_usage(
        logs, args.table, args.checkpoint, args.every, args.naming
    ).awaitTermination()


@_register_command(f"logs table {_LOG_STREAM_OPTIONS} --naming")
def watch_guardrail(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update hourly guardrail counts."""
    logs = _read_log_stream(spark, args)
    paths = (args.table, args.checkpoint)
    start_guardrail_counts(
        logs, *paths, args.every, naming=args.naming
    ).awaitTermination()


@_register_command(f"logs table {_LOG_STREAM_OPTIONS}")
def watch_latency(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the response latency of each turn."""
    logs = _read_log_stream(spark, args)
    start_trace_latency(
        logs, args.table, args.checkpoint, args.every
    ).awaitTermination()


def _publish(spark: SparkSession, args: Namespace, database: str | None) -> list[str]:
    window = (args.as_of, args.window_days)
    return publish_views(
        spark, args.archive, args.labels, *window, args.naming, args.typed, database
    )


def _read_log_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_logs(
        spark, args.logs, args.format, max_files_per_batch=args.files_per_batch
    )


def _build_labeller(spark: SparkSession, args: Namespace) -> labelling.Labeller:
    if args.model_rules:
        model = CueModel.from_rules(
            spark.read.schema(MODEL_RULE_SCHEMA).parquet(args.model_rules)
        )
    elif args.model_url and args.model_name:
        model = HostedModel(args.model_url, args.model_name, args.key_variable)
    else:
        raise SystemExit(
            "labelling needs --model-url with --model-name, or --model-rules"
        )
    options = GenerationOptions(max_output_tokens=args.reply_tokens)
    return labelling.Labeller(
        model,
        options,
        args.question_chars or None,
        args.model_tasks,
        args.questions_per_task,
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=80)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="askledger", description="Analytics for an AI assistant's logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named reports and jobs.").set_defaults(
        run=None
    )
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command using `spark`, defaulting to a session with the recommended settings."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("askledger").setLevel(logging.INFO)
    args.run(spark or session_builder().getOrCreate(), args)
