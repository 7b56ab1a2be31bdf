"""Label questions with a language model and maintain the integrity of the label table.

Model calls cost money and a run can take hours, so already labelled questions are filtered out
before inference, and existing labels are checked again when the replies are written.
"""

import math
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.ratios import total
from askledger.models.generation import (
    DEFAULT_OPTIONS,
    GenerationOptions,
    LanguageModel,
    generate_replies,
)
from askledger.operators.families import in_log
from askledger.operators.label_audits import deduplicate_and_audit_labels
from askledger.operators.questions import (
    MAX_QUESTION_CHARS,
    build_prompts,
    select_label_columns,
    parse_replies,
    pending_questions,
    extract_unmasked_questions,
    find_unlabelled_timestamps,
)
from askledger.operators.reshaping import first_per_key
from askledger.periods import ALL_TIME, Period
from askledger.schemas import LABEL_SCHEMA
from askledger.sources.merge import insert_missing
from askledger.sources.scratch import in_parts, staging
from askledger.sources.tables import LABELS_TABLE, Table
from askledger.vocabulary import DEFAULT_NAMING, LogNaming

# Every commit lists the table's files, so coalesce each batch to avoid one small file per task.
LABELS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Labeller:
    """A language model and its inference settings.

    Spark sizes tasks by bytes, but prompts are small and slow to process. They are repartitioned
    across `tasks`, by default one per core; set it according to the model's rate limit.
    Labels are committed in batches of about `questions_per_task` questions per task.
    """

    model: LanguageModel
    options: GenerationOptions = DEFAULT_OPTIONS
    max_question_chars: int | None = MAX_QUESTION_CHARS
    tasks: int | None = None
    questions_per_task: int = 2000

    def task_count(self, spark: SparkSession) -> int:
        return self.tasks or spark.sparkContext.defaultParallelism

    def label(self, pending_df: DataFrame) -> DataFrame:
        """Return labels for `pending_questions`. Each action on the result calls the model again."""
        prompts = build_prompts(pending_df, self.max_question_chars).select(
            "timestamp", "prompt"
        )
        prompts = prompts.repartition(
            self.task_count(pending_df.sparkSession), "timestamp"
        )
        return select_label_columns(
            parse_replies(generate_replies(prompts, self.model, self.options))
        )


def label_questions(
    logs: DataFrame,
    labels_path: str,
    labeller: Labeller,
    naming: LogNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Label the unlabelled questions in `logs` and return the inserted rows.

    The table is created if absent. An unparseable reply is stored as three nulls, so no question
    is paid for twice. Labels are committed in batches, so a failed run loses only the replies
    of the current batch. Each batch is deduplicated only against the files that concurrent
    writers have added since the run began.
    """
    spark, inserted_batches = logs.sparkSession, []
    table = Table(spark, labels_path, LABELS_TABLE)
    table.check_writable(LABEL_SCHEMA)
    period = Period.covering(logs.where(in_log(naming.activity_log)))
    logs = period.restrict(logs)
    labels = period.restrict(table.read(period))
    checked_files = set(labels.inputFiles())
    with (
        staging(
            find_unlabelled_timestamps(logs, labels, naming)
        ) as unlabelled_timestamps,
        staging(pending_questions(logs, unlabelled_timestamps, naming)) as pending_df,
    ):
        batch_size = labeller.task_count(spark) * labeller.questions_per_task
        num_batches = math.ceil(pending_df.count() / batch_size)
        batch_id = F.pmod(F.xxhash64("timestamp"), F.lit(num_batches))
        with (
            in_parts(pending_df, batch_id)
            if num_batches > 1
            else nullcontext([pending_df])
        ) as batches:
            for batch in batches:
                # The table is locked only while writing the replies, not during inference.
                with staging(labeller.label(batch)) as labelled_df:
                    new_labels = labelled_df.coalesce(
                        math.ceil(batch_size / LABELS_PER_FILE)
                    )
                    inserted_batches.append(
                        insert_missing(
                            table, new_labels, ["timestamp"], period, checked_files
                        )
                    )
                checked_files.update(inserted_batches[-1].inputFiles())
    files = [file for batch in inserted_batches for file in batch.inputFiles()]
    return table.read_files(files) if files else inserted_batches[0]


def commit_replies(
    replies: DataFrame, labels_path: str, period: Period = ALL_TIME
) -> None:
    """Parse one run's raw `(timestamp, reply)` rows and insert labels for unlabelled timestamps.

    Deduplication keeps the smallest reply per timestamp, so reruns are deterministic. Existing
    labels are looked up only within `period`, which must cover all replies.
    """
    deduplicated_df = first_per_key(replies, ["timestamp"], [F.asc_nulls_last("reply")])
    table = Table(replies.sparkSession, labels_path, LABELS_TABLE)
    insert_missing(
        table,
        select_label_columns(parse_replies(deduplicated_df)),
        ["timestamp"],
        period,
    )


def commit_runs(replies: DataFrame, labels_path: str) -> None:
    """Commit the replies of overlapping runs sequentially, so lower `run_id`s take precedence."""
    with in_parts(
        replies.select("run_id", "timestamp", "reply"), F.col("run_id")
    ) as runs:
        for run_df in runs:
            commit_replies(run_df, labels_path, Period.covering(run_df))


@dataclass(frozen=True)
class RepairReport:
    """Counts of label rows that a repair kept, removed as orphans and removed as duplicates."""

    kept: int
    orphaned: int
    doubled: int


def repair_labels(
    logs: DataFrame, labels_path: str, naming: LogNaming = DEFAULT_NAMING
) -> RepairReport:
    """Deduplicate labels to one row per question and remove orphaned labels.

    `logs` must cover the full history of the labels: pass the archive together with the live logs.
    """
    table = Table(logs.sparkSession, labels_path, LABELS_TABLE)
    questions = extract_unmasked_questions(logs, naming)
    is_orphan = F.col("orphan")
    copies = F.col("copies")
    with (
        table.locked(),
        staging(deduplicate_and_audit_labels(table.read(), questions)) as audited_df,
    ):
        [counts] = audited_df.agg(
            F.count_if(~is_orphan),
            total(F.when(is_orphan, copies)),
            total(F.when(~is_orphan, copies - 1)),
        ).collect()
        report = RepairReport(*counts)
        if report.orphaned or report.doubled:
            table.replace(audited_df.where(~is_orphan).select(LABEL_SCHEMA.names))
    return report
