"""A wrapper around log entries that exposes typed views of each log family."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from askledger.operators import activity, families, inspections, questions, traces
from askledger.operators.activity import PAYLOAD_COLUMNS, TEXT_COLUMNS
from askledger.vocabulary import DEFAULT_NAMING, LogNaming


class TypedLogs:
    """Lazy typed views of `entries`. Each view is the input to one group of operators."""

    def __init__(self, entries: DataFrame, naming: LogNaming = DEFAULT_NAMING) -> None:
        self.entries = entries
        self.naming = naming

    def using(self, **overrides: DataFrame) -> TypedLogs:
        """Return a copy with the named views replaced by already parsed DataFrames."""
        copy = TypedLogs(self.entries, self.naming)
        vars(copy).update(vars(self) | overrides)
        return copy

    @cached_property
    def api_calls(self) -> DataFrame:
        return activity.api_calls(self.entries, self.naming)

    @cached_property
    def activity(self) -> DataFrame:
        """Parsed API calls without the text columns, which add the most query planning time."""
        columns = [name for name in PAYLOAD_COLUMNS if name not in TEXT_COLUMNS]
        return activity.parse_activity(self.entries, self.naming, columns)

    @cached_property
    def activity_with_texts(self) -> DataFrame:
        return activity.parse_activity(self.entries, self.naming)

    @cached_property
    def questions(self) -> DataFrame:
        return questions.extract_unmasked_questions(self.entries, self.naming)

    @cached_property
    def inspections(self) -> DataFrame:
        return inspections.parse_inspections(self.entries, self.naming)

    @cached_property
    def user_inspections(self) -> DataFrame:
        return self.inspections.where("user_traffic")

    @cached_property
    def findings(self) -> DataFrame:
        return inspections.findings(self.entries, self.naming)

    @cached_property
    def user_findings(self) -> DataFrame:
        return self.findings.where("user_traffic")

    @cached_property
    def turn_events(self) -> DataFrame:
        return traces.turn_events(self.entries)

    @cached_property
    def model_events(self) -> DataFrame:
        return traces.model_events(self.entries)

    @cached_property
    def timed_turns(self) -> DataFrame:
        return traces.timed_turns(self.turn_events)

    @cached_property
    def api_errors(self) -> DataFrame:
        return families.api_errors(self.entries, self.naming)
