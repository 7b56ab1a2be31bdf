"""An offline, keyword-based language model stub for dry-running the labelling jobs at no cost."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from askledger.models.generation import GenerationOptions, register_module_by_value
from askledger.operators.questions import LABELLING_INSTRUCTION

register_module_by_value(__name__)

# Limit the number of rules, since they are serialized with every task.
MAX_RULES = 100_000


@dataclass(frozen=True)
class CueModel:
    """Replies using the first `(keyword, reply)` rule whose keyword occurs in the question."""

    rules: tuple[tuple[str, str | None], ...]

    @classmethod
    def from_rules(cls, rules: DataFrame) -> CueModel:
        """Build the model from `(rule_id, cue, reply)` rows; lower ids take precedence."""
        rows = rules.orderBy("rule_id").select("cue", "reply").take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(f"a cue model holds at most {MAX_RULES} rules")
        return cls(tuple((row.cue, row.reply) for row in rows))

    def complete(
        self, prompts: Sequence[str], options: GenerationOptions
    ) -> list[str | None]:
        return [
            self._reply_to(prompt.removeprefix(LABELLING_INSTRUCTION))
            for prompt in prompts
        ]

    def _reply_to(self, question: str) -> str | None:
        return next(
            (reply for keyword, reply in self.rules if keyword in question), None
        )
