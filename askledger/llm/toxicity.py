"""Score toxicity by matching a weighted lexicon against normalized text with Aho-Corasick."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm.folding import TextNormalizer
from askledger.llm.frames import (
    wrap_passthrough,
    text_bytes,
    unwrap_passthrough,
    passthrough_schema,
)
from askledger.llm.texts import Texts, iter_blocks

# Matches get full weight up to this word count, then decay with the inverse square root of length.
FULL_WEIGHT_WORDS = 100

# Normalization uses dozens of bytes of memory per character, so keep blocks small.
NORMALIZATION_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus an allowlist of phrases within which matches are ignored.

    A term is a word or a phrase. A trailing `*` makes it a prefix match.
    Weights are log odds, and `base` is the log odds of a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    base: float = -4.0


# Common abusive English terms, as a default when no labelled data is available. In a short text,
# one mild term scores below the default threshold and two exceed it.
STARTER_LEXICON = Lexicon(
    {
        **dict.fromkeys(
            ["clown", "disgusting", "dumb", "fool", "garbage", "jerk"], 2.0
        ),
        **dict.fromkeys(
            ["loser", "pathetic", "shut up", "stupid", "trash", "worthless"], 2.0
        ),
        **dict.fromkeys(
            ["bastard*", "cretin*", "idiot*", "imbecile*", "moron*", "scum"], 4.0
        ),
        **dict.fromkeys(
            ["asshole*", "bitch*", "fuck*", "kill yourself", "piece of shit"], 6.0
        ),
    },
    (
        "clown fish",
        "dumb luck",
        "garbage collection",
        "garbage collector",
        "jerk chicken",
        "knee jerk",
        "soap scum",
        "take out the trash",
        "trash bin",
        "trash can",
    ),
)


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon = STARTER_LEXICON, threshold: float = 0.3
) -> DataFrame:
    """Add `n_matches`, a `score` from 0 to 1, and a `toxic` flag (`score >= threshold`).

    The score is the logistic function of the lexicon's base plus the length-normalized sum of match
    weights over the whole text. Only `text` is read, and rows are scored independently without a
    shuffle. A null or empty text has no matches and gets the base score. All columns pass through
    unless an output column has the same name.
    """
    wrapped = wrap_passthrough(documents, "text", text=text_bytes())
    schema = passthrough_schema(wrapped, "text binary, n_matches bigint, score double")
    scored = wrapped.mapInArrow(partial(_score_batches, lexicon), schema).withColumns(
        {"text": F.col("text").cast("string"), "toxic": F.col("score") >= threshold}
    )
    return unwrap_passthrough(scored, "text", "n_matches", "score", "toxic")


@dataclass(frozen=True)
class Matches:
    """Term matches in a block's normalized (`folded`) text.

    `exposure` is the length normalization factor applied to each text's match weights.
    """

    folded: str
    owner: np.ndarray
    term: np.ndarray
    start: np.ndarray
    end: np.ndarray
    exposure: np.ndarray


def find_terms(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Matches]]:
    """Yield each block of rows with its matches. Terms are indexed in lexicon order."""
    normalizer = TextNormalizer()
    automaton = ahocorasick.Automaton()
    phrases = [*lexicon.weights, *lexicon.exceptions, ""]
    for idx, (phrase, line) in enumerate(
        zip(phrases, normalizer.fold_all(phrases)[0].split("\n"))
    ):
        if line.strip():
            pattern = line.rstrip() if phrase.endswith("*") else line
            automaton.add_word(pattern, (idx, len(pattern)))
    automaton.make_automaton()
    for block in iter_blocks(batches, NORMALIZATION_BLOCK_BYTES):
        normalized, offsets, word_counts = normalizer.fold_all(
            Texts.of(block["text"]).decoded()
        )
        hits = automaton.iter(normalized) if len(automaton) else ()
        spans = sorted(
            (last + 1 - length, last + 1, idx) for last, (idx, length) in hits
        )
        start, end, idx = np.array(spans, np.int64).reshape(-1, 3).T
        is_exception = idx >= len(lexicon.weights)
        max_exception_end = np.append(0, np.maximum.accumulate(end[is_exception]))
        valid = (
            end
            > max_exception_end[np.searchsorted(start[is_exception], start, "right")]
        )
        text_idx = np.searchsorted(offsets, start[valid], "right") - 1
        scale = np.sqrt(FULL_WEIGHT_WORDS / np.maximum(word_counts, FULL_WEIGHT_WORDS))
        yield block, Matches(
            normalized, text_idx, idx[valid], start[valid], end[valid], scale
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _score_batches(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights = np.array(list(lexicon.weights.values()), float)
    for block, matches in find_terms(lexicon, batches):
        weight = (
            np.bincount(matches.owner, weights[matches.term], len(block))
            * matches.exposure
        )
        yield pa.record_batch(
            {
                "carried": block["carried"],
                "text": block["text"],
                "n_matches": np.bincount(matches.owner, minlength=len(block)),
                "score": logistic(lexicon.base + weight),
            }
        )
