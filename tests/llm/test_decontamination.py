"""Test decontamination against a brute-force reference. The benchmark items are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from askledger.llm import decontamination, queries
from askledger.llm.decontamination import decontaminate, find_contamination
from askledger.llm.texts import Texts, Words
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)


def words_of(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(texts, items, ngram_size):
    """Yield the word count, matched word count and sorted matching item IDs for each text."""
    ngram_index = {}
    for item_id, text in items:
        if words := words_of(text):
            for start in range(max(len(words) - ngram_size + 1, 1)):
                ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                    str(item_id)
                )
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= ngram_index[words[start : start + width]]
        yield len(words), len(matched_positions), sorted(matched_ids)


def create_benchmark_df(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 4000])
def test_matches_brute_force_with_single_and_multiple_scans(spark, broadcast_bytes):
    rng = random.Random(1)
    items = [(n % 25, generate_text(rng, rng.randrange(2, 12), 7)) for n in range(30)]
    texts = [generate_text(rng, rng.randrange(30), 7) for _ in range(200)]
    texts.append(generate_text(rng, 50_000, 7))
    rows_by_id = collect_by_id(
        find_contamination(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, *items),
            4,
            broadcast_bytes,
        )
    )
    actual = [
        (row["n_words"], row["n_hit"], row["items"])
        for _, row in sorted(rows_by_id.items())
    ]
    assert actual == list(brute_force_contamination(texts, items, 4))


def test_normalizes_text_and_removes_spans_or_documents(spark):
    benchmark_df = create_benchmark_df(
        spark, (1, "What is 2+2, José?"), (None, "secret"), (3, None), (4, "?!")
    )
    texts = [
        "So: WHAT_is\n2 2 josé. Four",
        "what is 2 2 JOSÉ",
        "what is 2",
        "2 josé",
        "a secret",
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, [*texts, None, "", ""], [*range(5), None, 6, 6])
    )
    rows = collect_rows(find_contamination(df, benchmark_df))
    assert [row["items"] for row in rows if row["contaminated"]] == [["1"], []]
    assert rows[0]["spans"] == [{"start": 1, "end": 6}]
    clean_rows = [row for row in collect_rows(df) if row["doc_id"] not in (0, 4)]
    assert collect_rows(decontaminate(df, benchmark_df)) == clean_rows
    cleaned_texts = [
        row["text"]
        for row in collect_rows(decontaminate(df, benchmark_df, remove="spans"))
    ]
    assert cleaned_texts == ["So: Four", *texts[1:4], "a ", None, "", ""]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    index = decontamination._WindowIndex(
        pa.table({"item_id": ["1", "2"], "phrase": [b"a", b"b"]})
    )
    hits, item_ids = index.verified_hits(Words(Texts.of(pa.array(["c b d"]))))
    assert (hits.start.tolist(), item_ids) == ([1], ["2"])


def test_empty_tables(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, (1, "a"))
    ).isEmpty()
    assert (
        decontaminate(
            create_documents_df(spark, ["a"]), create_benchmark_df(spark)
        ).count()
        == 1
    )


def test_contamination_report_matches_brute_force_on_snapshot(
    spark, small_snapshot, stored_texts
):
    items = queries.read_table(spark, small_snapshot, "benchmark").collect()
    report = collect_by_id(queries.benchmark_contamination(spark, small_snapshot))
    expected = brute_force_contamination(stored_texts.values(), items, 10)
    for doc_id, (n_words, n_hit, item_ids) in zip(stored_texts, expected):
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        assert list(report[doc_id].values()) == [
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        ]
    assert any(row["contaminated"] for row in report.values())
