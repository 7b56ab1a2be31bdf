"""Test suffix sorting and byte-level deduplication against brute-force implementations."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from askledger.llm import queries
from askledger.llm.suffix_dedup import remove_repeated_bytes
from askledger.llm.suffix_sort import deep_shallow_sort
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)


def brute_force_dedup(texts, min_length):
    """Yield the retained bytes and removed spans of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield kept_bytes, [run.span() for run in re.finditer(b"\1+", removal_mask)]


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows_by_id = collect_by_id(
        remove_repeated_bytes(create_documents_df(spark, texts), min_length, **options)
    )
    for doc_id, (kept_bytes, spans) in enumerate(brute_force_dedup(texts, min_length)):
        row = rows_by_id[doc_id]
        assert [(span["start"], span["end"]) for span in row["spans"]] == spans
        assert (row["kept"], row["n_bytes"] - row["n_removed"]) == (
            kept_bytes,
            len(kept_bytes),
        )


@given(
    st.lists(st.tuples(st.sampled_from([0, 7, 16, 40]), st.text("\0ab", max_size=6)))
)
def test_deep_shallow_sort_matches_builtin_sort(parts):
    suffixes = [b"p" * prefix_length + tail.encode() for prefix_length, tail in parts]
    order = deep_shallow_sort(suffixes).tolist()
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[index] for index in order] == sorted(suffixes)


@pytest.mark.parametrize(("length", "bucket_size"), [(1, 1000), (13, 1000), (18, 8)])
def test_matches_brute_force_on_binary_alphabet(spark, length, bucket_size):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(120))) for _ in range(150)]
    assert_matches_brute_force(spark, [*texts, "z"], length, bucket_size=bucket_size)


def test_handles_length_threshold_periodic_text_and_document_boundaries(spark):
    rng = random.Random(1)
    long_enough, too_short, split_text = (rng.randbytes(200).hex() for _ in range(3))
    texts = [
        *(
            f"{delimiter}{long_enough}{delimiter} {delimiter}{too_short[1:]}{delimiter}"
            for delimiter in "<>"
        ),
        *(split_text, split_text[:200], split_text[200:]),
        *(
            "q" * 400,
            "r" * 401,
            f"start {'né ' * 3000}end",
            "ab" * 150 + "-" + "ab" * 150,
        ),
        *(f"{accent}{'é' * 199}y" for accent in "éũ"),
        generate_text(rng, 30_000) + long_enough,
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_finds_all_matches_in_frequent_passages_and_near_duplicates(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 42)
    original = generate_text(rng, 150)
    ending = generate_text(rng, 12)
    texts = [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
        for _ in range(60)
    ]
    texts += [f"{generate_text(rng, 30)} {passage} {ending}" for _ in range(2)]
    texts += [apply_random_edits(rng, original, 3) for _ in range(60)] + [original] * 40
    assert_matches_brute_force(spark, texts, 400, bucket_size=16)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = create_documents_df(
        spark, [None, "", "twice", "twice", "alone"], [1, 2, 3, 3, None]
    )
    rows = collect_rows(remove_repeated_bytes(with_conflicting_columns(docs_df), 4))
    actual = Counter((row["doc_id"], row["n_bytes"], row["kept"]) for row in rows)
    assert actual == {
        (1, 0, b""): 1,
        (2, 0, b""): 1,
        (3, 5, b""): 2,
        (None, 5, b"alone"): 1,
    }
    assert_input_columns_preserved(rows[0], "spans")
    assert remove_repeated_bytes(create_documents_df(spark, [])).isEmpty()


def test_report_matches_brute_force_on_snapshot(spark, small_snapshot, stored_texts):
    report = collect_by_id(queries.repeated_bytes(spark, small_snapshot))
    for doc_id, (kept_bytes, spans) in zip(
        stored_texts, brute_force_dedup(stored_texts.values(), 400)
    ):
        n_bytes = len(stored_texts[doc_id].encode())
        expected = [
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ]
        assert list(report[doc_id].values()) == expected
