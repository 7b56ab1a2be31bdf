"""Test passage deduplication against a brute-force implementation."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from askledger.llm import queries
from askledger.llm.frames import with_row_ids
from askledger.llm.staging import stored
from askledger.llm.substring_dedup import (
    compact_paths,
    remove_repeated_passages,
    find_repeated_steps,
    verify_spans,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)


def brute_force_dedup(texts, window):
    """Yield the original and retained words of each text. Texts must be ordered by ID."""
    seen = set()
    for text in texts:
        words = (text or "").encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        yield words, [word for i, word in enumerate(words) if i not in removed]


def assert_matches_brute_force(spark, texts, window):
    order = random.Random(0).sample(range(len(texts)), len(texts))
    docs_df = create_documents_df(
        spark, [texts[n] for n in order], [(n - 5) * 10**12 for n in order]
    )
    rows_by_id = collect_by_id(remove_repeated_passages(docs_df, window))
    for doc_id, (words, kept_words) in zip(
        sorted(rows_by_id), brute_force_dedup(texts, window), strict=True
    ):
        row = rows_by_id[doc_id]
        assert row["text"].encode().split() == kept_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(kept_words),
        )


@pytest.mark.parametrize("window", [1, 6])
def test_matches_brute_force_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [generate_text(rng, rng.randrange(40), 4) for _ in range(80)]
    assert_matches_brute_force(spark, texts, window)


def test_handles_long_duplicates_cycles_and_frequent_passages(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 20_000)
    passage = generate_text(rng, 13)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 50),
        "la " * 500,
        "la " * 900,
        "do re " * 40,
        "re do " * 7,
    ]
    texts += [
        f"{generate_text(rng, 9)} {passage * (n % 3 == 0)} {generate_text(rng, 9)}"
        for n in range(90)
    ]
    assert_matches_brute_force(spark, [*texts, passage.rpartition(" ")[0]], 13)


def test_whitespace_is_ignored_when_matching_and_preserved_in_output(spark):
    texts = ["a b c a b c", " x\n\na\tb \r\n c\ny\x0bz ", "A b c", "a b\xa0c"]
    rows_by_id = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), 3)
    )
    assert [rows_by_id[n]["text"] for n in range(4)] == [
        texts[0],
        " x\n\ny\x0bz ",
        *texts[2:],
    ]
    assert rows_by_id[1]["spans"] == [{"start": 1, "end": 4}]


def test_path_ends_where_document_diverges_from_source(spark):
    texts_df = with_row_ids(
        create_documents_df(spark, ["a b c d e f", "d e x y", "q b c d e x y"])
    )
    paths_df = compact_paths(find_repeated_steps(texts_df.select("row_id", "text"), 3))
    columns = ["row_id", "source_id", "start", "end", "shift"]
    assert sorted(paths_df.select(columns).collect()) == [
        (2, 0, 1, 3, 0),
        (2, 1, 3, 5, -3),
    ]


def test_verification_rejects_fingerprint_collisions(spark):
    texts_df = with_row_ids(
        create_documents_df(spark, ["a b c d", "a  b c", "a b x"])
    ).select("row_id", "text")
    schema = "row_id long, source_id long, shift int, start int, end int"
    paths_df = spark.createDataFrame([(1, 0, 0, 0, 1), (2, 0, 0, 0, 1)], schema)
    assert verify_spans(paths_df, texts_df, 3, stored).collect() == [(1, 0, 3)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = create_documents_df(
        spark, [None, " ", "a b", "a b", "c d", "c d e"], [1, 2, 3, 3, None, 9]
    )
    rows = collect_rows(remove_repeated_passages(with_conflicting_columns(docs_df), 2))
    expected = [(1, None), (2, " "), (3, "a b"), (3, ""), (None, ""), (9, "c d e")]
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(expected)
    assert_input_columns_preserved(rows[0], "spans")
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()


def test_report_matches_brute_force_on_snapshot(spark, small_snapshot, stored_texts):
    report = collect_by_id(queries.repeated_passages(spark, small_snapshot))
    for doc_id, (words, kept_words) in zip(
        stored_texts, brute_force_dedup(stored_texts.values(), 13)
    ):
        digest = sha256(b" ".join(kept_words)).hexdigest()
        assert list(report[doc_id].values()) == [
            doc_id,
            len(words),
            len(words) - len(kept_words),
            digest,
        ]
