"""Test tokenisation and packing with exact round trips and a best-fit decreasing baseline."""

import math
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askledger.llm import queries, tokens
from askledger.llm.packing import assemble_sequences, pack_pieces
from askledger.llm.packing_plan import Pattern, best_fit, plan_packing
from askledger.llm.texts import Texts
from askledger.llm.tokens import ID_TYPE, CachingEncoder, token_pieces
from tests.llm.corpus import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "It's  THE\tend,isn't it?\r\n",
    "é ́x ΟΔΟΣ İ\xa0a b\x1cc\x85d",
    "a<|endoftext|>b <|startoftext|>",
    "한글 😀😀 12345 \xa0 " + "long" * 300,
    "",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachingEncoder(tokenizer)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def count_naive_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(pieces, capacity):
    """Count sequences, asserting that each is contiguous from offset 0 and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


@pytest.mark.parametrize("planner", [plan_packing, best_fit])
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6) | st.just(10**12)))
def test_plan_uses_every_piece_exactly_once(planner, histogram):
    planned_counts = Counter()
    for pattern in planner(histogram, 40):
        assert sum(pattern.lengths) <= 40 and pattern.copies > 0
        for length in pattern.lengths:
            planned_counts[length] += pattern.copies
    assert planned_counts == histogram


@given(st.lists(st.integers(1, 40)))
def test_histogram_best_fit_matches_naive_bin_count(lengths):
    n_bins = sum(pattern.copies for pattern in best_fit(Counter(lengths), 40))
    assert n_bins == count_naive_best_fit_bins(lengths, 40)


def test_plan_fills_remaining_capacity_with_up_to_three_available_pieces():
    assert plan_packing({70: 3, 30: 1, 16: 1, 14: 1, 10: 4}, 100) == [
        Pattern((70, 30), 1),
        Pattern((70, 16, 14), 1),
        Pattern((70, 10, 10, 10), 1),
        Pattern((10,), 1),
    ]


@pytest.mark.parametrize("median", [60, 400, 700])
def test_plan_uses_no_more_bins_than_best_fit(median):
    rng = random.Random(median)
    lengths = [
        int(rng.lognormvariate(math.log(median), 0.7)) % 2048 + 1 for _ in range(20_000)
    ]
    n_bins = sum(pattern.copies for pattern in plan_packing(Counter(lengths), 2048))
    assert n_bins <= count_naive_best_fit_bins(lengths, 2048)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_cache_preserves_token_ids(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 100)
    tokenizer = Tokenizer.from_file(
        queries.tokenizer_file().replace("word_bpe_49k", name)
    )
    encoder = CachingEncoder(tokenizer)
    assert encoder.by_word == by_word
    for _ in range(3):
        ids, offsets = encoder.encode(Texts.of(pa.array(EDGE_CASE_TEXTS)))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [encode_text(tokenizer, text) for text in EDGE_CASE_TEXTS]


@settings(max_examples=300)
@given(
    st.lists(
        st.text("aSt'.,<|>1é\u0301\u0338ΣK \n", max_size=30), min_size=1, max_size=4
    )
)
def test_case_and_punctuation_handling_preserves_token_ids(tokenizer, encoder, texts):
    for batch in (texts, [*texts, "<|ENDOFTEXT|>"]):
        ids, offsets = encoder.encode(Texts.of(pa.array(batch)))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [encode_text(tokenizer, text) for text in batch]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(1)
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        generate_text(rng, 3000),
        *["same text"] * 60,
    ]
    texts += [generate_text(rng, rng.randrange(12)) for _ in range(100)]
    packed_df = pack_pieces(
        token_pieces(create_documents_df(spark, texts), queries.tokenizer_file(), 32),
        32,
    )
    pieces = sorted(collect_rows(packed_df), key=lambda piece: piece["piece"])
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    assert count_sequences(pieces, 32) == len(sequences)
    reconstructed = [[] for _ in texts]
    for piece in pieces:
        ids = reconstructed[piece["doc_id"]]
        assert piece["start"] == len(ids) == 32 * piece["piece"]
        sequence = np.frombuffer(sequences[piece["sequence_id"]], ID_TYPE)
        ids += sequence[piece["offset"] :][: piece["length"]].tolist()
    assert reconstructed == [[*encode_text(tokenizer, text), 0] for text in texts]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    def pack_and_collect(df, capacity=8):
        return collect_rows(
            pack_pieces(token_pieces(df, queries.tokenizer_file(), 8), capacity)
        )

    docs_df = create_documents_df(spark, [None, "a b", "a b", ""], [None, 1, 1, None])
    pieces = pack_and_collect(with_conflicting_columns(docs_df))
    assert len(pieces) == 4 and count_sequences(pieces, 8) == 1
    assert_input_columns_preserved(pieces[0])
    assert pack_and_collect(create_documents_df(spark, [])) == []
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 2"):
        pack_and_collect(docs_df, capacity=2)


def test_report_matches_reference_on_snapshot(
    spark, small_snapshot, stored_texts, tokenizer
):
    pieces = collect_rows(queries.packed_sequences(spark, small_snapshot))
    lengths = [piece["length"] for piece in pieces]
    assert count_sequences(pieces, 2048) <= count_naive_best_fit_bins(lengths, 2048)
    expected = []
    for doc_id, text in stored_texts.items():
        ids = np.array([*encode_text(tokenizer, text), 0], ID_TYPE)
        expected += [
            (doc_id, start, zlib.crc32(ids[start:][:2048]))
            for start in range(0, len(ids), 2048)
        ]
    assert sorted((p["doc_id"], p["start"], p["ids_crc32"]) for p in pieces) == expected
