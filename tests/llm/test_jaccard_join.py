"""Test the similarity join and connected components against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from askledger.llm import jaccard_join, queries
from askledger.llm.components import component_roots
from askledger.llm.crowds import compute_centroid, in_clique
from askledger.llm.jaccard_join import SimilarityConfig, similarity_classes
from askledger.llm.minhash import Banding, word_grams
from askledger.llm.staging import stored
from askledger.llm.texts import Texts
from askledger.llm.tiles import Tile
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)


def brute_force_classes(texts, ngram_size=5, threshold=0.8):
    """Return the class ID and link count for each document by comparing all pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        if words := (text or "").encode().lower().split():
            starts = range(max(len(words) - ngram_size + 1, 1))
            shingles[doc_id] = {tuple(words[i : i + ngram_size]) for i in starts}
    classes = {doc_id: {doc_id} for doc_id in texts}
    link_counts = Counter()
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            link_counts.update((a, b))
            if b not in classes[a]:
                merged = classes[a] | classes[b]
                classes.update(dict.fromkeys(merged, merged))
    return {doc_id: (min(classes[doc_id]), link_counts[doc_id]) for doc_id in texts}


def collect_classes(df):
    return {
        doc_id: (row["class_id"], row["n_links"])
        for doc_id, row in collect_by_id(df).items()
    }


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of cross-tile comparisons made by each join in the test."""
    pair_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(tiles_df, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(tiles_df, pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return pair_counts


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == Banding(bands=31, rows=6)
    assert (
        Banding(30, 6).recall(0.8) < 0.9999
        and Banding(192 // 7, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    rng = random.Random(1)
    banding = Banding(bands=20, rows=6)
    originals = [generate_text(rng, 104, 10**9).split() for _ in range(1000)]
    texts = [" ".join(words[:length]) for words in originals for length in (104, 84)]
    hashes = banding.band_hashes(*word_grams(Texts.of(pa.array(texts)), 5))
    collisions = hashes[0::2] == hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.015)
    assert collisions.any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.005
    )


def test_threshold_is_inclusive_and_classes_are_transitive(spark):
    rng = random.Random(2)
    words = generate_text(rng, 400).split()
    long_text = generate_text(rng, 30_000)
    texts = [" ".join(words[:length]) for length in (104, 84, 83)]
    texts += [" ".join(words[start : start + 100]) for start in range(290, 150, -8)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[:50_000],
        "Two  words",
        "two\nWORDS",
        "two",
    ]
    expected = brute_force_classes(dict(enumerate(texts)))
    assert [expected[doc_id] for doc_id in range(3)] == [(0, 1), (0, 2), (0, 1)]
    assert (
        collect_classes(similarity_classes(create_documents_df(spark, texts)))
        == expected
    )


def test_tiling_large_duplicate_cluster_preserves_all_links(spark):
    rng = random.Random(3)
    original = generate_text(rng, 60)
    texts = [
        apply_random_edits(rng, original, rng.randrange(7)) for _ in range(150)
    ] * 2
    texts += [f"{original[:250]} {generate_text(rng, 25)}" for _ in range(100)]
    rng.shuffle(texts)
    result_df = similarity_classes(
        create_documents_df(spark, texts), SimilarityConfig(3, 0.6), tile_grams=600
    )
    assert collect_classes(result_df) == brute_force_classes(
        dict(enumerate(texts)), 3, 0.6
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_all_members_of_a_clique_are_linked(threshold):
    rng = random.Random(5)
    words = generate_text(rng, 94).split()
    texts = [" ".join(words)] * 60 + [
        " ".join(words[:length]) for length in range(60, 94)
    ]
    texts += [apply_random_edits(rng, texts[0], rng.randrange(8)) for _ in range(60)]
    ids = np.arange(len(texts))
    tile = Tile.of(ids, np.ones_like(ids), Texts.of(pa.array(texts)), 5)
    clique = {
        n: texts[n] for n in ids[in_clique(tile, compute_centroid(tile), threshold)]
    }
    assert 60 <= len(clique) < len(texts)
    assert set(brute_force_classes(clique, 5, threshold).values()) == {
        (0, len(clique) - 1)
    }


def test_near_duplicate_links_are_counted_without_comparing_tiles(spark, meetings):
    rng = random.Random(6)
    original = generate_text(rng, 104)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1000)]
    texts += texts[:30] + [
        apply_random_edits(rng, original, n_edits) for n_edits in (2, 2, 3)
    ]
    result_df = similarity_classes(create_documents_df(spark, texts), tile_grams=1000)
    assert collect_classes(result_df) == brute_force_classes(dict(enumerate(texts)))
    # Without pruning, 100 tiles would require 4,950 comparisons.
    assert meetings[0] < 700


def test_texts_that_only_share_boilerplate_are_not_compared(spark, meetings):
    rng = random.Random(7)
    boilerplate = generate_text(rng, 74)
    texts = [f"{boilerplate} {generate_text(rng, 30)}" for _ in range(600)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:5]]
    texts += [
        boilerplate,
        *(f"{boilerplate} {generate_text(rng, n_words)}" for n_words in (17, 18)),
    ]
    result_df = similarity_classes(create_documents_df(spark, texts), tile_grams=300)
    expected = brute_force_classes(dict(enumerate(texts)))
    assert [expected[doc_id][1] for doc_id in (605, 606, 607)] == [1, 1, 0]
    assert collect_classes(result_df) == expected
    # Without pruning, 200 tiles would require 19,900 comparisons.
    assert meetings[0] < 200


def test_shuffled_chain_and_star_graph_form_two_components(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (99, n) for n in range(70, 99)
    ]
    roots_df = component_roots(
        spark.createDataFrame(edges, "node long, root long"), stored
    )
    expected = [(n, 0) for n in range(1, 60)] + [(n, 70) for n in range(71, 100)]
    assert sorted(roots_df.collect()) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = create_documents_df(
        spark, [None, None, " ", "a b", "a b", "A b"], [1, 2, 3, 4, 4, None]
    )
    rows = collect_rows(similarity_classes(with_conflicting_columns(docs_df)))
    actual = Counter(
        (row["doc_id"], row["n_links"], row["is_representative"]) for row in rows
    )
    singletons = [(doc_id, 0, True) for doc_id in (1, 2, 3)]
    assert actual == Counter(
        [*singletons, (4, 2, True), (4, 2, False), (None, 2, False)]
    )
    assert_input_columns_preserved(rows[0])
    assert similarity_classes(create_documents_df(spark, [])).isEmpty()


def test_report_matches_brute_force_on_snapshot(spark, small_snapshot, stored_texts):
    assert collect_classes(
        queries.near_copy_classes(spark, small_snapshot)
    ) == brute_force_classes(stored_texts)
