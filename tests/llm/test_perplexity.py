"""Test Kneser-Ney against a reference model, and quality filtering against held-out labels."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from askledger.llm import gram_shards, perplexity, queries
from askledger.llm.frames import with_row_ids
from askledger.llm.kneser_ney import FALLBACK_DISCOUNTS, discounts, train_language_model
from askledger.llm.perplexity import classify_quality, compute_perplexities
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    create_documents_df,
    collect_rows,
    with_conflicting_columns,
)


class ReferenceKneserNey:
    """Recursive, dictionary-based implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order, vocabulary, prune):
        self.order = order
        self.known = vocabulary
        self.followers = defaultdict(Counter)
        self.n_unknown = len(
            {word for text in texts for word in text.split()} - vocabulary
        )
        counts, self.discounts = (
            Counter(g for text in texts for g in self.grams(text)),
            {},
        )
        for length in range(order, 0, -1):
            d1, d2, d3_plus = discounts(Counter(counts.values()))
            self.discounts[length] = (0, 1 if prune and length > 1 else d1, d2, d3_plus)
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        words = [word if word in self.known else "<unk>" for word in text.split()]
        words = ["<s>"] * (self.order - 1) + [*words, "</s>"]
        return [
            tuple(words[i : i + self.order]) for i in range(len(words) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        word_discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in counts.items()
        }
        discounted_count = counts[ngram[-1]] - word_discounts.get(ngram[-1], 0)
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / counts.total()

    def perplexity(self, text):
        ngrams = self.grams(text)
        divisors = [
            self.n_unknown + 1 if ngram[-1] == "<unk>" else 1 for ngram in ngrams
        ]
        log_probs = [
            math.log(self.probability(ngram) / divisor)
            for ngram, divisor in zip(ngrams, divisors)
        ]
        return math.exp(-sum(log_probs) / len(ngrams))


def generate_markov_text(rng, n_words):
    """Generate text by taking random forward steps through 30 words, with a few unique words."""
    state, words = 0, []
    for _ in range(n_words):
        state = (state + int(rng.expovariate(0.3))) % 30
        words.append(f"w{state}" if rng.random() < 0.97 else f"rare{rng.random()}")
    return " ".join(words)


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 60, 2: 20, 3: 10, 4: 5}) == pytest.approx((0.6, 1.1, 1.8))
    assert (
        discounts({1: 60, 2: 20})
        == discounts({1: 9, 2: 1, 3: 50, 4: 1})
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(("order", "prune"), [(1, True), (3, True), (4, False)])
def test_perplexities_match_reference_model(spark, order, prune):
    rng = random.Random(order)
    train_texts = [generate_markov_text(rng, rng.randrange(60)) for _ in range(120)] + [
        "w1 w9 w4 w4"
    ] * 3
    texts = [
        *train_texts[-8:],
        "w3",
        "never seen",
        "w7 " * 50,
        generate_markov_text(rng, 5000),
    ]
    vocabulary = {word for text in train_texts for word in text.split()}
    reference = ReferenceKneserNey(train_texts, order, vocabulary, prune)
    context = reference.grams("w1 w9 w4")[-1][:-1]
    outcomes = [*vocabulary, "<unk>", "</s>"]
    assert sum(
        reference.probability((*context, word)) for word in outcomes
    ) == pytest.approx(1)

    model = train_language_model(
        create_documents_df(spark, [*train_texts, None]), order, prune=prune
    )
    scored = collect_by_id(
        compute_perplexities(
            with_row_ids(create_documents_df(spark, texts)), model, 10
        ),
        "row_id",
    )
    actual = [scored[row_id]["perplexity"] for row_id in range(len(texts))]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-4
    )


def test_rarest_word_in_large_vocabulary_is_more_likely_than_unseen_word(spark):
    common_text = " ".join(f"w{i}" for i in range(70_000))
    train_texts = [common_text, common_text, "w1 seldom w2"]
    texts = ["seldom", "unseen"]
    model = train_language_model(create_documents_df(spark, train_texts), 1)
    scored = collect_by_id(
        compute_perplexities(with_row_ids(create_documents_df(spark, texts)), model),
        "row_id",
    )
    actual = [scored[row_id]["perplexity"] for row_id in range(len(texts))]
    reference = ReferenceKneserNey(
        train_texts, 1, {*common_text.split(), "seldom"}, prune=False
    )
    assert actual[0] < actual[1]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-4
    )


def test_applies_per_language_thresholds_and_handles_edge_case_rows(spark):
    model = train_language_model(
        create_documents_df(spark, ["a b c d"] * 5 + ["d c", "b a"]), 2
    )
    increasingly_noisy_texts = [
        " ".join(["a b c d", *"?" * n_noise]) for n_noise in range(8)
    ]
    docs_df = create_documents_df(
        spark,
        [*increasingly_noisy_texts, "?", "?", None, " "],
        [*range(8), 8, 8, None, 9],
        lang=[*["en"] * 4, *[None] * 4, "de", "de", "en", "en"],
    )
    classified_df = classify_quality(with_conflicting_columns(docs_df), model, keep=0.5)
    rows = collect_rows(classified_df.orderBy(F.asc_nulls_last("doc_id")))
    assert [row["percentile"] for row in rows] == [
        *[0, 0.25, 0.5, 0.75] * 2,
        0,
        0,
        None,
        None,
    ]
    assert [row["keep"] for row in rows] == [True, True, False, False] * 3
    assert_input_columns_preserved(rows[0])


def test_empty_input_yields_uniform_model_and_no_scores(spark):
    docs_df = create_documents_df(spark, ["any words"], lang=["en"])
    model = train_language_model(docs_df.limit(0))
    assert classify_quality(docs_df, model).first()["perplexity"] == pytest.approx(2)
    assert classify_quality(docs_df.limit(0), model).isEmpty()


def test_quality_filter_agrees_with_held_out_labels(spark, snapshot):
    corpus_df = queries.read_table(spark, snapshot, "documents")
    labels_df = queries.read_table(spark, snapshot, "labels")
    train_labels_df = labels_df.where(~queries.is_held_out() & (F.col("quality") == 1))
    classified_df = classify_quality(
        corpus_df, train_language_model(corpus_df.join(train_labels_df, "doc_id"))
    )
    held_out_df = classified_df.join(labels_df.where(queries.is_held_out()), "doc_id")
    avg_quality = dict(held_out_df.groupBy("keep").avg("quality").collect())
    assert avg_quality[False] < 0.2 and avg_quality[True] > 0.9


def test_report_does_not_prune_singleton_ngrams(spark, tmp_path):
    rng = random.Random(5)
    texts = [generate_markov_text(rng, 40) for _ in range(60)]
    docs_df = create_documents_df(
        spark, texts, lang=["en"] * 60, quality=[1] * 50 + [0] * 10
    )
    docs_df.drop("quality").write.parquet(str(tmp_path / "documents.parquet"))
    docs_df.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    reference = ReferenceKneserNey(
        texts[:50], 3, set(" ".join(texts[:50]).split()), prune=False
    )
    report = collect_by_id(queries.perplexity_quality(spark, str(tmp_path)))
    actual = [report[doc_id]["perplexity"] for doc_id in range(len(texts))]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-4
    )


def test_report_keeps_90_percent_of_each_language(spark, small_snapshot, stored_texts):
    report = collect_by_id(queries.perplexity_quality(spark, small_snapshot))
    assert report.keys() == stored_texts.keys()
    for lang, n_docs in Counter(row["lang"] for row in report.values()).items():
        n_kept = sum(row["keep"] for row in report.values() if row["lang"] == lang)
        assert 0.9 * n_docs <= n_kept <= 0.9 * n_docs + 3


def test_training_and_scoring_write_fewer_bytes_than_input_text(spark, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    file_sizes = []

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        file_sizes.extend(file.stat().st_size for file in Path(path).glob("*.parquet"))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    rng = random.Random(6)
    texts = [
        " ".join(f"word{rng.randrange(2000)}" for _ in range(1000)) for _ in range(100)
    ]
    docs_df = create_documents_df(spark, texts)
    assert (
        compute_perplexities(
            with_row_ids(docs_df), train_language_model(docs_df)
        ).count()
        == 100
    )
    assert 0 < sum(file_sizes) < sum(map(len, texts))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_multiple_passes_hot_key_splits_and_shard_replication_preserve_perplexity(
    spark, configure, monkeypatch, order
):
    rng = random.Random(order)
    train_texts = [
        generate_markov_text(rng, rng.randrange(5)).replace(" ", " the ")
        for _ in range(600)
    ]
    texts = [
        *filter(None, train_texts[:200]),
        "the unseen the",
        *["w7 " * 30] * 20,
        generate_markov_text(rng, 300),
    ]
    original_per_shard = perplexity.per_shard
    task_counts = []

    def per_shard_spy(df, n_tasks, *args):
        task_counts.append(n_tasks)
        return original_per_shard(df, n_tasks, *args)

    configure({"spark.sql.shuffle.partitions": "8"})
    monkeypatch.setattr(gram_shards, "TEXT_BYTES_PER_PASS", 6000)
    monkeypatch.setattr(perplexity, "TEXT_BYTES_PER_SHARD", 1200)
    monkeypatch.setattr(perplexity, "per_shard", per_shard_spy)
    model = train_language_model(create_documents_df(spark, train_texts), order)
    scored = collect_by_id(
        compute_perplexities(
            with_row_ids(create_documents_df(spark, texts)), model, 10
        ),
        "row_id",
    )
    # Both "the" and the start-of-text token are hot keys, too frequent for a single shard.
    assert (
        len(model.smoothing.split) == 2
        and len(task_counts) > 1
        and sum(task_counts) > 8
    )

    reference = ReferenceKneserNey(
        train_texts, order, set(" ".join(train_texts).split()), prune=False
    )
    for row_id, text in enumerate(texts):
        assert scored[row_id]["n_tokens"] == len(text.split()) + 1
        assert scored[row_id]["perplexity"] == pytest.approx(
            reference.perplexity(text), rel=1e-4
        )


@pytest.mark.parametrize("distinct", [1, 255, 256, 257, 65_535, 65_536, 70_000])
def test_ngram_packing_is_lossless_and_compresses_repeated_words(distinct):
    rng = np.random.default_rng(distinct)
    values = np.tile(rng.integers(-(2**63), 2**63, distinct), 4)
    *words, numbers = (rng.permutation(values) for _ in range(4))
    packed = gram_shards.Grams(words, numbers).packed()
    unpacked = gram_shards.Grams.unpacked(packed, 3)
    assert np.array_equal([*unpacked.words, unpacked.numbers], [*words, numbers])
    assert len(packed) < 4 * values.nbytes / 2


@pytest.mark.parametrize(
    ("shards", "expected"), [(1, 1), (60, 4), (500, 6), (10_000, 8)]
)
def test_passes_cover_all_shards_and_pass_count_at_most_doubles(shards, expected):
    passes = gram_shards.plan_passes(np.full(shards, 16 << 20), 4)
    assert len(passes) == expected
    assert [shard for pass_shards in passes for shard in pass_shards] == list(
        range(shards)
    )
