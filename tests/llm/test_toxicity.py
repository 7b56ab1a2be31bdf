"""Test normalisation, matching and lexicon learning. Insults are synthetic and target no one."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from askledger.llm import queries
from askledger.llm.folding import TextNormalizer
from askledger.llm.lexicon_learning import learn_lexicon
from askledger.llm.toxicity import STARTER_LEXICON, Lexicon, score_toxicity
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)


def compute_scores(spark, texts, lexicon=STARTER_LEXICON, column="score"):
    rows_by_id = collect_by_id(
        score_toxicity(create_documents_df(spark, list(texts)), lexicon)
    )
    return [rows_by_id[doc_id][column] for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOTS!!!",
        "1d!07$",
        "іdіоtѕ",
        "ｉｄｉｏｔｓ",
        "𝐢𝐝𝐢𝐨𝐭𝐬",
        "id​io\xadts",
        "idiots$$$",
        "|idiots|",
    ],
)
def test_normalises_obfuscated_words(disguise):
    assert TextNormalizer().fold(disguise) == "idiots"


def test_matches_only_whole_words_and_stems_outside_exception_phrases(spark):
    cases = {
        "TR4SH,trash trash": 3,
        "the trash can, the Trash\n  bin": 0,
        "take out the trash, you trash": 1,
        "trashy scumble unidiotic": 0,
        "idiotic; shut   up": 2,
        "shut": 0,
        "up": 0,
    }
    assert compute_scores(spark, cases, column="n_matches") == list(cases.values())


def test_weights_are_summed_and_normalised_by_length(spark):
    lexicon = Lexicon({"bad": 0.5, "worse": 2.0}, base=-1)
    texts = ["fine", "bad worse bad", "so " * 399 + "worse", "so " * 999_999 + "worse"]
    expected = [1 / (1 + math.exp(1 - weight)) for weight in (0, 3, 2 / 2, 2 / 100)]
    assert compute_scores(spark, texts, lexicon) == pytest.approx(expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = create_documents_df(
        spark, [None, "", "\0 !", "moron", "moron"], [None, 1, 2, 3, 3]
    )
    rows = collect_rows(
        score_toxicity(
            with_conflicting_columns(docs_df).withColumn("SCORE", F.lit("old"))
        )
    )
    assert [row["toxic"] for row in rows] == [False, False, False, True, True]
    assert rows[0]["text"] is None and rows[0]["score"] == rows[1]["score"] > 0
    assert_input_columns_preserved(rows[0])
    assert score_toxicity(create_documents_df(spark, [])).isEmpty()
    assert compute_scores(spark, ["moron"], Lexicon({}, base=0)) == [0.5]


def test_learns_terms_stems_and_exceptions_but_not_cooccurring_words(spark):
    rng = random.Random(1)

    def generate_text_with(*words):
        return " ".join(
            f"{generate_text(rng, 10, 300)} {word}" for word in (*words, ".")
        )

    toxic_texts = [generate_text_with(f"grumb{i}") for i in range(30)]
    toxic_texts += [generate_text_with("turnip") for _ in range(30)] + [
        generate_text_with("turnip", "grumb1", "witness")
    ] * 8
    clean_texts = [generate_text_with() for _ in range(400)] + [
        generate_text_with("turnip soup") for _ in range(10)
    ]
    labels = [1] * len(toxic_texts) + [0] * len(clean_texts)
    docs_df = create_documents_df(
        spark, [*toxic_texts, *clean_texts, None, "turnip"], toxic=[*labels, 1, None]
    )
    lexicon = learn_lexicon(docs_df.drop("toxic"), docs_df.union(docs_df))
    cases = {
        "a TURN1P": True,
        "grumbling": True,
        "turnip soup": False,
        "witness": False,
    }
    cases["turn, turning, turnpike"] = False
    assert compute_scores(spark, [*cases, "moron"], lexicon, "toxic") == [
        *cases.values(),
        True,
    ]
    assert learn_lexicon(docs_df, docs_df.where("toxic = 0")) is STARTER_LEXICON
    assert learn_lexicon(docs_df.limit(0), docs_df) is STARTER_LEXICON


def learn_lexicon_from_texts(spark, toxic_texts, clean_texts):
    docs_df = create_documents_df(
        spark,
        [*toxic_texts, *clean_texts],
        toxic=[1] * len(toxic_texts) + [0] * len(clean_texts),
    )
    return learn_lexicon(docs_df.drop("toxic"), docs_df)


def test_duplicates_of_long_toxic_text_do_not_dominate_lexicon(spark):
    rng = random.Random(2)
    long_text = " ".join(f"{i}rant" for i in range(2500))
    toxic_texts = [f"{generate_text(rng, 20, 300)} turnip" for _ in range(20)]
    toxic_texts += [long_text] * 100 + [
        apply_random_edits(rng, long_text, 3) for _ in range(100)
    ]
    lexicon = learn_lexicon_from_texts(
        spark, toxic_texts, [generate_text(rng, 50, 300) for _ in range(400)]
    )
    assert compute_scores(spark, ["a turnip", long_text[:200]], lexicon, "toxic") == [
        True,
        False,
    ]
    assert not any("rant" in term for term in lexicon.weights)


def test_learns_thousands_of_terms_and_exceptions(spark):
    insults = ["".join(letters) for letters in product("bcdfghjkmnpqr", repeat=3)]
    rng = random.Random(3)
    toxic_texts = [
        f"{insult} {generate_text(rng, 1)}" for insult in insults for _ in range(6)
    ]
    clean_texts = [generate_text(rng, 60) for _ in range(4000)]
    phrases = [f"trash e{insult}" for insult in insults]
    clean_texts += [" ".join(rng.sample(phrases, len(phrases))) for _ in range(3)]
    lexicon = learn_lexicon_from_texts(spark, toxic_texts, clean_texts)
    assert not set(insults) - set(lexicon.weights)
    assert not set(phrases) - set(lexicon.exceptions)


def test_predicts_held_out_labels_without_leakage(spark, snapshot, tmp_path):
    labels_df = queries.read_table(spark, snapshot, "labels")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{snapshot}/documents.parquet")
    assert queries.corpus_lexicon(spark, str(tmp_path)) == queries.corpus_lexicon(
        spark, snapshot
    )

    held_out_df = (
        queries.toxicity_scores(spark, snapshot)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.8 * predicted_positives
        and true_positives >= 0.8 * actual_positives > 0
    )
