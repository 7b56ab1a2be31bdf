"""Test the pipeline on a synthetic corpus with one test case for each stage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from askledger.llm.queries import read_table, tokenizer_file
from askledger.llm.staging import stored
from askledger.llm.tokens import ID_TYPE
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)

RNG = random.Random(1)
CLEAN, PASSAGE, QUESTION, OWN_WORDS = (
    generate_text(RNG, n_words) for n_words in (3000, 60, 15, 80)
)
TEXTS = {
    0: f"{CLEAN} {PASSAGE}",
    1: "you w0rthless 1diot",
    2: f"{CLEAN} {PASSAGE}",
    3: apply_random_edits(RNG, CLEAN, 5),
    4: f"{PASSAGE} {OWN_WORDS}",
    5: f"{generate_text(RNG, 40)} {QUESTION}",
    6: None,
    7: "",
}
EXPECTED_TEXTS = {0: TEXTS[0], 4: OWN_WORDS, 6: None, 7: ""}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    corpus_df = create_documents_df(spark, list(TEXTS.values()), lang=["en", None] * 4)
    tables = {
        "documents": corpus_df.withColumn("n_chars", F.length("text").cast("long")),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_content_and_preserves_schema(spark, folder):
    corpus_df = read_table(spark, folder, "documents")
    null_id_df = corpus_df.where("doc_id = 7").withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    docs_df = with_conflicting_columns(
        corpus_df.union(corpus_df.where("doc_id = 4")).union(null_id_df)
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["toxic", "class_id", "n_removed", "n_hit"], F.lit("x"))
    )
    expected_dtypes, removed_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, folder))
        assert output_df.dtypes == expected_dtypes
        removed_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids[name], docs_df = (
            sorted(row.doc_id for row in removed_df.collect()),
            output_df,
        )
    assert removed_ids == {
        "toxicity": [1],
        "jaccard_join": [2, 3, 4],
        "substring_dedup": [],
        "decontamination": [5],
    }
    assert {
        row["doc_id"]: row["text"] for row in collect_rows(docs_df)
    } == EXPECTED_TEXTS | {None: ""}
    assert docs_df.where("n_chars != length(text) OR n_removed != 'x'").isEmpty()
    assert (
        corpus_pipeline.packing(spark, docs_df, folder).where("piece = 0").count() == 5
    )


def test_packed_sequences_match_retained_texts(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    reconstructed = {}
    for piece in collect_rows(corpus_pipeline.run(spark, folder).orderBy("piece")):
        reconstructed.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], ID_TYPE)
        )
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in EXPECTED_TEXTS.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_yields_empty_output(spark, folder, name, stage):
    assert stage(
        spark, read_table(spark, folder, "documents").limit(0), folder
    ).isEmpty()
