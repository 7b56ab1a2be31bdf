"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. Every stage except the last preserves its input columns, regardless of their
names. Rows with null or empty text, or with nulls in other columns, pass every filter; null or
empty text becomes a single end-of-text token. Duplicate rows are reduced to one, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from askledger.llm.cleaning import (
    deduplicate_passages,
    drop_near_duplicates,
    drop_toxic,
)
from askledger.llm.decontamination import decontaminate
from askledger.llm.packing import pack_pieces
from askledger.llm.queries import corpus_lexicon, read_table, tokenizer_file
from askledger.llm.staging import run_stages
from askledger.llm.tokens import token_pieces

SEQUENCE_LENGTH = 2048


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using the lexicon learned from the labels."""
    return drop_toxic(docs, corpus_lexicon(spark, sf_dir))


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    return deduplicate_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    chunks = token_pieces(
        docs.select("doc_id", "text"), tokenizer_file(), SEQUENCE_LENGTH
    )
    return pack_pieces(chunks, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", toxicity),
    ("jaccard_join", jaccard_join),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet for the next stage."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_stages(read_table(spark, sf_dir, "documents"), steps)
