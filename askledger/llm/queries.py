"""Queries that run each operator with its production settings, given `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `benchmark`, `embeddings` and `pages` as
`<table>.parquet`. Where an operator returns full texts or token ids, the query reports digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.llm.decontamination import find_contamination
from askledger.llm.frames import text_bytes
from askledger.llm.hilbert import assign_shards, text_size
from askledger.llm.html_extraction import extract_main_text
from askledger.llm.jaccard_join import similarity_classes
from askledger.llm.kneser_ney import train_language_model
from askledger.llm.lexicon_learning import learn_lexicon
from askledger.llm.packing import pack_pieces
from askledger.llm.perplexity import classify_quality
from askledger.llm.substring_dedup import remove_repeated_passages
from askledger.llm.suffix_dedup import remove_repeated_bytes
from askledger.llm.tokens import token_pieces
from askledger.llm.top_k import exact_top_k, quantise
from askledger.llm.toxicity import Lexicon, score_toxicity
from askledger.operators.reshaping import broadcast_if_small

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(directory: str | None = None) -> str:
    """Return the path of the production tokenizer in `directory` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Flag the 25% of documents whose toxicity labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn the toxicity lexicon, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return learn_lexicon(_read_texts(spark, data_dir), train_labels)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated substrings of at least 400 bytes."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), min_length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, clustered by language, source and size."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        text_size().alias("size"),
        F.crc32(F.coalesce(text_bytes(), F.lit(b""))).alias("text_crc32"),
    )
    shards = assign_shards(
        documents, ["lang", "source", "size"], 8, ties=["text_crc32", "doc_id"]
    )
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    pieces = token_pieces(
        _read_texts(spark, data_dir), tokenizer_file(), max_length=2048, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under a trigram model of all those labelled high quality."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    high_quality_ids = (
        read_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )
    model = train_language_model(
        documents.join(broadcast_if_small(high_quality_ids), "doc_id", "left_semi")
    )
    return classify_quality(documents, model, keep=0.9).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), corpus_lexicon(spark, data_dir), threshold=0.3
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        "n_matches",
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard 0.8 on word 5-grams)."""
    return similarity_classes(_read_texts(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with 10-word benchmark windows, and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_texts(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 1024).alias("vector")
    )
    return exact_top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows found in an earlier document."""
    normalized_text = F.trim(
        F.regexp_replace(F.nvl("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(_read_texts(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
