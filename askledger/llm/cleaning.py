"""Corpus cleaning steps that wrap the operators and preserve the input columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm.frames import column
from askledger.llm.jaccard_join import (
    DEFAULT_SIMILARITY,
    SimilarityConfig,
    similarity_classes,
)
from askledger.llm.substring_dedup import remove_repeated_passages
from askledger.llm.toxicity import Lexicon, score_toxicity


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = 0.3
) -> DataFrame:
    """Drop documents flagged by `score_toxicity`. Documents with null or empty text are kept."""
    scored_df = score_toxicity(_nest_columns(documents), lexicon, threshold)
    return _unnest_columns(scored_df.where(~F.col("toxic")), documents)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster from `similarity_classes`."""
    clustered_df = similarity_classes(_nest_columns(documents), config)
    return _unnest_columns(clustered_df.where("is_representative"), documents)


def deduplicate_passages(documents: DataFrame, window_size: int = 13) -> DataFrame:
    """Apply `remove_repeated_passages` and drop documents whose words were all removed.

    If an `n_chars` column exists, it is recomputed for modified documents.
    """
    deduped_df = remove_repeated_passages(_nest_columns(documents), window_size)
    is_modified = F.col("n_removed") > 0
    deduped_df = deduped_df.where(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, length).otherwise(F.col("own.n_chars"))
        deduped_df = deduped_df.withColumn(
            "own", F.col("own").withField("n_chars", n_chars)
        )
    return _unnest_columns(deduped_df, documents)


def _nest_columns(documents: DataFrame) -> DataFrame:
    """Nest all columns except `text` in the `own` struct so operators cannot overwrite them."""
    input_struct = F.struct(*[column(name) for name in documents.drop("text").columns])
    return documents.select("doc_id", "text", input_struct.alias("own"))


def _unnest_columns(nested_df: DataFrame, documents: DataFrame) -> DataFrame:
    return nested_df.select(
        *[
            name if name == "text" else F.col("own")[name].alias(name)
            for name in documents.columns
        ]
    )
