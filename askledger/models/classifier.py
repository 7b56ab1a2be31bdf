"""A bag-of-words Naive Bayes classifier trained on labelled questions.

The model is stored as two tables, so it scales to any number of classes and words. For each word,
classes with under 2% of its occurrences share one pooled likelihood. Only the remaining classes
need a row, which stores their likelihood ratio against the pool. A word common to all classes
therefore has few rows or none, and scoring avoids a cross join of questions and classes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askledger.operators.reshaping import broadcast_if_small, top_n
from askledger.sources.scratch import staging

# Words in any script, plus single punctuation marks and emoji, which signal intent and sentiment.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[\p{P}\p{S}]"

_CLASS_LIKELIHOOD_THRESHOLD = 1 / 50

# Additive smoothing: a pseudocount per word, split across classes in proportion to their size.
_SMOOTHING = 1.0


@dataclass(frozen=True)
class QuestionClassifier:
    """Predicts a label from the `question` column alone.

    `weights` has columns `word`, `label`, `evidence` (log-likelihood ratio) and `prior` (log prior
    relative to the majority class). `commonest` is the majority class, or None if there were no
    training examples.
    """

    weights: DataFrame
    commonest: str | None

    @classmethod
    def train(
        cls, examples: DataFrame, label_col: str, path: str
    ) -> QuestionClassifier:
        """Train on rows with a non-null `label_col` and save to the new directory `path`."""
        labelled = examples.select(
            F.col(label_col).alias("label"), _words().alias("words")
        ).dropna()
        groups = labelled.select("label", F.explode("words").alias("word")).groupBy(
            "label", "word"
        )
        class_aggs = [
            F.count("*").alias("examples"),
            F.sum(F.size("words")).alias("class_uses"),
        ]
        class_stats = labelled.groupBy("label").agg(*class_aggs)
        with staging(groups.count()) as counts, staging(class_stats) as classes:
            _compute_weights(counts, classes).write.parquet(f"{path}/weights")
            # Write the classes last so that a partially written model cannot be loaded.
            classes.write.parquet(f"{path}/classes")
        return cls.load(examples.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QuestionClassifier:
        top_class = top_n(
            spark.read.parquet(f"{path}/classes"), "label", "examples", 1
        ).first()
        return cls(
            spark.read.parquet(f"{path}/weights"), top_class and top_class["label"]
        )

    def predict(self, questions: DataFrame) -> DataFrame:
        """Return the most likely `label` per `text_key`; a missing row means the majority class."""
        scores = (
            questions.select(text_key().alias("text_key"), _words().alias("words"))
            .distinct()
            .select("text_key", F.explode("words").alias("word"))
            .join(self.weights, "word")
            .groupBy("text_key", "label", "prior")
            .agg((F.col("prior") + F.sum("evidence")).alias("score"))
        )
        # Without evidence, the majority class scores zero and no other class scores higher.
        best_label = F.max(F.struct("score", "prior", "label"))["label"].alias("label")
        return scores.where(F.col("score") > 0).groupBy("text_key").agg(best_label)


def text_key() -> Column:
    """Return the SHA-256 digest of `question`, used to deduplicate texts before scoring."""
    return F.unhex(F.sha2("question", 256))


def _words() -> Column:
    """Return the hashes of the distinct lowercased tokens in `question`."""
    words = F.regexp_extract_all(F.lower("question"), F.lit(_TOKEN_PATTERN), 0)
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _compute_weights(counts: DataFrame, classes: DataFrame) -> DataFrame:
    total_count, max_examples = classes.agg(
        F.sum("class_uses"), F.max("examples")
    ).first()
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("word_uses"))
    unpooled_counts = counts.join(broadcast_if_small(word_totals), "word").where(
        F.col("count") >= _CLASS_LIKELIHOOD_THRESHOLD * F.col("word_uses")
    )

    def estimate_likelihood(count: Column, class_total: Column) -> Column:
        return (
            F.nvl(F.try_divide(count, class_total), F.lit(0)) * (total_count or 0)
            + _SMOOTHING
        )

    word_window = Window.partitionBy("word")
    pooled = estimate_likelihood(
        F.col("word_uses") - F.sum("count").over(word_window),
        (total_count or 0) - F.sum("class_uses").over(word_window),
    )
    return unpooled_counts.join(classes, "label").select(
        "word",
        "label",
        _fixed_point_log(
            estimate_likelihood(F.col("count"), F.col("class_uses")) / pooled
        ).alias("evidence"),
        _fixed_point_log(F.col("examples") / (max_examples or 1)).alias("prior"),
    )


def _fixed_point_log(ratio: Column) -> Column:
    """Return `log(ratio)` in integer millionths, so that sums are order-independent."""
    return F.rint(F.log(ratio) * 1e6).cast("long")
