"""Train classifiers on existing labels to avoid a language model call for every question."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.models.classifier import QuestionClassifier, text_key
from askledger.models.evaluation import (
    accuracy,
    labelled_examples,
    precision_and_recall,
)
from askledger.operators.reshaping import union_by_name
from askledger.periods import Period
from askledger.sources.scratch import materialize

Classifiers = Mapping[str, QuestionClassifier]


@dataclass(frozen=True)
class Evaluation:
    """Saved classifiers by label field, and their predictions for the held-out questions."""

    classifiers: Classifiers
    predictions: DataFrame

    def accuracy(self) -> DataFrame:
        """Return holdout accuracy and the majority-class baseline for each field."""
        return union_by_name(
            accuracy(self.predictions, field, classifier.commonest)
            for field, classifier in self.classifiers.items()
        )

    def precision_and_recall(self) -> DataFrame:
        """Return holdout precision and recall per field and label."""
        return union_by_name(
            precision_and_recall(self.predictions, field) for field in self.classifiers
        )


def train_classifiers(
    questions: DataFrame,
    labels: DataFrame,
    fields: Sequence[str],
    holdout_start: datetime,
    model_path: str,
) -> Evaluation:
    """Train a classifier per field on questions before `holdout_start`; save each to a new folder.

    The holdout set is scored with the reloaded models, so the evaluation reflects what was
    saved. A time-based split matches how the models will be used.
    """
    examples = materialize(labelled_examples(questions, labels, fields))
    classifiers = fit_classifiers(
        Period(end=holdout_start).restrict(examples), fields, model_path
    )
    holdout_df = Period(start=holdout_start).restrict(examples)
    return Evaluation(
        classifiers, predict_labels(holdout_df, classifiers).drop("question")
    )


def fit_classifiers(
    examples: DataFrame, fields: Sequence[str], model_path: str
) -> Classifiers:
    """Fit a model per field on all `labelled_examples`, save it to a new folder and reload it."""
    return {
        field: QuestionClassifier.train(
            examples, f"stored_{field}", f"{model_path}/{field}"
        )
        for field in fields
    }


def load_classifiers(
    spark: SparkSession, model_path: str, fields: Sequence[str]
) -> Classifiers:
    """Load the classifiers saved by `train_classifiers`."""
    return {
        field: QuestionClassifier.load(spark, f"{model_path}/{field}")
        for field in fields
    }


def predict_labels(questions: DataFrame, classifiers: Classifiers) -> DataFrame:
    """Add a `predicted_<field>` column for each classifier.

    Do not write these to the label table, or the next run will train on its own predictions.
    """
    models_by_column = {
        f"predicted_{field}": classifier for field, classifier in classifiers.items()
    }
    predictions = union_by_name(
        model.predict(questions).toDF("_text", name)
        for name, model in models_by_column.items()
    )
    # Materialize so that adaptive query execution can handle join skew from very frequent texts.
    predictions_by_text = materialize(
        predictions.groupBy("_text").agg(
            *[F.max(name).alias(name) for name in models_by_column]
        )
    )
    fallbacks = {
        name: F.coalesce(name, F.lit(model.commonest))
        for name, model in models_by_column.items()
    }
    scored_df = questions.withColumn("_text", text_key()).join(
        predictions_by_text, "_text", "left"
    )
    return scored_df.withColumns(fallbacks).drop("_text")
