"""Quality classifier: logistic regression over hashed words and word pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.classifiers import hashed_rows, labelled_sample, learnable, score_column
from ticklake.llm.features import BITS, word_ngrams
from ticklake.llm.linear import FtrlLogistic

#: Labelled texts of each class that training reads at most.
PER_CLASS = 2000


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS) -> np.ndarray:
    """Weights learnt by follow-the-regularised-leader updates from a bounded labelled sample.

    ``usable`` is a condition on ``sample_id``. Without any labelled text all
    weights are 0, and every score is one half.
    """
    rows = hashed_rows(labelled_sample(documents, labels, "quality", usable, per_class), word_ngrams)
    return FtrlLogistic(1 << BITS, alpha=0.5).fit(rows, updates=6000)


def quality_column(documents: DataFrame, weights: np.ndarray) -> Column:
    """Probability that a whole text is of good quality. Null and empty texts get the intercept's score."""
    return score_column(documents.sparkSession, F.col("text"), weights, lambda: word_ngrams)


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; one fold in five is never learnt from."""
    weights = train_quality(documents, labels, learnable(F.col("sample_id"), 5, 0))
    return documents.select("doc_id", quality_column(documents, weights).alias("score")).select(
        "doc_id", (~learnable(F.col("doc_id"), 5, 0)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Drop the documents that score below ``threshold``; columns stay as they are."""
    weights = train_quality(documents, labels, learnable(F.col("sample_id"), 5, 0))
    return documents.where(quality_column(documents, weights) >= threshold)
