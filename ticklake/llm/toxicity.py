"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.classifiers import hashed_rows, labelled_sample, learnable, score_column
from ticklake.llm.features import BITS, CharNgrams
from ticklake.llm.linear import FtrlLogistic
from ticklake.llm.staging import staged

#: Labelled texts of each class that training reads at most.
PER_CLASS = 1500


class _Presence:
    """Character n-grams of a text, each with the value 1."""

    def __init__(self):
        self.ngrams = CharNgrams()

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        buckets = self.ngrams(text)
        return buckets, np.ones(len(buckets))


def distinct_ngrams(sample: DataFrame) -> DataFrame:
    """``label`` and ``buckets`` of each text: the table cells of its distinct character n-grams."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams = CharNgrams()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "buckets": [ngrams(text).astype("i4") for text in batch["text"]]})

    return sample.mapInPandas(extract, "label int, buckets array<int>")


def log_count_ratios(ngrams: DataFrame) -> np.ndarray:
    """For each bucket, the log of how much more often texts of class 1 hold it than texts of class 0.

    Ratios are drawn towards 0 by two standard errors, so that an n-gram which
    only a few texts hold says nothing. Only the ratios that are left reach the
    driver.
    """
    texts = {row["label"]: row["count"] + 2 for row in ngrams.groupBy("label").count().collect()}
    held = ngrams.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        (F.count_if(F.col("label") == 0) + 1).alias("clean"), (F.count_if(F.col("label") == 1) + 1).alias("toxic"))
    ratio = F.log(F.col("toxic") / texts.get(1, 2)) - F.log(F.col("clean") / texts.get(0, 2))
    sure = F.abs(ratio) - 2 * F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    telling = held.where(sure > 0).select("bucket", (F.signum(ratio) * sure).alias("ratio")).toPandas()
    ratios = np.zeros(1 << BITS)
    ratios[telling["bucket"].to_numpy(dtype=np.int64)] = telling["ratio"]
    return ratios


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS) -> np.ndarray:
    """Weights of a linear classifier over ratio-scaled n-grams, with the ratios multiplied in.

    ``usable`` is a condition on ``sample_id``. Without any labelled text all
    weights are 0, and every score is one half.
    """
    ngrams = staged(distinct_ngrams(labelled_sample(documents, labels, "toxic", usable, per_class)), "toxicity-ngrams")
    ratios = log_count_ratios(ngrams)
    shared = documents.sparkSession.sparkContext.broadcast(ratios)  # one fixed-size table

    def scaled(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = np.asarray(buckets, dtype=np.int64)
        values = shared.value[buckets]
        return buckets[values != 0], values[values != 0]

    # settings, n-gram sizes and the two standard errors were chosen by cross-validation inside the folds that may be learnt
    weights = FtrlLogistic(1 << BITS, alpha=0.3, l2=1.0).fit(hashed_rows(ngrams, scaled, "buckets"), updates=6000)
    return np.append(weights[:-1] * ratios, weights[-1])


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; one fold in three is never learnt from.

    Null and empty texts have no n-grams and get the intercept's score.
    """
    weights = train_toxicity(documents, labels, learnable(F.col("sample_id"), 3, 1))
    scores = score_column(documents.sparkSession, F.col("text"), weights, _Presence)
    return documents.select("doc_id", scores.alias("score")).select(
        "doc_id", (~learnable(F.col("doc_id"), 3, 1)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
