"""What the text classifiers share: a bounded training sample and the scoring column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.linear import probability


def learnable(doc_id: Column, folds: int, held_out: int) -> Column:
    """True for documents whose label may be learnt; one of ``folds`` folds stays unseen."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != held_out


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled texts of each class, as ``label`` (0 or 1) and ``text``.

    Documents are drawn by a hash of their id, so the sample is the same on
    every run. Null labels and ids are passed over; an id that repeats gives
    one row.
    """
    known = labels.select(F.col("doc_id").alias("sample_id"), F.col(label).cast("int").alias("label")).where(
        usable & F.col("label").isin(0, 1) & F.col("sample_id").isNotNull())
    chosen = None
    for value in (0, 1):
        drawn = (known.where(F.col("label") == value).distinct()
                 .orderBy(F.xxhash64("sample_id"), "sample_id").limit(per_class))
        chosen = drawn if chosen is None else chosen.unionAll(drawn)
    # at most 2 * per_class rows of two numbers, whatever the size of the tables
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("sample_id"))
            .groupBy("sample_id", "label").agg(F.min("text").alias("text")).select("label", "text"))


def hashed_rows(sample: DataFrame, features: Callable[..., tuple[np.ndarray, np.ndarray]], column: str = "text") -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Features of the sample's texts (or another ``column``), computed on the executors: buckets, values and label of each."""

    def extract(batches):
        for batch in batches:
            pairs = [features(value) for value in batch[column]]
            yield pd.DataFrame({"label": batch["label"], "buckets": [b.astype("<i4").tobytes() for b, _ in pairs],
                                "parts": [v.astype("<f4").tobytes() for _, v in pairs]})

    rows = sample.mapInPandas(extract, "label int, buckets binary, parts binary").toPandas()
    return [(np.frombuffer(b, "<i4"), np.frombuffer(v, "<f4"), int(y)) for b, v, y in sorted(zip(rows["buckets"], rows["parts"], rows["label"]))]


def score_column(spark: SparkSession, text: Column, weights: np.ndarray, features_maker: Callable[[], Callable]) -> Column:
    """Probability of label 1: the logistic of a text's sparse dot product with ``weights`` (intercept last)."""
    shared = spark.sparkContext.broadcast(weights.astype("f4"))  # one fixed-size table of weights

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, features = shared.value, features_maker()
        for texts in batches:
            margins = np.zeros(len(texts))
            for i, value in enumerate(texts):
                buckets, parts = features(value)
                margins[i] = table[buckets].astype(float) @ parts + table[-1]
            yield pd.Series(probability(margins))

    return F.pandas_udf(score, "double")(text)
