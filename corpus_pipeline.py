"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import bpe, mixing, quality, secrets, simhash
from ticklake.llm.queries import vocabulary
from ticklake.llm.staging import staged


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores 0.3 or more."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), threshold=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group within 2 bits of SimHash distance."""
    return simhash.keep_one_of_each(docs, shingle=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials; every document stays."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares of all words."""
    return mixing.repeat_to_mix(docs, weights=(5, 2, 1))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return bpe.tokenized_corpus(docs, vocabulary())


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
