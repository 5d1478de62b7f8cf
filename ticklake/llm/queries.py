"""One job per operator, with the parameters it runs with in production; each takes a session and a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import bpe, extraction, infilling, mixing, quality, quantization, secrets, sharding, simhash, topk, toxicity, vectors, warc
from ticklake.session import new_run_dir


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary() -> str:
    """Byte-level vocabulary that documents are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    return secrets.secret_report(_read(spark, tables, "documents"))


def vector_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of 0.95 or more."""
    return vectors.near_duplicate_vectors(_read(spark, tables, "embeddings"), least=0.95)


def uniform_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, in uniformly random order."""
    return sharding.document_shards(_read(spark, tables, "documents"), shards=24)


def web_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page as a WARC record, then read the archive back."""
    path = new_run_dir(spark, "web-archive")
    warc.write_archive(_read(spark, tables, "pages"), path, date="2025-01-01T00:00:00Z")
    return warc.archived_pages(warc.read_archive(spark, path))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    return mixing.taken_words(_read(spark, tables, "documents"), weights=(5, 2, 1))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints are linked by at most 2 differing bits."""
    return simhash.near_duplicate_groups(_read(spark, tables, "documents"), shingle=3, max_distance=2)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 best inner products of every hundredth embedding with all others."""
    return topk.top_inner_products(_read(spark, tables, "embeddings"), k=10, scale=1024, every=100)


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    return bpe.token_digests(_read(spark, tables, "documents"), vocabulary())


def text_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_scores(_read(spark, tables, "documents"), _read(spark, tables, "labels"), threshold=0.7)


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document."""
    return quality.quality_scores(_read(spark, tables, "documents"), _read(spark, tables, "labels"), threshold=0.3)


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.main_text(_read(spark, tables, "pages"))


def infilling_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text rebuilt from it."""
    return infilling.infilling_digests(_read(spark, tables, "documents"))


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of four bytes for all embeddings, and what they lose."""
    return quantization.vector_codes(_read(spark, tables, "embeddings"), scale=1024, parts=4, rounds=4)
