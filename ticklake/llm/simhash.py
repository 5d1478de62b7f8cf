"""SimHash near-duplicates: word-shingle fingerprints linked within a few differing bits."""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components
from ticklake.llm.staging import staged

_SEED = 42
_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text, as a signed number.

    Letters A to Z are lowered and the text is cut at ASCII white space. A bit
    is set if it is set in more than half of the shingles' XXH64 hashes. A text
    of fewer words is one shingle; a null or wordless text gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    total, ones = len(words) - shingle + 1, np.zeros(64, dtype=np.int64)
    hashes = (xxhash.xxh64_intdigest(s, _SEED) for s in map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle)))))
    for start in range(0, total, _AT_ONCE):
        part = np.fromiter(islice(hashes, _AT_ONCE), dtype=">u8", count=min(_AT_ONCE, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(of, "long")(text)


def _masks(flips: int) -> list[int]:
    """All 64-bit patterns with at most ``flips`` bits set, as signed numbers."""
    patterns = (sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(range(64), n))
    return [p - (1 << 64) if p >> 63 else p for p in patterns]


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links that join all distinct fingerprints within ``max_distance`` bits of each other, directly or by a chain.

    ``prints`` has a distinct ``print`` and its ``id``; the result has ids ``a``
    and ``b``. Every fingerprint emits all variants within half the distance.
    Two fingerprints within the distance share a variant, and two that share
    one are within the distance, so linking each fingerprint of a variant to
    the next loses nothing and never lists all pairs.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: fingerprints meet half-way")
    variants = prints.select("id", "print", F.explode(F.array(*[
        F.col("print").bitwiseXOR(F.lit(mask).cast("long")) for mask in _masks(max_distance // 2)])).alias("variant"))
    meeting = Window.partitionBy("variant").orderBy("print")
    return (variants.select("id", "print", F.lag("id").over(meeting).alias("a"), F.lag("print").over(meeting).alias("near"))
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("near"))) <= max_distance)
            .select("a", F.col("id").alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Null ids
    take part but never name a group, unless a group has no other id. Copies
    share a fingerprint and are compared once.
    """
    rows = staged(documents.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("print")), "fingerprints")
    firsts = staged(rows.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(firsts.where("id is not null"), max_distance))
    named = staged(firsts.join(groups, F.col("id") == F.col("node"), "left")
                   .select("print", F.coalesce("component", "id").alias("component_id")), "fingerprint-groups")
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id. Columns stay as they are.

    Rows that share the id of a kept document stay with it, and rows without an
    id stay, since nothing tells them apart.
    """
    groups = near_duplicate_groups(documents, shingle, max_distance)
    dropped = staged(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped-copies")
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")
