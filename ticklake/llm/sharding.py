"""Uniform random shuffle of rows into shards of exact size."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import staged

#: Rows that one task orders at most, about.
BLOCK_ROWS = 1_000_000
_LEAST_BLOCKS = 64


def hypergeometric(rng: np.random.Generator, wanted: int, other: int, draws: int) -> int:
    """How many of ``draws`` balls taken from an urn are wanted ones.

    Exact for urns of any size: probabilities are ratios to the most likely
    count, followed outwards until they no longer matter.
    """
    low, high = max(0, draws - other), min(wanted, draws)
    if low == high:
        return low
    mode = min(max((draws + 1) * (wanted + 1) // (wanted + other + 2), low), high)
    reach = int(12 * math.sqrt(draws * wanted / (wanted + other) + 1)) + 40
    up = np.arange(mode, min(high, mode + reach), dtype=float)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=float)
    rise = np.cumprod((wanted - up) * (draws - up) / ((up + 1) * (other - draws + up + 1)))
    fall = np.cumprod(down * (other - draws + down) / ((wanted - down + 1) * (draws - down + 1)))
    chances = np.concatenate([fall[::-1], [1.0], rise]).cumsum()
    return mode - len(fall) + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int = 0) -> list[list[int]]:
    """How many rows each block sends to each shard, drawn as a uniform shuffle of all rows would have it."""
    rng, free, matrix = np.random.default_rng(seed), list(shards), []
    for size in blocks:
        row, left, rest = [], size, sum(free)
        for s, room in enumerate(free):
            rest -= room
            row.append(hypergeometric(rng, room, rest, left))
            left -= row[-1]
            free[s] -= row[-1]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard) to every row.

    Shard sizes differ by one at most, and every order of the rows is equally
    likely. Rows are dealt to blocks at random, whatever they hold, so repeated
    rows, null ids or a hot key make no block larger. The counts that blocks
    send to shards are drawn up front; each block permutes its rows and cuts
    them by these counts, and each shard permutes what arrives, in cells of
    bounded size. An empty table gives an empty result. Input columns called
    ``block_``, ``draw_`` or ``cell_`` are not allowed.
    """
    total = rows.count()
    blocks = max(_LEAST_BLOCKS, math.ceil(total / BLOCK_ROWS))
    cells = math.ceil(blocks / shards) + 1
    dealt = staged(rows.select("*", F.floor(F.rand(seed) * blocks).cast("int").alias("block_"),
                               F.rand(seed + 1).alias("draw_"), F.floor(F.rand(seed + 2) * cells).cast("int").alias("cell_")), "shard-blocks")
    sizes = sorted((r["block_"], r["count"]) for r in dealt.groupBy("block_").count().collect())
    matrix = communication_matrix([n for _, n in sizes], [total // shards + (s < total % shards) for s in range(shards)], seed)
    ends = rows.sparkSession.createDataFrame(
        [(block, np.cumsum(row).tolist()) for (block, _), row in zip(sizes, matrix)], "block_ int, ends_ array<long>")
    place = F.row_number().over(Window.partitionBy("block_").orderBy("draw_"))
    # one row of the matrix for each block of a million rows
    sent = staged(dealt.withColumn("place_", place).join(F.broadcast(ends), "block_")
                  .withColumn("shard", F.size(F.filter("ends_", lambda end: end < F.col("place_"))))
                  .withColumn("draw_", F.xxhash64("draw_", "block_")).drop("block_", "place_", "ends_"), "shard-rows")
    counts = sent.groupBy("shard", "cell_").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("cell_").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("shard", "cell_", F.coalesce(before, F.lit(0)).alias("start_"))
    within = F.row_number().over(Window.partitionBy("shard", "cell_").orderBy("draw_"))
    return (sent.withColumn("place_", within).join(F.broadcast(starts), ["shard", "cell_"])
            .withColumn("slot", F.col("start_") + F.col("place_") - 1).drop("cell_", "draw_", "place_", "start_"))


def document_shards(documents: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    ``size`` is the text's length in UTF-8 plus 8 bytes for its length prefix;
    a null text counts as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
