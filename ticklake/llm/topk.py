"""Exact top-k search by inner product over a bit-sliced index."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.vectors import is_usable, whole_components

#: Rows of one index block, and queries that one task runs against it, about.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 256
#: Bits kept of each component; the rest is settled when boundary rows are scored exactly.
SLICE_BITS = 7
#: Vectors whose components all stay below this size have scores that fit 64 bits; others are scored in numbers of any length.
_SMALL = 1 << 27


def _signed_digits(number: int) -> list[tuple[int, int]]:
    """A number as few signed powers of two: (power, sign)."""
    digits, power = [], 0
    while number:
        if number & 1:
            sign = 2 - (number & 3)
            digits.append((power, sign))
            number -= sign
        number >>= 1
        power += 1
    return digits


class BitSlicedIndex:
    """One block of integer vectors, held as bitmaps: bit b of component d over all rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.shift = max(0, int(np.abs(rows).max(initial=0)).bit_length() + 1 - SLICE_BITS)
        coarse = rows >> self.shift
        rest = rows - (coarse << self.shift) - self._middle
        self.most_rest = math.sqrt((rest * rest).sum(axis=1).max(initial=0))
        self.most_coarse = math.sqrt((coarse * coarse).sum(axis=1).max(initial=0))
        lifted = (coarse + (1 << SLICE_BITS - 1)).astype(np.uint8)
        self.slices = [[self._bitmap(lifted[:, d] >> b & 1) for b in range(SLICE_BITS)] for d in range(rows.shape[1])]
        self.inverse = [[~bitmap for bitmap in part] for part in self.slices]
        self.all = self._bitmap(np.ones(len(ids), dtype=np.uint8))

    @property
    def _middle(self) -> int:
        return (1 << self.shift) >> 1

    def _bitmap(self, bits: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(bits, (0, -len(bits) % 64))).view(np.uint64)

    def _sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's weighted sum, up to a constant: full adders take three bitmaps of a power to two."""
        columns: dict[int, list[np.ndarray]] = {}
        for d, weight in enumerate(weights.tolist()):
            for power, sign in _signed_digits(weight):
                for b, bitmap in enumerate(self.slices[d] if sign > 0 else self.inverse[d]):
                    columns.setdefault(power + b, []).append(bitmap)
        slices, power = [], 0
        while columns:
            column = columns.pop(power, [])
            while len(column) > 1:
                a, b = column.pop(), column.pop()
                odd = a ^ b
                if column:
                    c = column.pop()
                    carry, odd = (a & b) | (odd & c), odd ^ c
                else:
                    carry = a & b
                column.insert(0, odd)
                columns.setdefault(power + 1, []).append(carry)
            slices.append(column[0] if column else np.zeros_like(self.all))
            power += 1
        return slices

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, ties to smaller ids; rows called ``own`` don't count.

        Coarse scores are read from the highest slice down until k rows are
        above the cut. Every row that the rounding could still lift over it is
        a boundary row and is scored in full.
        """
        down = max(0, int(np.abs(query).max(initial=0)).bit_length() + 1 - SLICE_BITS)
        weights = (query + ((1 << down) >> 1)) >> down
        off = query - (weights << down)
        reach = math.sqrt(query @ query) * self.most_rest + math.sqrt(off @ off) * self.most_coarse * (1 << self.shift)
        slices = self._sums(weights)
        allowed = self.all & ~self._bitmap((self.ids == own).astype(np.uint8))
        sure, open_, cut = np.zeros_like(allowed), allowed, 0
        for power in range(len(slices) - 1, -1, -1):
            high = open_ & slices[power]
            if int(np.bitwise_count(sure | high).sum()) >= k:
                open_, cut = high, cut | 1 << power
            else:
                sure, open_ = sure | high, open_ & ~slices[power]
        cut = max(0, cut - 2 * (int(reach / (1 << self.shift + down)) + 1))
        above, equal = np.zeros_like(allowed), allowed
        for power in range(len(slices) - 1, -1, -1):
            if cut >> power & 1:
                equal = equal & slices[power]
            else:
                above, equal = above | (equal & slices[power]), equal & ~slices[power]
        at = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8))[:len(self.ids)])
        scores = self.rows[at] @ query
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][best], scores[best]


def top_rows(ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> pd.DataFrame:
    """``query_id, vec_id, score`` of each query's k best rows.

    Rows and queries with a large component are few. They are scored in
    numbers of any length, all others through one index.
    """
    large, large_query = (np.abs(x).max(axis=1, initial=0) >= _SMALL for x in (rows, queries))
    index = BitSlicedIndex(ids[~large], rows[~large])
    wide = rows[large].astype(object)
    found = []
    for own, query, is_large in zip(query_ids, queries, large_query):
        near, scores = (ids[:0], []) if is_large or not len(index.ids) else index.top(query, own, k)
        others, exact = (ids, rows.astype(object)) if is_large else (ids[large], wide)
        best = [*zip(near, map(int, scores)), *((i, score) for i, score in zip(others, exact @ query.astype(object)) if i != own)]
        best = sorted(best, key=lambda row: (-row[1], row[0]))[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": [i for i, _ in best], "score": [score for _, score in best]}))
    return pd.concat(found)


def top_inner_products(embeddings: DataFrame, k: int = 10, scale: int = 1024, every: int = 100) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each vector whose id is divisible by ``every``, its k best others.

    Components are ``floor(scale * x)``; the score is their exact inner
    product, ties go to the smaller id. Vectors are compared with all of their
    own length. Blocks of queries meet blocks of rows, each row once per query
    block. Null and empty vectors, those with null or non-finite components and
    rows without an id take no part. A component, or one of the best scores,
    that 64 bits can't hold stops the job.
    """
    rows = embeddings.where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), whole_components(F.col("embedding"), scale).alias("row"), F.size("embedding").alias("length"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if(F.col("id") % every == 0).alias("queries")).first()
    blocks, query_blocks = max(1, math.ceil(size["rows"] / BLOCK_ROWS)), max(1, math.ceil(size["queries"] / BLOCK_QUERIES))

    def dealt(own: str, count: int, other: str, others: int) -> DataFrame:
        return rows.select("length", "id", "row", F.pmod(F.xxhash64("id", "row"), F.lit(count)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        one, two = (np.stack(side["row"].to_numpy()).astype(np.int64) for side in (left, right))
        return top_rows(left["id"].to_numpy(), one, two, right["id"].to_numpy(), k)

    met = ["length", "block", "queries"]
    candidates = dealt("block", blocks, "queries", query_blocks).groupBy(*met)
    queries = dealt("queries", query_blocks, "block", blocks).where(F.col("id") % every == 0).dropDuplicates(["id", "block"]).groupBy(*met)
    best = candidates.cogroup(queries).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
