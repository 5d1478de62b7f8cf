"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook that is learnt from all parts."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import staged
from ticklake.llm.vectors import whole_components

#: Entries of a codebook at most: what one byte can name.
ENTRIES = 256
#: Components below this size can be squared and added up in 64 bits; larger ones are compared in numbers of any length.
_SMALL = 1 << 28


class Codebook:
    """Entries for one part of a vector, sliced by dimension so that bitmasks find the nearest one.

    For each dimension the entries' coordinates are sorted, and ``masks[d][i]``
    has a bit for each of the ``i`` entries with the smallest ones. The entries
    within a range are those of the mask at its end without those at its start.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, self.order, axis=0)
        self.masks = []
        for column in self.order.T:
            bits = np.zeros((len(column) + 1, -(-len(column) // 64) * 64), dtype=np.uint8)
            for i, entry in enumerate(column):
                bits[i + 1:, entry] = 1
            self.masks.append(np.packbits(bits, axis=1, bitorder="little").view("<u8"))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry, ties to the lower one, and its squared distance.

        The distance to any entry is a radius: a nearer entry can't be further
        away in any dimension. ANDing the masks of these ranges leaves few
        entries, and every one that can be the nearest.
        """
        if not parts.size:
            return np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
        largest = max(int(x) for array in (parts, self.entries) for x in (array.max(), -array.min()))
        numbers = np.int64 if largest < _SMALL else object
        parts, entries, coordinates = (array.astype(numbers) for array in (parts, self.entries, self.coordinates))
        radius = self._first_radius(parts, entries, coordinates)
        near = np.full((len(parts), self.masks[0].shape[1]), ~np.uint64(0))
        for d, masks in enumerate(self.masks):
            start = np.searchsorted(coordinates[:, d], parts[:, d] - radius, side="left")
            near &= masks[np.searchsorted(coordinates[:, d], parts[:, d] + radius, side="right")] & ~masks[start]
        row, entry = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
        distance = ((parts[row] - entries[entry]) ** 2).sum(axis=1)
        starts = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, starts)
        return np.minimum.reduceat(np.where(distance == least[row], entry, len(entries)), starts), least

    def _first_radius(self, parts: np.ndarray, entries: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        """Distance of each part, rounded down, to the best of the entries that are next to it in one of the dimensions."""
        least = None
        for d in range(parts.shape[1]):
            beside = self.order[np.searchsorted(coordinates[:, d], parts[:, d]).clip(0, len(entries) - 1), d]
            distance = ((parts - entries[beside]) ** 2).sum(axis=1)
            least = distance if least is None else np.minimum(least, distance)
        return np.array([math.isqrt(int(x)) for x in least], dtype=parts.dtype)


Codebooks = dict[int, list[Codebook]]


def _by_length(batch: pd.DataFrame, parts: int) -> Iterator[tuple[int, pd.DataFrame, list[np.ndarray]]]:
    """A batch's vectors by their length, cut into parts."""
    for length, rows in batch.groupby(batch["vector"].map(len)):
        yield length, rows, np.array_split(np.stack(rows["vector"].to_numpy()).astype(np.int64), parts, axis=1)


def first_codebooks(vectors: DataFrame, parts: int) -> Codebooks:
    """The parts of the vectors with the smallest ids, for each length of vectors. Vectors without an id come last."""
    order = Window.partitionBy(F.size("vector")).orderBy(F.col("vec_id").asc_nulls_last(), "vector")
    seeds = vectors.select("vec_id", "vector", F.row_number().over(order).alias("place")).where(F.col("place") <= ENTRIES)
    found = seeds.orderBy("place").toPandas()  # one codebook's worth of vectors for each length
    return {length: [Codebook(part) for part in cut] for length, _, cut in _by_length(found, parts)} if len(found) else {}


def moved_codebooks(vectors: DataFrame, books: Codebooks, parts: int) -> Codebooks:
    """Every entry moved to the mean, rounded down, of the parts it is nearest to; entries without any stay.

    Each task adds up its own parts, so only totals are shuffled. The upper and
    lower 32 bits of components are added up apart and can't overflow.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)  # 256 entries for each part

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, _, cut in _by_length(batch, parts):
                for p, (book, part) in enumerate(zip(shared.value[length], cut)):
                    total = totals.setdefault((length, p), np.zeros((len(book.entries), 1 + 2 * part.shape[1]), dtype=np.int64))
                    np.add.at(total, book.nearest(part)[0], np.hstack([np.ones((len(part), 1), dtype=np.int64), part >> 32, part & 0xFFFFFFFF]))
        for (length, p), total in totals.items():
            used = np.flatnonzero(total[:, 0])
            yield pd.DataFrame({"length": length, "part": p, "entry": used, "total": list(total[used])})

    totals = (vectors.select("vector").mapInPandas(add_up, "length int, part int, entry int, total array<long>")
              .select("length", "part", "entry", F.posexplode("total").alias("place", "n")).groupBy("length", "part", "entry", "place")
              .agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).groupBy("length", "part", "entry")
              .agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("totals")))
    entries = {length: [book.entries.copy() for book in cut] for length, cut in books.items()}
    for row in totals.collect():  # at most one row for each entry
        count, *sums = (int(total["n"]) for total in row["totals"])
        size = len(sums) // 2
        entries[row["length"]][row["part"]][row["entry"]] = [((high << 32) + low) // count for high, low in zip(sums[:size], sums[size:])]
    return {length: [Codebook(part) for part in cut] for length, cut in entries.items()}


def codebook_digest(cut: list[Codebook]) -> str:
    """SHA-256 of all entries' components by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in cut for x in book.entries.ravel().tolist()).encode()).hexdigest()


def vector_codes(embeddings: DataFrame, scale: int = 1024, parts: int = 4, rounds: int = 4) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every vector that is not null and has only finite components.

    Components become ``floor(scale * x)``, and vectors are cut into equal
    parts. ``code`` names the nearest entry of each part in two hex digits,
    ``error`` is their squared distance, ``label_error`` its sum over all
    vectors of a label, those without one together.

    Vectors of each length have codebooks of their own; where a length can't
    be cut evenly, the first parts are one component longer. An empty vector's
    code is all zeros. Repeated rows are each coded and each count. Components
    and errors that 64 bits can't hold stop the job.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = staged(embeddings.where(finite).select(
        "vec_id", "label", whole_components(F.col("embedding"), scale).alias("vector")), "whole-vectors")
    books = first_codebooks(vectors, parts)
    for _ in range(rounds):
        books = moved_codebooks(vectors, books, parts)
    shared = embeddings.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digests = {length: codebook_digest(cut) for length, cut in shared.value.items()}
        for batch in batches:
            for length, rows, cut in _by_length(batch, parts):
                entries, errors = zip(*[book.nearest(part) for book, part in zip(shared.value[length], cut)])
                yield pd.DataFrame({"vec_id": rows["vec_id"], "label": rows["label"], "code": [bytes(code).hex() for code in np.stack(entries, axis=1).tolist()],
                                    "error": sum(errors), "codebooks_sha256": digests[length]})

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    coded = staged(vectors.mapInPandas(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long, codebooks_sha256 string"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
