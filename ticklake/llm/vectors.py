"""Near-duplicate vectors: learnt binary codes, multi-index Hamming tables, and a check of the original vectors."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components
from ticklake.llm.staging import staged

#: Vectors that the rotations are learnt from at most.
SAMPLE = 10_000
#: Hamming tables, and the bits of a code that each one is keyed by.
TABLES, KEY_BITS = 16, 16
#: Of a code's first 128 bits, how many may differ in a pair that is still looked at. At a cosine of 0.95 about 13 do.
NEAR_BITS = 36


def is_usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and whose components are all finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; one that 64 bits can't hold stops the job."""
    def whole(x: Column) -> Column:
        y = x.cast("double") * scale
        return F.when(F.abs(y) < 2.0 ** 63, F.floor(y)).otherwise(F.raise_error(F.lit("a vector has a component too large for 64 bits")).cast("long"))

    return F.transform(vector, whole)


def learn_rotations(sample: np.ndarray, count: int, rounds: int = 30, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Centre and ``count`` rotations by iterative quantisation.

    Each rotation starts at random and is turned, again and again, to where the
    sample's components lie closest to their signs. That makes bits balanced
    and keeps near vectors on the same side.
    """
    rng, centre = np.random.default_rng(seed), sample.mean(axis=0)
    data, size = sample - centre, sample.shape[1]
    found = []
    for _ in range(count):
        rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(data @ rotation >= 0, 1.0, -1.0).T @ data)
            rotation = (left @ right).T
        found.append(rotation)
    return centre, np.concatenate(found, axis=1)


def binary_codes(vectors: np.ndarray, centre: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Codes as rows of 16-bit numbers."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    bits = np.packbits((unit - centre) @ rotations >= 0, axis=1)[:, :TABLES * KEY_BITS // 8]
    return np.ascontiguousarray(bits).view(">u2")


def vector_links(vectors: DataFrame, least: float) -> DataFrame:
    """Pairs ``a < b`` of distinct vectors with a cosine of ``least`` or more, with ``copies_a`` and ``copies_b``.

    ``vectors`` has ``id``, ``copies``, ``norm`` and ``vector`` as doubles. Two
    vectors meet if their codes agree in the key of one of the tables; codes
    that differ in too many bits are passed over; the rest is compared in full.
    Of pairs just at a cosine of 0.95, about 96 in 100 meet, and more the
    closer they are.
    """
    sample = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    if len(sample) < 2:
        return vectors.sparkSession.createDataFrame([], "a long, b long, copies_a long, copies_b long")
    fitted = np.stack(sample["vector"].to_numpy())
    fitted = fitted / np.linalg.norm(fitted, axis=1, keepdims=True)
    centre, rotations = learn_rotations(fitted, -(-TABLES * KEY_BITS // fitted.shape[1]))

    def encode(batches):
        for batch in batches:
            if len(batch):
                codes = binary_codes(np.stack(batch["vector"].to_numpy()), centre, rotations)
                longs = np.ascontiguousarray(codes[:, :8]).view(">i8").astype("i8")
                yield pd.DataFrame({"id": batch["id"], "head": longs[:, 0], "tail": longs[:, 1], "keys": list(codes.astype("i4"))})

    coded = vectors.select("id", "vector").mapInPandas(encode, "id long, head long, tail long, keys array<int>")
    tables = staged(coded.select("id", "head", "tail", F.posexplode("keys").alias("table", "key")), "hamming-tables")
    x, y = tables.alias("x"), tables.alias("y")
    differing = F.bit_count(F.col("x.head").bitwiseXOR(F.col("y.head"))) + F.bit_count(F.col("x.tail").bitwiseXOR(F.col("y.tail")))
    met = (F.col("x.table") == F.col("y.table")) & (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id"))
    pairs = staged(x.join(y, met & (differing <= NEAR_BITS)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "vector-pairs")
    one, two = [vectors.select(*[F.col(c).alias(f"{c}_{side}") for c in vectors.columns]) for side in "ab"]
    dot = F.aggregate(F.zip_with("vector_a", "vector_b", lambda p, q: p * q), F.lit(0.0), lambda total, x: total + x)
    return (pairs.join(one, F.col("a") == F.col("id_a")).join(two, F.col("b") == F.col("id_b"))
            .where(dot / (F.col("norm_a") * F.col("norm_b")) >= least).select("a", "b", "copies_a", "copies_b"))


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    ``n_links`` counts the other vectors with a cosine of ``least`` or more,
    ``component_id`` is the smallest ``vec_id`` reachable over such links, and
    ``kept`` marks the vector that names its group. Equal vectors are compared
    once and counted each. Null, empty and zero vectors and those with a null or
    non-finite component link with nothing. Vectors link only with those of
    their own length; each length has rotations and tables of its own.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    rows = embeddings.select("vec_id", F.when(is_usable(F.col("embedding")), vector).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    # two independent 64-bit hashes name a vector's value
    rows = rows.withColumn("norm", norm).withColumn("vector", F.when(usable & F.col("vec_id").isNotNull(), F.col("vector")))
    rows = rows.withColumn("value", F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector").alias("p"), F.xxhash64(F.lit(1), "vector").alias("q"))))
    rows = staged(rows, "vectors")
    groups = staged(rows.where("value is not null").groupBy("value").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-values")
    firsts = staged(groups.join(rows.select(F.col("vec_id").alias("first"), "norm", "vector", F.col("value").alias("own")),
                                (F.col("id") == F.col("first")) & (F.col("value") == F.col("own")))
                    .select("id", "copies", "norm", "vector").dropDuplicates(["id"]), "distinct-vectors")
    lengths = sorted(row["n"] for row in firsts.select(F.size("vector").alias("n")).distinct().collect())
    found = [vector_links(firsts.where(F.size("vector") == n), least) for n in lengths] or [vector_links(firsts, least)]
    links = staged(reduce(DataFrame.unionAll, found), "vector-links")
    both = links.select(F.col("a").alias("node"), F.col("copies_b").alias("n")).unionAll(links.select(F.col("b").alias("node"), F.col("copies_a").alias("n")))
    reach = connected_components(links.select("a", "b"))
    found = (groups.join(both.groupBy("node").agg(F.sum("n").alias("n")), F.col("id") == F.col("node"), "left").drop("node")
             .join(reach, F.col("id") == F.col("node"), "left")
             .select(F.col("value").alias("of"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    return rows.select("vec_id", "value").join(staged(found, "vector-groups"), F.col("value") == F.col("of"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
