"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import staged

#: Documents that one fold rounds, about.
GROUP = 128
#: Most copies of a document.
MOST = 3

# Rounds one sorted group. `open` is the document whose chance is still a fraction; each next document meets it,
# and one of the two becomes whole (taken or not) while the other keeps the rest of their joint chance.
_ROUND = """
aggregate(members, struct(cast(null as {kind}) as open, cast(array() as array<struct<member:{kind},up:boolean>>) as done),
  (acc, x) -> if(acc.open is null, struct(x as open, acc.done as done),
    if(acc.open.chance + x.chance < 1,
      if(x.draw * (acc.open.chance + x.chance) < acc.open.chance,
        struct({old} as open, array_append(acc.done, struct(x as member, false as up)) as done),
        struct({new} as open, array_append(acc.done, struct(acc.open as member, false as up)) as done)),
      if(x.draw * (2 - acc.open.chance - x.chance) < 1 - x.chance,
        struct({new_left} as open, array_append(acc.done, struct(acc.open as member, true as up)) as done),
        struct({old_left} as open, array_append(acc.done, struct(x as member, true as up)) as done)))))
"""
_FIELDS = ("size", "doc_id", "chance", "draw")


def _with_chance(row: str, chance: str) -> str:
    return "named_struct(" + ", ".join(f"'{f}', {chance if f == 'chance' else f'{row}.{f}'}" for f in _FIELDS) + ")"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float = MOST) -> DataFrame:
    """Add each source's ``target``: its share of all words by weight, at most ``most`` times its own.

    ``sizes`` has one row per ``source`` with its ``source_size``. Weights
    repeat over the sources in code-point order, null last. What a full source
    can't take goes to the others by weight, until none is over: every source
    gets ``min(most * size, level * weight)`` for the one level that uses up
    the total.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    filling = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0))) / F.sum("weight").over(onwards)
    return (sizes.withColumn("weight", weight).withColumn("full_at", F.col("source_size") * most / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
            .select("source", "source_size", F.least(F.col("source_size") * float(most), F.col("level") * F.col("weight")).alias("target")))


def mix_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """How many copies of every document the mix takes, as ``doc_id, size, source_size, target, copies``.

    ``size`` counts words. A source's documents share the chance
    ``target / source_size``; its whole part is taken, its fraction is rounded
    so that the words taken stay close to the target. Documents of like size are
    rounded against each other, longest first, in groups of about ``GROUP``; what stays open in
    a group goes on to the next level, until one document of a source is left.
    Draws come from hashes of ids, so reruns agree. Null sources form a source
    of their own; null texts have no words; a source without words takes
    nothing. Rows that repeat an id are rounded one by one.
    """
    rows = staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = staged(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mix-targets")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    named = targets.withColumnRenamed("source", "of_source")
    rows = (rows.join(named, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
            .withColumn("whole", F.floor(copies + 1e-9)).withColumn("chance", F.greatest(copies - F.col("whole"), F.lit(0.0))))
    keys = ["source", "source_size", "target", "whole"]
    done = [rows.where("chance < 1e-9").select("doc_id", "size", *keys, F.lit(False).alias("up"))]
    left, level = rows.where("chance >= 1e-9").select("doc_id", "size", *keys, "chance"), 0
    while True:
        left = staged(left.withColumn("like", F.floor(F.log2(F.col("size") + 1) * (4 if level == 0 else 0))), "mix-open")
        counts = left.groupBy("source", "like").agg(F.count("*").alias("n")).select(
            F.col("source").alias("of_source"), F.col("like").alias("of_like"), F.ceil(F.col("n") / GROUP).alias("groups"))
        draw = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed), F.lit(level)), 11) * (2.0 ** -53)
        grouped = (left.join(staged(counts, "mix-groups"), F.col("source").eqNullSafe(F.col("of_source")) & (F.col("like") == F.col("of_like")))
                   .withColumn("part", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + 1), F.lit(level)), F.col("groups")))
                   .withColumn("member", F.struct("size", "doc_id", "chance", draw.alias("draw")))
                   .groupBy(*keys, "like", "part").agg(F.sort_array(F.collect_list("member"), asc=False).alias("members")))
        rounded = staged(grouped.select(*keys, F.expr(_rounding(left)).alias("r")), "mix-rounded")
        done.append(rounded.select(*keys, F.inline("r.done")).select("member.doc_id", "member.size", *keys, "up"))
        left = rounded.select("r.open.doc_id", "r.open.size", *keys, F.col("r.open.chance").alias("chance"))
        level += 1
        if rounded.groupBy("source").count().where("count > 1").isEmpty():
            break
    last = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), F.lit(-1)), 11) * (2.0 ** -53)
    done.append(left.select("doc_id", "size", *keys, (last < F.col("chance")).alias("up")))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("up").cast("long")).alias("copies"))


def _rounding(left: DataFrame) -> str:
    kind = f"struct<size:bigint,doc_id:{left.schema['doc_id'].dataType.simpleString()},chance:double,draw:double>"
    joint = "acc.open.chance + x.chance"
    return _ROUND.format(kind=kind, old=_with_chance("acc.open", joint), new=_with_chance("x", joint),
                         old_left=_with_chance("acc.open", f"{joint} - 1"), new_left=_with_chance("x", f"{joint} - 1"))


def taken_words(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: the words that the mix takes from every document, repeats counted."""
    return mix_documents(documents, weights, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_to_mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """The mixed documents themselves: each as often as the mix takes it, columns as they are.

    Rows that share an id are all taken as often as the one taken most.
    """
    mixed = mix_documents(documents, weights, seed).groupBy("doc_id").agg(F.max("copies").alias("copies_"))
    mixed = staged(mixed.where("copies_ > 0").withColumnRenamed("doc_id", "mixed_id"), "mix-copies")
    # a row for nearly every document, so this join shuffles at any size
    return (documents.join(mixed.hint("merge"), documents["doc_id"].eqNullSafe(mixed["mixed_id"]))
            .select(*[documents[c] for c in documents.columns], F.explode(F.sequence(F.lit(1), mixed["copies_"].cast("int"))).alias("copy_"))
            .drop("copy_"))
