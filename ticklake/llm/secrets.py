"""Secret scans through a trigram index."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import _constants as _ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.staging import staged


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long one of its groups must be. Shorter matches are dropped after matching."""

    kind: str
    pattern: str
    least: int
    group: int = 0


#: Assigned credentials, cloud access keys and long hexadecimal strings.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
_MANY = 64


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Trigrams that a text must hold for ``pattern`` to match: all of at least one of the returned sets.

    Trigrams are in lower case. None if some match needs no trigram, so that
    every text must be scanned.
    """
    def spelled(tokens, texts: list[str]) -> list[str]:
        """Extend each text by what the tokens spell; a NUL stands for anything."""
        for op, arg in tokens:
            if op is _ops.LITERAL:
                parts = [chr(arg)]
            elif op is _ops.SUBPATTERN:
                parts = spelled(arg[-1], [""])
            elif op is _ops.BRANCH:
                parts = [text for branch in arg[1] for text in spelled(branch, [""])]
            elif op in (_ops.MAX_REPEAT, _ops.MIN_REPEAT):
                least, most, inner = arg
                once = spelled(inner, [""])
                parts = once if (least, most) == (1, 1) else ["", *once] if (least, most) == (0, 1) else [f"{a}\0{b}" for a in once for b in once] if least else ["\0"]
            else:
                parts = ["\0"]
            if len(texts) * len(parts) > _MANY:
                parts = ["\0"]
            texts = [text + part for text in texts for part in parts]
        return texts

    sets = {frozenset(run[i:i + 3] for run in text.lower().split("\0") for i in range(len(run) - 2))
            for text in spelled(_parser.parse(pattern), [""])}
    return None if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_index(documents: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings ``trigram, doc_id`` of the given trigrams over all whole texts, letter case aside."""
    held = F.array_compact(F.array(*[F.when(F.col("low").contains(t), t) for t in trigrams]))
    return documents.select("doc_id", F.lower("text").alias("low")).select(F.explode(held).alias("trigram"), "doc_id")


def candidates(documents: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame | None, list[Rule]]:
    """Documents that may match the rules with mandatory trigrams, as ``doc_id, kinds``; and the rules that need a full scan."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = [(t, kind, i, 1 << bit, (1 << len(s)) - 1) for kind, sets in queries.items() if sets
              for i, s in enumerate(sets) for bit, t in enumerate(sorted(s))]
    scanned = [rule for rule in rules if queries[rule.kind] is None]
    if not wanted:
        return None, scanned
    spark = documents.sparkSession
    query = spark.createDataFrame(wanted, "trigram string, kind string, option int, bit long, full long")
    postings = staged(trigram_index(documents, sorted({w[0] for w in wanted})), "trigram-postings")
    # the query table has one row for each trigram of each rule
    met = (postings.join(F.broadcast(query), "trigram").groupBy("doc_id", "kind", "option", "full").agg(F.bit_or("bit").alias("bits"))
           .where("bits = full").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))
    return staged(met.withColumnRenamed("doc_id", "found_id"), "secret-candidates"), scanned


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it. Steps double their reach, so n numbers take n log n time."""
    reaches = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(reaches, values, lambda so_far, reach: F.transform(
        so_far, lambda x, i: F.when(i >= reach, combine(x, F.get(so_far, i - reach))).otherwise(x)))


def _spans(text: Column, rule: Rule, order: int, length: Callable[[Column], Column]) -> Column:
    """Spans of a rule's matches; places come from the lengths of what lies between matches."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), length).alias("hit"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("part"))

    def placed(parts: Column) -> Column:
        stops = _running(F.transform(parts, lambda x: x["gap"] + F.coalesce(x["hit"], F.lit(0))), lambda a, b: a + b)
        return F.filter(F.arrays_zip(parts.alias("match"), stops.alias("stop")), lambda x: x["match"]["part"] >= rule.least)

    return F.transform(_once(parts, placed), lambda x: F.struct(
        (x["stop"] - x["match"]["hit"]).alias("start"), F.lit(order).alias("rank"), x["stop"].alias("stop"), F.lit(rule.kind).alias("kind")))


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, column: str = "secrets",
                 length: Callable[[Column], Column] = F.char_length) -> DataFrame:
    """Add ``column`` to every document: an array of ``start, rank, stop, kind`` by start, then by the rules' order.

    Matches of a rule are leftmost and don't overlap; places count code points
    (or what ``length`` measures), ``stop`` is exclusive. Rules whose pattern has mandatory trigrams are
    verified only in documents that an index of these trigrams returns; the
    others scan every text. Null and empty texts have no secrets. Rows that
    share an id, null included, are candidates together and are each verified.
    """
    found, scanned = candidates(documents, rules)
    order = {rule.kind: i for i, rule in enumerate(rules)}
    text, rows, kinds = F.coalesce(documents["text"], F.lit("")), documents, F.array().cast("array<string>")
    if found is not None:
        rows = documents.join(found, documents["doc_id"].eqNullSafe(found["found_id"]), "left")
        kinds = F.coalesce(found["kinds"], kinds)
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string>>")
    spans = [F.when(text.rlike(r.pattern) if r in scanned else F.array_contains(kinds, r.kind), _spans(text, r, order[r.kind], length)).otherwise(none)
             for r in rules]
    return rows.select(*[documents[c] for c in documents.columns], F.array_sort(F.concat(*spans)).alias(column))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_report(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id``, the number of secrets of each kind, and the spans as text with their SHA-256."""
    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (find_secrets(documents.select("doc_id", "text"), rules).withColumn("spans", _written(F.col("secrets")))
            .select("doc_id", *[count(rule.kind) for rule in rules], F.sha2("spans", 256).alias("base_sha256"), "spans"))


def redact_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """Replace every secret by ``mark``; overlapping ones by one.

    Other columns and rows stay, null and empty texts too; ``n_chars`` follows the text.
    """
    def clean(doc: Column) -> Column:
        """Join what lies between secrets. Places count bytes, which can be cut without reading the text from its start."""
        reached = _running(F.transform(doc["secrets"], lambda s: s["stop"]), F.greatest)

        def before(s: Column, i: Column, reached: Column) -> Column:
            at = F.when(i > 0, F.get(reached, i - 1)).otherwise(F.lit(0))
            return F.when(s["start"] >= at, F.concat(F.substring(doc["bytes"], at + 1, s["start"] - at).cast("string"), F.lit(mark))).otherwise("")

        return _once(reached, lambda reached: F.concat(
            F.array_join(F.transform(doc["secrets"], lambda s, i: before(s, i, reached)), ""),
            F.substring(doc["bytes"], F.element_at(reached, -1) + 1, F.octet_length(doc["bytes"])).cast("string")))

    whole = F.struct(F.col("text").cast("binary").alias("bytes"), F.col("secrets_found_").alias("secrets"))
    out = find_secrets(documents, rules, "secrets_found_", F.octet_length).withColumn(
        "text", F.when(F.size("secrets_found_") > 0, _once(whole, clean)).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.size("secrets_found_") > 0, F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out.select(*documents.columns)
