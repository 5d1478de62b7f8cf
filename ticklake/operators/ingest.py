"""Tick ingestion: decode, coerce, validate and resolve messages against the tick table.

Rules for a record (one per distinct ``(partition, offset)``; copies count once):

* valid when ``value`` is a JSON object whose ``symbol`` is a string,
  ``price`` and ``volume`` are finite numbers and ``timestamp`` is an accepted
  ISO-8601 string naming a real instant (no offset means UTC);
* coerced by upper-casing the symbol (not trimming it), rounding the price to
  2 places from its binary value (ties to even), truncating the volume toward
  zero and converting the time to UTC;
* also rejected when the symbol is longer than 10 characters or the rounded
  price is 10^8 or more in magnitude.  Zero, negative and unknown-symbol
  ticks are kept.
* Per natural key ``(symbol, event_timestamp)`` the first write wins: rows
  already stored, then valid records by ``(partition, offset)``.  Lateness
  never drops a record.

Decoding stays JVM-side: ``try_parse_json`` gives the JSON type of every
field through ``schema_of_variant``.  The parser stops after the first value,
so the text is parsed inside brackets, which shows anything that follows it.
Of a field that repeats, the last one counts.  Strict JSON has no ``NaN`` or
``Infinity``; a value the strict parser rejects is parsed once more with
those bare tokens, where they stand outside strings, wrapped as marked strings,
so they read back as non-finite numbers instead of making the record malformed.

Resolution is a single aggregate: stored keys and candidate records are
unioned and reduced to the lowest position per key, which combines map-side, so
a key re-sent many times never gathers its records in one task.  Positions and
payloads are plain numbers, so Spark aggregates them by hash; structs or strings
would make it sort all records first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.numeric import round_double_2, truncate_to_long
from ticklake.functions.planning import evaluate_once
from ticklake.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_SECOND, micros, parse_iso_instant, utc_date, utc_month

MAX_SYMBOL_LENGTH = 10
PRICE_LIMIT = 100_000_000
ID_PARTITION_SHIFT = 48
FIELDS = ("symbol", "price", "volume", "timestamp")

# Reasons, in the order they are tested.
REASONS = ("malformed", "missing_field", "bad_type", "bad_number", "bad_timestamp", "symbol_too_long",
           "price_out_of_range")

# A whole string, or a bare token outside of any.
_STRING_OR_TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<![\w.+-])(NaN|-?Infinity)(?![\w.+-])'
_MARK = "\u0000"
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Whole numbers are read as such: a double would change those above 2^53.
_WHOLE_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"

# An object as producers write it: the four fields in this order, printable ASCII, plain numbers of up to 15 digits.
_TEXT, _GAP = r'"([ !#-\[\]-~]*+)"', " *+"
_PLAIN = (r"^\{" + _GAP + (_GAP + "," + _GAP).join(f'"{name}"{_GAP}:{_GAP}{value}' for name, value in zip(FIELDS, (
    _TEXT, r"(0(?:\.\d{1,3})?|-?[1-9]\d{0,8}(?:\.\d{1,3})?)", r"(0|-?[1-9]\d{0,14})", _TEXT))) + _GAP + r"\}\z")
_BREAK = "\u0001"

_FIELDS_STRUCT = "struct<" + ", ".join(f"{n}: variant" for n in FIELDS) + ">"
_MARKED = {_MARK + "NaN": float("nan"), _MARK + "Infinity": float("inf"), _MARK + "-Infinity": float("-inf")}


def _number(fv: Column, ftype: Column, text: Column) -> Column:
    """A JSON number (or a marked NaN / Infinity token) as a double; null otherwise."""
    marked = None
    for token, number in _MARKED.items():
        marked = (F.when(text == F.lit(token), F.lit(number)) if marked is None
                  else marked.when(text == F.lit(token), F.lit(number)))
    return F.when(ftype.rlike(_NUMERIC_TYPE), F.try_variant_get(fv, "$", "double")).when(ftype == "STRING", marked)


def _single_value(text: Column) -> Column:
    """The one JSON value that a whole text is, as a variant; null for anything else.

    Brackets around the text must close right after its first value. A text
    with a bracket of its own could close them early, so it must also fit in
    braces.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    braced = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when((F.size(items) == 1) & (~text.contains("]") | braced), items[0])


def _with_marked_tokens(text: Column) -> Column:
    """Write bare ``NaN`` and ``Infinity`` as marked strings; control characters, never raw in JSON, tell them from strings."""
    split = F.regexp_replace(text, _STRING_OR_TOKEN, "$1\u0001$2\u0001")
    return F.regexp_replace(F.replace(split, F.lit("\u0001\u0001"), F.lit("")), "\u0001([^\u0001]*)\u0001", "\"\\\\u0000$1\"")


def _plain_fields(text: Column) -> Column:
    """An empty text and the four fields of an object in the usual form; other texts give an array that starts otherwise."""
    return F.split(F.regexp_replace(text, _PLAIN, "".join(f"{_BREAK}${i}" for i in range(1, 5))), _BREAK)


def classify(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Every distinct record with its decoded fields, coerced tick and first reject reason.

    Columns: partition, offset, kafka_timestamp, value (of rejected records
    only), is_object, the raw
    ``symbol_raw``/``price_raw``/``volume_raw``/``timestamp_raw``, ``reason``
    (null when valid) and the coerced ``symbol``, ``price``, ``volume``,
    ``event_timestamp``.  Each step's results are evaluated once per record
    (see ``evaluate_once``), so later filters on ``reason`` do not re-parse.
    Repeated deliveries of a record are identical and count once.  They are
    removed after decoding, so the text of valid records is never shuffled, and
    after the shuffle, so records are sorted once and in small parts.  With
    ``distinct=False`` they stay: which version of a key comes first or last
    doesn't depend on them, only counts of records do.
    """
    keep = ["partition", "offset", "kafka_timestamp", "value"]
    recs = messages.select(*keep)
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    strict, lenient = _single_value(F.col("value")), _single_value(_with_marked_tokens(F.col("value")))
    # One cast gives the object test (null for arrays and scalars) and the four fields (null when absent).
    fields = F.try_variant_get(F.coalesce(strict, lenient), "$", _FIELDS_STRUCT)
    # Most objects have the usual form: one match gives their fields, and the parser reads only the others.
    split = evaluate_once(recs, keep, _p=F.when(F.col("value").startswith("{"), _plain_fields(F.col("value"))))
    plain = F.coalesce(F.col("_p")[0] == "", F.lit(False))
    parsed = evaluate_once(split, [*keep, "_p"], _plain=plain, _s=F.when(~plain, fields))

    f = {n: F.col(f"_s.{n}") for n in FIELDS}
    typed = evaluate_once(
        parsed, keep + ["_p", "_plain", "_s"],
        **{f"_t_{n}": F.schema_of_variant(f[n]) for n in FIELDS},
        **{f"_x_{n}": F.try_variant_get(f[n], "$", "string") for n in FIELDS},
    )
    t = {n: F.col(f"_t_{n}") for n in FIELDS}
    x = {n: F.col(f"_x_{n}") for n in FIELDS}

    def as_string(n):
        return F.when((t[n] == "STRING") & ~x[n].startswith(_MARK), x[n])

    def read(i, otherwise, kind="string"):
        return F.when(F.col("_plain"), F.col("_p")[i].cast(kind)).otherwise(otherwise)

    missing = F.lit(False)
    for n in FIELDS:
        missing = missing | t[n].isNull() | (t[n] == "VOID")
    decoded = evaluate_once(
        typed, keep,
        is_object=F.col("_plain") | F.col("_s").isNotNull(),
        _missing=~F.col("_plain") & missing,
        symbol_raw=read(1, as_string("symbol")),
        timestamp_raw=read(4, as_string("timestamp")),
        price_raw=read(2, _number(f["price"], t["price"], x["price"]), "double"),
        volume_raw=read(3, _number(f["volume"], t["volume"], x["volume"]), "double"),
        _whole=read(3, F.when(t["volume"].rlike(_WHOLE_TYPE), F.try_variant_get(f["volume"], "$", "bigint")), "bigint"),
        # Only a third decimal of 5 leaves the rounding to the binary value.
        _price2=F.when(F.col("_plain") & ~(F.col("_p")[2].endswith("5") & (F.substring(F.col("_p")[2], -4, 1) == ".")),
                       F.col("_p")[2].cast("decimal(18,2)")),
    )
    raw_cols = ["is_object", "_missing", "symbol_raw", "timestamp_raw", "price_raw", "volume_raw"]
    coerced = evaluate_once(
        decoded, keep + raw_cols,
        _symbol=F.upper(F.col("symbol_raw")),
        _price18=F.coalesce("_price2", round_double_2(F.col("price_raw"))),
        _volume=F.coalesce("_whole", truncate_to_long(F.col("volume_raw"))),
        _ts=parse_iso_instant(F.col("timestamp_raw")),
    )
    price, volume = F.col("price_raw"), F.col("volume_raw")
    bad_type = F.col("symbol_raw").isNull() | F.col("timestamp_raw").isNull() | price.isNull() | volume.isNull()
    finite = (~F.isnan(price) & ~F.isnan(volume) & (F.abs(price) < F.lit(float("inf")))
              & F.col("_volume").isNotNull())
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(bad_type, F.lit("bad_type"))
        .when(~finite, F.lit("bad_number"))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(F.char_length("_symbol") > MAX_SYMBOL_LENGTH, F.lit("symbol_too_long"))
        .when(F.col("_price18").isNull() | (F.abs(F.col("_price18")) >= PRICE_LIMIT), F.lit("price_out_of_range"))
    )
    checked = evaluate_once(coerced, keep + raw_cols + ["_symbol", "_price18", "_volume", "_ts"], reason=reason)
    ok = F.col("reason").isNull()
    records = checked.select(
        "partition", "offset", "kafka_timestamp", F.when(~ok, F.col("value")).alias("value"), "is_object", "symbol_raw", "price_raw", "volume_raw", "timestamp_raw", "reason",
        F.when(ok, F.col("_symbol")).alias("symbol"),
        F.when(ok, F.col("_price18")).cast("decimal(10,2)").alias("price"),
        F.when(ok, F.col("_volume")).alias("volume"),
        F.when(ok, F.col("_ts")).alias("event_timestamp"),
    )
    return records.repartition("offset", "partition").dropDuplicates(["offset", "partition"]) if distinct else records


def classified_ticks(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """``classify`` without the raw fields, which a load has no use for: less to shuffle and to keep."""
    return classify(messages, distinct).select("partition", "offset", "kafka_timestamp", "value", "reason", "symbol", "price", "volume", "event_timestamp")


def decoded_messages(classified: DataFrame) -> DataFrame:
    """The four raw payload fields of every record whose value is a JSON object."""
    return classified.where("is_object").select(
        "partition", "offset", F.col("symbol_raw").alias("symbol"), F.col("price_raw").alias("price"),
        F.col("volume_raw").alias("volume"), F.col("timestamp_raw").alias("timestamp"))


def coerced_ticks(classified: DataFrame) -> DataFrame:
    """Every valid record as a typed tick, before deduplication."""
    return classified.where(F.col("reason").isNull()).select(
        "partition", "offset", "symbol", "price", "volume", "event_timestamp")


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Quarantine rows: every refused record with its first reason and the value as sent."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


def tick_id(partition: Column, offset: Column) -> Column:
    """Row id from the record's position: ``partition * 2^48 + offset`` (unique within a topic)."""
    return F.shiftleft(partition.cast("bigint"), ID_PARTITION_SHIFT) + offset.cast("bigint")


def resolve(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """The record that wins each natural key not yet stored, with its payload.

    Output: event_month, symbol, event_timestamp, partition, offset, price,
    volume, kafka_timestamp.  ``stored`` needs only symbol and event_timestamp.
    """
    keys, payload = ["symbol", "event_timestamp"], ["price", "volume", "kafka_timestamp"]
    sent = classified.where(F.col("reason").isNull()).select(*keys, tick_id(F.col("partition"), F.col("offset")).alias("place"), *payload)
    have = stored.select(*keys, F.lit(-1).cast("bigint").alias("place"), *[F.lit(None).cast(sent.schema[c].dataType).alias(c) for c in payload])
    first = sent.unionAll(have).groupBy(*keys).agg(F.min("place").alias("place"), *[F.min_by(c, "place").alias(c) for c in payload])
    return first.where("place >= 0").select(
        utc_month(F.col("event_timestamp")).alias("event_month"), *keys, F.shiftright("place", ID_PARTITION_SHIFT).cast("int").alias("partition"),
        F.col("place").bitwiseAND(F.lit((1 << ID_PARTITION_SHIFT) - 1)).alias("offset"), *payload)


def new_tick_rows(winners: DataFrame, ingested_at: Column) -> DataFrame:
    """Winning records as tick-table rows."""
    return winners.select(
        tick_id(F.col("partition"), F.col("offset")).alias("id"), "symbol", "price", "volume", "event_timestamp",
        ingested_at.cast("timestamp").alias("ingested_at"), "event_month")


def outcomes(classified: DataFrame, winners: DataFrame) -> DataFrame:
    """What became of each distinct record: 'stored', 'duplicate' or 'rejected'."""
    kept = winners.select("partition", "offset", F.lit(True).alias("_kept"))
    labelled = classified.join(kept, ["partition", "offset"], "left")
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.col("_kept"), F.lit("stored")).otherwise(F.lit("duplicate")))
    return labelled.select("partition", "offset", outcome.alias("outcome"), "symbol", "event_timestamp")


def status_from_outcomes(labelled: DataFrame) -> DataFrame:
    """Per partition: messages, stored, duplicate, rejected and the last consumed event time.

    ``last_event_at`` is the event time of the valid record with the highest
    offset; null when the partition has no valid record.
    """
    valid = F.col("outcome") != "rejected"
    return labelled.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == "stored").alias("stored"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicate"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.max(F.when(valid, F.struct("offset", "event_timestamp"))).event_timestamp.alias("last_event_at"),
    )


def ingest_status(classified: DataFrame, winners: DataFrame) -> DataFrame:
    """Ingest health per partition without labelling records one by one.

    Per-partition counts come from one aggregate over the records, the stored
    count from one over the winners; both are tiny and joined on partition.
    """
    valid = F.col("reason").isNull()
    per_partition = classified.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(valid).alias("_valid"),
        F.count_if(~valid).alias("rejected"),
        F.max(F.when(valid, F.struct("offset", "event_timestamp"))).event_timestamp.alias("last_event_at"),
    )
    stored = winners.groupBy("partition").agg(F.count(F.lit(1)).alias("stored"))
    joined = per_partition.join(stored, "partition", "left")
    return joined.select(
        "partition", "messages", F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
        (F.col("_valid") - F.coalesce("stored", F.lit(0))).cast("bigint").alias("duplicate"),
        F.col("rejected").cast("bigint").alias("rejected"), "last_event_at")


def status_before_load(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """The ingest status a load would give, in one pass over the records.

    ``stored`` are the keys of the tick table before the load.  Records are
    reduced to one row per key and partition first; a key's new tick counts for
    the partition whose record comes first.  Rejected records share an empty key.
    """
    valid = F.col("reason").isNull()
    keys = [F.when(valid, F.col(c)).alias(c) for c in ("symbol", "event_timestamp")]
    sent = classified.groupBy(*keys, "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(valid).alias("valid"),
        F.max(F.when(valid, F.col("offset"))).alias("last"))
    have = stored.select("symbol", "event_timestamp", F.lit(None).cast(sent.schema["partition"].dataType).alias("partition"), F.lit(0).alias("messages"),
                         F.lit(0).alias("valid"), F.lit(None).cast(sent.schema["last"].dataType).alias("last")).distinct()
    first = F.min(F.coalesce("partition", F.lit(-1))).over(Window.partitionBy("symbol", "event_timestamp"))
    counted = sent.unionAll(have).withColumn("is_new", (F.col("valid") > 0) & (F.col("partition") == first)).where("partition is not null")
    return counted.groupBy("partition").agg(
        F.sum("messages").alias("messages"), F.count_if("is_new").alias("stored"),
        (F.sum("valid") - F.count_if("is_new")).alias("duplicate"), F.sum(F.col("messages") - F.col("valid")).alias("rejected"),
        F.max_by("event_timestamp", "last").alias("last_event_at"))


def discarded_corrections(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys that were sent with more than one price or volume: how many versions, the one kept and the last one sent.

    ``stored`` are the rows of the tick table before the load. Equal versions
    are merged before keys are, so a key that is re-sent very often stays small.
    """
    keys, version = ["symbol", "event_timestamp"], ["price", "volume"]
    place = F.struct("partition", "offset")
    sent = classified.where(F.col("reason").isNull()).select(*keys, *version, place.alias("place"))
    have = stored.select(*keys, *version, F.lit(None).cast(sent.schema["place"].dataType).alias("place"))
    versions = have.unionAll(sent).groupBy(*keys, *version).agg(
        F.min(F.struct(F.col("place").isNotNull().alias("sent"), "place")).alias("first"), F.max("place").alias("last"))
    kept, last = F.min(F.struct("first", *version)), F.max(F.when(F.col("last").isNotNull(), F.struct("last", *version)))
    return versions.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"), kept.alias("kept"), last.alias("newest")).where("versions > 1").select(
        *keys, "versions", F.col("kept.price").alias("kept_price"), F.col("kept.volume").alias("kept_volume"),
        F.col("newest.price").alias("last_price"), F.col("newest.volume").alias("last_volume"))


def corrections(classified: DataFrame, stored: DataFrame, replaced_at: Column) -> DataFrame:
    """Stored ticks whose last valid record has another price or volume, with both versions.

    ``stored`` are rows of the tick table. The last record is the one with the
    highest partition and offset, also if it repeats an earlier version.
    """
    place = tick_id(F.col("partition"), F.col("offset"))
    last = classified.where(F.col("reason").isNull()).groupBy("symbol", "event_timestamp").agg(
        F.max_by("price", place).alias("new_price"), F.max_by("volume", place).alias("new_volume"))
    return stored.join(last, ["symbol", "event_timestamp"]).where("price is distinct from new_price or volume is distinct from new_volume").select(
        "symbol", "event_timestamp", "price", "volume", "new_price", "new_volume", replaced_at.cast("timestamp").alias("replaced_at"), "event_month")


def ingest(messages: DataFrame, stored: DataFrame, ingested_at: Column) -> DataFrame:
    """The tick table after a load: the stored rows plus one new row per new key."""
    winners = resolve(classify(messages), stored)
    return stored.select(*[c for c in stored.columns]).unionByName(new_tick_rows(winners, ingested_at))


def ticks_by_month(table: DataFrame) -> DataFrame:
    """Rows, distinct stored symbols and first/last event time per UTC month partition."""
    return table.groupBy("event_month").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.countDistinct("symbol").alias("symbols"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )


def late_arrivals(winners: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Stored records whose broker time is more than ``lag_seconds`` after their event time."""
    delay = micros(F.col("kafka_timestamp")) - micros(F.col("event_timestamp"))
    return winners.where(delay > F.lit(lag_seconds * 1_000_000)).select(
        "partition", "offset", "symbol", "event_timestamp", "kafka_timestamp",
        (delay / F.lit(1_000_000.0)).alias("arrival_delay_seconds"), "event_month")


def arrival_delay_by_hour(winners: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """How late stored records arrive, per topic partition and UTC hour of broker time.

    Equal delays are counted before the shuffle; the exact median is read off
    their running count, so a busy hour is sorted and never held in memory.
    """
    arrived = micros(F.col("kafka_timestamp"))
    hour = F.timestamp_micros(arrived - F.pmod(arrived, F.lit(MICROS_PER_HOUR)))
    counted = winners.groupBy("partition", hour.alias("hour"), (arrived - micros(F.col("event_timestamp"))).alias("delay")).agg(
        F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("partition", "hour")
    ranked = counted.select("*", F.sum("n").over(group).alias("total"), F.sum("n").over(group.orderBy("delay")).alias("up_to"))
    middle = [F.min(F.when(F.col("up_to") * 2 >= F.col("total") + more, F.col("delay"))) for more in (0, 1)]
    return ranked.groupBy("partition", "hour").agg(
        F.sum("n").alias("ticks"),
        F.sum(F.when(F.col("delay") > lag_seconds * MICROS_PER_SECOND, F.col("n")).otherwise(0)).alias("late_ticks"),
        (F.max("delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
        ((middle[0] + middle[1]) / 2 / MICROS_PER_SECOND).alias("median_delay_seconds"))


def quarantine_summary(classified: DataFrame) -> DataFrame:
    """Rejected records per reason and UTC day of broker time, with the offset range they span."""
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.groupBy(utc_date(F.col("kafka_timestamp")).alias("day"), "partition", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
