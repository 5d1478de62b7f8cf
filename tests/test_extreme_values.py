"""Single odd values must neither stop a job nor change a result. All messages here are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import ticks
from ticklake.functions.timeutil import utc_month, utc_wall
from ticklake.operators import ingest, rolling, snapshots
from ticklake.operators.staging import stage
from ticklake.plans.refresh import rolling_marts

GOOD = '{"symbol": "KVRA", "price": 1.5, "volume": %s, "timestamp": "2025-03-03T10:00:00Z"%s}'
CASES = [
    (GOOD % (7, ""), None, 7),
    (GOOD % (7, "") + "  \n", None, 7),
    (GOOD % (7, "") + " trailing", "malformed", None),
    (GOOD % (7, "") + "] {}", "malformed", None),
    (GOOD % (7, "") + "} x", "malformed", None),
    (GOOD % (7, "") + ", {}", "malformed", None),
    (GOOD % (7, ', "volume": 8'), None, 8),
    (GOOD % (7, ', "note": "a, NaN, [b] \\" Infinity"'), None, 7),
    (GOOD % ("NaN", ', "note": "a, NaN, b"'), "bad_number", None),
    (GOOD % ("-Infinity", ""), "bad_number", None),
    (GOOD % ("-NaN", ""), "malformed", None),
    (GOOD % (9007199254740993, ""), None, 9007199254740993),
    (GOOD % (9210000000000000000, ""), None, 9210000000000000000),
    (GOOD % (9223372036854775808, ""), "bad_number", None),
    (GOOD.replace("00Z", "00Z\\n") % (7, ""), "bad_timestamp", None),
    ("[%s]" % (GOOD % (7, "")), "malformed", None),
]


def test_decoder_cases(spark):
    rows = [(0, i, dt.datetime(2025, 3, 3), text) for i, (text, *_) in enumerate(CASES)]
    got = ingest.classify(spark.createDataFrame(rows, "partition int, offset long, kafka_timestamp timestamp, value string"))
    assert {r.offset: (r.reason, r.volume) for r in got.collect()} == {i: tuple(case[1:]) for i, case in enumerate(CASES)}


def test_objects_in_the_usual_form_are_read_like_any_other(spark):
    # Made-up messages. Another field makes the parser read the same values.
    prices, volumes = ["1.005", "1.015", "2.675", "0.125", "0", "-0.0", "-7.25", "99999999.994", "99999999.995", "1e2", "12.3456", "01"], ["0", "-0", "-12", "1200.37", "9007199254740993"]
    plain = [f'{{"symbol":"kvra","price": {p},"volume": {v}, "timestamp":"2025-03-03T10:00:00+05:30"}}' for p in prices for v in volumes]
    longer = [text.replace("}", ', "source": "x"}') for text in plain]

    def read(texts):
        rows = [(0, i, dt.datetime(2025, 3, 3), text) for i, text in enumerate(texts)]
        got = ingest.classify(spark.createDataFrame(rows, "partition int, offset long, kafka_timestamp timestamp, value string"))
        return [str(row) for row in got.drop("value").orderBy("offset").collect()]

    assert read(plain) == read(longer)
    taken_apart = spark.createDataFrame([(text,) for text in plain[:5]], "value string").select(ingest._plain_fields(F.col("value")).alias("p")).collect()
    assert [list(row.p) for row in taken_apart if row.p[0] == ""] == [["", "kvra", "1.005", v, "2025-03-03T10:00:00+05:30"] for v in ("0", "-12")]


def test_huge_volumes_are_summed_exactly(spark):
    staged = stage(ticks(spark, [(1, "KVRA", 1, 5 * 10**18, "2025-03-03 10:00:00"), (2, "KVRA", 1, 5 * 10**18, "2025-03-03 10:00:01"),
                                 (3, "KVRA", 1, -7, "2025-03-03 10:00:02")]))
    totals = {r.id: r.frame_volume for r in rolling.trailing_volume_window(staged).collect()}
    assert totals == {1: 5 * 10**18, 2: 10**19, 3: 10**19 - 7}
    mart = {r.id: r.average_volume_last_hour for r in rolling_marts(staged).collect()}
    assert mart[2] == Decimal(5 * 10**18) and mart[3] == Decimal("3333333333333333331.00")


def test_large_close_gives_no_price(spark):
    bar = (1, dt.datetime(2025, 3, 3), "KVRA", dt.datetime(2025, 3, 3), *[2e8] * 5, 5.0)
    bars = spark.createDataFrame([bar], "fetch_id long, fetched_at timestamp, symbol string, bar_timestamp timestamp, open double, "
                                        "high double, low double, close double, adj_close double, volume double")
    assert snapshots.quote_snapshots(bars, ["KVRA"]).count() == 0
    assert snapshots.skipped_snapshots(bars, ["KVRA"]).first().reason == "no_price"


def test_utc_fields_in_a_zone_whose_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        at = F.lit("2025-10-26T01:30:00.000001Z").cast("timestamp")
        row = spark.range(1).select(utc_wall(at).cast("string").alias("wall"), utc_month(at).alias("month")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2025-10-26 01:30:00.000001", "2025_10")
