"""Exact rounding helpers against Python's exact arithmetic."""

import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from ticklake.functions.numeric import round_double_2, round_half_away, truncate_to_long
from ticklake.functions.timeutil import parse_iso_instant, utc_iso


def half_away(num, den):
    q = Fraction(num, den)
    sign = -1 if q < 0 else 1
    return sign * math.floor(abs(q) + Fraction(1, 2))


def test_round_half_away_matches_exact_rounding(spark):
    rnd = random.Random(11)
    cases = [(rnd.randrange(-10**15, 10**15), rnd.choice([1, 2, 3, 7, 200, 10**6 + 3]) * rnd.choice([1, -1]))
             for _ in range(4000)]
    cases += [(5, 10), (-5, 10), (15, 10), (-15, 10), (1, 2), (-1, 2), (0, 7), (10049995, 10000000)]
    df = spark.createDataFrame(cases, "num long, den long")
    got = df.select("num", "den", round_half_away(F.col("num"), F.col("den")).alias("q")).collect()
    for r in got:
        assert int(r.q) == half_away(r.num, r.den), (r.num, r.den, r.q)
    zero = spark.createDataFrame([(1, 0)], "num long, den long").select(round_half_away(F.col("num"), F.col("den")))
    assert zero.first()[0] is None


def test_float_rounding_matches_python_round(spark):
    rnd = random.Random(5)
    xs = [round(rnd.uniform(-1000, 1000), 3) for _ in range(4000)]
    xs += [2.675, 1.005, 0.125, 0.375, -0.125, -2.675, 99999999.994, 1e-9, -0.001]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", round_double_2(F.col("x")).alias("r"), truncate_to_long(F.col("x")).alias("t")).collect()
    for r in got:
        assert r.r == Decimal(f"{round(r.x, 2):.2f}"), r.x
        assert r.t == int(r.x)
    edge = spark.createDataFrame([(float("nan"),), (float("inf"),), (1e300,)], "x double")
    assert [r[0] for r in edge.select(round_double_2(F.col("x"))).collect()] == [None, None, None]


def test_wire_timestamps_round_trip(spark):
    texts = ["2025-03-24T09:00:12.146900Z", "2025-03-24T09:00:12Z", "2024-02-29T23:59:59.000001Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    back = df.select(utc_iso(parse_iso_instant(F.col("s"))).alias("t")).collect()
    assert [r.t for r in back] == ["2025-03-24T09:00:12.146900Z", "2025-03-24T09:00:12Z",
                                   "2024-02-29T23:59:59.000001Z"]


def test_calendar_fields_ignore_the_session_zone(spark):
    from ticklake.functions.timeutil import utc_date, utc_month

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([("2024-02-01T01:00:00+05:30",), ("2024-03-31T23:30:00Z",)], "s string")
            ts = parse_iso_instant(F.col("s"))
            got = [(r.m, str(r.d), r.iso) for r in df.select(
                utc_month(ts).alias("m"), utc_date(ts).alias("d"), utc_iso(ts).alias("iso")).collect()]
            assert got == [("2024_01", "2024-01-31", "2024-01-31T19:30:00Z"),
                           ("2024_03", "2024-03-31", "2024-03-31T23:30:00Z")], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
