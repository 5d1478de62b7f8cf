import re
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows_by, ticks
from ticklake.operators import rolling
from ticklake.operators.staging import stage
from ticklake.plans import refresh

CASE_A = [
    (1, "AAPL", 100.00, 100, "2024-01-01 10:00:00"),
    (2, "AAPL", 100.01, 100, "2024-01-01 10:02:00"),
    (3, "AAPL", 103.00, 400, "2024-01-01 10:05:00"),
    (4, "AAPL", 104.00, 601, "2024-01-01 10:05:00.000001"),
    (5, "AAPL", 110.00, 100, "2024-01-01 10:15:00"),
    (6, "AAPL", 120.00, 2000, "2024-01-01 11:00:00"),
    (7, "AAPL", 121.00, 100, "2024-01-01 11:00:00.000001"),
    (8, "MSFT", 50.00, 0, "2024-01-01 10:00:00"),
]
EXPECTED_A = {
    1: ("100.00", "100.00", "100.00", "1.00", False),
    2: ("100.01", "100.01", "100.00", "1.00", False),
    3: ("101.00", "101.00", "200.00", "2.00", False),
    4: ("102.34", "101.75", "300.25", "2.00", True),
    5: ("110.00", "103.40", "260.20", "0.38", False),
    6: ("120.00", "120.00", "550.17", "3.64", True),
    7: ("120.50", "120.50", "550.17", "0.18", False),
    8: ("50.00", "50.00", "0.00", None, False),
}


@pytest.mark.parametrize("width", [rolling.BUCKET, 7 * 1_000_000, 3600 * 1_000_000, 7 * 3600 * 1_000_000])
def test_frames_match_worked_case(spark, width):
    staged = stage(ticks(spark, CASE_A))
    ma = rows_by(rolling.moving_averages(staged, width=width), "id")
    vs = rows_by(rolling.volume_spikes(staged, width=width), "id")
    for i, (m5, m15, avg, ratio, spike) in EXPECTED_A.items():
        assert ma[i]["moving_average_5m"] == D(m5), i
        assert ma[i]["moving_average_15m"] == D(m15), i
        assert vs[i]["average_volume_last_hour"] == D(avg), i
        assert vs[i]["spike_ratio"] == (D(ratio) if ratio else None), i
        assert vs[i]["is_volume_spike"] is spike, i


def test_spike_flag_at_a_mean_of_zero_and_below(spark):
    rows = [(1, "A", 1, -5, "2024-01-01 10:00:00"), (2, "A", 1, 5, "2024-01-01 10:10:00"), (3, "A", 1, 0, "2024-01-01 10:20:00"),
            (4, "B", 1, -5, "2024-01-01 10:00:00"), (5, "B", 1, -8, "2024-01-01 10:10:00")]
    got = rows_by(rolling.volume_spikes(stage(ticks(spark, rows))), "id")
    assert {i: (r["average_volume_last_hour"], r["spike_ratio"], r["is_volume_spike"]) for i, r in got.items()} == {
        1: (D("-5.00"), D("1.00"), True), 2: (D("0.00"), None, True), 3: (D("0.00"), None, False),
        4: (D("-5.00"), D("1.00"), True), 5: (D("-6.50"), D("1.23"), True)}


def test_mean_is_rounded_once(spark):
    # 5,000 ticks at 1.01 and 5,001 at 1.00 in one instant-wide frame average 1.00.
    rows = [(i, "X", 1.01 if i < 5000 else 1.00, 1, "2024-01-01 10:00:00") for i in range(10001)]
    out = rolling.moving_averages(stage(ticks(spark, rows))).select("moving_average_5m").distinct().collect()
    assert [r[0] for r in out] == [D("1.00")]


def test_bucketed_frames_equal_plain_window(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        sec = rnd.randrange(0, 6 * 3600)
        us = rnd.choice([0, 0, 1, 999_999, rnd.randrange(1_000_000)])
        t = f"2024-01-01 {sec // 3600:02d}:{sec // 60 % 60:02d}:{sec % 60:02d}.{us:06d}"
        rows.append((i, rnd.choice(["A", "B", " A"]), round(rnd.uniform(1, 50), 2), rnd.randrange(-5, 500), t))
    staged = stage(ticks(spark, rows))
    whole = rows_by(rolling.trailing_volume_window(staged, width=10**14), "id")
    for width in (rolling.BUCKET, 5400 * 1_000_000):
        got = rows_by(rolling.trailing_volume_window(staged, width=width), "id")
        assert got == whole
    from helpers import at

    parsed = [(i, s.strip().upper(), v, at(t)) for i, s, p, v, t in rows]
    hour = __import__("datetime").timedelta(hours=1)
    for i, s, v, t in parsed[:300]:
        frame = [pv for _, ps, pv, pt in parsed if ps == s and t - hour <= pt <= t]
        assert whole[i]["frame_ticks"] == len(frame)
        assert whole[i]["frame_volume"] == sum(frame)


def test_frame_sums_equal_a_plain_window(spark):
    # Made-up dense ticks: two symbols and none, one tick per second, with repeated instants, null volumes and null times.
    n = F.col("id")
    dense = spark.range(4200).select(
        n, F.when(n % 2 == 0, "A").when(n % 3 == 0, "B").alias("symbol"),
        F.when((n % 5 > 0) & ~n.between(2000, 3500), n % 50 - 5).alias("volume"),
        F.when(n % 700 > 0, F.timestamp_micros(F.lit(1_700_000_000_000_000) + (n / 3).cast("long") * 1_000_000)).alias("event_timestamp"))
    frames = {"s": 60 * 1_000_000, "l": 5 * 60 * 1_000_000}
    plain = dense
    for label, length in frames.items():
        frame = Window.partitionBy("symbol").orderBy(F.unix_micros("event_timestamp")).rangeBetween(-length, 0)
        plain = plain.withColumns({f"{label}_n": F.count(F.lit(1)).over(frame), f"{label}_v": F.sum("volume").over(frame)})
    expected = rows_by(plain, "id")
    assert any(row["s_v"] is None for row in expected.values())
    for width in (90 * 1_000_000, 10**14):
        assert rows_by(rolling.with_frame_sums(dense, frames, {"v": F.col("volume")}, width=width), "id") == expected


def test_marts_copy_only_ticks_that_the_next_bucket_needs(spark):
    placed = stage(ticks(spark, [*CASE_A, (9, "AAPL", 5, None, "2024-01-01 12:00:00"), (10, "AAPL", 6, 7, None), (11, "AAPL", 8, 9, None), (12, None, 1, 1, "2024-01-01 12:00:00")]))
    marts = refresh.rolling_marts(placed)
    assert sorted(map(str, marts.collect())) == sorted(map(str, refresh.rolling_marts(placed, width=rolling.BUCKET).collect()))
    final = marts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1  # no totals of buckets beside the ticks


def test_marts_copy_one_tick_in_eight_at_most(spark):
    day = stage(ticks(spark, [(i, "AAPL", 1, 1, f"2024-01-01 {i // 6:02d}:{i % 6}5:00") for i in range(144)]))
    assert rolling._in_long_buckets(day, 3600 * 1_000_000, "symbol", "event_timestamp", rolling.LONG_BUCKET).count() <= 144 * 9 / 8


def test_totals_of_buckets_need_each_tick_once(spark):
    plan = rolling.moving_averages(stage(ticks(spark, CASE_A)))._jdf.queryExecution().optimizedPlan().toString()
    # The plan reads from the result down: below the aggregate, no tick is repeated for its frames.
    assert "posexplode" in plan and "Aggregate" in plan
    assert "explode" not in plan[plan.index("Aggregate"):] and "inline" not in plan[plan.index("Aggregate"):]


@pytest.mark.parametrize("factor", [2, 1.5, "0.000001", 12345.678901])
def test_spike_flag_for_any_factor(spark, factor):
    rows = [(i, "AB"[i % 2], 1, v, f"2024-01-01 10:{i:02d}:00") for i, v in enumerate([4, 1, 12, 3, 0, 2**33, 7, -5, 2**40, 2])]
    got = rows_by(rolling.volume_spikes(stage(ticks(spark, rows)), factor=factor), "id")
    for i, symbol, _, volume, _ in rows:
        frame = [v for j, s, _, v, _ in rows if s == symbol and j <= i]
        assert got[i]["is_volume_spike"] == (volume * len(frame) > D(str(factor)) * sum(frame)), i


def test_a_busy_hour_spreads_over_tasks(spark):
    # Made-up ticks: one symbol, one tick a second for an hour.
    busy = spark.range(3600).select("id", F.lit("A").alias("symbol"), F.timestamp_seconds(F.lit(1_700_000_100) + F.col("id")).alias("event_timestamp"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        framed = rolling.with_frame_sums(busy, {"h": 3600 * 1_000_000}, {})
        tasks = framed.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(tasks) >= 4 and max(row["count"] for row in tasks) < 1800


def test_code_that_runs_for_every_tick_is_small_enough_for_the_jvm_to_compile(spark, capsys):
    staged = stage(ticks(spark, CASE_A))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that explain shows the code
    try:
        for frames in (refresh.rolling_marts(staged), rolling.volume_spikes(staged)):
            frames.explain("codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_volumes_around_the_limit_of_64_bit_division(spark):
    rows = [(i, "ABC"[i % 3], 1, v, f"2024-01-01 10:{i:02d}:00") for i, v in enumerate(
        [10**15, 10**16, -(10**16), 10**16 - 1, 10**18 + 1, 3, 7, -(2**62), 10**14])]
    got = rows_by(rolling.volume_spikes(stage(ticks(spark, rows))), "id")
    for i, symbol, _, volume, _ in rows:
        frame = [v for j, s, _, v, _ in rows if s == symbol and j <= i]
        mean = D(sum(frame)) / len(frame)
        assert got[i]["average_volume_last_hour"] == mean.quantize(D("0.01"), ROUND_HALF_UP), i
        assert got[i]["spike_ratio"] == (D(volume) * len(frame) / sum(frame)).quantize(D("0.01"), ROUND_HALF_UP), i
