"""Age, age groups and exactly rounded means against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cohortflow.functions.age import age_group, age_years, group_rank
from cohortflow.functions.means import rounded_mean


def python_age(birth: dt.date, as_of: dt.date) -> int:
    diff = (as_of.year * 10000 + as_of.month * 100 + as_of.day) - (
        birth.year * 10000 + birth.month * 100 + birth.day
    )
    return diff // 10000


def test_age_edge_cases(spark):
    as_of = dt.date(2025, 2, 28)
    births = [
        dt.date(1960, 2, 29),  # leap-day birth: 64 until 1 March
        dt.date(2007, 2, 28),  # birthday on the run date counts
        dt.date(2007, 3, 1),
        dt.date(2025, 5, 1),  # future births are negative
        dt.date(2027, 1, 1),
        None,
    ]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    out = df.select(age_years("b", as_of).alias("a"), age_group(age_years("b", as_of)).alias("g")).collect()
    assert [r.a for r in out] == [64, 18, 17, -1, -2, None]
    assert [r.g for r in out] == ["50-64", "18-34", "0-17", "0-17", "0-17", "65+"]
    after = spark.createDataFrame([(dt.date(1960, 2, 29),)], "b date").select(
        age_years("b", dt.date(2025, 3, 1))
    )
    assert after.first()[0] == 65


def test_age_matches_python_over_many_dates(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        b = dt.date(1900, 1, 1) + dt.timedelta(days=rng.randrange(0, 50000))
        a = dt.date(1950, 1, 1) + dt.timedelta(days=rng.randrange(0, 40000))
        pairs.append((b, a))
    df = spark.createDataFrame(pairs, "b date, a date")
    got = [r[0] for r in df.select(
        (F.lit(0) + age_years("b", dt.date(2000, 1, 1))).alias("x")
    ).collect()]
    assert got == [python_age(b, dt.date(2000, 1, 1)) for b, _ in pairs]


def test_group_rank(spark):
    df = spark.createDataFrame([("0-17",), ("65+",), ("bogus",), (None,)], "g string")
    assert [r[0] for r in df.select(group_rank("g")).collect()] == [1, 5, None, None]


def python_round_mean(values, places=1):
    vals = [Fraction(v) for v in values if v is not None]
    if not vals:
        return None
    mean = sum(vals) / len(vals)
    scaled = mean * 10**places
    sign = -1 if scaled < 0 else 1
    mag = abs(scaled)
    r = int(mag) + (1 if mag - int(mag) >= Fraction(1, 2) else 0)
    return sign * r / 10**places


def test_rounded_mean_ties_and_long_decimals(spark):
    groups = {
        1: [80, 80, 80, 81],  # 80.25 -> 80.3 (ties away from zero)
        2: [80, 80, 80, 80, 80, 80, 80, 80, 80, 81] * 1 + [80] * 9990,  # 80.0001
        3: [-1, -2],  # -1.5 -> -1.5
        4: [-1, -2, -2, -2],  # -1.75 -> -1.8
        5: [None, None],
        6: [999, 0, 0],  # 333.0
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, v int")
    out = df.groupBy("g").agg(rounded_mean(F.sum("v"), F.count("v")).alias("m"))
    got = {r.g: r.m for r in out.collect()}
    assert got == {g: python_round_mean(vs) for g, vs in groups.items()}


def test_rounded_mean_decimal_scale(spark):
    values = [Decimal("36.15"), Decimal("36.10"), None, Decimal("36.20")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(5,2)")
    got = df.agg(rounded_mean(F.sum("v"), F.count("v"), scale=2)).first()[0]
    exact = (Decimal("36.15") + Decimal("36.10") + Decimal("36.20")) / 3
    assert got == float(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_rounded_mean_random_against_fractions(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([None, rng.randint(-50, 300)])) for g in range(40) for _ in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean(F.sum("v"), F.count("v")).alias("m")).collect()}
    expected = {}
    for g, v in rows:
        expected.setdefault(g, []).append(v)
    assert got == {g: python_round_mean(vs) for g, vs in expected.items()}


def test_run_clock_is_read_once_and_can_be_pinned():
    from cohortflow.functions.time import run_clock

    day, now = run_clock("2025-02-28 10:30:00")
    assert day == dt.date(2025, 2, 28) and now == dt.datetime(2025, 2, 28, 10, 30)
    day, now = run_clock()
    assert day == now.date()
