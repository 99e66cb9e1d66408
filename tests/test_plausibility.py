"""Plausibility rules against a plain Python reading of the readings."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq

from conftest import duck, rows, same_multiset
from cohortflow.operators.plausibility import (
    BMI_TOLERANCE,
    MEASURE_QUALITY_SQL,
    PLAUSIBLE_RANGES,
    implausible_readings,
    measure_quality,
)
from cohortflow.sources.tables import read_table


def python_flags(records):
    out = set()
    for r in records:
        for m, (lo, hi) in PLAUSIBLE_RANGES.items():
            v = r[m]
            if v is not None and not (Decimal(str(lo)) <= Decimal(str(v)) <= Decimal(str(hi))):
                out.add((r["id"], f"{m}_out_of_range"))
        s, d = r["blood_pressure_systolic"], r["blood_pressure_diastolic"]
        if s is not None and d is not None and d >= s:
            out.add((r["id"], "diastolic_not_below_systolic"))
        h, w, b = r["height"], r["weight"], r["bmi"]
        if h is not None and w is not None and b is not None and h > 0:
            if abs(float(b) - float(w) / (float(h) / 100) ** 2) > BMI_TOLERANCE:
                out.add((r["id"], "bmi_inconsistent"))
    return out


def test_flags_match_python(spark, odd):
    got = {(r[0], r[3]) for r in rows(implausible_readings(read_table(spark, odd, "vitals")))}
    assert got == python_flags(pq.read_table(f"{odd}/vitals.parquet").to_pylist())


def test_handmade_readings(spark):
    # made-up readings: Fahrenheit temperature, reversed pressure, impossible pulse
    df = spark.createDataFrame(
        [(1, "P1", 98.6, 72, 120, 80), (2, "P1", 36.6, 999, 80, 90), (3, "P2", None, None, None, None)],
        "id long, patient_id string, t double, pulse_rate int, blood_pressure_systolic int, blood_pressure_diastolic int",
    ).selectExpr(
        "id", "patient_id", "timestamp_ntz'2024-05-01 10:00:00' as recorded_at",
        "cast(t as decimal(5,2)) as temperature", "pulse_rate", "cast(null as int) as respiratory_rate",
        "blood_pressure_systolic", "blood_pressure_diastolic",
        *[f"cast(null as decimal(5,2)) as {m}" for m in ("oxygen_saturation", "height", "weight", "bmi")],
        "cast(null as int) as pain_scale",
    )
    got = {(r[0], r[3]) for r in rows(implausible_readings(df))}
    assert got == {(1, "temperature_out_of_range"), (2, "pulse_rate_out_of_range"), (2, "diastolic_not_below_systolic")}


def test_measure_quality_matches_sql(spark, sf001):
    got = rows(measure_quality(read_table(spark, sf001, "vitals")))
    assert same_multiset(got, duck(sf001, ["vitals"]).sql(MEASURE_QUALITY_SQL).fetchall())


def test_device_quality_matches_parsed_readings(spark, sf001):
    from cohortflow.plans.ingest import device_reading_quality_job
    from cohortflow.sources.landed import DEVICE_READINGS_SQL

    got = rows(device_reading_quality_job(spark, sf001))
    expected = duck(sf001, ["vitals_drops"]).sql(DEVICE_READINGS_SQL).fetchall()
    assert same_multiset([r[:5] + r[6:] for r in got], expected)
    assert all(0 <= r[5] <= r[1] for r in got)
