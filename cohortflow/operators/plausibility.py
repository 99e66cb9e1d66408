"""Physiological plausibility of vital-sign readings.

Readings arrive with device and entry errors: a pulse of 0 or 999, a
temperature typed in Fahrenheit, a diastolic pressure above the systolic one,
a BMI that does not follow from the height and weight. Each rule below is a
column expression, so all rules are checked in one pass over the readings
inside generated code; a reading breaking several rules gives one row per
rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.tables import MEASURES, read_table

# Plausible ranges (inclusive) of each measure in the units the readings use:
# degrees Celsius, beats and breaths per minute, mmHg, percent, cm, kg, kg/m2.
PLAUSIBLE_RANGES = {
    "temperature": (30.0, 45.0),
    "pulse_rate": (20, 250),
    "respiratory_rate": (4, 60),
    "blood_pressure_systolic": (50, 260),
    "blood_pressure_diastolic": (20, 160),
    "oxygen_saturation": (50.0, 100.0),
    "height": (40.0, 250.0),
    "weight": (1.0, 400.0),
    "bmi": (10.0, 80.0),
    "pain_scale": (0, 10),
}

# Largest accepted gap between the stored BMI and weight / height^2.
BMI_TOLERANCE = 1.0


def plausibility_rules() -> list[tuple[str, str, Column]]:
    """(rule, measure, condition that flags a reading)."""
    rules = []
    for measure, (low, high) in PLAUSIBLE_RANGES.items():
        col = F.col(measure)
        rules.append((f"{measure}_out_of_range", measure, col.isNotNull() & ~col.between(low, high)))
    sys_, dia = F.col("blood_pressure_systolic"), F.col("blood_pressure_diastolic")
    rules.append(("diastolic_not_below_systolic", "blood_pressure_diastolic", dia >= sys_))
    h, w, b = F.col("height"), F.col("weight"), F.col("bmi")
    computed = w.cast("double") / F.pow(h.cast("double") / 100.0, 2)
    rules.append(
        (
            "bmi_inconsistent",
            "bmi",
            (h > 0) & w.isNotNull() & b.isNotNull() & (F.abs(b.cast("double") - computed) > BMI_TOLERANCE),
        )
    )
    return rules


def implausible_readings(vitals: DataFrame) -> DataFrame:
    """One row per (reading id, broken rule) with the offending value as text."""
    checks = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.col(measure).cast("string").alias("value"),
                F.coalesce(cond, F.lit(False)).alias("bad"),
            )
            for rule, measure, cond in plausibility_rules()
        ]
    )
    flagged = vitals.select("id", "patient_id", "recorded_at", F.explode(F.filter(checks, lambda c: c["bad"])).alias("c"))
    return (
        flagged.select("id", "patient_id", "recorded_at", F.col("c.rule").alias("rule"), F.col("c.value").alias("value"))
        .dropDuplicates(["id", "rule"])
    )


def measure_quality(vitals: DataFrame) -> DataFrame:
    """Per measure: readings with a value, without one, and out of range.

    One aggregation computes every count; the result is unpivoted to one row
    per measure.
    """
    aggs = []
    for m in MEASURES:
        low, high = PLAUSIBLE_RANGES[m]
        aggs += [
            F.count(m).alias(f"{m}__present"),
            F.count_if(F.col(m).isNull()).alias(f"{m}__missing"),
            F.count_if(F.col(m).isNotNull() & ~F.col(m).between(low, high)).alias(f"{m}__out_of_range"),
        ]
    one_row = vitals.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"{m}__present").alias("present"),
                    F.col(f"{m}__missing").alias("missing"),
                    F.col(f"{m}__out_of_range").alias("out_of_range"),
                )
                for m in MEASURES
            ]
        )
    )
    return one_row.select(stacked.alias("q")).select("q.*")


def implausible_readings_job(spark: SparkSession, source: str) -> DataFrame:
    return implausible_readings(read_table(spark, source, "vitals"))


def measure_quality_job(spark: SparkSession, source: str) -> DataFrame:
    return measure_quality(read_table(spark, source, "vitals"))


# DuckDB statement of the per-measure counts, over view ``vitals``.
MEASURE_QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, count({m})::BIGINT AS present, count_if({m} IS NULL)::BIGINT AS missing, "
    f"count_if({m} IS NOT NULL AND NOT ({m} BETWEEN {lo} AND {hi}))::BIGINT AS out_of_range FROM vitals"
    for m, (lo, hi) in PLAUSIBLE_RANGES.items()
)


def _implausible_sql() -> str:
    parts = [
        f"SELECT id, patient_id, recorded_at, '{m}_out_of_range' AS rule, {m}::VARCHAR AS value FROM vitals "
        f"WHERE {m} IS NOT NULL AND NOT ({m} BETWEEN {lo} AND {hi})"
        for m, (lo, hi) in PLAUSIBLE_RANGES.items()
    ]
    parts.append(
        "SELECT id, patient_id, recorded_at, 'diastolic_not_below_systolic', blood_pressure_diastolic::VARCHAR "
        "FROM vitals WHERE blood_pressure_diastolic >= blood_pressure_systolic"
    )
    parts.append(
        "SELECT id, patient_id, recorded_at, 'bmi_inconsistent', bmi::VARCHAR FROM vitals "
        "WHERE height > 0 AND weight IS NOT NULL AND bmi IS NOT NULL "
        f"AND abs(bmi::DOUBLE - weight::DOUBLE / pow(height::DOUBLE / 100.0, 2)) > {BMI_TOLERANCE}"
    )
    return "SELECT DISTINCT ON (id, rule) * FROM (" + " UNION ALL ".join(parts) + ")"


# DuckDB statement of the broken rules per reading, over view ``vitals``.
IMPLAUSIBLE_READINGS_SQL = _implausible_sql()


def device_reading_quality(landed: DataFrame) -> DataFrame:
    """Per device of the landed readings: volume, patients, time span and implausible shares.

    ``landed`` holds accepted landed readings (with ``device_id``); readings
    without a device form one group with a NULL device. Each reading counts
    once per device however many rules it breaks.
    """
    bad = F.lit(False)
    for _, _, cond in plausibility_rules():
        bad = bad | F.coalesce(cond, F.lit(False))
    return landed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("patient_id").alias("patients"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
        F.count_if(bad).alias("implausible_readings"),
        F.count_if(F.col("pulse_rate").isNull()).alias("missing_pulse"),
    )
