"""Reproducible synthetic clinical data at any size.

Random draws come from a hash of (seed, purpose, row key), not from a random
generator: a generator's stream depends on how rows are split into
partitions, a hash does not. Ids are consecutive in patient order and are
assigned by range offsets, so the same inputs give the same rows however
the work is split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.age import as_date
from cohortflow.operators.surrogate import consecutive_numbers
from cohortflow.sources.tables import VITAL_COLUMNS, read_table

_UNIT = float(2**53)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A draw in [0, 1) determined by the seed, the purpose and the keys."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *keys)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_UNIT)


def pick_int(u: Column, low: int, high: int) -> Column:
    """Uniform integer in low..high (inclusive) from a draw ``u``."""
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("int")


def pick_tenths(u: Column, low: float, high: float) -> Column:
    """Uniform value in low..high in steps of 0.1, as ``decimal(5,2)``."""
    lo, hi = round(low * 10), round(high * 10)
    tenths = F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))
    return (tenths.cast("decimal(7,0)") / F.lit(10)).cast("decimal(5,2)")


# Ranges of the synthetic readings: (measure, low, high, step).
READING_RANGES = (
    ("temperature", 36.0, 38.5, "tenth"),
    ("pulse_rate", 60, 99, "int"),
    ("respiratory_rate", 12, 19, "int"),
    ("blood_pressure_systolic", 100, 139, "int"),
    ("blood_pressure_diastolic", 60, 89, "int"),
    ("oxygen_saturation", 95.0, 100.0, "tenth"),
    ("height", 150.0, 190.0, "tenth"),
    ("weight", 50.0, 100.0, "tenth"),
    ("bmi", 18.5, 35.0, "tenth"),
    ("pain_scale", 0, 10, "int"),
)


def generate_vitals(
    patients: DataFrame,
    seed: int = 42,
    as_of: dt.date | str | None = None,
    min_readings: int = 3,
    max_readings: int = 8,
    days: int = 365,
) -> DataFrame:
    """Three to eight readings per distinct patient key over the past year."""
    day = as_date(as_of)
    keys = patients.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    pid = F.col("patient_id")
    keys = keys.withColumn(
        "_n", pick_int(uniform(seed, "count", pid), min_readings, max_readings)
    )
    first = consecutive_numbers(keys, ["patient_id"], 1, name="_first", weight="_n")
    rows = first.select(
        "patient_id",
        "_first",
        F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_k"),
    )
    k = F.col("_k")
    when = F.date_sub(F.lit(day.isoformat()).cast("date"), pick_int(uniform(seed, "day", pid, k), 0, days - 1))
    values = {}
    for name, low, high, step in READING_RANGES:
        u = uniform(seed, name, pid, k)
        values[name] = pick_int(u, low, high) if step == "int" else pick_tenths(u, low, high)
    stamp = when.cast("timestamp_ntz")
    out = rows.select(
        (F.col("_first") + k).cast("long").alias("id"),
        "patient_id",
        stamp.alias("recorded_at"),
        *[v.alias(n) for n, v in values.items()],
        stamp.alias("created_at"),
        stamp.alias("modified_at"),
    )
    return out.select(*VITAL_COLUMNS)


def generate_vitals_job(spark: SparkSession, source: str) -> DataFrame:
    return generate_vitals(read_table(spark, source, "patients"))


# Invented values of the synthetic register. Places and insurers don't exist.
GENDERS = ("f", "m", "x")
ETHNICITIES = ("group A", "group B", "not stated")
RACES = ("category 1", "category 2", "category 3", "several", "not stated")
CITIES = ("Alderbrook", "Cinder Falls", "Marlow Point", "Norrin", "Quillhaven", "Tamsin Bay")
STATES = ("WA", "OR", "MN", "VT", "NM", "GA", "OH")
FAMILY_NAMES = ("Abbatel", "Brisco", "Dunmarrow", "Ferrand", "Holloway", "Okonwe", "Petrak", "Sandoral", "Thorsby", "Wexley")
GIVEN_NAMES = ("Ada", "Bruno", "Celia", "Dario", "Edda", "Femi", "Ines", "Jonas", "Mirela", "Tomas")
INSURERS = ("Harbor Mutual", "Northlight Health", "Juniper Care", "Self-paid")


def pick(values: tuple[str, ...], u: Column) -> Column:
    """One of ``values``, chosen uniformly by the draw ``u``."""
    index = F.floor(u * F.lit(len(values))).cast("int")
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def generate_patients(
    ids: DataFrame, seed: int = 42, as_of: dt.date | str | None = None, max_age_days: int = 30000
) -> DataFrame:
    """One synthetic registration per distinct ``id`` of ``ids``.

    Keys are ``P`` and at least six digits of the id (never truncated, so
    ids past a million stay distinct); last names end with the id; birth dates lie
    0 to ``max_age_days`` - 1 days before ``as_of``; the audit times are the
    midnight of ``as_of``. Draws hash the seed and the id, so the rows do not
    depend on partitioning.
    """
    day = as_date(as_of)
    key = F.col("id")
    people = ids.where(key.isNotNull()).select("id").distinct()
    midnight = F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")
    born = F.date_sub(
        F.lit(day.isoformat()).cast("date"), pick_int(uniform(seed, "birth", key), 0, max_age_days - 1)
    )
    zip_code = F.format_string("%05d", pick_int(uniform(seed, "zip", key), 10000, 99999))
    return people.select(
        F.col("id").cast("long").alias("id"),
        F.format_string("P%06d", key).alias("patient_id"),
        F.concat_ws("-", pick(FAMILY_NAMES, uniform(seed, "family", key)), key).alias("last_name"),
        pick(GIVEN_NAMES, uniform(seed, "given", key)).alias("first_name"),
        pick(GENDERS, uniform(seed, "gender", key)).alias("gender"),
        born.alias("date_of_birth"),
        pick(ETHNICITIES, uniform(seed, "ethnicity", key)).alias("ethnicity"),
        pick(RACES, uniform(seed, "race", key)).alias("race"),
        pick(CITIES, uniform(seed, "city", key)).alias("city"),
        pick(STATES, uniform(seed, "state", key)).alias("state"),
        zip_code.alias("zip_code"),
        pick(INSURERS, uniform(seed, "insurer", key)).alias("insurance_provider"),
        midnight.alias("created_at"),
        midnight.alias("modified_at"),
    )


def generate_patients_job(spark: SparkSession, source: str) -> DataFrame:
    """A synthetic register with one row per id of the given register."""
    return generate_patients(read_table(spark, source, "patients"))
