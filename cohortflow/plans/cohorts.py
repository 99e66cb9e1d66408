"""Cohort summaries: readings and vital-sign means per group of patients.

All summaries share one plan. Readings are first reduced to one row per
patient key (and per day or month where the summary asks for it) with counts
and exact sums; this partial aggregation runs before the shuffle, so a patient
holding a large share of all readings costs one row per map task instead of a
hot partition. The reduced readings are then joined to the register on the
exact ``patient_id`` (every register row matching a key counts, as in an inner
join of the raw tables), and aggregated per group. Means are exact ratios of
sums and counts, rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.age import age_group, age_years, group_rank
from cohortflow.functions.means import rounded_mean
from cohortflow.operators.skew import salted_join
from cohortflow.sources.tables import MEASURE_FIELDS, MEASURES, read_table

_SCALE = {name: (t.scale if hasattr(t, "scale") else 0) for name, t in MEASURE_FIELDS}


def with_age(patients: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Add ``age`` (completed years at ``as_of``) and ``age_group`` to patients."""
    return patients.withColumn("age", age_years("date_of_birth", as_of)).withColumn(
        "age_group", age_group("age")
    )


def cohort_summary(
    patients: DataFrame,
    vitals: DataFrame,
    *,
    patient_keys: Mapping[str, Column],
    reading_keys: Mapping[str, Column] | None = None,
    measures: Sequence[str] = ("pulse_rate",),
) -> DataFrame:
    """Joined-pair counts and measure sums per group.

    ``patient_keys`` are expressions over the register, ``reading_keys`` over
    the readings. Returns the group columns, ``readings`` (joined pairs),
    ``patients`` (distinct ``patient_id``) and ``n_<m>``/``s_<m>`` (count and
    exact sum of non-NULL values) for each measure.
    """
    reading_keys = dict(reading_keys or {})
    per_key = vitals.groupBy(
        "patient_id", *[expr.alias(name) for name, expr in reading_keys.items()]
    ).agg(
        F.count(F.lit(1)).alias("_readings"),
        *[F.count(m).alias(f"_n_{m}") for m in measures],
        *[F.sum(m).alias(f"_s_{m}") for m in measures],
    )
    register = patients.where(F.col("patient_id").isNotNull()).select(
        "patient_id", *[expr.alias(name) for name, expr in patient_keys.items()]
    )
    pairs = register.join(per_key, "patient_id", "inner")
    groups = [*patient_keys, *reading_keys]
    return pairs.groupBy(*groups).agg(
        F.sum("_readings").alias("readings"),
        F.count_distinct("patient_id").alias("patients"),
        *[F.sum(f"_n_{m}").alias(f"n_{m}") for m in measures],
        *[F.sum(f"_s_{m}").alias(f"s_{m}") for m in measures],
    )


def mean_of(measure: str) -> Column:
    """Rounded exact mean of a measure from ``cohort_summary`` columns."""
    return rounded_mean(F.col(f"s_{measure}"), F.col(f"n_{measure}"), _SCALE[measure])


def _age_key(as_of) -> dict[str, Column]:
    return {"age_group": age_group(age_years("date_of_birth", as_of))}


def pulse_rate_by_age_group(
    patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Readings, distinct patients and mean pulse per age group, youngest first."""
    summary = cohort_summary(patients, vitals, patient_keys=_age_key(as_of))
    return summary.select(
        "age_group",
        F.col("readings").alias("total_readings"),
        F.col("patients").alias("unique_patients"),
        mean_of("pulse_rate").alias("avg_pulse_rate"),
    ).orderBy(group_rank("age_group"))


def vitals_by_age_group(
    patients: DataFrame,
    vitals: DataFrame,
    as_of: dt.date | str | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """The pulse summary with the rounded mean of every measure per age group."""
    summary = cohort_summary(
        patients, vitals, patient_keys=_age_key(as_of), measures=measures
    )
    return summary.select(
        "age_group",
        F.col("readings").alias("total_readings"),
        F.col("patients").alias("unique_patients"),
        *[mean_of(m).alias(f"avg_{m}") for m in measures],
    ).orderBy(group_rank("age_group"))


def monthly_vitals_by_age_group(
    patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Readings and mean pulse and blood pressure per month and age group."""
    measures = ("pulse_rate", "blood_pressure_systolic", "blood_pressure_diastolic")
    summary = cohort_summary(
        patients,
        vitals,
        patient_keys=_age_key(as_of),
        reading_keys={"month": F.date_format("recorded_at", "yyyy-MM")},
        measures=measures,
    )
    return summary.select(
        "month",
        "age_group",
        "readings",
        mean_of("pulse_rate").alias("avg_pulse_rate"),
        mean_of("blood_pressure_systolic").alias("avg_systolic"),
        mean_of("blood_pressure_diastolic").alias("avg_diastolic"),
    ).orderBy("month", group_rank("age_group"))


def daily_readings_by_age_group(
    patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Daily readings, distinct patients and mean pulse per age group."""
    summary = cohort_summary(
        patients,
        vitals,
        patient_keys=_age_key(as_of),
        reading_keys={"day": F.to_date("recorded_at")},
    )
    return summary.select(
        "day",
        "age_group",
        "readings",
        "patients",
        mean_of("pulse_rate").alias("avg_pulse_rate"),
    ).orderBy("day", group_rank("age_group"))


def vitals_by_gender_and_age_group(
    patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """The pulse summary per recorded gender (spelled as stored) and age group."""
    keys = {"gender": F.col("gender"), **_age_key(as_of)}
    summary = cohort_summary(patients, vitals, patient_keys=keys)
    return summary.select(
        "gender",
        "age_group",
        F.col("readings").alias("total_readings"),
        F.col("patients").alias("unique_patients"),
        mean_of("pulse_rate").alias("avg_pulse_rate"),
    ).orderBy("gender", group_rank("age_group"))


def vitals_by_state(patients: DataFrame, vitals: DataFrame) -> DataFrame:
    """Readings, patients, mean pulse and oxygen saturation per state code.

    The state is trimmed and upper-cased so that spelling variants such as
    ``ca`` and ``CA `` form one group; a NULL state is its own group.
    """
    summary = cohort_summary(
        patients,
        vitals,
        patient_keys={"state_code": F.upper(F.trim("state"))},
        measures=("pulse_rate", "oxygen_saturation"),
    )
    return summary.select(
        "state_code",
        F.col("readings").alias("total_readings"),
        F.col("patients").alias("unique_patients"),
        mean_of("pulse_rate").alias("avg_pulse_rate"),
        mean_of("oxygen_saturation").alias("avg_oxygen_saturation"),
    ).orderBy("state_code")


def approx_unique_patients_by_age_group(
    patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Exact readings and an approximate distinct-patient count per age group.

    Distinct patients are estimated with HyperLogLog sketches, which merge
    map-side and never grow with the data, so no shuffle of (group, patient)
    pairs is needed. The sketches count small groups exactly; large ones are
    within about 1%.
    """
    per_key = vitals.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_readings"))
    register = patients.where(F.col("patient_id").isNotNull()).select(
        "patient_id", age_group(age_years("date_of_birth", as_of)).alias("age_group")
    )
    per_group = register.join(per_key, "patient_id", "inner").groupBy("age_group").agg(
        F.sum("_readings").alias("total_readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", 14)).alias("approx_unique_patients"),
    )
    return per_group.orderBy(group_rank("age_group"))


def pulse_quantiles_by_age_group(
    patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """50th, 90th and 99th percentile pulse per age group, each the pulse at that rank.

    Equal pulses are counted, per patient before the join and per age group after
    it, so the ranks come from one row per group and pulse value.
    """
    register = patients.where(F.col("patient_id").isNotNull()).select(
        "patient_id", age_group(age_years("date_of_birth", as_of)).alias("age_group")
    )
    per_patient = vitals.groupBy("patient_id", "pulse_rate").agg(F.count("pulse_rate").alias("n"))
    counts = per_patient.join(register, "patient_id").groupBy("age_group", "pulse_rate").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("age_group")
    ranked = counts.withColumns(
        {"upto": F.sum("n").over(group.orderBy("pulse_rate")), "total": F.sum("n").over(group)}
    )
    return (
        ranked.groupBy("age_group")
        .agg(
            F.max("total").alias("pulse_values"),
            *[
                F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("pulse_rate"))).alias(f"p{p}_pulse")
                for p in (50, 90, 99)
            ],
        )
        .orderBy(group_rank("age_group"))
    )


def patients_by_age_group(
    patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Registered patients (distinct ids) per age group and how many have readings."""
    keys = vitals.select("patient_id").distinct().withColumn("_has", F.lit(True))
    register = patients.select(
        "id", "patient_id", age_group(age_years("date_of_birth", as_of)).alias("age_group")
    )
    flagged = register.join(keys, "patient_id", "left")
    return (
        flagged.groupBy("age_group")
        .agg(
            F.count_distinct("id").alias("patients"),
            F.count_distinct(F.when(F.col("_has"), F.col("id"))).alias("with_readings"),
        )
        .orderBy(group_rank("age_group"))
    )


def patient_age_groups(patients: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Age, age group and group rank for every register row, repeats kept."""
    age = age_years("date_of_birth", as_of)
    return patients.select(
        "id",
        "patient_id",
        "date_of_birth",
        age.alias("age"),
        age_group(age).alias("age_group"),
        group_rank(age_group(age)).alias("group_rank"),
    )


def vitals_by_age(
    patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """One row per (register row, reading) pair with the patient's age and group.

    Every reading is kept, so nothing can be aggregated before the join; the
    join is salted on patient keys holding a large share of the readings.
    """
    register = patients.where(F.col("patient_id").isNotNull()).select(
        "patient_id", age_years("date_of_birth", as_of).alias("age")
    )
    cols = ["id", "patient_id", "recorded_at", *MEASURES]
    return salted_join(vitals.select(*cols), register, "patient_id").select(
        *cols, "age", age_group("age").alias("age_group")
    )


# Jobs over a folder of source tables -----------------------------------------


def _pv(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "patients"), read_table(spark, source, "vitals")


def pulse_rate_by_age_group_job(spark: SparkSession, source: str) -> DataFrame:
    return pulse_rate_by_age_group(*_pv(spark, source))


def vitals_by_age_group_job(spark: SparkSession, source: str) -> DataFrame:
    return vitals_by_age_group(*_pv(spark, source))


def monthly_vitals_by_age_group_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_vitals_by_age_group(*_pv(spark, source))


def daily_readings_by_age_group_job(spark: SparkSession, source: str) -> DataFrame:
    return daily_readings_by_age_group(*_pv(spark, source))


def vitals_by_gender_and_age_group_job(spark: SparkSession, source: str) -> DataFrame:
    return vitals_by_gender_and_age_group(*_pv(spark, source))


def vitals_by_state_job(spark: SparkSession, source: str) -> DataFrame:
    return vitals_by_state(*_pv(spark, source))


def approx_unique_patients_by_age_group_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_unique_patients_by_age_group(*_pv(spark, source))


def pulse_quantiles_by_age_group_job(spark: SparkSession, source: str) -> DataFrame:
    return pulse_quantiles_by_age_group(*_pv(spark, source))


def patients_by_age_group_job(spark: SparkSession, source: str) -> DataFrame:
    return patients_by_age_group(*_pv(spark, source))


def patient_age_groups_job(spark: SparkSession, source: str) -> DataFrame:
    return patient_age_groups(read_table(spark, source, "patients"))


# DuckDB statement that states the flagship's result over views ``patients``
# and ``vitals``; tests compare the Spark plan with it. Ages are differences
# of yyyymmdd integers truncated toward zero, and the mean is rounded with
# integer arithmetic so both engines agree to the last digit.
PULSE_RATE_BY_AGE_GROUP_SQL = """
WITH p AS (
  SELECT patient_id,
         CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34'
              WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
  FROM (SELECT patient_id,
               floor((20250228 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100
                            + day(date_of_birth))) / 10000)::INT AS age
        FROM patients WHERE patient_id IS NOT NULL)
), j AS (
  SELECT p.age_group, p.patient_id, v.pulse_rate FROM p JOIN vitals v ON p.patient_id = v.patient_id
)
SELECT age_group,
       count(*)::BIGINT AS total_readings,
       count(DISTINCT patient_id)::BIGINT AS unique_patients,
       CASE WHEN count(pulse_rate) = 0 THEN NULL
            WHEN sum(pulse_rate) >= 0
              THEN ((20 * sum(pulse_rate)::HUGEINT + count(pulse_rate)) // (2 * count(pulse_rate)))::DOUBLE / 10
            ELSE -((20 * (-sum(pulse_rate))::HUGEINT + count(pulse_rate)) // (2 * count(pulse_rate)))::DOUBLE / 10
       END AS avg_pulse_rate
FROM j GROUP BY age_group
ORDER BY CASE age_group WHEN '0-17' THEN 1 WHEN '18-34' THEN 2 WHEN '35-49' THEN 3
                        WHEN '50-64' THEN 4 WHEN '65+' THEN 5 END
"""


# DuckDB statements stating what the summaries return, over views ``patients``
# and ``vitals`` (as_of 2025-02-28); tests compare the Spark plans with them.


def _duck_age_groups(extra: str = "") -> str:
    return f"""
    p AS (
      SELECT patient_id{extra},
             CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34'
                  WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
      FROM (SELECT *, floor((20250228 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100
                                    + day(date_of_birth))) / 10000)::INT AS age
            FROM patients WHERE patient_id IS NOT NULL)
    )"""


def duck_mean(col: str, scale: int = 0) -> str:
    num = f"((sum({col}) * {10 ** scale})::HUGEINT * 10)"
    den = f"(count({col}) * {10 ** scale})"
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL "
        f"WHEN {num} >= 0 THEN ((2 * {num} + {den}) // (2 * {den}))::DOUBLE / 10 "
        f"ELSE -((2 * (-{num}) + {den}) // (2 * {den}))::DOUBLE / 10 END"
    )


VITALS_BY_AGE_GROUP_SQL = f"""
WITH {_duck_age_groups()}
SELECT age_group, count(*)::BIGINT AS total_readings,
       count(DISTINCT p.patient_id)::BIGINT AS unique_patients,
       {", ".join(f"{duck_mean(m, _SCALE[m])} AS avg_{m}" for m in MEASURES)}
FROM p JOIN vitals v ON p.patient_id = v.patient_id
GROUP BY age_group
"""

MONTHLY_VITALS_BY_AGE_GROUP_SQL = f"""
WITH {_duck_age_groups()}
SELECT strftime(v.recorded_at, '%Y-%m') AS month, age_group, count(*)::BIGINT AS readings,
       {duck_mean("pulse_rate")} AS avg_pulse_rate,
       {duck_mean("blood_pressure_systolic")} AS avg_systolic,
       {duck_mean("blood_pressure_diastolic")} AS avg_diastolic
FROM p JOIN vitals v ON p.patient_id = v.patient_id
GROUP BY 1, 2
"""

DAILY_READINGS_BY_AGE_GROUP_SQL = f"""
WITH {_duck_age_groups()}
SELECT v.recorded_at::DATE AS day, age_group, count(*)::BIGINT AS readings,
       count(DISTINCT p.patient_id)::BIGINT AS patients,
       {duck_mean("pulse_rate")} AS avg_pulse_rate
FROM p JOIN vitals v ON p.patient_id = v.patient_id
GROUP BY 1, 2
"""

VITALS_BY_GENDER_AND_AGE_GROUP_SQL = f"""
WITH {_duck_age_groups(", gender")}
SELECT gender, age_group, count(*)::BIGINT AS total_readings,
       count(DISTINCT p.patient_id)::BIGINT AS unique_patients,
       {duck_mean("pulse_rate")} AS avg_pulse_rate
FROM p JOIN vitals v ON p.patient_id = v.patient_id
GROUP BY 1, 2
"""

VITALS_BY_STATE_SQL = f"""
SELECT upper(trim(p.state, ' ')) AS state_code, count(*)::BIGINT AS total_readings,
       count(DISTINCT p.patient_id)::BIGINT AS unique_patients,
       {duck_mean("pulse_rate")} AS avg_pulse_rate,
       {duck_mean("oxygen_saturation", 2)} AS avg_oxygen_saturation
FROM patients p JOIN vitals v ON p.patient_id = v.patient_id
GROUP BY 1
"""

PULSE_QUANTILES_BY_AGE_GROUP_SQL = f"""
WITH {_duck_age_groups()}, r AS (
  SELECT age_group, pulse_rate, count(pulse_rate) OVER (PARTITION BY age_group) AS n,
         row_number() OVER (PARTITION BY age_group ORDER BY pulse_rate NULLS LAST) AS r
  FROM p JOIN vitals v ON p.patient_id = v.patient_id
)
SELECT age_group, any_value(n)::BIGINT AS pulse_values,
       {", ".join(f"min(CASE WHEN r * 100 >= n * {q} THEN pulse_rate END)::INT AS p{q}_pulse" for q in (50, 90, 99))}
FROM r GROUP BY age_group
"""

PATIENTS_BY_AGE_GROUP_SQL = f"""
WITH {_duck_age_groups(", id")}
SELECT age_group, count(DISTINCT id)::BIGINT AS patients,
       count(DISTINCT CASE WHEN patient_id IN (SELECT patient_id FROM vitals) THEN id END)::BIGINT
         AS with_readings
FROM (SELECT id, patient_id,
             CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34'
                  WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
      FROM (SELECT *, floor((20250228 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100
                                    + day(date_of_birth))) / 10000)::INT AS age FROM patients))
GROUP BY 1
"""

_DUCK_AGE = (
    "floor((20250228 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100 + day(date_of_birth))) / 10000)::INT"
)
_DUCK_GROUP = (
    "CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49' "
    "WHEN age < 65 THEN '50-64' ELSE '65+' END"
)

PATIENT_AGE_GROUPS_SQL = f"""
SELECT id, patient_id, date_of_birth, age::INT AS age, {_DUCK_GROUP} AS age_group,
       (CASE {_DUCK_GROUP} WHEN '0-17' THEN 1 WHEN '18-34' THEN 2 WHEN '35-49' THEN 3
                          WHEN '50-64' THEN 4 ELSE 5 END)::INT AS group_rank
FROM (SELECT *, {_DUCK_AGE} AS age FROM patients)
"""

VITALS_BY_AGE_SQL = f"""
SELECT v.id, v.patient_id, v.recorded_at, {", ".join(f"v.{m}" for m in MEASURES)},
       p.age::INT AS age, {_DUCK_GROUP.replace("age <", "p.age <")} AS age_group
FROM (SELECT patient_id, {_DUCK_AGE} AS age FROM patients WHERE patient_id IS NOT NULL) p
JOIN vitals v ON p.patient_id = v.patient_id
"""
