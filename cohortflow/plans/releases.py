"""Readings with register data for reports and for analysts outside care."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.age import age_group, age_years
from cohortflow.operators.changes import PATIENT_VERSIONS_SQL, patient_versions, stored_rows
from cohortflow.operators.skew import salted_join
from cohortflow.sources.tables import MEASURES, read_table

VERSION_VALUES = ("gender", "date_of_birth", "city", "state", "zip_code", "insurance_provider")
SECRET_SETTING = "cohortflow.pseudonym.secret"


def vitals_with_patient_version(patients: DataFrame, changes: DataFrame, vitals: DataFrame) -> DataFrame:
    """Each reading with the registration as it stood when the reading was recorded.

    Repeated readings count once. A key held by two registrations gives a row for
    each; a reading from before its patient was registered, or after the
    registration was deleted, gives none. Patients with a large share of the
    readings are spread over several tasks.
    """
    versions = patient_versions(patients, changes).select(
        F.col("id").alias("registration_id"), "version", "patient_id", "valid_from", "valid_to", *VERSION_VALUES
    )
    readings = stored_rows(vitals.select("id", "patient_id", "recorded_at", *MEASURES))
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("recorded_at"))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("recorded_at"))
    )
    return salted_join(readings, versions, "patient_id").where(held).select(
        "id", "registration_id", "version", "patient_id", "recorded_at", *MEASURES, *VERSION_VALUES
    )


def pseudonym(key: str, secret: str):
    """A keyed hash: the same for equal keys, and not to be computed without the secret.

    The inner hash keeps anyone from extending a known pseudonym's input.
    """
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), F.col(key)), 256)), 256)


def deidentified_vitals(
    patients: DataFrame, vitals: DataFrame, secret: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Readings of registered patients without keys, names, addresses or calendar dates.

    A pseudonym replaces the patient key and days since the patient's first
    reading replace the date. Repeated readings count once; of several
    registrations with one key, the one with the smallest id describes the
    patient. The secret is part of the query plan, so keep plans and event logs
    of this job as safe as the secret itself.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    described = patients.where("patient_id IS NOT NULL").groupBy("patient_id").agg(
        F.min_by(F.struct("date_of_birth", "gender", "state"), "id").alias("p")
    )
    first = vitals.groupBy("patient_id").agg(F.to_date(F.min("recorded_at")).alias("first_day"))
    known = described.join(first, "patient_id").select(
        "patient_id",
        "first_day",
        pseudonym("patient_id", secret).alias("subject"),
        age_group(age_years("p.date_of_birth", as_of)).alias("age_group"),
        "p.gender",
        "p.state",
    )
    readings = stored_rows(vitals.select("id", "patient_id", "recorded_at", *MEASURES))
    return salted_join(readings, known, "patient_id").select(
        "subject",
        F.datediff(F.to_date("recorded_at"), "first_day").alias("day"),
        "age_group",
        "gender",
        "state",
        *MEASURES,
    )


# Jobs -------------------------------------------------------------------------------


def vitals_with_patient_version_job(spark: SparkSession, source: str) -> DataFrame:
    return vitals_with_patient_version(*[read_table(spark, source, t) for t in ("patients", "patient_changes", "vitals")])


def deidentified_vitals_job(spark: SparkSession, source: str) -> DataFrame:
    """The secret is the session's ``cohortflow.pseudonym.secret``; without one, subjects hold for this run only."""
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return deidentified_vitals(read_table(spark, source, "patients"), read_table(spark, source, "vitals"), secret)


# DuckDB statement of the readings with the patient's data of the time, over views
# ``patients``, ``patient_changes`` and ``vitals``.
VITALS_WITH_PATIENT_VERSION_SQL = f"""
SELECT v.id, p.id AS registration_id, p.version, v.patient_id, v.recorded_at,
       {", ".join(f"v.{m}" for m in MEASURES)}, {", ".join(f"p.{c}" for c in VERSION_VALUES)}
FROM (SELECT DISTINCT ON (id) * FROM vitals ORDER BY id) v
JOIN ({PATIENT_VERSIONS_SQL}) p ON p.patient_id = v.patient_id
 AND (p.valid_from IS NULL OR p.valid_from <= v.recorded_at) AND (p.valid_to IS NULL OR p.valid_to > v.recorded_at)
"""

# The same for the de-identified readings, without their pseudonyms.
DEIDENTIFIED_VITALS_SQL = f"""
WITH p AS (
  SELECT DISTINCT ON (patient_id) patient_id, gender, state,
         floor((20250228 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100 + day(date_of_birth))) / 10000) AS age
  FROM patients WHERE patient_id IS NOT NULL ORDER BY patient_id, id
), f AS (SELECT patient_id, min(recorded_at)::DATE AS first_day FROM vitals GROUP BY 1)
SELECT (v.recorded_at::DATE - first_day)::INT AS day,
       CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49'
            WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group,
       gender, state, {", ".join(MEASURES)}
FROM (SELECT DISTINCT ON (id) * FROM vitals ORDER BY id) v JOIN p USING (patient_id) JOIN f USING (patient_id)
"""
