"""One stored summary that answers every filter of a dashboard with exact patient counts.

Counts of patients don't add up over months or groups, so each period and each
combination of filters has its own row. Readings are first summed up per patient
and period. Nearly every patient key belongs to one combination of age group,
gender and state; those are then counted without looking at keys again. Only the
few keys with several registrations are carried through every combination.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.age import age_group, age_years
from cohortflow.functions.means import rounded_mean
from cohortflow.plans.cohorts import duck_mean
from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.tables import read_table

CUBE = "dashboard_cube"
FILTERS = ("age_group", "gender", "state_code")
SUBSETS = tuple(tuple(c for c, on in zip(FILTERS, flags) if on) for flags in product((True, False), repeat=len(FILTERS)))


def _per_subset(rows: DataFrame) -> DataFrame:
    """Each row once for every subset of the filters, the others set to NULL."""
    kinds = {c: rows.schema[c].dataType for c in FILTERS}
    subsets = [
        F.struct(F.lit(",".join(s)).alias("grouped_by"), *[(F.col(c) if c in s else F.lit(None).cast(kinds[c])).alias(c) for c in FILTERS])
        for s in SUBSETS
    ]
    return rows.withColumn("_by", F.explode(F.array(*subsets))).drop(*FILTERS).select("*", "_by.*").drop("_by")


def dashboard_cube(patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Readings, distinct patients and mean pulse per period and combination of age group, gender and state.

    A period is a month, a quarter, a year or ``all``. ``grouped_by`` names the
    columns that a row is for; the others are NULL there.
    """
    at = F.col("recorded_at")
    month, year = F.date_format(at, "yyyy-MM"), F.date_format(at, "yyyy")
    sums = [F.sum(c).alias(c) for c in ("readings", "n", "s")]
    per_month = vitals.where("patient_id IS NOT NULL").groupBy("patient_id", month.alias("month"), F.concat(year, F.lit("-Q"), F.quarter(at).cast("string")).alias("quarter"), year.alias("year"))
    per_month = per_month.agg(F.count(F.lit(1)).alias("readings"), F.count("pulse_rate").alias("n"), F.sum("pulse_rate").alias("s"))
    periods = F.explode(F.array("month", "quarter", "year", F.lit("all"))).alias("period")
    per_period = per_month.select("patient_id", periods, "readings", "n", "s").groupBy("patient_id", "period").agg(*sums)
    state = F.upper(F.btrim("state", F.lit(" \t\n\x0b\x0c\r")))
    register = patients.where("patient_id IS NOT NULL").groupBy("patient_id", age_group(age_years("date_of_birth", as_of)).alias("age_group"), "gender", state.alias("state_code"))
    entry = F.struct(*FILTERS, "times")
    register = register.agg(F.count(F.lit(1)).alias("times")).groupBy("patient_id").agg(F.collect_list(entry).alias("entries"))  # a few per key
    pairs = per_period.join(register, "patient_id").withColumn("once", F.size("entries") == 1)
    pairs = pairs.select("patient_id", "period", "once", F.explode("entries").alias("e"), "readings", "n", "s")
    pairs = pairs.select("patient_id", "period", "once", *[F.col(f"e.{c}") for c in FILTERS], *[(F.col("e.times") * F.col(c)).alias(c) for c in ("readings", "n", "s")])
    single = pairs.where("once").groupBy("period", *FILTERS).agg(F.count(F.lit(1)).alias("patients"), *sums)
    groups = ("period", "grouped_by", *FILTERS)
    several = _per_subset(pairs.where("NOT once")).groupBy("patient_id", *groups).agg(F.lit(1).cast("long").alias("patients"), *sums)
    rows = _per_subset(single).unionByName(several.drop("patient_id"))
    return rows.groupBy(*groups).agg(F.sum("patients").alias("unique_patients"), *sums).select(
        *groups, F.col("readings").alias("total_readings"), "unique_patients", rounded_mean(F.col("s"), F.col("n")).alias("avg_pulse_rate")
    )


def dashboard_cube_job(spark: SparkSession, source: str) -> DataFrame:
    """The stored summary, sorted so that a dashboard's filters skip most of its files."""
    dataset = Dataset(spark, new_run_root(spark, CUBE))
    cube = dashboard_cube(read_table(spark, source, "patients"), read_table(spark, source, "vitals"))
    dataset.write(CUBE, cube.repartitionByRange("grouped_by", "period").sortWithinPartitions("grouped_by", "period"))
    return dataset.read(CUBE)


# DuckDB statement that counts every row of the cube from the joined pairs.
DASHBOARD_CUBE_SQL = f"""
WITH p AS (
  SELECT patient_id, gender, upper(trim(state, E' \\t\\n\\v\\f\\r')) AS state_code,
         CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34'
              WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
  FROM (SELECT *, floor((20250228 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100
                             + day(date_of_birth))) / 10000)::INT AS age FROM patients)
), j AS (
  SELECT p.*, pulse_rate, unnest([strftime(recorded_at, '%Y-%m'), year(recorded_at) || '-Q' || quarter(recorded_at),
                                  year(recorded_at)::VARCHAR, 'all']) AS period
  FROM p JOIN vitals USING (patient_id)
), g AS (
  SELECT period, grouping(age_group) AS a, grouping(gender) AS b, grouping(state_code) AS c, age_group, gender, state_code,
         count(*)::BIGINT AS total_readings, count(DISTINCT patient_id)::BIGINT AS unique_patients, {duck_mean("pulse_rate")} AS avg_pulse_rate
  FROM j GROUP BY period, CUBE (age_group, gender, state_code)
)
SELECT period, array_to_string(list_filter([CASE WHEN a = 0 THEN 'age_group' END, CASE WHEN b = 0 THEN 'gender' END,
       CASE WHEN c = 0 THEN 'state_code' END], lambda x: x IS NOT NULL), ',') AS grouped_by,
       age_group, gender, state_code, total_readings, unique_patients, avg_pulse_rate
FROM g
"""
