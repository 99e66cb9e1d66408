"""Table layouts that spare a query its shuffle or most of its scan.

* Buckets: the register and monthly sums of the readings are stored dealt by the
  same hash of ``patient_id``, so that they join where they lie. Sums are stored
  rather than readings: a patient then has one row a month, however many readings.
* Name filter: the register carries each person's normalized name with a Parquet
  Bloom filter, which tells most row groups that they don't hold a name.
* Interleaved keys: readings are sorted by the alternating bits of a patient number
  and a time number, so that every file covers a small range of both, and a filter on
  either skips most files. One very frequent patient is spread over files by time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.age import age_group, age_years, group_rank
from cohortflow.functions.means import rounded_mean
from cohortflow.functions.time import ntz
from cohortflow.operators.lookups import name_key
from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.tables import read_table

#: Rows that a bucket or a file holds on average.
BUCKET_ROWS, FILE_ROWS = 2_000_000, 5_000_000
#: Bits of each of the two interleaved numbers.
KEY_BITS = 16


# Buckets ----------------------------------------------------------------------


def store_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` in buckets of ``key``, and return the stored table."""
    name = f"bucketed_{uuid.uuid4().hex}"
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def open_bucketed(spark: SparkSession, path: str, columns: str, key: str, buckets: int) -> DataFrame:
    """A table written by ``store_bucketed``, perhaps in another session; ``columns`` as in DDL."""
    name = f"bucketed_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def monthly_sums(vitals: DataFrame) -> DataFrame:
    """Readings, pulse values and their exact sum for each patient and month."""
    return vitals.groupBy("patient_id", F.trunc("recorded_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("pulse_rate").alias("pulses"), F.sum("pulse_rate").alias("pulse_sum")
    )


def quarterly_pulse_by_age_group(register: DataFrame, months: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Readings, distinct patients and mean pulse per quarter and age group.

    ``months`` comes from ``monthly_sums``. Patients can't be added up over months,
    so they are counted anew; if both tables have the same buckets, that and the
    join need no shuffle. Readings without a registered patient don't count, and
    each registration under a key counts them once more.
    """
    quarter = F.concat_ws("-Q", F.year("month").cast("string"), F.quarter("month").cast("string"))
    per_quarter = months.groupBy("patient_id", quarter.alias("quarter")).agg(*[F.sum(c).alias(c) for c in ("readings", "pulses", "pulse_sum")])
    people = register.where(F.col("patient_id").isNotNull()).select("patient_id", age_group(age_years("date_of_birth", as_of)).alias("age_group"))
    summary = people.join(per_quarter, "patient_id").groupBy("quarter", "age_group").agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("patient_id").alias("patients"),
        rounded_mean(F.sum("pulse_sum"), F.sum("pulses")).alias("avg_pulse_rate"),
    )
    return summary.orderBy("quarter", group_rank("age_group"))


def quarterly_pulse_by_age_group_job(spark: SparkSession, source: str) -> DataFrame:
    """Store the register and monthly sums in equal buckets and report every quarter from them."""
    root = new_run_root(spark, "quarterly_pulse_by_age_group")
    patients = read_table(spark, source, "patients").select("patient_id", "date_of_birth")
    buckets = 8 + patients.count() // BUCKET_ROWS
    register = store_bucketed(patients, f"{root}/register", "patient_id", buckets)
    months = store_bucketed(monthly_sums(read_table(spark, source, "vitals")), f"{root}/months", "patient_id", buckets)
    return quarterly_pulse_by_age_group(register, months)


# Name filter ------------------------------------------------------------------


def full_name_key(last_name: Column, first_name: Column) -> Column:
    """Both names, compared ignoring case and surrounding spaces; null if one is missing."""
    return F.concat(name_key(last_name), F.lit("\x1f"), name_key(first_name))


def store_with_names(dataset: Dataset, name: str, patients: DataFrame, row_group_bytes: int = 16 << 20) -> None:
    """Write the register with a column ``name_key`` and its Bloom filter, in row groups of at most this size."""
    keyed = patients.withColumn("name_key", full_name_key(F.col("last_name"), F.col("first_name")))
    options = {
        "parquet.bloom.filter.enabled#name_key": "true",
        "parquet.enable.dictionary#name_key": "false",
        "parquet.block.size": str(row_group_bytes),
    }
    dataset.write(name, keyed, options=options)


def stored_patients_by_name(register: DataFrame, last_name: str | None, first_name: str | None) -> DataFrame:
    """Registrations of one name in a table of ``store_with_names``; a missing name finds none."""
    if last_name is None or first_name is None:
        return register.drop("name_key").limit(0)
    wanted = f"{last_name.strip(' ').lower()}\x1f{first_name.strip(' ').lower()}"
    return register.where(F.col("name_key") == wanted).drop("name_key")


def stored_patients_by_name_job(spark: SparkSession, source: str) -> DataFrame:
    """Store the register with its name filter and look up the name of the newest registration."""
    dataset = Dataset(spark, new_run_root(spark, "stored_patients_by_name"))
    patients = read_table(spark, source, "patients")
    store_with_names(dataset, "register", patients)
    newest = patients.orderBy(F.desc("id"), "last_name", "first_name").select("last_name", "first_name").first()
    return stored_patients_by_name(dataset.read("register"), *(newest or (None, None)))


# Interleaved keys -------------------------------------------------------------


def _patient_number(patient_id: Column) -> Column:
    return F.pmod(F.xxhash64(patient_id), F.lit(1 << KEY_BITS)).cast("int")


def _day_number(time: Column) -> Column:
    return F.datediff(time, F.lit(dt.date(1970, 1, 1)))


def interleaved(a: Column, b: Column) -> Column:
    """The bits of two numbers below 2^16 in turn, those of ``b`` first."""

    def spread(x: Column) -> Column:
        x = x.cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
        return x

    return spread(a).bitwiseOR(F.shiftleft(spread(b), 1))


def store_by_patient_and_time(dataset: Dataset, name: str, vitals: DataFrame, time: str = "modified_at", files: int | None = None) -> None:
    """Write readings so that filters on the patient, on ``time`` or on both skip files.

    Two columns are added, ``patient_number`` and ``day_number``, whose ranges in each
    file Parquet keeps. Readings without a time lie with the earliest ones.
    """
    day = _day_number(F.col(time))
    rows, first, last = vitals.agg(F.count(F.lit(1)), F.min(day), F.max(day)).first()
    files = files or 1 + rows // FILE_ROWS
    share = F.lit(((1 << KEY_BITS) - 1) / max(1, (last or 0) - (first or 0)))
    numbered = vitals.withColumn("patient_number", _patient_number(F.col("patient_id"))).withColumn("day_number", day)
    when = F.floor(F.coalesce(F.col("day_number") - F.lit(first or 0), F.lit(0)) * share)
    # the id parts readings of one patient and day, should they outgrow a file
    order = [interleaved(F.col("patient_number"), when), F.col("id")]
    dataset.write(name, numbered.repartitionByRange(files, *order).sortWithinPartitions(*order))


def stored_readings(
    table: DataFrame, patient_id: str | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None, time: str = "modified_at"
) -> DataFrame:
    """Readings of one patient, or with ``start <= time < end``, or both, from ``store_by_patient_and_time``."""
    if patient_id is not None:
        number = table.sparkSession.range(1).select(_patient_number(F.lit(patient_id))).first()[0]
        table = table.where((F.col("patient_number") == number) & (F.col("patient_id") == patient_id))
    epoch = dt.date(1970, 1, 1)
    if start is not None:
        table = table.where((F.col("day_number") >= (start.date() - epoch).days) & (F.col(time) >= ntz(start)))
    if end is not None:
        table = table.where((F.col("day_number") <= (end.date() - epoch).days) & (F.col(time) < ntz(end)))
    return table.drop("patient_number", "day_number")


def vitals_modified_between_job(spark: SparkSession, source: str) -> DataFrame:
    """Store readings by patient and time of change, and fetch those last changed in December 2024."""
    dataset = Dataset(spark, new_run_root(spark, "vitals_modified_between"))
    store_by_patient_and_time(dataset, "vitals", read_table(spark, source, "vitals"))
    return stored_readings(dataset.read("vitals"), start=dt.datetime(2024, 12, 1), end=dt.datetime(2025, 1, 1))


# DuckDB statements of what the jobs return, over views ``patients`` and ``vitals``.
QUARTERLY_PULSE_BY_AGE_GROUP_SQL = """
WITH p AS (
  SELECT patient_id,
         CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34'
              WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
  FROM (SELECT patient_id, floor((20250228 - strftime(date_of_birth, '%Y%m%d')::INT) / 10000)::INT AS age FROM patients)
)
SELECT year(recorded_at) || '-Q' || quarter(recorded_at) AS quarter, age_group,
       count(*)::BIGINT AS readings, count(DISTINCT patient_id)::BIGINT AS patients,
       ((20 * sum(pulse_rate) + count(pulse_rate)) // (2 * nullif(count(pulse_rate), 0)))::DOUBLE / 10 AS avg_pulse_rate
FROM p JOIN vitals USING (patient_id) GROUP BY ALL ORDER BY quarter, age_group
"""

STORED_PATIENTS_BY_NAME_SQL = """
WITH newest AS (SELECT last_name, first_name FROM patients ORDER BY id DESC, last_name NULLS FIRST, first_name NULLS FIRST LIMIT 1)
SELECT p.* FROM patients p, newest n
WHERE lower(trim(p.last_name, ' ')) = lower(trim(n.last_name, ' '))
  AND lower(trim(p.first_name, ' ')) = lower(trim(n.first_name, ' '))
"""

VITALS_MODIFIED_BETWEEN_SQL = """
SELECT * FROM vitals WHERE modified_at >= TIMESTAMP '2024-12-01 00:00:00' AND modified_at < TIMESTAMP '2025-01-01 00:00:00'
"""
