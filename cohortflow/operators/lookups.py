"""Key and time-range lookups over layouts that let Parquet skip data.

The source database answers these with B-tree indexes. On files the same job
is done by layout: the register is range-partitioned and sorted by
``patient_id`` so each file and row group covers a narrow key range whose
min/max statistics let a pushed filter skip it, and readings are partitioned
by month of ``recorded_at`` so a time filter prunes whole folders.
"""

from __future__ import annotations

import datetime as dt

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.time import ntz
from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.tables import read_table

# Key ranges that are pushed to the scan for a batch of keys.
PUSHED_RANGES = 64


def store_by_key(dataset: Dataset, name: str, df: DataFrame, key: str, files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``key``."""
    files = files or max(1, df.sparkSession.sparkContext.defaultParallelism)
    laid_out = df.repartitionByRange(files, F.col(key)).sortWithinPartitions(key)
    dataset.write(name, laid_out)


def rows_for_keys(table: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``key`` equals one of ``keys`` exactly.

    The keys are cut into at most ``PUSHED_RANGES`` ranges, whose bounds are
    pushed to the scan, so files and row groups between them are skipped. The
    semi join makes the answer exact, and repeated table rows are all kept.
    """
    keys = keys.where(F.col(key).isNotNull()).select(key).distinct()
    ranges = keys.repartitionByRange(PUSHED_RANGES, key).groupBy(F.spark_partition_id()).agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()
    if not ranges:
        return table.limit(0)
    pushed = table.where(F.col(key).between(min(r["lo"] for r in ranges), max(r["hi"] for r in ranges)))
    pushed = pushed.where(reduce(or_, [F.col(key).between(r["lo"], r["hi"]) for r in ranges]))
    return pushed.join(keys, key, "left_semi").select(*table.columns)


def name_key(col: Column | str) -> Column:
    """Name compared ignoring case and surrounding spaces."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(col))


def patients_by_name(patients: DataFrame, last_name: str | None, first_name: str | None) -> DataFrame:
    """Register rows whose trimmed, lower-cased names equal the parameters."""
    if last_name is None or first_name is None:
        return patients.limit(0)
    return patients.where(
        (name_key("last_name") == F.lit(last_name.strip(" ").lower()))
        & (name_key("first_name") == F.lit(first_name.strip(" ").lower()))
    )


def readings_of_patient(vitals: DataFrame, patient_id: str) -> DataFrame:
    """All readings of one patient key in time order (then id)."""
    return vitals.where(F.col("patient_id") == F.lit(patient_id)).orderBy("recorded_at", "id")


def month_of(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.date_format(col, "yyyy-MM")


def store_by_month(dataset: Dataset, name: str, vitals: DataFrame) -> None:
    """Write readings with one storage partition per month of ``recorded_at``.

    Rows are shuffled on the month and a hash of the id, so each month is
    written by several tasks (a busy month does not land in one task) and each
    task writes files for few months.
    """
    spread = max(1, vitals.sparkSession.sparkContext.defaultParallelism)
    laid_out = vitals.withColumn("month", month_of("recorded_at")).repartition(
        "month", (F.xxhash64("id") % spread)
    )
    dataset.write(name, laid_out, partition_by=["month"])


def rows_in_time_range(table: DataFrame, column: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= column < end`` from a month-partitioned table.

    The filter on the ``month`` partition column prunes folders; the filter on
    the timestamp is pushed to the Parquet scan and keeps the result exact.
    """
    months = month_of(ntz(start))
    # the end is exclusive: its month is read only if a row can precede it
    last = month_of(ntz(end) - F.expr("INTERVAL 1 MICROSECOND"))
    return table.where(
        (F.col("month") >= months)
        & (F.col("month") <= last)
        & (F.col(column) >= ntz(start))
        & (F.col(column) < ntz(end))
    )


def modified_between(table: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= modified_at < end``; NULL times are not returned."""
    return table.where(
        (F.col("modified_at") >= ntz(start))
        & (F.col("modified_at") < ntz(end))
    )


# Jobs -------------------------------------------------------------------------


def patients_by_key_job(spark: SparkSession, source: str) -> DataFrame:
    """Register rows for the keys named in the reading corrections."""
    dataset = Dataset(spark, new_run_root(spark, "patients_by_key"))
    store_by_key(dataset, "patients", read_table(spark, source, "patients"), "patient_id")
    keys = read_table(spark, source, "vital_changes").select("patient_id")
    return rows_for_keys(dataset.read("patients"), "patient_id", keys)


def patients_by_name_job(spark: SparkSession, source: str) -> DataFrame:
    """Registrations named like the register row with the smallest id."""
    patients = read_table(spark, source, "patients")
    first = patients.orderBy("id").select("last_name", "first_name").first()
    last_name, first_name = (first["last_name"], first["first_name"]) if first else (None, None)
    return patients_by_name(patients, last_name, first_name)


def vitals_for_patient_job(spark: SparkSession, source: str) -> DataFrame:
    return readings_of_patient(read_table(spark, source, "vitals"), "P0000000001")


def partition_vitals_by_month_job(spark: SparkSession, source: str) -> DataFrame:
    """Store readings by month and report the rows stored per month."""
    dataset = Dataset(spark, new_run_root(spark, "partition_vitals_by_month"))
    store_by_month(dataset, "vitals", read_table(spark, source, "vitals"))
    stored = dataset.read("vitals")
    return stored.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).orderBy("month")


def vitals_in_time_range_job(spark: SparkSession, source: str) -> DataFrame:
    vitals = read_table(spark, source, "vitals")
    dataset = Dataset(spark, new_run_root(spark, "vitals_in_time_range"))
    store_by_month(dataset, "vitals", vitals)
    found = rows_in_time_range(
        dataset.read("vitals"), "recorded_at", dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1)
    )
    return found.select(*vitals.columns)


def patients_modified_between_job(spark: SparkSession, source: str) -> DataFrame:
    return modified_between(
        read_table(spark, source, "patients"), dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    )


# DuckDB statements of the lookups with their default parameters, over views
# ``patients``, ``vitals`` and ``vital_changes``.
PATIENTS_BY_KEY_SQL = """
SELECT * FROM patients WHERE patient_id IN (SELECT patient_id FROM vital_changes WHERE patient_id IS NOT NULL)
"""

PATIENTS_BY_NAME_SQL = """
WITH first AS (SELECT last_name, first_name FROM patients ORDER BY id LIMIT 1)
SELECT p.* FROM patients p, first f
WHERE lower(trim(p.last_name, ' ')) = lower(trim(f.last_name, ' '))
  AND lower(trim(p.first_name, ' ')) = lower(trim(f.first_name, ' '))
"""

VITALS_FOR_PATIENT_SQL = "SELECT * FROM vitals WHERE patient_id = 'P0000000001' ORDER BY recorded_at, id"

VITALS_IN_TIME_RANGE_SQL = """
SELECT * FROM vitals
WHERE recorded_at >= TIMESTAMP '2024-12-01 00:00:00' AND recorded_at < TIMESTAMP '2025-01-01 00:00:00'
"""

PATIENTS_MODIFIED_BETWEEN_SQL = """
SELECT * FROM patients
WHERE modified_at >= TIMESTAMP '2024-06-01 00:00:00' AND modified_at < TIMESTAMP '2024-07-01 00:00:00'
"""

PARTITION_VITALS_BY_MONTH_SQL = """
SELECT strftime(recorded_at, '%Y-%m') AS month, count(*)::BIGINT AS rows FROM vitals GROUP BY 1
"""
