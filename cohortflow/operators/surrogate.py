"""Surrogate ids, defaults and inserts into the register.

Consecutive ids in a global order are assigned without a single-partition
window: rows are range-partitioned on the order, the partitioning is frozen
with a reliable checkpoint, each range reports its size (one small row per
partition), and every row gets its range's offset plus its position within
the range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.time import ntz
from cohortflow.sources.dataset import Dataset, new_run_root, work_root
from cohortflow.sources.tables import PATIENT_COLUMNS, read_table

DEFAULT_LOAD_TIME = dt.datetime(2025, 3, 1)


def consecutive_numbers(
    df: DataFrame,
    order: Sequence[str],
    start: int = 1,
    *,
    name: str = "seq",
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` (which must be unique).

    With ``weight``, a row takes ``weight`` consecutive numbers and ``name``
    holds its first one. The result depends only on the order, never on how
    the data is split.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_root(spark)  # checkpoints need a checkpoint folder
    size = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    ranged = (
        df.repartitionByRange(partitions, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_size", size)
        .checkpoint()
    )
    totals = ranged.groupBy("_part").agg(F.sum("_size").alias("_total")).collect()
    offsets, running = [], start
    for row in sorted(totals, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_total"] or 0
    if not offsets:
        return ranged.drop("_part", "_size").withColumn(name, F.lit(None).cast("long"))
    # one row per range partition: its size is bounded by the partition count
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = ranged.join(F.broadcast(offset_df), "_part").withColumn(
        name, F.col("_offset") + F.sum("_size").over(within) - F.col("_size")
    )
    return numbered.drop("_part", "_size", "_offset")


def max_id(table: DataFrame, key: str = "id") -> int:
    """Greatest stored id (0 for an empty table)."""
    return table.agg(F.max(key)).first()[0] or 0


def new_registrations(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert changes whose patient key equals no stored key exactly."""
    stored = patients.where(F.col("patient_id").isNotNull()).select("patient_id")
    return changes.where(F.col("op") == "I").join(stored, "patient_id", "left_anti")


def assign_surrogate_ids(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """``new_id`` = greatest stored id + rank by (changed_at, change_seq)."""
    fresh = new_registrations(patients, changes).select("change_seq", "patient_id", "changed_at")
    numbered = consecutive_numbers(
        fresh, ["changed_at", "change_seq"], max_id(patients) + 1, name="new_id"
    )
    return numbered.select("change_seq", "patient_id", "new_id")


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each defaulted column the batch omits; supplied columns stay as given.

    A column that is present keeps its values, explicit NULLs included, which
    is how a database fills defaults only for columns an INSERT leaves out.
    """
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def audit_defaults(load_time: dt.datetime | str) -> dict[str, Column]:
    stamp = ntz(load_time)
    return {"created_at": stamp, "modified_at": stamp}


def screen_inserts(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert changes with ``reason`` NULL when accepted, else why not."""
    inserts = changes.where(F.col("op") == "I")
    stored = patients.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    stored = stored.withColumn("_stored", F.lit(True))
    first = inserts.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.min_by("change_seq", F.struct(*["changed_at", "change_seq"])).alias("_first_seq")
    )
    screened = inserts.join(stored, "patient_id", "left").join(first, "patient_id", "left")
    reason = (
        F.when(F.col("patient_id").isNull(), F.lit("patient_id is NULL"))
        .when(F.length("patient_id") > 36, F.lit("patient_id longer than 36 characters"))
        .when(F.col("_stored"), F.lit("patient_id already registered"))
        .when(F.col("change_seq") != F.col("_first_seq"), F.lit("patient_id inserted earlier"))
    )
    return screened.withColumn("reason", reason).drop("_stored", "_first_seq")


def insert_patients(
    patients: DataFrame, changes: DataFrame, load_time: dt.datetime | str
) -> tuple[DataFrame, DataFrame]:
    """Accepted new registrations as appended rows, and the rejected inserts."""
    screened = screen_inserts(patients, changes)
    accepted = screened.where(F.col("reason").isNull())
    numbered = consecutive_numbers(
        accepted, ["changed_at", "change_seq"], max_id(patients) + 1, name="_new_id"
    )
    rows = numbered.drop("id", "created_at", "modified_at").withColumnRenamed("_new_id", "id")
    rows = apply_defaults(rows, audit_defaults(load_time)).select(*PATIENT_COLUMNS)
    rejected = screened.where(F.col("reason").isNotNull()).select("change_seq", "patient_id", "reason")
    return rows, rejected


def assign_surrogate_ids_job(spark: SparkSession, source: str) -> DataFrame:
    return assign_surrogate_ids(
        read_table(spark, source, "patients"), read_table(spark, source, "patient_changes")
    )


def insert_patients_job(spark: SparkSession, source: str) -> DataFrame:
    """Append accepted registrations to a copy of the register; return them."""
    patients = read_table(spark, source, "patients")
    dataset = Dataset(spark, new_run_root(spark, "insert_patients"))
    dataset.write("patients", patients)
    rows, rejected = insert_patients(
        dataset.read("patients"), read_table(spark, source, "patient_changes"), DEFAULT_LOAD_TIME
    )
    version = dataset.append("patients", rows)
    dataset.write("rejected_inserts", rejected)
    return spark.read.parquet(f"{version}/data")


# DuckDB statement for the new ids, over views ``patients`` and ``patient_changes``.
ASSIGN_SURROGATE_IDS_SQL = """
SELECT change_seq, patient_id,
       (SELECT max(id) FROM patients) + row_number() OVER (ORDER BY changed_at, change_seq) AS new_id
FROM patient_changes c
WHERE op = 'I' AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
"""

# DuckDB statement for the accepted inserts (load time 2025-03-01).
INSERT_PATIENTS_SQL = """
WITH ins AS (SELECT * FROM patient_changes WHERE op = 'I'),
ok AS (
  SELECT * FROM ins i
  WHERE patient_id IS NOT NULL AND length(patient_id) <= 36
    AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
    AND change_seq = (SELECT arg_min(change_seq, (changed_at, change_seq)) FROM ins j WHERE j.patient_id = i.patient_id)
)
SELECT (SELECT max(id) FROM patients) + row_number() OVER (ORDER BY changed_at, change_seq) AS id,
       patient_id, last_name, first_name, gender, date_of_birth, ethnicity, race, city, state, zip_code,
       insurance_provider, TIMESTAMP '2025-03-01 00:00:00' AS created_at, TIMESTAMP '2025-03-01 00:00:00' AS modified_at
FROM ok
"""
