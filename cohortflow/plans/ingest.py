"""Ingesting landed reading files into the dataset, with schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.operators.plausibility import device_reading_quality
from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.operators.integrity import flag_orphans
from cohortflow.plans.views import refresh_pulse_view
from cohortflow.sources.landed import (
    INGEST_VITAL_FILES_SQL,
    REJECTED_LINE_IDS_SQL,
    accepted_readings,
    parse_landed,
    rejected_lines,
    schema_drift_report,
)
from cohortflow.sources.tables import VITAL_COLUMNS, read_table

# Widening allowed when a batch brings a column with a wider type.
_INTEGRAL_ORDER = ("tinyint", "smallint", "int", "bigint")


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type holding every value of both, or an error."""
    if a == b:
        return a
    sa, sb = a.simpleString(), b.simpleString()
    if sa in _INTEGRAL_ORDER and sb in _INTEGRAL_ORDER:
        return a if _INTEGRAL_ORDER.index(sa) >= _INTEGRAL_ORDER.index(sb) else b
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        digits = max(a.precision - a.scale, b.precision - b.scale)
        return T.DecimalType(min(38, digits + scale), scale)
    if {sa, sb} <= {"float", "double"}:
        return T.DoubleType()
    raise TypeError(f"cannot widen {sa} and {sb}")


def evolve_schema(existing: T.StructType, batch: T.StructType) -> T.StructType:
    """Existing columns (widened where the batch needs it), then new batch columns."""
    incoming = {f.name: f for f in batch.fields}
    fields = [
        T.StructField(f.name, wider_type(f.dataType, incoming[f.name].dataType) if f.name in incoming else f.dataType, True)
        for f in existing.fields
    ]
    known = {f.name for f in existing.fields}
    fields += [T.StructField(f.name, f.dataType, True) for f in batch.fields if f.name not in known]
    return T.StructType(fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema``: cast, and NULL where missing."""
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def append_evolving(dataset: Dataset, name: str, batch: DataFrame) -> T.StructType:
    """Append ``batch`` to ``name``, widening the stored schema as needed.

    The widened schema is stored with the new version; earlier files stay as
    written and are read under it (missing columns read as NULL, narrower
    types are widened by the reader).
    """
    current = dataset.schema(name) or dataset.read(name).schema
    schema = evolve_schema(current, batch.schema)
    dataset.append(name, conform(batch, schema), schema=schema)
    return schema


def landed_as_readings(parsed: DataFrame) -> DataFrame:
    """Accepted landed lines shaped as readings rows with arrival audit times."""
    accepted = parsed.where(F.col("outcome") == "accepted")
    return accepted.select(
        "id",
        "patient_id",
        "recorded_at",
        "temperature",
        "pulse_rate",
        "respiratory_rate",
        "blood_pressure_systolic",
        "blood_pressure_diastolic",
        "oxygen_saturation",
        "height",
        "weight",
        "bmi",
        "pain_scale",
        F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        "device_id",
    )


def ingest(dataset: Dataset, drops: DataFrame) -> None:
    """Parse landed lines once and store them by outcome.

    One job writes ``landed_lines`` partitioned by ``outcome``: accepted
    readings and the quarantine of rejected lines are separate folders of it.
    """
    dataset.write("landed_lines", parse_landed(drops), partition_by=["outcome"])


def load_landed_files(dataset: Dataset, drops: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the readings of landed files to the stored ``vitals``; report per file.

    Rejected lines go to ``quarantine_lines`` with their reason, readings of
    unregistered patients to ``quarantine_readings``. Of the others, the first one
    per id (by delivery time, file and line) is added, unless ``vitals`` has the id
    already; so loading a file again adds nothing. The pulse view is rebuilt, and
    all tables become visible together.
    """
    with dataset.together():
        ingest(dataset, drops)
        lines = dataset.read("landed_lines")
        dataset.write("quarantine_lines", rejected_lines(lines))
        accepted = flag_orphans(lines.where("outcome = 'accepted'"), patients)
        dataset.write("landed_readings", accepted.withColumnRenamed("_orphan", "orphan"))
        accepted = dataset.read("landed_readings")
        dataset.write("quarantine_readings", accepted.where("orphan"))
        first = accepted.where("NOT orphan").groupBy("id").agg(
            F.min_by(F.struct(*[c for c in accepted.columns if c != "id"]), F.struct("received_at", "file_name", "line_no")).alias("r")
        )
        new = first.select("id", "r.*").join(dataset.read("vitals").select("id"), "id", "left_anti")
        dataset.write("loaded_readings", new)
        new = dataset.read("loaded_readings")
        dataset.append("vitals", landed_as_readings(new).select(*VITAL_COLUMNS))
        refresh_pulse_view(dataset, patients, dataset.read("vitals"))
    files = drops.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    counts = {
        "accepted": accepted,
        "rejected": dataset.read("quarantine_lines"),
        "orphans": accepted.where("orphan"),
        "loaded": new,
    }
    for name, rows in counts.items():
        files = files.join(rows.groupBy("file_name").agg(F.count(F.lit(1)).alias(name)), "file_name", "left")
    files = files.fillna(0, list(counts))
    return files.withColumn("repeated", F.expr("accepted - orphans - loaded")).select(
        "file_name", "received_at", "accepted", "rejected", "orphans", "repeated", "loaded"
    )


def load_landed_files_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "load_landed_files"))
    dataset.write("vitals", read_table(spark, source, "vitals"))
    return load_landed_files(dataset, read_table(spark, source, "vitals_drops"), read_table(spark, source, "patients"))


def ingest_vital_files_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "ingest_vital_files"))
    ingest(dataset, read_table(spark, source, "vitals_drops"))
    return accepted_readings(dataset.read("landed_lines"))


def rejected_vital_lines_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "rejected_vital_lines"))
    ingest(dataset, read_table(spark, source, "vitals_drops"))
    return rejected_lines(dataset.read("landed_lines"))


def schema_drift_report_job(spark: SparkSession, source: str) -> DataFrame:
    return schema_drift_report(read_table(spark, source, "vitals_drops"))


def evolve_vitals_schema_job(spark: SparkSession, source: str) -> DataFrame:
    """Store vitals, then append the parsed landed readings with a wider schema."""
    dataset = Dataset(spark, new_run_root(spark, "evolve_vitals_schema"))
    dataset.write("vitals", read_table(spark, source, "vitals"))
    ingest(dataset, read_table(spark, source, "vitals_drops"))
    append_evolving(dataset, "vitals", landed_as_readings(dataset.read("landed_lines")))
    return dataset.read("vitals")


def device_reading_quality_job(spark: SparkSession, source: str) -> DataFrame:
    """Reading quality per device over the parsed landed files."""
    return device_reading_quality(accepted_readings(parse_landed(read_table(spark, source, "vitals_drops"))))


# DuckDB statement of the report per file, over views ``vitals_drops``, ``patients`` and ``vitals``.
LOAD_LANDED_FILES_SQL = f"""
SELECT * FROM (
  WITH files AS (SELECT file_name, min(received_at) AS received_at FROM vitals_drops GROUP BY 1),
  bad AS (SELECT file_name, count(*) AS n FROM ({REJECTED_LINE_IDS_SQL}) GROUP BY 1),
  a AS (
    SELECT r.*, received_at, r.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) AS orphan
    FROM ({INGEST_VITAL_FILES_SQL}) r JOIN files USING (file_name)
  ), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, orphan ORDER BY received_at, file_name, line_no) = 1
              AND id NOT IN (SELECT id FROM vitals) AS fresh
    FROM a
  )
  SELECT f.file_name, f.received_at, count(r.id)::BIGINT AS accepted, coalesce(any_value(bad.n), 0)::BIGINT AS rejected,
         count_if(r.orphan)::BIGINT AS orphans, count_if(NOT r.orphan AND NOT fresh)::BIGINT AS repeated,
         count_if(NOT r.orphan AND fresh)::BIGINT AS loaded
  FROM files f LEFT JOIN ranked r ON r.file_name = f.file_name LEFT JOIN bad ON bad.file_name = f.file_name
  GROUP BY 1, 2
)
"""
