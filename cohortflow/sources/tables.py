"""Declared schemas of the clinical source tables and a reader for them.

Reading with the declared schema (instead of inferring it) pins the types the
jobs rely on: ``bigint`` ids, ``decimal(5,2)`` measures and timestamps without
a time zone. It also lets Spark skip schema inference over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_DEC = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENT_FIELDS = (
    ("id", _L),
    ("patient_id", _S),
    ("last_name", _S),
    ("first_name", _S),
    ("gender", _S),
    ("date_of_birth", T.DateType()),
    ("ethnicity", _S),
    ("race", _S),
    ("city", _S),
    ("state", _S),
    ("zip_code", _S),
    ("insurance_provider", _S),
    ("created_at", _TS),
    ("modified_at", _TS),
)

# The ten measured vital signs, in table order, with their types.
MEASURE_FIELDS = (
    ("temperature", _DEC),
    ("pulse_rate", _I),
    ("respiratory_rate", _I),
    ("blood_pressure_systolic", _I),
    ("blood_pressure_diastolic", _I),
    ("oxygen_saturation", _DEC),
    ("height", _DEC),
    ("weight", _DEC),
    ("bmi", _DEC),
    ("pain_scale", _I),
)
MEASURES = tuple(n for n, _ in MEASURE_FIELDS)

VITAL_FIELDS = (
    ("id", _L),
    ("patient_id", _S),
    ("recorded_at", _TS),
    *MEASURE_FIELDS,
    ("created_at", _TS),
    ("modified_at", _TS),
)

CHANGE_HEAD = (("change_seq", _L), ("batch_id", _L), ("op", _S), ("changed_at", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(*PATIENT_FIELDS),
    "vitals": _schema(*VITAL_FIELDS),
    "patient_changes": _schema(*CHANGE_HEAD, *PATIENT_FIELDS),
    "vital_changes": _schema(
        *CHANGE_HEAD, ("id", _L), ("patient_id", _S), ("recorded_at", _TS), *MEASURE_FIELDS
    ),
    "vitals_drops": _schema(
        ("line_id", _L), ("file_name", _S), ("received_at", _TS), ("line_no", _I), ("line", _S)
    ),
    "load_runs": _schema(
        ("run_id", _L),
        ("load_id", _S),
        ("batch_id", _L),
        ("table_name", _S),
        ("mode", _S),
        ("attempt", _I),
        ("started_at", _TS),
        ("ended_at", _TS),
        ("status", _S),
        ("cursor_from", _TS),
        ("cursor_to", _TS),
        ("rows_written", _L),
        ("error", _S),
    ),
    "column_specs": _schema(
        ("table_name", _S),
        ("column_name", _S),
        ("ordinal", _I),
        ("data_type", _S),
        ("max_length", _I),
        ("num_precision", _I),
        ("num_scale", _I),
        ("nullable", T.BooleanType()),
        ("has_default", T.BooleanType()),
        ("key_kind", _S),
        ("ref_table", _S),
        ("ref_column", _S),
    ),
}

PATIENT_COLUMNS = tuple(n for n, _ in PATIENT_FIELDS)
VITAL_COLUMNS = tuple(n for n, _ in VITAL_FIELDS)


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` under a source folder of Parquet tables."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table with its declared schema (or inferred if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source, name))
