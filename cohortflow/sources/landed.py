"""Landed reading files: raw CSV and JSONL lines parsed into typed readings.

Files arrive as lines in a table (``vitals_drops``): file name, delivery time,
line number and raw text. CSV files name their columns in a header line and
the set and order of columns drifts between files; JSONL files carry one
object per line with any subset of keys. Parsing stays in Spark's built-in
expressions (regular expressions, ``split``, ``from_json``), so it runs inside
whole-stage code generation with no Python on the data path.

Rules:

* A file is one ``file_name``; when it was delivered more than once only the
  lines of its earliest delivery count.
* One trailing carriage return is dropped; blank lines are skipped.
* CSV: line 1 is the header (a leading byte-order mark removed, names
  trimmed); other lines split on commas and must have exactly as many fields
  as the header; an empty field is NULL.
* JSONL: each line must be a JSON object; an absent key or ``null`` is NULL;
  numbers may arrive as strings; unknown keys are ignored.
* A line is accepted when ``id`` is a bigint, ``patient_id`` is present and
  at most 36 characters, ``recorded_at`` reads as ``yyyy-MM-dd HH:mm:ss`` with
  up to six fractional digits (``T`` allowed instead of the space), integer
  measures are whole numbers in int range and decimal measures, rounded half
  away from zero to two places, fit ``decimal(5,2)``. Other lines are
  rejected with the first rule they break.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.sources.tables import MEASURE_FIELDS

ACCEPTED_COLUMNS = (
    "file_name",
    "line_no",
    "id",
    "patient_id",
    "recorded_at",
    "device_id",
    *[n for n, _ in MEASURE_FIELDS],
)
REJECTED_COLUMNS = ("line_id", "file_name", "line_no", "line", "reason")

# Fields a reading line may carry, in the order their rules are checked.
TEXT_FIELDS = ("id", "patient_id", "recorded_at", "device_id", *[n for n, _ in MEASURE_FIELDS])

_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_WHOLE = r"^[+-]?\d+$"
_MAX_PATIENT_ID = 36


def counted_lines(drops: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery, with the names in its CSV header.

    One aggregation per file finds the earliest delivery time and the line
    that starts it (for CSV, the header); lines of later deliveries are
    dropped by the join that brings those facts back. The header is split
    here, once for its file and not again for every line.
    """
    facts = drops.groupBy("file_name").agg(
        F.min("received_at").alias("_first"),
        F.min_by("line", F.struct("received_at", "line_no")).alias("_first_line"),
    )
    names = F.when(file_kind(F.col("file_name")) == "csv", header_names(_clean(F.col("_first_line"))))
    facts = facts.select("file_name", "_first", names.alias("_names"))
    joined = drops.join(facts, "file_name").where(F.col("received_at") == F.col("_first"))
    return joined.drop("_first")


def _clean(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def header_names(text: Column) -> Column:
    """Column names of a CSV header line: BOM removed, names trimmed."""
    return F.transform(
        F.split(F.regexp_replace(text, "^\ufeff", ""), ",", -1), lambda x: F.trim(x)
    )


def file_kind(file_name: Column) -> Column:
    return (
        F.when(file_name.endswith(".csv"), F.lit("csv"))
        .when(file_name.endswith(".jsonl"), F.lit("jsonl"))
        .otherwise(F.lit("other"))
    )


def _json_schema() -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in TEXT_FIELDS])


def raw_fields(lines: DataFrame) -> DataFrame:
    """Attach kind, cleaned text, CSV header and the raw text of every field.

    ``lines`` come from :func:`counted_lines`. Adds ``_kind``, ``_text``,
    ``_blank``, ``_header`` (true on CSV line 1),
    ``_shape`` (NULL when the line has a usable shape, else why not) and one
    ``raw_<field>`` string per reading field. ``_every`` lists all fields of the
    line with their text, also those that no reading column is declared for.
    """
    text = _clean(F.col("line"))
    staged = lines.withColumn("_kind", file_kind(F.col("file_name"))).withColumn("_text", text)
    csv = F.col("_kind") == "csv"
    jsonl = F.col("_kind") == "jsonl"
    # each line is split or parsed only by the rule of its own file type
    fields = F.when(csv, F.split(F.col("_text"), ",", -1))
    obj = F.when(jsonl, F.from_json(F.col("_text"), _json_schema()))
    is_object = F.when(jsonl, F.json_object_keys(F.col("_text")).isNotNull())
    staged = staged.withColumns(
        {
            "_blank": F.trim(F.col("_text")) == "",
            "_header": csv & (F.col("line_no") == 1),
            "_fields": fields,
            "_obj": obj,
            "_is_object": is_object,
        }
    )
    shape = (
        F.when(F.col("_kind") == "other", F.lit("unknown file type"))
        .when(csv & F.col("_names").isNull(), F.lit("file has no header"))
        .when(csv & (F.size("_fields") != F.size("_names")), F.lit("field count differs from header"))
        .when(jsonl & ~F.col("_is_object"), F.lit("not a JSON object"))
    )
    raws = {}
    for name in TEXT_FIELDS:
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        from_csv = F.nullif(F.get(F.col("_fields"), pos - 1), F.lit(""))
        from_csv = F.when(pos > 0, from_csv)
        raws[f"raw_{name}"] = F.when(csv, from_csv).otherwise(F.col("_obj")[name])
    csv_fields = F.transform(F.arrays_zip("_names", "_fields"), lambda x: F.struct(x["_names"].alias("field"), F.nullif(x["_fields"], F.lit("")).alias("value")))
    json_fields = F.transform(F.map_entries(F.from_json("_text", "map<string,string>")), lambda x: F.struct(x["key"].alias("field"), x["value"].alias("value")))
    every = F.when(csv, csv_fields).when(jsonl, json_fields).alias("_every")
    return staged.withColumn("_shape", shape).withColumns(raws).withColumn("_every", every).drop("_fields", "_obj", "_names")


def _int_value(raw: Column) -> Column:
    return F.when(raw.rlike(_WHOLE), raw.try_cast("int"))


def _decimal_value(raw: Column) -> Column:
    return F.round(raw.try_cast("decimal(38,18)"), 2).try_cast("decimal(5,2)")


def typed_fields(staged: DataFrame) -> DataFrame:
    """Typed values of every field and ``reason``, the first rule broken."""
    raw = {n: F.col(f"raw_{n}") for n in TEXT_FIELDS}
    stamp = F.regexp_replace(raw["recorded_at"], "T", " ")
    values = {
        "id": raw["id"].try_cast("bigint"),
        "patient_id": raw["patient_id"],
        "recorded_at": F.when(raw["recorded_at"].rlike(_TIMESTAMP), stamp.try_cast("timestamp_ntz")),
        "device_id": raw["device_id"],
    }
    for name, dtype in MEASURE_FIELDS:
        kind = "int" if isinstance(dtype, T.IntegerType) else "decimal"
        values[name] = _int_value(raw[name]) if kind == "int" else _decimal_value(raw[name])
    checks = [
        (raw["id"].isNull(), "id missing"),
        (values["id"].isNull(), "id is not a bigint"),
        (raw["patient_id"].isNull(), "patient_id missing"),
        (F.length(raw["patient_id"]) > _MAX_PATIENT_ID, "patient_id longer than 36 characters"),
        (raw["recorded_at"].isNull(), "recorded_at missing"),
        (values["recorded_at"].isNull(), "recorded_at is not a valid timestamp"),
    ]
    for name, dtype in MEASURE_FIELDS:
        what = "a whole number in int range" if isinstance(dtype, T.IntegerType) else "a decimal(5,2)"
        checks.append((raw[name].isNotNull() & values[name].isNull(), f"{name} is not {what}"))
    reason = reduce(
        lambda acc, check: acc.when(check[0], F.lit(check[1])),
        checks[1:],
        F.when(checks[0][0], F.lit(checks[0][1])),
    )
    reason = F.when(F.col("_shape").isNotNull(), F.col("_shape")).otherwise(reason)
    typed = staged.withColumns(values).withColumn("reason", reason)
    outcome = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_header"), F.lit("header"))
        .when(F.col("reason").isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    return typed.withColumn("outcome", outcome)


def parse_landed(drops: DataFrame) -> DataFrame:
    """Every counted line with its ``outcome``: blank, header, accepted or rejected.

    Carries the accepted columns, ``received_at`` and the rejected columns.
    """
    parsed = typed_fields(raw_fields(counted_lines(drops)))
    cols = dict.fromkeys([*REJECTED_COLUMNS, *ACCEPTED_COLUMNS, "received_at", "outcome"])
    return parsed.select(*cols)


def accepted_readings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("outcome") == "accepted").select(*ACCEPTED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("outcome") == "rejected").select(*REJECTED_COLUMNS)


def file_columns(drops: DataFrame) -> DataFrame:
    """(file_name, column_name) for every column a file carries, any delivery."""
    text = _clean(F.col("line"))
    kind = file_kind(F.col("file_name"))
    csv_cols = drops.where((kind == "csv") & (F.col("line_no") == 1)).select(
        "file_name", F.explode(header_names(text)).alias("column_name")
    )
    json_cols = drops.where(kind == "jsonl").select(
        "file_name", F.explode(F.json_object_keys(text)).alias("column_name")
    )
    return csv_cols.unionByName(json_cols).distinct()


def schema_drift_report(drops: DataFrame) -> DataFrame:
    """Files carrying and lacking each column, with the delivery-time range.

    Only per-file facts are shuffled: the distinct columns of each file and
    its first and last delivery time. The number of files is one count.
    """
    files = drops.groupBy("file_name").agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    total = files.count()
    per_column = (
        file_columns(drops)
        .join(files, "file_name")
        .groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("files_with"),
            F.min("_first").alias("first_received"),
            F.max("_last").alias("last_received"),
        )
    )
    return per_column.select(
        "column_name",
        "files_with",
        (F.lit(total) - F.col("files_with")).alias("files_without"),
        "first_received",
        "last_received",
    )


# DuckDB statement of the drift report, over view ``vitals_drops``.
SCHEMA_DRIFT_REPORT_SQL = """
WITH lines AS (
  SELECT file_name, received_at, line_no, regexp_replace(line, '\\r$', '') AS text FROM vitals_drops
), cols AS (
  SELECT DISTINCT file_name, trim(unnest(string_split(regexp_replace(text, '^\\x{FEFF}', ''), ',')), ' ') AS column_name
  FROM lines WHERE file_name LIKE '%.csv' AND line_no = 1
  UNION
  SELECT DISTINCT file_name, unnest(json_keys(text)) AS column_name
  FROM lines WHERE file_name LIKE '%.jsonl' AND json_valid(text) AND json_type(text) = 'OBJECT'
), files AS (
  SELECT file_name, min(received_at) AS first_at, max(received_at) AS last_at FROM vitals_drops GROUP BY file_name
)
SELECT column_name, count(*)::BIGINT AS files_with,
       ((SELECT count(*) FROM files) - count(*))::BIGINT AS files_without,
       min(first_at) AS first_received, max(last_at) AS last_received
FROM cols JOIN files USING (file_name)
GROUP BY column_name
"""


def _parsed_lines_sql() -> str:
    """DuckDB statement of every counted, non-blank, non-header line, parsed."""
    raw = {}
    for name in TEXT_FIELDS:
        pos = f"list_position(names, '{name}')"
        from_csv = f"CASE WHEN {pos} > 0 THEN nullif(fields[{pos}], '') END"
        from_json = f"CASE WHEN kind = 'jsonl' AND shape_ok THEN json_extract_string(text, '$.{name}') END"
        raw[name] = f"CASE WHEN kind = 'csv' THEN {from_csv} ELSE {from_json} END"
    ints = [n for n, t in MEASURE_FIELDS if isinstance(t, T.IntegerType)]
    values = {
        "id": f"TRY_CAST({raw['id']} AS BIGINT)",
        "patient_id": raw["patient_id"],
        "recorded_at": (
            f"CASE WHEN regexp_full_match({raw['recorded_at']}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
            f"THEN TRY_CAST(replace({raw['recorded_at']}, 'T', ' ') AS TIMESTAMP) END"
        ),
        "device_id": raw["device_id"],
    }
    for name, _ in MEASURE_FIELDS:
        if name in ints:
            values[name] = f"CASE WHEN regexp_full_match({raw[name]}, '[+-]?\\d+') THEN TRY_CAST({raw[name]} AS INTEGER) END"
        else:
            values[name] = f"TRY_CAST(round(TRY_CAST({raw[name]} AS DECIMAL(38,18)), 2) AS DECIMAL(5,2))"
    ok = [
        "shape_ok",
        f"{raw['id']} IS NOT NULL AND {values['id']} IS NOT NULL",
        f"{raw['patient_id']} IS NOT NULL AND length({raw['patient_id']}) <= {_MAX_PATIENT_ID}",
        f"{values['recorded_at']} IS NOT NULL",
    ] + [f"({raw[n]} IS NULL OR {values[n]} IS NOT NULL)" for n, _ in MEASURE_FIELDS]
    selected = ", ".join(f"{values[n]} AS {n}" for n in TEXT_FIELDS)
    return f"""
WITH first AS (
  SELECT file_name, min(received_at) AS first_at, arg_min(line, (received_at, line_no)) AS first_line
  FROM vitals_drops GROUP BY file_name
), lines AS (
  SELECT d.line_id, d.file_name, d.line_no, d.line, d.received_at,
         regexp_replace(d.line, '\\r$', '') AS text,
         CASE WHEN d.file_name LIKE '%.csv' THEN 'csv' WHEN d.file_name LIKE '%.jsonl' THEN 'jsonl' ELSE 'other' END AS kind,
         list_transform(string_split(regexp_replace(regexp_replace(f.first_line, '\\r$', ''), '^\\x{{FEFF}}', ''), ','),
                        lambda x: trim(x, ' ')) AS names
  FROM vitals_drops d JOIN first f ON d.file_name = f.file_name AND d.received_at = f.first_at
), shaped AS (
  SELECT *, string_split(text, ',') AS fields,
         CASE WHEN kind = 'csv' THEN len(string_split(text, ',')) = len(names)
              WHEN kind = 'jsonl' THEN CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END
              ELSE false END AS shape_ok
  FROM lines
  WHERE trim(text) <> '' AND NOT (kind = 'csv' AND line_no = 1)
)
SELECT line_id, file_name, line_no, line, received_at, text, kind, names, fields, {selected},
       ({" AND ".join(f"coalesce({c}, false)" for c in ok)}) AS accepted
FROM shaped
"""


# DuckDB statements of the accepted readings and the rejected lines, over
# view ``vitals_drops``.
_PARSED_LINES_SQL = _parsed_lines_sql()
INGEST_VITAL_FILES_SQL = (
    f"SELECT {', '.join(ACCEPTED_COLUMNS)} FROM ({_PARSED_LINES_SQL}) WHERE accepted"
)
REJECTED_LINE_IDS_SQL = f"SELECT line_id, file_name, line_no, line FROM ({_PARSED_LINES_SQL}) WHERE NOT accepted"

# DuckDB statement of the readings table after appending the accepted landed
# readings with the widened schema, over views ``vitals`` and ``vitals_drops``.
EVOLVE_VITALS_SCHEMA_SQL = f"""
SELECT *, NULL::VARCHAR AS device_id FROM vitals
UNION ALL
SELECT id, patient_id, recorded_at, {", ".join(n for n, _ in MEASURE_FIELDS)},
       received_at AS created_at, NULL::TIMESTAMP AS modified_at, device_id
FROM ({_PARSED_LINES_SQL}) WHERE accepted
"""

# DuckDB statement of the readings per device, over view ``vitals_drops``
# (the implausibility rule count is left to the tests of the rules).
DEVICE_READINGS_SQL = f"""
SELECT device_id, count(*)::BIGINT AS readings, count(DISTINCT patient_id)::BIGINT AS patients,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded,
       count_if(pulse_rate IS NULL)::BIGINT AS missing_pulse
FROM ({_PARSED_LINES_SQL}) WHERE accepted GROUP BY device_id
"""
