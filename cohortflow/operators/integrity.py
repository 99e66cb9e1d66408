"""Integrity rules of the register and the readings, checked on whole batches.

The source database enforces NOT NULL, primary and unique keys, the foreign
key from readings to patients and the declared lengths and precisions row by
row. Spark enforces none of these on Parquet, so each rule is a DataFrame
that lists its violations. The rules are driven by the ``column_specs`` table
(a few dozen rows of metadata, read on the Spark driver like a schema).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.tables import read_table

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class ColumnSpec:
    """Declared rule of one column."""

    table_name: str
    column_name: str
    ordinal: int
    data_type: str
    max_length: int | None
    num_precision: int | None
    num_scale: int | None
    nullable: bool
    has_default: bool
    key_kind: str | None
    ref_table: str | None
    ref_column: str | None


def load_specs(column_specs: DataFrame) -> list[ColumnSpec]:
    """The declared column rules (one row per column, copies removed)."""
    rows = column_specs.distinct().orderBy("table_name", "ordinal").collect()
    return [ColumnSpec(**r.asDict()) for r in rows]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# NOT NULL ---------------------------------------------------------------------


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows holding NULL in each column, counted in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_rows").cast("long")
    )


def null_violations(tables: dict[str, DataFrame], specs: Sequence[ColumnSpec]) -> DataFrame:
    """NULL counts for every column declared not nullable, zeros included."""
    frames = []
    for name, df in tables.items():
        cols = [s.column_name for s in specs if s.table_name == name and not s.nullable]
        if cols:
            frames.append(null_counts(df, name, cols))
    return _union(frames)


# Keys -------------------------------------------------------------------------


def duplicate_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "occurrences",
        )
    )


def key_columns(specs: Sequence[ColumnSpec], table_name: str) -> list[str]:
    return [
        s.column_name
        for s in specs
        if s.table_name == table_name and s.key_kind in ("primary", "unique")
    ]


def duplicate_keys(tables: dict[str, DataFrame], specs: Sequence[ColumnSpec]) -> DataFrame:
    """Repeated values of every primary-key and unique column."""
    return _union(
        [
            duplicate_values(df, name, col)
            for name, df in tables.items()
            for col in key_columns(specs, name)
        ]
    )


# Foreign key ------------------------------------------------------------------


def orphan_keys(readings: DataFrame, patients: DataFrame, key: str = "patient_id") -> DataFrame:
    """Distinct non-NULL keys of readings that name no patient exactly, as a stored table.

    They are few even where readings are many. Since Spark knows a stored table's
    size, it can join them to the readings without moving those.
    """
    used = readings.where(F.col(key).isNotNull()).select(key).distinct()
    path = new_run_root(readings.sparkSession, "orphan_keys")
    used.join(patients.select(key), key, "left_anti").write.parquet(path)
    return readings.sparkSession.read.schema(used.schema).parquet(path)


def flag_orphans(
    readings: DataFrame, patients: DataFrame, key: str = "patient_id", flag: str = "_orphan"
) -> DataFrame:
    """Readings with a boolean ``flag``: non-NULL key naming no patient exactly.

    A batch finds the orphan keys first, with a job of its own. A stream can't
    look ahead, so each of its batches looks its keys up in the register. That only
    asks whether a key is there, so the register needs no grouping in every batch. It is
    merged: broadcast, it would pass through the driver again for every batch.
    """
    if readings.isStreaming:
        registered = patients.where(F.col(key).isNotNull()).select(F.col(key).alias("_registered")).hint("merge")
        known = registered.where(F.col("_registered") == F.col(f"reading.{key}").outer()).exists()
        return readings.alias("reading").select("reading.*", (F.col(key).isNotNull() & ~known).alias(flag))
    orphans = orphan_keys(readings, patients, key).withColumn(flag, F.lit(True))
    return readings.join(orphans, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def orphan_readings(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Readings whose non-NULL patient key names no registered patient."""
    return readings.join(orphan_keys(readings, patients), "patient_id", "left_semi").select(*readings.columns)


def patients_without_readings(patients: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct (id, patient_id) of register rows whose key has no reading."""
    # distinct keys: a patient with many readings sends one row per map task
    keys = readings.select("patient_id").distinct()
    distinct = patients.select("id", "patient_id").distinct()
    return distinct.join(keys, "patient_id", "left_anti").select("id", "patient_id")


# Types ------------------------------------------------------------------------


def type_rule(spec: ColumnSpec) -> Column | None:
    """Condition under which a non-NULL value breaks its declared type."""
    col = F.col(spec.column_name)
    kind = spec.data_type.lower()
    if kind == "varchar" and spec.max_length is not None:
        return F.length(col.cast("string")) > F.lit(spec.max_length)
    if kind == "numeric" and spec.num_precision is not None:
        digits = spec.num_precision - (spec.num_scale or 0)
        return F.abs(col.cast("decimal(38,10)")) >= F.lit(10**digits)
    if kind in ("integer", "int"):
        wide = col.cast("decimal(38,0)")
        return (wide < F.lit(_INT_MIN)) | (wide > F.lit(_INT_MAX))
    return None


def type_flags(df: DataFrame, table_name: str, specs: Sequence[ColumnSpec]) -> list[tuple[str, Column]]:
    rules = []
    for spec in specs:
        if spec.table_name != table_name or spec.column_name not in df.columns:
            continue
        rule = type_rule(spec)
        if rule is not None:
            rules.append((spec.column_name, F.col(spec.column_name).isNotNull() & rule))
    return rules


def type_violations(tables: dict[str, DataFrame], specs: Sequence[ColumnSpec]) -> DataFrame:
    """One row per (table, id, column) whose value breaks its declared rule."""
    frames = []
    for name, df in tables.items():
        rules = type_flags(df, name, specs)
        if not rules:
            continue
        checks = F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.col(col).cast("string").alias("value"),
                    bad.alias("bad"),
                )
                for col, bad in rules
            ]
        )
        exploded = df.select("id", F.explode(F.filter(checks, lambda c: c["bad"])).alias("c"))
        frames.append(
            exploded.select(
                F.lit(name).alias("table_name"),
                "id",
                F.col("c.column_name").alias("column_name"),
                F.col("c.value").alias("value"),
            ).distinct()
        )
    return _union(frames)


# All checks on a batch ----------------------------------------------------------

CHECKS = ("not_null", "type", "unique", "foreign_key")


def flag_violations(
    df: DataFrame,
    table_name: str,
    specs: Sequence[ColumnSpec],
    parent: DataFrame | None = None,
) -> DataFrame:
    """``df`` with one boolean column per check (``not_null``, ``type``, ...)."""
    not_null = [F.col(s.column_name).isNull() for s in specs
                if s.table_name == table_name and not s.nullable]
    types = [bad for _, bad in type_flags(df, table_name, specs)]
    out = df
    dup_flags = []
    for i, col in enumerate(key_columns(specs, table_name)):
        dups = (
            df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1).select(col, F.lit(True).alias(f"_dup{i}"))
        )
        out = out.join(dups, col, "left")
        dup_flags.append(F.coalesce(F.col(f"_dup{i}"), F.lit(False)))
    fk_cols = [s for s in specs if s.table_name == table_name and s.key_kind == "foreign"]
    fk = F.lit(False)
    if fk_cols and parent is not None:
        out = flag_orphans(out, parent, fk_cols[0].column_name, "_fk")
        fk = F.col("_fk")

    def any_of(conds):
        return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)

    out = out.select(
        *df.columns,
        any_of(not_null).alias("not_null"),
        F.coalesce(any_of(types), F.lit(False)).alias("type"),
        any_of(dup_flags).alias("unique"),
        fk.alias("foreign_key"),
    )
    return out


def validate_and_load(
    dataset: Dataset,
    patients: DataFrame,
    vitals: DataFrame,
    specs: Sequence[ColumnSpec],
) -> DataFrame:
    """Check an incoming batch and publish it only when no check fails.

    Rows violating any check go to the ``quarantine_<table>`` tables with one
    flag per check, in a single pass over each table; the per-check counts are
    taken from the quarantine, which holds every violating row. When all
    counts are zero both tables replace their dataset copies; otherwise the
    previous copies stay untouched.
    """
    flagged = {
        "patients": flag_violations(patients, "patients", specs),
        "vitals": flag_violations(vitals, "vitals", specs, parent=patients),
    }
    counts = []
    for name, df in flagged.items():
        bad = df.where(F.col("not_null") | F.col("type") | F.col("unique") | F.col("foreign_key"))
        dataset.write(f"quarantine_{name}", bad)
        checks = [c for c in CHECKS if name == "vitals" or c != "foreign_key"]
        agg = dataset.read(f"quarantine_{name}").agg(*[F.count_if(F.col(c)).alias(c) for c in checks])
        counts.append(
            agg.unpivot([], checks, "check", "violating_rows").select(
                "check", F.lit(name).alias("table_name"), F.col("violating_rows").cast("long")
            )
        )
    report = _union(counts)
    dataset.write("validation_report", report)
    report = dataset.read("validation_report")
    failed = report.where(F.col("violating_rows") > 0).limit(1).count() > 0
    if not failed:
        with dataset.together():
            dataset.write("patients", patients)
            dataset.write("vitals", vitals)
    return report.withColumn("published", F.lit(not failed))


# Jobs -------------------------------------------------------------------------


def _tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, source, n) for n in ("patients", "vitals")}


def _specs(spark: SparkSession, source: str) -> list[ColumnSpec]:
    return load_specs(read_table(spark, source, "column_specs"))


def null_violations_job(spark: SparkSession, source: str) -> DataFrame:
    return null_violations(_tables(spark, source), _specs(spark, source))


def duplicate_keys_job(spark: SparkSession, source: str) -> DataFrame:
    return duplicate_keys(_tables(spark, source), _specs(spark, source))


def type_violations_job(spark: SparkSession, source: str) -> DataFrame:
    return type_violations(_tables(spark, source), _specs(spark, source))


def patients_without_readings_job(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return patients_without_readings(t["patients"], t["vitals"])


def orphan_readings_job(spark: SparkSession, source: str) -> DataFrame:
    """Route readings to ``orphan`` or ``valid`` in one write; return the orphans.

    The write partitions by route, so the quarantine and the valid readings are separate folders that
    readers prune to.
    """
    t = _tables(spark, source)
    routed = flag_orphans(t["vitals"].where(F.col("patient_id").isNotNull()), t["patients"])
    routed = routed.withColumn(
        "route", F.when(F.col("_orphan"), F.lit("orphan")).otherwise(F.lit("valid"))
    ).drop("_orphan")
    dataset = Dataset(spark, new_run_root(spark, "orphan_readings"))
    dataset.write("readings_by_route", routed, partition_by=["route"])
    stored = dataset.read("readings_by_route")
    return stored.where(F.col("route") == "orphan").select(*t["vitals"].columns)


def validate_and_load_job(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    dataset = Dataset(spark, new_run_root(spark, "validate_and_load"))
    return validate_and_load(dataset, t["patients"], t["vitals"], _specs(spark, source))


# DuckDB statements for the checks that need no rule table, over views
# ``patients`` and ``vitals``.
ORPHAN_READINGS_SQL = """
SELECT v.* FROM vitals v
WHERE v.patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = v.patient_id)
"""

PATIENTS_WITHOUT_READINGS_SQL = """
SELECT DISTINCT id, patient_id FROM patients p
WHERE NOT EXISTS (SELECT 1 FROM vitals v WHERE v.patient_id = p.patient_id)
"""

# The declared rules of the two clinical tables, as in their column_specs:
# columns that must not be NULL, key columns, and text length limits.
NOT_NULL_COLUMNS = {
    "patients": ("id", "patient_id", "last_name", "first_name", "date_of_birth"),
    "vitals": ("id", "patient_id", "recorded_at"),
}
KEY_COLUMNS = {"patients": ("id", "patient_id"), "vitals": ("id",)}
TEXT_LIMITS = {
    "patients": (
        ("patient_id", 36), ("last_name", 100), ("first_name", 100), ("gender", 50),
        ("ethnicity", 50), ("race", 50), ("city", 100), ("state", 50), ("zip_code", 20),
        ("insurance_provider", 100),
    ),
    "vitals": (("patient_id", 36),),
}

NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_rows FROM {t}"
    for t, cols in NOT_NULL_COLUMNS.items()
    for c in cols
)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c}::VARCHAR AS key_value, count(*)::BIGINT AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, cols in KEY_COLUMNS.items()
    for c in cols
)

TYPE_VIOLATIONS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{t}' AS table_name, id, '{c}' AS column_name, {c} AS value "
    f"FROM {t} WHERE length({c}) > {n}"
    for t, limits in TEXT_LIMITS.items()
    for c, n in limits
)


def _validate_sql() -> str:
    parts = []
    for table in ("patients", "vitals"):
        nulls = " OR ".join(f"{c} IS NULL" for c in NOT_NULL_COLUMNS[table])
        types = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in TEXT_LIMITS[table])
        dups = " OR ".join(
            f"{c} IN (SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
            for c in KEY_COLUMNS[table]
        )
        parts += [
            f"SELECT 'not_null' AS \"check\", '{table}' AS table_name, count_if({nulls})::BIGINT AS violating_rows FROM {table}",
            f"SELECT 'type', '{table}', count_if({types})::BIGINT FROM {table}",
            f"SELECT 'unique', '{table}', count_if({dups})::BIGINT FROM {table}",
        ]
    parts.append(
        "SELECT 'foreign_key', 'vitals', count_if(patient_id IS NOT NULL AND patient_id NOT IN "
        "(SELECT patient_id FROM patients WHERE patient_id IS NOT NULL))::BIGINT FROM vitals"
    )
    body = " UNION ALL ".join(parts)
    return (
        f"WITH c AS ({body}) SELECT \"check\", table_name, violating_rows, "
        "(SELECT max(violating_rows) FROM c) = 0 AS published FROM c"
    )


# DuckDB statement of the per-check counts of a batch, over views ``patients``
# and ``vitals``, from the declared rules above.
VALIDATE_AND_LOAD_SQL = _validate_sql()
