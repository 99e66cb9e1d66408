"""Loading source tables into the analytics dataset and auditing the loads.

Row counts of a load are taken on the write itself with an ``Observation``,
so a load reads its source once. Reports are DataFrames with one row per
table; they are built from those few counts, never from table rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.means import rounded_mean
from cohortflow.functions.time import micros
from cohortflow.operators.changes import ChangedTable, groups_of_batches
from cohortflow.operators.repair import row_hash
from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.tables import read_table

CLINICAL_TABLES = ("patients", "vitals")


def select_tables(spark: SparkSession, source: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The named tables of a source, each read lazily with its declared schema."""
    return {name: read_table(spark, source, name) for name in names}


def _observed_write(dataset: Dataset, name: str, df: DataFrame, mode: str) -> int:
    obs = Observation(f"load_{name}_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if mode == "append":
        dataset.append(name, counted)
    elif mode == "replace":
        dataset.write(name, counted)
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    return int(obs.get["rows"])


def replicate_tables(
    dataset: Dataset, tables: Mapping[str, DataFrame], mode: str = "replace"
) -> dict[str, int]:
    """Copy each table unchanged into the dataset under its own name.

    ``replace`` (the default) makes each copy equal the source, so a rerun
    never doubles rows; ``append`` adds the source rows to the copy. The copies
    become visible together, or none does. Returns the rows written per table,
    counted on the write.
    """
    with dataset.together():
        return {name: _observed_write(dataset, name, df, mode) for name, df in tables.items()}


def rows_report(spark: SparkSession, counts: Mapping[str, int], column: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField(column, T.LongType())]
    )
    return spark.createDataFrame(list(counts.items()), schema)


def append_load(dataset: Dataset, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Append every source row to its copy; report rows before, added and after."""
    spark = next(iter(tables.values())).sparkSession
    before = {
        name: (dataset.read(name).count() if dataset.exists(name) else 0) for name in tables
    }
    added = replicate_tables(dataset, tables, mode="append")
    rows = [(n, before[n], added[n], before[n] + added[n]) for n in tables]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint"
    )


def load_report(dataset: Dataset, tables: Mapping[str, DataFrame], load_id: str) -> DataFrame:
    """Replicate the tables and report rows written per table for ``load_id``."""
    spark = next(iter(tables.values())).sparkSession
    counts = replicate_tables(dataset, tables)
    rows = [(load_id, name, n, "succeeded") for name, n in counts.items()]
    report = spark.createDataFrame(
        rows, "load_id string, table_name string, rows_written bigint, status string"
    )
    dataset.append("load_log", report)
    return report


def reconcile(source: DataFrame, copy: DataFrame, table_name: str) -> DataFrame:
    """Compare two tables as multisets of whole rows (NULL equals NULL).

    Both sides are tagged and grouped on all columns in one shuffle; per
    distinct row the copies missing on either side are counted.
    """
    cols = source.columns
    tagged = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_c")).unionByName(
        copy.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_c"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_s").alias("s"), F.sum("_c").alias("c"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return per_row.agg(
        total("s").alias("source_rows"),
        total("c").alias("copy_rows"),
        total(F.greatest(F.col("s") - F.col("c"), F.lit(0))).alias("missing_rows"),
        total(F.greatest(F.col("c") - F.col("s"), F.lit(0))).alias("extra_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def reconcile_replica(dataset: Dataset, tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = [reconcile(df, dataset.read(name, df.schema), name) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


# Other stores -----------------------------------------------------------------------

# Writer and reader options that make each text format keep the data intact:
# microsecond timestamps, surrounding spaces in strings and NULL fields. As plain
# text, a table would take several times the room.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "csv": {
        "header": "true",
        "timestampNTZFormat": _TS_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "\\N",
        "escape": '"',
        "multiLine": "true",
        "compression": "gzip",
    },
    "json": {"timestampNTZFormat": _TS_FORMAT, "ignoreNullFields": "false", "compression": "gzip"},
}


def write_format(df: DataFrame, fmt: str, path: str) -> None:
    df.write.format(fmt).options(**FORMAT_OPTIONS[fmt]).mode("errorifexists").save(path)


def read_format(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.format(fmt).options(**FORMAT_OPTIONS[fmt]).schema(schema).load(path)


def copy_formats(df: DataFrame, root: str, formats: Sequence[str] = ("parquet", "orc", "csv", "json")) -> DataFrame:
    """Round-trip ``df`` through each format; report rows read and equality.

    A copy is the same if it has as many rows as ``df`` and their hashes add up to the
    same sum, whatever their order. The sum of ``df`` is taken while it is first written
    and that of a copy while it is read, so no rows are shuffled to compare them.
    """
    totals = [F.count(F.lit(1)).alias("rows"), F.sum(row_hash(df.columns).cast("decimal(38,0)")).alias("checksum")]
    source, reports = Observation(), []
    for fmt in formats:
        write_format(df if reports else df.observe(source, *totals), fmt, f"{root}/{fmt}")
        copy = read_format(df.sparkSession, fmt, f"{root}/{fmt}", df.schema).agg(*totals)
        same = (F.col("rows") == source.get["rows"]) & F.col("checksum").eqNullSafe(F.lit(source.get["checksum"]))
        reports.append(copy.select(F.lit(fmt).alias("format"), F.col("rows").alias("rows_read"), same.alias("same_rows")))
    return reduce(DataFrame.unionByName, reports)


def infer_table_schema(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Column names, positions and engine type names of stored tables.

    Only the file footers are read; the result is one row per column.
    """
    rows = []
    for table, path in paths.items():
        schema = spark.read.parquet(path).schema
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((table, field.name, pos, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string"
    )


# The loader's run log -----------------------------------------------------------------


def load_retry_report(runs: DataFrame) -> DataFrame:
    """Retries, failures, unfinished loads, rows and mean run time per table."""
    per_load = runs.groupBy("table_name", "load_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.col("status") == "succeeded").alias("succeeded"),
    )
    loads = per_load.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("runs") > 1).alias("retried_loads"),
        F.count_if(~F.col("succeeded")).alias("unfinished_loads"),
    )
    run_us = micros(F.col("ended_at")) - micros(F.col("started_at"))
    per_run = runs.groupBy("table_name").agg(
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.sum(F.when(F.col("status") == "succeeded", F.col("rows_written"))).alias("rows_written"),
        F.sum(run_us).alias("_us"),
        F.count(run_us).alias("_n"),
    )
    return (
        loads.join(per_run, "table_name")
        .select(
            "table_name",
            F.col("loads").cast("long"),
            F.col("retried_loads").cast("long"),
            F.col("failed_runs").cast("long"),
            F.col("unfinished_loads").cast("long"),
            F.col("rows_written").cast("long"),
            rounded_mean(
                F.col("_us").cast("decimal(38,0)") / F.lit(1_000_000), F.col("_n"), scale=6
            ).alias("avg_run_seconds"),
        )
        .orderBy("table_name")
    )


def next_load_marks(runs: DataFrame) -> DataFrame:
    """Per table: the furthest cursor of a succeeded run and the open loads."""
    ok = F.col("status") == "succeeded"
    per_load = runs.groupBy("table_name", "load_id").agg(F.max(ok).alias("done"))
    open_loads = per_load.groupBy("table_name").agg(F.count_if(~F.col("done")).alias("open_loads"))
    marks = runs.groupBy("table_name").agg(
        F.max(F.when(ok, F.col("cursor_to"))).alias("mark"),
        F.max(F.when(ok, F.col("batch_id"))).alias("last_batch_id"),
    )
    return marks.join(open_loads, "table_name").select(
        "table_name", "mark", "last_batch_id", F.col("open_loads").cast("long")
    )


# Which change table feeds each table's loads.
CHANGE_TABLES = {"patients": "patient_changes", "vitals": "vital_changes"}


def unfinished_loads(runs: DataFrame, changes: Mapping[str, DataFrame]) -> DataFrame:
    """Loads (table, batch) with no succeeded run, including batches never run.

    ``changes`` maps each loaded table to its change feed; every batch of a
    feed is a load of that table.
    """
    per_load = runs.groupBy("table_name", "batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == "succeeded").alias("done"),
        F.max_by("status", F.struct("attempt", "run_id")).alias("last_status"),
    )
    batches = reduce(
        lambda a, b: a.unionByName(b),
        [
            feed.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows_to_apply"))
            .withColumn("table_name", F.lit(table))
            for table, feed in changes.items()
        ],
    )
    loads = per_load.join(batches, ["table_name", "batch_id"], "full_outer")
    return loads.where(~F.coalesce(F.col("done"), F.lit(False))).select(
        "table_name",
        "batch_id",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "last_status",
        F.coalesce("rows_to_apply", F.lit(0)).cast("long").alias("rows_to_apply"),
    )


def run_log(dataset: Dataset, runs: DataFrame) -> DataFrame:
    """The given run log with the runs that the dataset recorded itself."""
    if not dataset.exists("load_runs"):
        return runs
    return runs.unionByName(dataset.read("load_runs"), allowMissingColumns=True)


def start_from_finished_loads(
    dataset: Dataset, tables: Mapping[str, DataFrame], runs: DataFrame, changes: Mapping[str, DataFrame]
) -> None:
    """Rebuild the stored tables as the finished loads left them: first copies with those loads' changes."""
    succeeded = run_log(dataset, runs).where(F.col("status") == "succeeded")
    with dataset.together():
        for table, feed in changes.items():
            done = succeeded.where(F.col("table_name") == table).select("batch_id").distinct()
            ChangedTable(dataset, table).start(tables[table], feed.join(done, "batch_id", "left_semi"))


def restartable_load(
    dataset: Dataset, runs: DataFrame, changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply every unfinished load to the stored tables and record it as succeeded.

    Loads are applied in the order of their batches, in groups of
    ``BATCHES_AT_ONCE``. The tables and the succeeded runs of a group become
    visible together: after a stop, the next run continues behind the last whole
    group. Per id the newest change decides, so applying a load again changes
    nothing. Returns the loads that were unfinished.
    """
    dataset.write("pending_loads", unfinished_loads(run_log(dataset, runs), changes))
    pending = dataset.read("pending_loads")
    for first, last in groups_of_batches(pending):
        group = pending.where(F.col("batch_id").between(first, last))
        with dataset.together():
            for table, feed in changes.items():
                due = group.where(F.col("table_name") == table).select("batch_id")
                ChangedTable(dataset, table).apply(feed.join(due, "batch_id", "left_semi"))
            finished = group.select(
                F.concat("table_name", F.lit("-"), F.col("batch_id").cast("string")).alias("load_id"),
                "batch_id",
                "table_name",
                F.lit("succeeded").alias("status"),
                (F.col("attempts") + 1).cast("int").alias("attempt"),
                F.col("rows_to_apply").alias("rows_written"),
            )
            dataset.append("load_runs", finished)
    return pending


# Jobs ---------------------------------------------------------------------------------


def replicate_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Replicate the clinical tables in replace mode; report rows per table."""
    dataset = Dataset(spark, new_run_root(spark, "replicate_tables"))
    tables = select_tables(spark, source, CLINICAL_TABLES)
    return rows_report(spark, replicate_tables(dataset, tables), "rows_loaded")


def append_load_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "append_load"))
    return append_load(dataset, select_tables(spark, source, CLINICAL_TABLES))


def load_report_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "load_report"))
    return load_report(dataset, select_tables(spark, source, CLINICAL_TABLES), "load-0001")


def reconcile_replica_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "reconcile_replica"))
    tables = select_tables(spark, source, CLINICAL_TABLES)
    replicate_tables(dataset, tables)
    return reconcile_replica(dataset, tables)


def copy_formats_job(spark: SparkSession, source: str) -> DataFrame:
    return copy_formats(read_table(spark, source, "vitals"), new_run_root(spark, "copy_formats"))


SOURCE_TABLES = (
    "patients", "vitals", "patient_changes", "vital_changes", "vitals_drops", "load_runs", "column_specs",
)


def infer_table_schema_job(spark: SparkSession, source: str) -> DataFrame:
    return infer_table_schema(
        spark, {t: f"{source.rstrip('/')}/{t}.parquet" for t in SOURCE_TABLES}
    )


def load_retry_report_job(spark: SparkSession, source: str) -> DataFrame:
    return load_retry_report(read_table(spark, source, "load_runs"))


def next_load_marks_job(spark: SparkSession, source: str) -> DataFrame:
    return next_load_marks(read_table(spark, source, "load_runs"))


def restartable_load_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "restartable_load"))
    runs = read_table(spark, source, "load_runs")
    changes = {t: read_table(spark, source, f) for t, f in CHANGE_TABLES.items()}
    start_from_finished_loads(dataset, select_tables(spark, source, CLINICAL_TABLES), runs, changes)
    return restartable_load(dataset, runs, changes)


# DuckDB statements of the run-log reports, over view ``load_runs`` (and the
# change tables for the unfinished loads).
LOAD_RETRY_REPORT_SQL = """
WITH per_load AS (
  SELECT table_name, load_id, count(*) AS runs, bool_or(status = 'succeeded') AS ok FROM load_runs GROUP BY ALL
), loads AS (
  SELECT table_name, count(*)::BIGINT AS loads, count_if(runs > 1)::BIGINT AS retried_loads,
         count_if(NOT ok)::BIGINT AS unfinished_loads FROM per_load GROUP BY ALL
), runs AS (
  SELECT table_name, count_if(status = 'failed')::BIGINT AS failed_runs,
         sum(CASE WHEN status = 'succeeded' THEN rows_written END)::BIGINT AS rows_written,
         sum(epoch_us(ended_at) - epoch_us(started_at))::HUGEINT AS us, count(ended_at) AS n
  FROM load_runs GROUP BY ALL
)
SELECT l.table_name, loads, retried_loads, failed_runs, unfinished_loads, rows_written,
       CASE WHEN n = 0 THEN NULL ELSE ((2 * us + n * 100000) // (n * 200000))::DOUBLE / 10 END AS avg_run_seconds
FROM loads l JOIN runs r USING (table_name)
"""

NEXT_LOAD_MARKS_SQL = """
WITH per_load AS (SELECT table_name, load_id, bool_or(status = 'succeeded') AS ok FROM load_runs GROUP BY ALL)
SELECT r.table_name,
       max(CASE WHEN status = 'succeeded' THEN cursor_to END) AS mark,
       max(CASE WHEN status = 'succeeded' THEN batch_id END) AS last_batch_id,
       (SELECT count_if(NOT ok) FROM per_load p WHERE p.table_name = r.table_name)::BIGINT AS open_loads
FROM load_runs r GROUP BY r.table_name
"""

RESTARTABLE_LOAD_SQL = """
WITH runs AS (
  SELECT table_name, batch_id, count(*)::BIGINT AS attempts, bool_or(status = 'succeeded') AS ok,
         arg_max(status, (attempt, run_id)) AS last_status
  FROM load_runs GROUP BY ALL
), feeds AS (
  SELECT 'patients' AS table_name, batch_id, count(*)::BIGINT AS n FROM patient_changes GROUP BY ALL
  UNION ALL SELECT 'vitals', batch_id, count(*)::BIGINT FROM vital_changes GROUP BY ALL
)
SELECT coalesce(r.table_name, f.table_name) AS table_name, coalesce(r.batch_id, f.batch_id) AS batch_id,
       coalesce(r.attempts, 0)::BIGINT AS attempts, r.last_status, coalesce(f.n, 0)::BIGINT AS rows_to_apply
FROM runs r FULL OUTER JOIN feeds f ON r.table_name = f.table_name AND r.batch_id = f.batch_id
WHERE NOT coalesce(r.ok, false)
"""

# DuckDB statements of the load reports of one replace run over views
# ``patients`` and ``vitals`` (load id 'load-0001').
REPLICATE_TABLES_SQL = """
SELECT 'patients' AS table_name, count(*)::BIGINT AS rows_loaded FROM patients
UNION ALL SELECT 'vitals', count(*)::BIGINT FROM vitals
"""
APPEND_LOAD_SQL = """
SELECT 'patients' AS table_name, 0::BIGINT AS rows_before, count(*)::BIGINT AS rows_added, count(*)::BIGINT AS rows_after FROM patients
UNION ALL SELECT 'vitals', 0, count(*), count(*) FROM vitals
"""
LOAD_REPORT_SQL = """
SELECT 'load-0001' AS load_id, 'patients' AS table_name, count(*)::BIGINT AS rows_written, 'succeeded' AS status FROM patients
UNION ALL SELECT 'load-0001', 'vitals', count(*)::BIGINT, 'succeeded' FROM vitals
"""
RECONCILE_REPLICA_SQL = """
SELECT 'patients' AS table_name, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS copy_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows FROM patients
UNION ALL SELECT 'vitals', count(*), count(*), 0, 0 FROM vitals
"""
COPY_FORMATS_SQL = """
SELECT f AS format, (SELECT count(*) FROM vitals)::BIGINT AS rows_read, true AS same_rows
FROM (VALUES ('parquet'), ('orc'), ('csv'), ('json')) t(f)
"""

# Engine type names of the stored tables, from DuckDB's catalog of the views.
INFER_TABLE_SCHEMA_SQL = f"""
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{t}'" for t in SOURCE_TABLES)})
"""
