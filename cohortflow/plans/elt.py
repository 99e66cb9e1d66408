"""The ELT run: replicate the clinical tables, then rebuild the pulse view."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.time import run_clock
from cohortflow.operators.changes import ChangedTable, MERGE_PATIENT_CHANGES_SQL, MERGE_VITAL_CHANGES_SQL
from cohortflow.plans.cohorts import VITALS_BY_AGE_GROUP_SQL, pulse_rate_by_age_group, vitals_by_age_group
from cohortflow.plans.loads import CHANGE_TABLES, CLINICAL_TABLES, replicate_tables, restartable_load, select_tables, start_from_finished_loads
from cohortflow.plans.views import PULSE_VIEW, VITALS_VIEW, read_view, refresh_pulse_view, refresh_view
from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.tables import MEASURES, read_table

#: Views that a catch-up run can rebuild, by the name they are stored under.
VIEWS = {PULSE_VIEW: pulse_rate_by_age_group, VITALS_VIEW: vitals_by_age_group}


def run_elt(
    spark: SparkSession,
    source: str,
    dataset: Dataset,
    as_of: dt.date | str | None = None,
) -> tuple[dict[str, int], DataFrame]:
    """Extract and load both tables (replace mode), then rebuild the view.

    ``as_of`` is the date ages are taken at; ``"today"`` reads the run clock
    once, as the source database's ``CURRENT_DATE`` would. The view is
    computed from the new replica, not from the source. Tables
    and view become visible together: after a failure at any point, readers keep
    the previous replica and view. Returns the rows loaded per table and the view as read
    back.
    """
    if as_of == "today":
        as_of = run_clock()[0]
    with dataset.together():
        loaded = replicate_tables(dataset, select_tables(spark, source, CLINICAL_TABLES))
        view = refresh_pulse_view(dataset, dataset.read("patients"), dataset.read("vitals"), as_of)
    return loaded, view


def sql_transforms(dataset: Dataset, statements: Sequence[str], tables: Sequence[str] = CLINICAL_TABLES) -> DataFrame:
    """Run SQL statements in order over the dataset tables; return the last result.

    The tables are exposed to the statements as temporary views under their
    own names; statements may create further temporary views for later ones. All
    these views live in a session of their own and hide none of the caller's.
    """
    own = Dataset(dataset.spark.newSession(), dataset.root)
    for name in tables:
        own.read(name).createOrReplaceTempView(name)
    result = None
    for statement in statements:
        result = own.spark.sql(statement)
    if result is None:
        raise ValueError("no statements given")
    return result


def store_sql_results(dataset: Dataset, statements: Mapping[str, str], tables: Sequence[str] = CLINICAL_TABLES) -> DataFrame:
    """Run named SQL statements in order, store each result under its name and return the last.

    A statement reads the dataset's tables and the results stored before it by
    name. A result stays as it is until a run stores that name again. All results
    of a run become visible together; if a statement fails, none does.
    """
    if not statements:
        raise ValueError("no statements given")
    if taken := set(statements) & set(tables):
        raise ValueError(f"results would replace loaded tables: {sorted(taken)}")
    own = Dataset(dataset.spark.newSession(), dataset.root)
    earlier = [name for name in own.fs.children(own.root) if name not in tables and not name.startswith("_") and own.exists(name)]
    for name in (*tables, *earlier):
        own.read(name).createOrReplaceTempView(name)
    with own.together():
        for name, statement in statements.items():
            own.write(name, own.spark.sql(statement))
            own.read(name).createOrReplaceTempView(name)
    return dataset.read(name)


def incremental_elt(
    dataset: Dataset,
    runs: DataFrame,
    changes: Mapping[str, DataFrame],
    views: Sequence[str] = (PULSE_VIEW, VITALS_VIEW),
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Apply every unfinished load to the stored tables and rebuild the named views; return the last.

    Tables, run log and views become visible together. A further run finds no
    unfinished load and rebuilds the same views.
    """
    with dataset.together():
        restartable_load(dataset, runs, changes)
        patients, vitals = (ChangedTable(dataset, t).read() for t in CLINICAL_TABLES)
        for name in views:
            refresh_view(dataset, name, VIEWS[name](patients, vitals, as_of))
    return read_view(dataset, views[-1])


# The flagship written as Spark SQL, as a user would hand it to
# sql_transforms: age groups, then counts and the mean pulse rounded half away
# from zero with integer arithmetic.
PULSE_BY_AGE_GROUP_STATEMENTS = (
    """
    CREATE OR REPLACE TEMPORARY VIEW patient_age_group AS
    SELECT patient_id,
           CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34'
                WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
    FROM (SELECT patient_id,
                 CAST(floor((20250228 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100
                                   + day(date_of_birth))) / 10000) AS INT) AS age
          FROM patients WHERE patient_id IS NOT NULL)
    """,
    """
    CREATE OR REPLACE TEMPORARY VIEW pulse_totals AS
    SELECT g.age_group,
           count(*) AS total_readings,
           count(DISTINCT g.patient_id) AS unique_patients,
           count(v.pulse_rate) AS n,
           CAST(sum(v.pulse_rate) AS DECIMAL(38, 0)) AS s
    FROM patient_age_group g JOIN vitals v ON g.patient_id = v.patient_id
    GROUP BY g.age_group
    """,
    """
    SELECT age_group, total_readings, unique_patients,
           CASE WHEN n = 0 THEN NULL
                ELSE sign(s) * CAST((abs(s) * 20 + n) DIV (n * 2) AS DOUBLE) / 10 END AS avg_pulse_rate
    FROM pulse_totals
    ORDER BY array_position(array('0-17', '18-34', '35-49', '50-64', '65+'), age_group)
    """,
)


# The same in two stored steps: readings with their patient's age, then the summary of those.
STORED_STATEMENTS = {
    "vitals_by_age": f"""
    SELECT v.id, v.patient_id, v.recorded_at, {", ".join(f"v.{m}" for m in MEASURES)}, age,
           CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34'
                WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
    FROM (SELECT patient_id,
                 CAST(floor((20250228 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100
                                   + day(date_of_birth))) / 10000) AS INT) AS age
          FROM patients) p
    JOIN vitals v ON v.patient_id = p.patient_id
    """,
    "pulse_rate_by_age_group": """
    SELECT age_group, total_readings, unique_patients,
           CASE WHEN n = 0 THEN NULL
                ELSE sign(s) * CAST((abs(s) * 20 + n) DIV (n * 2) AS DOUBLE) / 10 END AS avg_pulse_rate
    FROM (SELECT age_group, count(*) AS total_readings, count(DISTINCT patient_id) AS unique_patients,
                 count(pulse_rate) AS n, CAST(sum(pulse_rate) AS DECIMAL(38, 0)) AS s
          FROM vitals_by_age GROUP BY age_group)
    """,
}


def run_elt_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "run_elt"))
    return run_elt(spark, source, dataset)[1]


def sql_transforms_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "sql_transforms"))
    replicate_tables(dataset, select_tables(spark, source, CLINICAL_TABLES))
    return sql_transforms(dataset, PULSE_BY_AGE_GROUP_STATEMENTS)


def store_sql_results_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "store_sql_results"))
    replicate_tables(dataset, select_tables(spark, source, CLINICAL_TABLES))
    return store_sql_results(dataset, STORED_STATEMENTS)


def incremental_elt_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "incremental_elt"))
    runs = read_table(spark, source, "load_runs")
    changes = {t: read_table(spark, source, f) for t, f in CHANGE_TABLES.items()}
    start_from_finished_loads(dataset, select_tables(spark, source, CLINICAL_TABLES), runs, changes)
    return incremental_elt(dataset, runs, changes)


# DuckDB statement of the vitals view after a catch-up run, over the first copies and their feeds.
INCREMENTAL_ELT_SQL = f"""
SELECT * FROM (
  WITH merged_patients AS ({MERGE_PATIENT_CHANGES_SQL}), merged_vitals AS ({MERGE_VITAL_CHANGES_SQL})
  {VITALS_BY_AGE_GROUP_SQL.replace("WITH", ",", 1).replace("FROM patients", "FROM merged_patients").replace("JOIN vitals", "JOIN merged_vitals")}
)
"""
