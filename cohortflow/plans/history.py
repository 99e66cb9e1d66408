"""The pulse view kept up to date from changes alone, with its history load by load.

A changed reading or registration takes its old values back out of the view's
sums and puts its new ones in. A run therefore reads the change feeds, the parts
of the stored tables that hold changed ids, and one row of sums per patient, but
no other reading. Patients whose sums don't change keep what they add to the view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.age import AGE_GROUP_LABELS, age_group, age_years, as_date, group_rank
from cohortflow.functions.means import rounded_mean
from cohortflow.operators.changes import ChangedTable, latest_per_key
from cohortflow.plans.cohorts import cohort_summary, duck_mean
from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.tables import read_table

TOTALS = "pulse_view_totals"
SUMS = "pulse_per_patient"
#: What a group's row of the view is made of: readings, patients, and count and sum of pulses.
PARTS = ("readings", "patients", "n", "s")


def _labels(df: DataFrame) -> DataFrame:
    """A row for every age group with each row of ``df``."""
    return df.withColumn("age_group", F.explode(F.array(*[F.lit(x) for x in AGE_GROUP_LABELS])))


def start_pulse_history(dataset: Dataset, patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None) -> None:
    """Store first copies of both tables and the view over them, from which later runs go on.

    Ages are taken at ``as_of`` for the whole history.
    """
    with dataset.together():
        register, readings = ChangedTable(dataset, "patients"), ChangedTable(dataset, "vitals")
        register.start(patients)
        readings.start(vitals)
        sums = readings.read().where("patient_id IS NOT NULL").groupBy("patient_id")
        dataset.write(SUMS, sums.agg(F.count(F.lit(1)).alias("readings"), F.count("pulse_rate").alias("n"), F.coalesce(F.sum("pulse_rate"), F.lit(0)).alias("s")))
        view = cohort_summary(register.read(), readings.read(), patient_keys={"age_group": age_group(age_years("date_of_birth", as_of))})
        view = view.withColumnsRenamed({"n_pulse_rate": "n", "s_pulse_rate": "s"})
        first = _labels(dataset.spark.range(1)).join(view, "age_group", "left")
        dataset.write(
            TOTALS,
            first.select(
                F.lit(None).cast("long").alias("batch_id"), "age_group",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in PARTS], F.lit(as_date(as_of)).alias("as_of"),
            ),
        )


def retractions(stored: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """What each batch takes out of a table (``sign`` -1) and puts in (1): batch_id, sign, columns.

    ``stored`` holds the rows of a ``ChangedTable``, ``changes`` a feed's batches
    that came later. Per id a change counts if it is newer than all before it, so
    an old change that a late batch brings has no effect.
    """
    picked = ["id", "batch_id", "op", "changed_at", "change_seq", *columns]
    known = stored.join(changes.select("id").distinct(), "id", "left_semi").withColumn("batch_id", F.lit(None).cast("long"))
    events = known.select(picked).unionByName(latest_per_key(changes, columns, keys=["batch_id"]).select(picked))
    per_id = Window.partitionBy("id").orderBy(F.asc_nulls_first("batch_id"))
    age = F.struct(F.coalesce("changed_at", F.lit("0001-01-01").cast("timestamp_ntz")), F.coalesce("change_seq", F.lit(-1)))
    newest = F.max("age").over(per_id.rowsBetween(Window.unboundedPreceding, -1))
    events = events.withColumn("age", age).withColumn("newest", newest).where("newest IS NULL OR age > newest")
    row = F.struct(F.when(F.col("op") != "D", F.lit(1)).alias("there"), *columns)
    events = events.withColumn("new", row).withColumn("old", F.lag("new").over(per_id)).where("batch_id IS NOT NULL")
    signed = [F.struct(F.lit(sign).alias("sign"), F.col(side).alias("row")) for sign, side in ((-1, "old"), (1, "new"))]
    return events.select("batch_id", F.explode(F.array(*signed)).alias("e")).where("e.row.there = 1").select("batch_id", "e.sign", *[f"e.row.{c}" for c in columns])


def _changes_to_view(reading_changes: DataFrame, register_changes: DataFrame, sums: DataFrame, register: DataFrame) -> DataFrame:
    """By how much each batch changes each group's parts.

    Both changes are sums per patient key and batch; ``sums`` and ``register`` hold
    what was there before (in the register, how often a key occurs per group).
    """
    touched = reading_changes.select("patient_id").unionByName(register_changes.select("patient_id")).distinct()
    before = F.lit(None).cast("long").alias("batch_id")
    readings = reading_changes.unionByName(sums.join(touched, "patient_id", "left_semi").select("patient_id", before, "readings", "n", "s"))
    entries = register_changes.unionByName(register.join(touched, "patient_id", "left_semi").select("patient_id", before, "age_group", "entries"))
    # a key's readings count in each group that it ever has
    groups = entries.select("patient_id", "age_group").distinct()
    zero = F.lit(0).cast("long")
    steps = readings.join(groups, "patient_id").withColumn("entries", zero)
    steps = steps.unionByName(entries.select("*", *[zero.alias(c) for c in ("readings", "n", "s")]))
    steps = steps.groupBy("patient_id", "age_group", "batch_id").agg(*[F.sum(c).alias(c) for c in ("entries", "readings", "n", "s")])
    in_order = Window.partitionBy("patient_id", "age_group").orderBy(F.asc_nulls_first("batch_id"))
    state = steps.select("patient_id", "age_group", "batch_id", *[F.sum(c).over(in_order).alias(c) for c in ("entries", "readings", "n", "s")])
    adds = {c: F.col("entries") * F.col(c) for c in ("readings", "n", "s")}
    adds["patients"] = ((F.col("entries") > 0) & (F.col("readings") > 0)).cast("long")
    state = state.select("patient_id", "age_group", "batch_id", *[x.alias(c) for c, x in adds.items()])
    by = [(F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0))).alias(c) for c in PARTS]
    return state.select("age_group", "batch_id", *by).where("batch_id IS NOT NULL").groupBy("age_group", "batch_id").agg(*[F.sum(c).alias(c) for c in PARTS])


def extend_pulse_history(dataset: Dataset, patient_changes: DataFrame, vital_changes: DataFrame) -> DataFrame:
    """Add the view's rows after each batch that the feeds brought since the last run.

    Rows of earlier batches stay as they are. Tables, sums and history become
    visible together, so a stopped run starts again from the last whole one.
    """
    totals = dataset.read(TOTALS)
    last, as_of = totals.agg(F.max("batch_id"), F.first("as_of")).first()
    later = F.lit(True) if last is None else F.col("batch_id") > last
    feeds = {"patients": patient_changes.where(later), "vitals": vital_changes.where(later)}
    batches = feeds["patients"].select("batch_id").unionByName(feeds["vitals"].select("batch_id")).distinct()
    if batches.isEmpty():
        return read_pulse_history(dataset)
    tables = {name: ChangedTable(dataset, name) for name in feeds}
    old = {name: table.stored.read(table.stored.parts_of(feeds[name])) for name, table in tables.items()}
    readings = retractions(old["vitals"], feeds["vitals"], ["patient_id", "pulse_rate"]).where("patient_id IS NOT NULL")
    readings = readings.groupBy("patient_id", "batch_id").agg(
        F.sum("sign").alias("readings"),
        F.sum(F.when(F.col("pulse_rate").isNotNull(), F.col("sign")).otherwise(0)).alias("n"),
        F.sum(F.coalesce(F.col("pulse_rate") * F.col("sign"), F.lit(0))).alias("s"),
    )
    group = age_group(age_years("date_of_birth", as_of)).alias("age_group")
    entries = retractions(old["patients"], feeds["patients"], ["patient_id", "date_of_birth"]).where("patient_id IS NOT NULL")
    entries = entries.groupBy("patient_id", "batch_id", group).agg(F.sum("sign").alias("entries"))
    register = tables["patients"].read().where("patient_id IS NOT NULL").groupBy("patient_id", group).agg(F.count(F.lit(1)).alias("entries"))
    changed = _changes_to_view(readings, entries, dataset.read(SUMS), register)
    start = totals.where(F.col("batch_id").eqNullSafe(F.lit(last))).select("batch_id", "age_group", *PARTS)
    steps = start.unionByName(_labels(batches).join(changed, ["batch_id", "age_group"], "left").select("batch_id", "age_group", *[F.coalesce(c, F.lit(0)).alias(c) for c in PARTS]))
    # a handful of rows per batch
    in_order = Window.partitionBy("age_group").orderBy(F.asc_nulls_first("batch_id"))
    added = steps.select("batch_id", "age_group", *[F.sum(c).over(in_order).alias(c) for c in PARTS], F.lit(as_of).alias("as_of"))
    added = added.where(~F.col("batch_id").eqNullSafe(F.lit(last)))
    with dataset.together():
        dataset.append(TOTALS, added)
        sums = dataset.read(SUMS).unionByName(readings.drop("batch_id")).groupBy("patient_id").agg(*[F.sum(c).alias(c) for c in ("readings", "n", "s")])
        dataset.write(SUMS, sums.where("readings > 0"))
        for name, table in tables.items():
            table.apply(feeds[name])
    return read_pulse_history(dataset)


def read_pulse_history(dataset: Dataset) -> DataFrame:
    """The view after every batch; groups without readings have no row."""
    return dataset.read(TOTALS).where("batch_id IS NOT NULL AND readings > 0").select(
        "batch_id", "age_group", F.col("readings").alias("total_readings"), F.col("patients").alias("unique_patients"),
        rounded_mean(F.col("s"), F.col("n")).alias("avg_pulse_rate"),
    )


def current_pulse_view(dataset: Dataset) -> DataFrame:
    """The view after the last batch, youngest group first."""
    totals = dataset.read(TOTALS)
    last = totals.agg(F.max("batch_id")).first()[0]
    return totals.where(F.col("batch_id").eqNullSafe(F.lit(last)) & (F.col("readings") > 0)).select(
        "age_group", F.col("readings").alias("total_readings"), F.col("patients").alias("unique_patients"),
        rounded_mean(F.col("s"), F.col("n")).alias("avg_pulse_rate"),
    ).orderBy(group_rank("age_group"))


def pulse_view_history_job(spark: SparkSession, source: str) -> DataFrame:
    """The pulse view as it stood after every daily load."""
    dataset = Dataset(spark, new_run_root(spark, "pulse_view_history"))
    start_pulse_history(dataset, read_table(spark, source, "patients"), read_table(spark, source, "vitals"))
    return extend_pulse_history(dataset, read_table(spark, source, "patient_changes"), read_table(spark, source, "vital_changes"))


def _state_sql(table: str, feed: str, columns: str) -> str:
    """A table's rows after each batch b."""
    return f"""
latest_{table} AS (
  SELECT DISTINCT ON (b.batch_id, c.id) b.batch_id AS b, c.* FROM batches b JOIN {feed} c ON c.batch_id <= b.batch_id
  ORDER BY b.batch_id, c.id, c.changed_at DESC, c.change_seq DESC),
state_{table} AS (
  SELECT b.batch_id AS b, {columns} FROM batches b, (SELECT DISTINCT ON (id) * FROM {table}) t
  WHERE NOT EXISTS (SELECT 1 FROM latest_{table} l WHERE l.b = b.batch_id AND l.id = t.id)
  UNION ALL SELECT b, {columns} FROM latest_{table} WHERE op <> 'D')"""


# DuckDB statement that computes the view anew over the tables after every batch.
PULSE_VIEW_HISTORY_SQL = f"""
WITH batches AS (SELECT batch_id FROM patient_changes UNION SELECT batch_id FROM vital_changes),
{_state_sql("patients", "patient_changes", "patient_id, date_of_birth")},
{_state_sql("vitals", "vital_changes", "patient_id, pulse_rate")}
SELECT b AS batch_id, age_group, count(*)::BIGINT AS total_readings, count(DISTINCT patient_id)::BIGINT AS unique_patients,
       {duck_mean("pulse_rate")} AS avg_pulse_rate
FROM (SELECT b, patient_id, CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34'
             WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
      FROM (SELECT b, patient_id, floor((20250228 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100
                                  + day(date_of_birth))) / 10000)::INT AS age FROM state_patients))
JOIN state_vitals USING (b, patient_id)
GROUP BY b, age_group
"""
