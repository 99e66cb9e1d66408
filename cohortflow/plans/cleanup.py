"""Clean-up of stored data: mistyped patient keys and spelling variants of categories.

Both jobs decide about distinct keys or values, which are few next to the rows that
hold them, and then carry the decisions to all rows in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.text import clean_value
from cohortflow.operators.changes import stored_rows
from cohortflow.operators.integrity import orphan_keys
from cohortflow.plans.views import refresh_pulse_view
from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.tables import PATIENT_COLUMNS, VITAL_COLUMNS, read_table

CATEGORIES = ("gender", "ethnicity", "race", "city", "state", "insurance_provider")
SYNONYMS = {"gender": {"F": "Female", "M": "Male"}}


# Mistyped keys ----------------------------------------------------------------


def _as_typed(key: Column | str) -> Column:
    """A key without outer white space, in lower case."""
    return F.lower(F.regexp_replace(key, r"(?U)^\s+|\s+$", ""))


def fitting_keys(orphans: DataFrame, patients: DataFrame) -> DataFrame:
    """For each distinct ``patient_id`` of ``orphans``, what became of it and the one registered key that fits."""
    registered = patients.select(F.col("patient_id").alias("_registered")).distinct().withColumn("_typed", _as_typed("_registered"))
    found = orphans.withColumn("_typed", _as_typed("patient_id")).join(registered, "_typed", "left")
    n = F.count("_registered")
    outcome = F.when(n == 1, "reattached").when(n > 1, "ambiguous").otherwise("unknown")
    return found.groupBy("patient_id").agg(outcome.alias("outcome"), F.when(n == 1, F.min("_registered")).alias("new_patient_id"))


def reattach_orphan_readings(dataset: Dataset, patients: DataFrame, vitals: DataFrame) -> DataFrame:
    """Move readings filed under a mistyped key to the one patient whose key fits.

    A key fits if only case and outer white space differ. Stores ``routed_vitals``
    with all readings, those that still name no patient under ``route=orphan``;
    ``reattached_keys``; and the pulse view. Returns a row for each orphan's id, with
    the key it had. Repeated readings stay repeated.
    """
    dataset.write("reattached_keys", fitting_keys(orphan_keys(vitals, patients), patients))
    decided = dataset.read("reattached_keys")  # stored, so that Spark knows how small it is
    readings = vitals.join(decided, "patient_id", "left")
    with dataset.together():
        route = F.when(F.col("outcome").isin("ambiguous", "unknown"), "orphan").otherwise("valid").alias("route")
        columns = [F.coalesce("new_patient_id", "patient_id").alias(c) if c == "patient_id" else F.col(c) for c in VITAL_COLUMNS]
        dataset.write("routed_vitals", readings.select(*columns, route), partition_by=["route"])
        refresh_pulse_view(dataset, patients, dataset.read("routed_vitals").where("route = 'valid'"))
    orphans = vitals.select("id", "patient_id").join(decided, "patient_id")
    return orphans.select("id", "patient_id", "outcome", "new_patient_id").distinct()


def reattach_orphan_readings_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "reattach_orphan_readings"))
    return reattach_orphan_readings(dataset, read_table(spark, source, "patients"), read_table(spark, source, "vitals"))


# Spelling variants ------------------------------------------------------------


def standard_spellings(register: DataFrame, synonyms: Mapping[str, Mapping[str, str]] = SYNONYMS) -> DataFrame:
    """The standard for every value of the register's categories: category, spelling, standard, ids.

    Values are cleaned, then replaced by their synonym, if any; of those that differ
    only in case, the one held by most ids is the standard, on a tie the smallest.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("spelling")) for c in CATEGORIES]))
    values = register.select(pairs.alias("v")).select("v.*").where("spelling IS NOT NULL").groupBy("category", "spelling").agg(F.count(F.lit(1)).alias("ids"))
    value = F.col("cleaned")
    for category, names in synonyms.items():
        for name, meant in names.items():
            value = F.when((F.col("category") == category) & (F.lower("cleaned") == name.lower()), meant).otherwise(value)
    values = values.withColumn("cleaned", clean_value("spelling")).withColumn("cleaned", value)
    variant = Window.partitionBy("category", "cleaned")
    same = Window.partitionBy("category", F.lower("cleaned")).orderBy(F.desc("held"), "cleaned")
    chosen = values.withColumn("held", F.sum("ids").over(variant)).withColumn("standard", F.first("cleaned").over(same))
    return chosen.select("category", "spelling", "standard", "ids")


def standardize_register(dataset: Dataset, patients: DataFrame, synonyms: Mapping[str, Mapping[str, str]] = SYNONYMS) -> DataFrame:
    """Give all spelling variants of a category's value one spelling.

    Stores ``replaced_spellings`` (each spelling that gives way, its standard, or NULL
    for blank ones, and how many ids held it) and ``standard_patients``, which is
    returned. Rows with one id count once.
    """
    register = stored_rows(patients)
    dataset.write("replaced_spellings", standard_spellings(register, synonyms).where("NOT (spelling <=> standard)"))
    replaced = dataset.read("replaced_spellings")
    for category in CATEGORIES:
        own = replaced.where(F.col("category") == category).select(F.col("spelling").alias(category), F.col("standard").alias("_standard"), F.lit(True).alias("_replaced"))
        register = register.join(own, category, "left")
        register = register.withColumn(category, F.when(F.col("_replaced"), F.col("_standard")).otherwise(F.col(category))).drop("_standard", "_replaced")
    dataset.write("standard_patients", register.select(*PATIENT_COLUMNS))
    return dataset.read("standard_patients")


def standardize_register_job(spark: SparkSession, source: str) -> DataFrame:
    """The register's ids and keys with the standard spelling of every category."""
    dataset = Dataset(spark, new_run_root(spark, "standardize_register"))
    return standardize_register(dataset, read_table(spark, source, "patients")).select("id", "patient_id", *CATEGORIES)


# DuckDB statements of what the jobs return, over views ``patients`` and ``vitals``.
REATTACH_ORPHAN_READINGS_SQL = r"""
WITH k AS (SELECT DISTINCT patient_id, lower(regexp_replace(patient_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS typed FROM patients),
o AS (
  SELECT DISTINCT id, patient_id, lower(regexp_replace(patient_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS typed
  FROM vitals WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
)
SELECT o.id, o.patient_id,
       CASE count(k.patient_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'reattached' ELSE 'ambiguous' END AS outcome,
       CASE WHEN count(k.patient_id) = 1 THEN min(k.patient_id) END AS new_patient_id
FROM o LEFT JOIN k USING (typed) GROUP BY o.id, o.patient_id
"""

STANDARDIZE_REGISTER_SQL = r"""
WITH p AS (SELECT DISTINCT ON (id) * FROM patients),
u AS (UNPIVOT (SELECT id, gender, ethnicity, race, city, state, insurance_provider FROM p)
      ON gender, ethnicity, race, city, state, insurance_provider INTO NAME category VALUE v),
c AS (SELECT id, category, trim(regexp_replace(nfc_normalize(v), '[\s\pZ]+', ' ', 'g')) AS x FROM u),
m AS (SELECT id, category, CASE WHEN category = 'gender' AND lower(x) = 'f' THEN 'Female'
                                WHEN category = 'gender' AND lower(x) = 'm' THEN 'Male' ELSE x END AS x FROM c WHERE x <> ''),
n AS (SELECT category, x, count(*) AS n FROM m GROUP BY ALL),
s AS (SELECT category, lower(x) AS k, first(x ORDER BY n DESC, x) AS x FROM n GROUP BY ALL),
r AS (SELECT m.id, m.category, s.x FROM m JOIN s ON m.category = s.category AND lower(m.x) = s.k)
SELECT p.id, p.patient_id,
       max(r.x) FILTER (r.category = 'gender') AS gender, max(r.x) FILTER (r.category = 'ethnicity') AS ethnicity,
       max(r.x) FILTER (r.category = 'race') AS race, max(r.x) FILTER (r.category = 'city') AS city,
       max(r.x) FILTER (r.category = 'state') AS state, max(r.x) FILTER (r.category = 'insurance_provider') AS insurance_provider
FROM p LEFT JOIN r USING (id) GROUP BY p.id, p.patient_id
"""
