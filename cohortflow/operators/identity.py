"""Finding registrations that belong to the same person.

Two registrations are linked when they share the exact ``patient_id`` or the
same normalized last and first name and birth date. Links are never expanded
into pairs: each id is connected to its keys, and connected groups are found
by propagating the smallest id through the id-key graph until nothing
changes. Each round is two aggregations that combine map-side, and the labels
are checkpointed so the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.text import normalized_name
from cohortflow.operators.changes import stored_rows
from cohortflow.operators.skew import salted_join
from cohortflow.sources.dataset import Dataset, new_run_root, work_root
from cohortflow.sources.tables import PATIENT_COLUMNS, VITAL_COLUMNS, read_table

# What a merged register entry takes from the person's registrations.
PERSON_VALUES = tuple(c for c in PATIENT_COLUMNS if c not in ("id", "created_at", "modified_at"))


def with_name_key(patients: DataFrame) -> DataFrame:
    """Add ``last_norm`` and ``first_norm``."""
    return patients.withColumn("last_norm", normalized_name("last_name")).withColumn(
        "first_norm", normalized_name("first_name")
    )


def _complete_name(df: DataFrame):
    return (
        F.col("last_norm").isNotNull()
        & F.col("first_norm").isNotNull()
        & F.col("date_of_birth").isNotNull()
    )


def possible_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Normalized (name, birth date) held by two or more distinct patient keys.

    Pairs of key and patient are made distinct before grouping, so each group
    collects only its distinct keys; a group is as large as the answer row
    that lists them.
    """
    named = with_name_key(patients.select("patient_id", "last_name", "first_name", "date_of_birth"))
    keyed = (
        named.where(_complete_name(named) & F.col("patient_id").isNotNull())
        .select("last_norm", "first_norm", "date_of_birth", "patient_id")
        .distinct()
    )
    groups = keyed.groupBy("last_norm", "first_norm", "date_of_birth").agg(
        F.array_sort(F.collect_list("patient_id")).alias("patient_ids"),
        F.count(F.lit(1)).alias("n"),
    )
    return groups.where(F.col("n") >= 2)


def identity_links(patients: DataFrame) -> DataFrame:
    """Distinct (id, key) edges: one key per shared patient key or name key."""
    named = with_name_key(patients.select("id", "patient_id", "last_name", "first_name", "date_of_birth"))
    by_key = named.where(F.col("patient_id").isNotNull()).select(
        "id", F.concat(F.lit("p:"), F.col("patient_id")).alias("key")
    )
    by_name = named.where(_complete_name(named)).select(
        "id",
        F.concat(
            F.lit("n:"),
            F.to_json(F.struct("last_norm", "first_norm", F.col("date_of_birth").cast("string"))),
        ).alias("key"),
    )
    return by_key.unionByName(by_name).distinct()


def connected_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, label): label is the smallest id connected to ``id`` through keys.

    Labels are kept for linked ids only; an id without links is its own
    group. Each round moves labels two steps (id to key to id) with two
    joins and two aggregations, and stops when no label went down.
    """
    work_root(links.sparkSession)  # checkpoints need a checkpoint folder
    # the links are read by every round: compute them once
    links = links.checkpoint()
    labels = links.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    while total is not None:
        per_key = links.join(labels, "id").groupBy("key").agg(F.min("label").alias("kl"))
        labels = (
            links.join(per_key, "key").groupBy("id").agg(F.min("kl").alias("label")).checkpoint()
        )
        # labels only decrease, so an unchanged sum means nothing moved
        new_total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if new_total == total:
            break
        total = new_total
    return nodes.join(labels, "id", "left").select(
        "id", F.coalesce(F.col("label"), F.col("id")).alias("label")
    )


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """Per distinct id: the smallest id of its group and the group's size."""
    nodes = patients.select("id").distinct()
    labels = connected_ids(nodes, identity_links(patients))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "id", F.col("label").alias("cluster_id"), "cluster_size"
    )


def merge_duplicate_patients(dataset: Dataset, patients: DataFrame, vitals: DataFrame) -> DataFrame:
    """One register entry per person, and all readings of the person under its patient key.

    Each value comes from the person's latest registration that has one (greatest
    modified_at, NULL as the oldest, then greatest id). Repeated rows count once.
    Writes ``merged_patients``, with the number of registrations and readings, and
    ``merged_vitals``, where readings of unregistered keys stay as they are.
    """
    register = stored_rows(patients)
    # each later step reads the clusters, and finding them is iterative
    dataset.write("patient_clusters", patient_identity_clusters(register))
    clusters = dataset.read("patient_clusters").select("id", F.col("cluster_id").alias("person_id"))
    registrations = register.join(clusters, "id")
    latest = F.struct("modified_at", "id")
    people = registrations.groupBy("person_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), latest)).alias(c) for c in PERSON_VALUES],
        F.count(F.lit(1)).alias("registrations"),
    )
    # registrations with one key are one person's, so a key names one person
    keys = registrations.where("patient_id IS NOT NULL").select("patient_id", "person_id").distinct()
    readings = stored_rows(vitals)
    per_person = (
        readings.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
        .join(keys, "patient_id").groupBy("person_id").agg(F.sum("n").alias("readings"))
    )
    with dataset.together():
        merged = people.join(per_person, "person_id", "left").select(
            "person_id", *PERSON_VALUES, "registrations", F.coalesce("readings", F.lit(0)).cast("long").alias("readings")
        )
        dataset.write("merged_patients", merged)
        entry = dataset.read("merged_patients").select("person_id", F.col("patient_id").alias("_entry"))
        moved = salted_join(readings, keys.join(entry, "person_id").drop("person_id"), "patient_id", "left")
        moved = moved.withColumn("patient_id", F.coalesce("_entry", "patient_id"))
        dataset.write("merged_vitals", moved.select(*VITAL_COLUMNS))
    return dataset.read("merged_patients")


def merge_duplicate_patients_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "merge_duplicate_patients"))
    return merge_duplicate_patients(dataset, read_table(spark, source, "patients"), read_table(spark, source, "vitals"))


def possible_duplicate_patients_job(spark: SparkSession, source: str) -> DataFrame:
    return possible_duplicate_patients(read_table(spark, source, "patients"))


def patient_identity_clusters_job(spark: SparkSession, source: str) -> DataFrame:
    return patient_identity_clusters(read_table(spark, source, "patients"))


# DuckDB statement of the duplicate groups, over view ``patients``.
POSSIBLE_DUPLICATE_PATIENTS_SQL = """
WITH n AS (
  SELECT lower(regexp_replace(trim(nfc_normalize(last_name), ' '), '\\s+', ' ', 'g')) AS last_norm,
         lower(regexp_replace(trim(nfc_normalize(first_name), ' '), '\\s+', ' ', 'g')) AS first_norm,
         date_of_birth, patient_id
  FROM patients
  WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND date_of_birth IS NOT NULL AND patient_id IS NOT NULL
)
SELECT last_norm, first_norm, date_of_birth, list_sort(list(DISTINCT patient_id)) AS patient_ids,
       count(DISTINCT patient_id)::BIGINT AS n
FROM n GROUP BY last_norm, first_norm, date_of_birth
HAVING count(DISTINCT patient_id) >= 2
"""

# DuckDB statement of the clusters, over view ``patients``: every id reachable
# through shared keys, then the smallest one (a reference, not a scalable plan).
PATIENT_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE n AS (
  SELECT id, patient_id, date_of_birth,
         lower(regexp_replace(trim(nfc_normalize(last_name), ' '), '\\s+', ' ', 'g')) AS l,
         lower(regexp_replace(trim(nfc_normalize(first_name), ' '), '\\s+', ' ', 'g')) AS f
  FROM patients
), links AS (
  SELECT DISTINCT id, 'p:' || patient_id AS key FROM n WHERE patient_id IS NOT NULL
  UNION
  SELECT DISTINCT id, 'n:' || l || '|' || f || '|' || date_of_birth::VARCHAR FROM n
  WHERE l IS NOT NULL AND f IS NOT NULL AND date_of_birth IS NOT NULL
), reach(id, other) AS (
  SELECT DISTINCT id, id FROM patients
  UNION
  SELECT r.id, b.id FROM reach r JOIN links a ON a.id = r.other JOIN links b ON b.key = a.key
), cluster AS (SELECT id, min(other) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_size FROM cluster
"""

# DuckDB statement of the merged register, over views ``patients`` and ``vitals``.
MERGE_DUPLICATE_PATIENTS_SQL = f"""
SELECT * FROM (
  WITH r AS (
    SELECT p.*, c.cluster_id FROM (SELECT DISTINCT ON (id) * FROM patients ORDER BY id) p
    JOIN ({PATIENT_IDENTITY_CLUSTERS_SQL}) c ON c.id = p.id
  ), n AS (
    SELECT cluster_id, count(DISTINCT v.id)::BIGINT AS readings FROM r JOIN vitals v ON v.patient_id = r.patient_id GROUP BY 1
  )
  SELECT r.cluster_id AS person_id,
         {", ".join(f"first({c} ORDER BY modified_at DESC NULLS LAST, id DESC) FILTER ({c} IS NOT NULL) AS {c}" for c in PERSON_VALUES)},
         count(*)::BIGINT AS registrations, coalesce(any_value(readings), 0)::BIGINT AS readings
  FROM r LEFT JOIN n ON n.cluster_id = r.cluster_id GROUP BY r.cluster_id
)
"""
