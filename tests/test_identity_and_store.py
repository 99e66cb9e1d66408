"""Identity clusters against union-find, and the versioned dataset store."""

from __future__ import annotations

import unicodedata

import pytest

from conftest import rows
from cohortflow.operators.identity import patient_identity_clusters, possible_duplicate_patients
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.tables import read_table


def norm(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


def union_find_clusters(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = {}
    for rid, pid, last, first, dob in records:
        parent.setdefault(rid, rid)
        if pid is not None:
            keys.setdefault(("p", pid), []).append(rid)
        if None not in (norm(last), norm(first), dob):
            keys.setdefault(("n", norm(last), norm(first), dob), []).append(rid)
    for ids in keys.values():
        for other in ids[1:]:
            union(ids[0], other)
    clusters = {rid: find(rid) for rid in parent}
    sizes = {}
    for root in clusters.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {(rid, root, sizes[root]) for rid, root in clusters.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, data_dir, folder):
    patients = read_table(spark, f"{data_dir}/{folder}", "patients")
    records = rows(patients.select("id", "patient_id", "last_name", "first_name", "date_of_birth"))
    assert set(rows(patient_identity_clusters(patients))) == union_find_clusters(records)


def test_possible_duplicates_on_handmade_names(spark):
    # made-up registrations: case, spacing and composed/decomposed accents
    data = [
        (1, "K1", "  Núñez ", "ana", "1980-01-01"),
        (2, "K2", "nuñez", "ANA", "1980-01-01"),
        (3, "K3", "Nunez", "Ana", "1980-01-01"),
        (4, "K2", "NÚÑEZ", "ana  ", "1980-01-01"),
        (5, "K5", None, "ana", "1980-01-01"),
    ]
    df = spark.createDataFrame(data, "id long, patient_id string, last_name string, first_name string, d string")
    df = df.selectExpr("id", "patient_id", "last_name", "first_name", "cast(d as date) as date_of_birth")
    got = rows(possible_duplicate_patients(df))
    assert len(got) == 1
    assert got[0][0] == "núñez" and got[0][3] == ["K1", "K2"] and got[0][4] == 2


def test_dataset_versions_appends_and_drops(spark, tmp_path):
    ds = Dataset(spark, str(tmp_path / "ds"))
    assert not ds.exists("t")
    ds.drop("t")  # dropping an absent table is not an error
    ds.write("t", spark.range(3))
    old = ds.read("t")
    ds.write("t", spark.range(5))
    assert old.count() == 3  # a reader of the old version keeps it
    assert ds.read("t").count() == 5
    ds.append("t", spark.range(2))
    assert ds.read("t").count() == 7
    ds.drop("t")
    assert not ds.exists("t")
    ds.append("t", spark.range(1))
    assert ds.read("t").count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_possible_duplicates_match_sql(spark, data_dir, folder):
    from conftest import duck, same_multiset
    from cohortflow.operators.identity import POSSIBLE_DUPLICATE_PATIENTS_SQL

    source = f"{data_dir}/{folder}"
    got = rows(possible_duplicate_patients(read_table(spark, source, "patients")))
    expected = duck(source, ["patients"]).sql(POSSIBLE_DUPLICATE_PATIENTS_SQL).fetchall()
    assert same_multiset(got, expected)


def test_clusters_match_sql(spark, sf001):
    from conftest import duck, same_multiset
    from cohortflow.operators.identity import PATIENT_IDENTITY_CLUSTERS_SQL

    got = rows(patient_identity_clusters(read_table(spark, sf001, "patients")))
    expected = duck(sf001, ["patients"]).sql(PATIENT_IDENTITY_CLUSTERS_SQL).fetchall()
    assert same_multiset(got, expected)


def test_failed_write_leaves_the_previous_version(spark, tmp_path):
    from pyspark.sql import functions as F

    ds = Dataset(spark, str(tmp_path / "ds"))
    ds.write("t", spark.range(3))
    # a job that fails part-way through its tasks
    failing = spark.range(0, 1000, 1, 8).withColumn(
        "x", F.when(F.col("id") == 900, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception):
        ds.write("t", failing)
    with pytest.raises(Exception):
        ds.append("t", failing)
    assert ds.read("t").count() == 3
    ds.write("t", spark.range(4))
    assert ds.read("t").count() == 4


def test_compaction_keeps_rows_and_leaves_one_segment(spark, tmp_path):
    ds = Dataset(spark, str(tmp_path / "ds"))
    ds.write("t", spark.range(2))
    for _ in range(3):
        ds.append("t", spark.range(5))
    before = sorted(r.id for r in ds.read("t").collect())
    assert len(ds.segments("t")[0]) == 4
    assert ds.compact("t")
    assert len(ds.segments("t")[0]) == 1
    assert sorted(r.id for r in ds.read("t").collect()) == before
    assert not ds.compact("t")
