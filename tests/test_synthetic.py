"""Synthetic data: ranges, uniqueness and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows
from cohortflow.plans.synthetic import CITIES, GENDERS, INSURERS, generate_patients, generate_vitals
from cohortflow.sources.tables import read_table


def test_patients_keys_never_collide_past_a_million(spark):
    ids = spark.createDataFrame([(1,), (100000,), (999999,), (1000000,), (12345678,)], "id long")
    got = {r.id: r.patient_id for r in generate_patients(ids).collect()}
    assert got == {1: "P000001", 100000: "P100000", 999999: "P999999", 1000000: "P1000000", 12345678: "P12345678"}


def test_patients_values_and_partitioning(spark, sf001):
    ids = read_table(spark, sf001, "patients").select("id")
    a = generate_patients(ids)
    b = generate_patients(ids.repartition(7))
    assert sorted(rows(a)) == sorted(rows(b))
    stats = a.agg(
        F.min("date_of_birth"), F.max("date_of_birth"), F.count_distinct("gender"), F.count_distinct("city"),
        F.min("zip_code"), F.max("zip_code"), F.count_distinct("insurance_provider"),
    ).first()
    assert str(stats[1]) <= "2025-02-28" and str(stats[0]) >= "1943-01-01"
    assert stats[2] == len(GENDERS) and stats[3] == len(CITIES) and stats[6] == len(INSURERS)
    assert "10000" <= stats[4] and stats[5] <= "99999"


def test_vitals_do_not_depend_on_partitioning(spark, sf001):
    patients = read_table(spark, sf001, "patients")
    a = generate_vitals(patients)
    b = generate_vitals(patients.repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    per = a.groupBy("patient_id").count().agg(F.min("count"), F.max("count")).first()
    assert per[0] >= 3 and per[1] <= 8
    ids = a.agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count(F.lit(1))).first()
    assert ids[0] == 1 and ids[1] == ids[2] == ids[3]
