"""Readings under mistyped keys, and spelling variants in the register."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.integrity import orphan_readings
from cohortflow.plans import cleanup
from cohortflow.plans.cohorts import PULSE_RATE_BY_AGE_GROUP_SQL
from cohortflow.plans.views import PULSE_VIEW, read_view
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.tables import PATIENT_COLUMNS, VITAL_COLUMNS, read_table
from conftest import duck, rows, same_multiset

CASES = [
    (cleanup.reattach_orphan_readings_job, cleanup.REATTACH_ORPHAN_READINGS_SQL),
    (cleanup.standardize_register_job, cleanup.STANDARDIZE_REGISTER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES)
def test_equals_sql(spark, data_dir, folder, job, sql):
    source = f"{data_dir}/{folder}"
    assert same_multiset(rows(job(spark, source)), duck(source).sql(sql).fetchall())


def _table(spark, columns, given, values):
    """Rows with the given columns; all others are null."""
    table = spark.createDataFrame(values, given)
    return table.select(*[F.col(c) if c in table.columns else F.lit(None).alias(c) for c in columns])


def test_keys_that_fit(spark, tmp_path):
    # keys made up for the test
    patients = _table(spark, PATIENT_COLUMNS, "id long, patient_id string", [(1, "P1"), (2, "P1"), (3, "Q"), (4, "q"), (5, "R "), (6, None)])
    filed = [(1, "P1"), (2, " p1\t"), (2, " p1\t"), (3, "Q "), (4, "r"), (5, "P 1"), (6, None), (7, "\u00a0P1"), (8, "")]
    vitals = _table(spark, VITAL_COLUMNS, "id long, patient_id string, pulse_rate int", [(*x, 60) for x in filed])
    dataset = Dataset(spark, str(tmp_path))
    found = {r.id: (r.outcome, r.new_patient_id) for r in cleanup.reattach_orphan_readings(dataset, patients, vitals).collect()}
    assert found == {2: ("reattached", "P1"), 3: ("ambiguous", None), 4: ("reattached", "R "), 5: ("unknown", None), 7: ("reattached", "P1"), 8: ("unknown", None)}
    now = dataset.read("routed_vitals")
    assert now.count() == len(filed)
    assert {r.id for r in orphan_readings(now, patients).collect()} == {r.id for r in now.where("route = 'orphan'").collect()} == {3, 5, 8}
    again = cleanup.reattach_orphan_readings(Dataset(spark, f"{tmp_path}/again"), patients, now.drop("route"))
    assert again.where("outcome = 'reattached'").count() == 0


def test_view_holds_the_moved_readings(spark, sf001, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    patients = read_table(spark, sf001, "patients")
    cleanup.reattach_orphan_readings(dataset, patients, read_table(spark, sf001, "vitals"))
    con = duck(sf001, ["patients"])
    con.sql(f"CREATE VIEW vitals AS SELECT * FROM '{tmp_path}/routed_vitals/*/data/*/*.parquet'")
    assert rows(read_view(dataset, PULSE_VIEW)) == con.sql(PULSE_RATE_BY_AGE_GROUP_SQL).fetchall()


def test_variants_become_one(spark, tmp_path):
    # spellings made up for the test
    cities = ["New  York", "new york", " New York ", "NEW YORK", "Que\u0301bec", "Qu\u00e9bec", "  ", None, "b", "B"]
    genders = ["f", "Female", "M", "male", "male", None, "", "X", "F ", "female"]
    patients = _table(spark, PATIENT_COLUMNS, "id long, city string, gender string", [(i, c, g) for i, (c, g) in enumerate(zip(cities, genders, strict=True))])
    dataset = Dataset(spark, str(tmp_path))
    once = cleanup.standardize_register(dataset, patients.unionByName(patients))
    found = [(r.city, r.gender) for r in once.orderBy("id").collect()]
    assert [c for c, _ in found] == ["New York"] * 4 + ["Qu\u00e9bec"] * 2 + [None, None, "B", "B"]
    assert [g for _, g in found] == ["Female", "Female", "male", "male", "male", None, None, "X", "Female", "Female"]
    assert ("city", "NEW YORK", "New York", 1) in rows(dataset.read("replaced_spellings"))
    again = Dataset(spark, f"{tmp_path}/again")
    assert same_multiset(rows(cleanup.standardize_register(again, once)), rows(once))
    assert again.read("replaced_spellings").count() == 0
