"""Integrity checks find planted violations and guard publishing."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows
from cohortflow.operators import integrity
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.tables import read_table


def clean_batch(spark, source):
    specs = integrity.load_specs(read_table(spark, source, "column_specs"))
    patients = read_table(spark, source, "patients")
    vitals = read_table(spark, source, "vitals")
    ok_p = integrity.flag_violations(patients, "patients", specs).where(
        ~(F.col("not_null") | F.col("type") | F.col("unique"))
    ).select(*patients.columns)
    ok_v = integrity.flag_violations(vitals, "vitals", specs, parent=ok_p).where(
        ~(F.col("not_null") | F.col("type") | F.col("unique") | F.col("foreign_key"))
    ).select(*vitals.columns)
    return specs, ok_p.cache(), ok_v.cache()


def test_clean_batch_is_published_and_planted_rows_block_it(spark, sf001, tmp_path):
    specs, patients, vitals = clean_batch(spark, sf001)
    ds = Dataset(spark, str(tmp_path / "ds"))
    report = {(r[0], r[1]): r for r in rows(integrity.validate_and_load(ds, patients, vitals, specs))}
    assert len(report) == 7 and all(r[2] == 0 and r[3] for r in report.values())
    assert ds.read("vitals").count() == vitals.count()

    # made-up bad rows: one per check
    first_p = patients.limit(1)
    bad_p = first_p.withColumn("last_name", F.lit(None).cast("string")).withColumn("id", F.lit(-1).cast("long"))
    long_key = first_p.withColumn("patient_id", F.lit("X" * 40)).withColumn("id", F.lit(-2).cast("long"))
    first_v = vitals.limit(1)
    orphan = first_v.withColumn("patient_id", F.lit("NOBODY")).withColumn("id", F.lit(-3).cast("long"))
    batch_p = patients.unionByName(bad_p).unionByName(long_key).unionByName(first_p)
    batch_v = vitals.unionByName(orphan)
    report = {(r[0], r[1]): r[2:] for r in rows(integrity.validate_and_load(ds, batch_p, batch_v, specs))}
    assert report[("not_null", "patients")] == (1, False)
    assert report[("type", "patients")] == (1, False)
    # the original, its repeat and the NULL-name row all share one patient key
    assert report[("unique", "patients")][0] == 3
    assert report[("foreign_key", "vitals")] == (1, False)
    # the previous copies stay in place
    assert ds.read("vitals").count() == vitals.count()
    assert ds.read("quarantine_vitals").count() == 1
    patients.unpersist()
    vitals.unpersist()
