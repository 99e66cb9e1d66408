"""Layouts give the right rows, without shuffles or whole scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import layouts
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.tables import read_table
from conftest import duck, rows, same_multiset

CASES = [
    (layouts.quarterly_pulse_by_age_group_job, layouts.QUARTERLY_PULSE_BY_AGE_GROUP_SQL),
    (layouts.stored_patients_by_name_job, layouts.STORED_PATIENTS_BY_NAME_SQL),
    (layouts.vitals_modified_between_job, layouts.VITALS_MODIFIED_BETWEEN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES)
def test_equals_sql(spark, data_dir, folder, job, sql):
    source = f"{data_dir}/{folder}"
    assert same_multiset(rows(job(spark, source)), duck(source).sql(sql).fetchall())


def rows_scanned(df) -> int:
    """How many rows the scan hands on, once filters have skipped row groups."""
    df.collect()
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return leaf.metrics().get("numOutputRows").get().value()


def test_buckets_join_without_a_shuffle(spark, sf001, tmp_path):
    register = layouts.store_bucketed(read_table(spark, sf001, "patients").select("patient_id", "date_of_birth"), f"{tmp_path}/register", "patient_id", 4)
    layouts.store_bucketed(layouts.monthly_sums(read_table(spark, sf001, "vitals")), f"{tmp_path}/months", "patient_id", 4)
    months = layouts.open_bucketed(spark, f"{tmp_path}/months", "patient_id string, month date, readings long, pulses long, pulse_sum long", "patient_id", 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = layouts.quarterly_pulse_by_age_group(register, months)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert same_multiset(rows(found), duck(sf001).sql(layouts.QUARTERLY_PULSE_BY_AGE_GROUP_SQL).fetchall())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan[plan.index("SortMergeJoin") :]


def test_name_filter_skips_row_groups(spark, tmp_path):
    # people made up for the test; names lie in no order
    people = spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("last_name"), F.lit(" Ann ").alias("first_name"))
    dataset = Dataset(spark, str(tmp_path))
    layouts.store_with_names(dataset, "register", people.repartition(8), row_group_bytes=1 << 18)
    wanted = people.where("id = 777").first().last_name
    found = layouts.stored_patients_by_name(dataset.read("register"), f" {wanted.upper()}", "ANN")
    assert [r.id for r in found.collect()] == [777]
    assert rows_scanned(found) <= 10_000
    assert layouts.stored_patients_by_name(dataset.read("register"), None, "Ann").count() == 0


def test_both_keys_skip_files(spark, tmp_path):
    # readings made up for the test: one patient has a third of them
    patient = F.when(F.col("id") % 3 == 0, "P0").otherwise(F.concat(F.lit("P"), (F.col("id") % 997).cast("string")))
    time = F.timestamp_add("HOUR", F.col("id") % 8760, F.lit("2024-01-01").cast("timestamp_ntz"))
    vitals = spark.range(64_000).select("id", patient.alias("patient_id"), F.when(F.col("id") != 5, time).alias("modified_at"))
    dataset = Dataset(spark, str(tmp_path))
    layouts.store_by_patient_and_time(dataset, "vitals", vitals, files=64)
    table = dataset.read("vitals")
    week = {"start": dt.datetime(2024, 5, 1), "end": dt.datetime(2024, 5, 8, 12)}
    inside = (F.col("modified_at") >= F.lit(str(week["start"])).cast("timestamp_ntz")) & (F.col("modified_at") < F.lit(str(week["end"])).cast("timestamp_ntz"))
    for limits, want in (({"patient_id": "P5"}, F.col("patient_id") == "P5"), (week, inside), ({"patient_id": "P0", **week}, (F.col("patient_id") == "P0") & inside)):
        found = layouts.stored_readings(table, **limits)
        assert same_multiset(rows(found), rows(vitals.where(want)))
        assert rows_scanned(found) <= 64_000 // 3
    assert layouts.stored_readings(table).count() == 64_000
    layouts.store_by_patient_and_time(dataset, "none", vitals.limit(0))
    assert layouts.stored_readings(dataset.read("none"), "P5").count() == 0
