"""Physical plans: pruned scans, pushed filters, no Python on hot paths."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cohortflow.operators import changes, lookups
from cohortflow.plans import cohorts, profiles
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name,build",
    [
        ("monthly", cohorts.monthly_vitals_by_age_group),
        ("daily", cohorts.daily_readings_by_age_group),
        ("state", lambda p, v: cohorts.vitals_by_state(p, v)),
        ("all measures", cohorts.vitals_by_age_group),
    ],
)
def test_cohort_plans_are_jvm_only_and_pruned(spark, sf001, name, build):
    plan = plan_of(build(read_table(spark, sf001, "patients"), read_table(spark, sf001, "vitals")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "created_at" not in schema and "modified_at" not in schema
    assert "Exchange SinglePartition" not in plan


def test_time_range_reads_only_its_months(spark, sf001, tmp_path):
    ds = Dataset(spark, str(tmp_path / "ds"))
    lookups.store_by_month(ds, "vitals", read_table(spark, sf001, "vitals"))
    found = lookups.rows_in_time_range(
        ds.read("vitals"), "recorded_at", dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1)
    )
    plan = plan_of(found)
    assert "PartitionFilters: [isnotnull(month" in plan
    assert "(month#" in plan and ">= 2024-12)" in plan and "<= 2024-12)" in plan
    assert "PushedFilters: [IsNotNull(recorded_at), GreaterThanOrEqual(recorded_at" in plan


def test_modified_between_pushes_the_window(spark, sf001):
    plan = plan_of(lookups.modified_between(read_table(spark, sf001, "patients"), "2024-06-01", "2024-07-01"))
    assert "GreaterThanOrEqual(modified_at" in plan and "LessThan(modified_at" in plan


def test_key_lookup_pushes_keys(spark, sf001):
    keys = read_table(spark, sf001, "vital_changes").select("patient_id")
    found = lookups.rows_for_keys(read_table(spark, sf001, "patients"), "patient_id", keys)
    plan = plan_of(found)
    assert "GreaterThanOrEqual(patient_id" in plan


def test_latest_per_patient_has_no_window(spark, sf001):
    plan = plan_of(profiles.latest_vitals_per_patient(read_table(spark, sf001, "vitals")))
    assert "Window" not in plan and "ArrowEvalPython" not in plan


def test_merge_shuffles_once(spark, sf001):
    plan = plan_of(changes.merge_vital_changes(*changes._vitals(spark, sf001)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
