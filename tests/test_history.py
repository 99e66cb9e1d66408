"""The pulse view maintained from changes, held against computing it anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.changes import merge_patient_changes, merge_vital_changes
from cohortflow.plans import history
from cohortflow.plans.cohorts import pulse_rate_by_age_group
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.tables import read_table
from conftest import duck, rows, same_multiset

TABLES = ("patients", "vitals", "patient_changes", "vital_changes")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    got = rows(history.pulse_view_history_job(spark, source))
    assert same_multiset(got, duck(source, TABLES).sql(history.PULSE_VIEW_HISTORY_SQL).fetchall())


def test_later_runs_add_batches_and_keep_stored_ones(spark, odd, tmp_path):
    patients, vitals, register, corrections = (read_table(spark, odd, t) for t in TABLES)
    whole = Dataset(spark, f"{tmp_path}/whole")
    history.start_pulse_history(whole, patients, vitals)
    expected = rows(history.extend_pulse_history(whole, register, corrections))
    dataset = Dataset(spark, f"{tmp_path}/steps")
    history.start_pulse_history(dataset, patients, vitals)
    assert rows(history.read_pulse_history(dataset)) == []
    stored = []
    for end in (20240601, 20240602, 20241101, 20990101):
        early = F.col("batch_id") <= end
        got = rows(history.extend_pulse_history(dataset, register.where(early), corrections.where(early)))
        assert not stored or same_multiset([r for r in got if r[0] <= max(s[0] for s in stored)], stored)
        stored = got
    assert same_multiset(stored, expected)
    merged = merge_patient_changes(patients, register), merge_vital_changes(vitals, corrections)
    assert rows(history.current_pulse_view(dataset)) == rows(pulse_rate_by_age_group(*merged))
    assert rows(history.extend_pulse_history(dataset, register, corrections)) == stored
