"""Change-feed operators against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from conftest import duck, rows, same_multiset
from cohortflow.operators import changes, surrogate
from cohortflow.sources.tables import PATIENT_COLUMNS, read_table

@pytest.fixture(params=["sf0.01", "odd"])
def source(request, data_dir):
    return f"{data_dir}/{request.param}"


def _con(source):
    return duck(source, ["patients", "patient_changes"])


def test_merge_patient_changes(spark, source):
    got = rows(changes.merge_patient_changes(*changes._patients(spark, source)))
    expected = _con(source).sql(changes.MERGE_PATIENT_CHANGES_SQL).fetchall()
    assert same_multiset(got, expected)


def test_patients_as_of(spark, source):
    got = rows(changes.patients_as_of(*changes._patients(spark, source), "2024-09-01 00:00:00"))
    expected = _con(source).sql(changes.PATIENTS_AS_OF_SQL).fetchall()
    assert same_multiset(got, expected)


def test_patient_versions(spark, source):
    got = rows(changes.patient_versions(*changes._patients(spark, source)))
    assert same_multiset(got, _con(source).sql(changes.PATIENT_VERSIONS_SQL).fetchall())


def test_change_feed_conflicts(spark, source):
    got = rows(changes.change_feed_conflicts(*changes._patients(spark, source)))
    assert same_multiset(got, _con(source).sql(changes.CHANGE_FEED_CONFLICTS_SQL).fetchall())


def test_surrogate_ids_do_not_depend_on_partitioning(spark, source):
    patients, feed = changes._patients(spark, source)
    expected = _con(source).sql(surrogate.ASSIGN_SURROGATE_IDS_SQL).fetchall()
    for parts in (1, 3, 16):
        got = rows(surrogate.assign_surrogate_ids(patients, feed.repartition(parts)))
        assert same_multiset(got, expected)


def test_replay_follows_batch_order_and_resumes(spark, sf001, tmp_path):
    from cohortflow.sources.dataset import Dataset

    patients = read_table(spark, sf001, "patients")
    feed = read_table(spark, sf001, "patient_changes")
    dataset = Dataset(spark, str(tmp_path / "ds"))
    early = feed.where("batch_id < 20240901")
    changes.replay_change_batches(dataset, patients, early)
    final = changes.replay_change_batches(dataset, patients, feed)
    again = changes.replay_change_batches(dataset, patients, feed)
    by_batch = changes.apply_changes(
        patients, feed, PATIENT_COLUMNS, order=("batch_id", "changed_at", "change_seq")
    )
    assert same_multiset(rows(final), rows(by_batch))
    assert same_multiset(rows(again), rows(by_batch))


def test_applying_the_feed_twice_changes_nothing(spark, source):
    patients, feed = changes._patients(spark, source)
    once = changes.merge_patient_changes(patients, feed).cache()
    twice = changes.merge_patient_changes(once, feed)
    assert same_multiset(rows(once), rows(twice))
    once.unpersist()


def test_loading_the_same_mark_twice_gives_the_same_table(spark, source):
    patients, feed = changes._patients(spark, source)
    first, _ = changes.incremental_patient_load(patients, feed, changes.DEFAULT_MARK)
    first = first.cache()
    second, _ = changes.incremental_patient_load(first, feed, changes.DEFAULT_MARK)
    assert same_multiset(rows(first), rows(second))
    first.unpersist()


def test_vital_corrections_are_idempotent(spark, source):
    vitals = read_table(spark, source, "vitals")
    feed = read_table(spark, source, "vital_changes")
    once = changes.merge_vital_changes(vitals, feed).cache()
    assert same_multiset(rows(once), rows(changes.merge_vital_changes(once, feed)))
    once.unpersist()


def test_incremental_from_the_beginning_equals_a_full_load(spark, source):
    patients, feed = changes._patients(spark, source)
    no_deletes = feed.where("op <> 'D'")
    incremental, _ = changes.incremental_patient_load(patients, no_deletes, "1900-01-01 00:00:00")
    full = changes.merge_patient_changes(patients, no_deletes)
    assert same_multiset(rows(incremental), rows(full))
    vitals = read_table(spark, source, "vitals")
    vfeed = read_table(spark, source, "vital_changes").where("op <> 'D'")
    inc_v = changes.merge_vital_changes(
        vitals, changes.incremental_vital_rows(vfeed, "1900-01-01 00:00:00"), deletes=False
    )
    assert same_multiset(rows(inc_v), rows(changes.merge_vital_changes(vitals, vfeed)))
