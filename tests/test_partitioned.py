"""Merges that rewrite only the parts they touch, and loads that continue where they stopped."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import changes
from cohortflow.plans import loads
from cohortflow.sources import partitioned
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.partitioned import PartitionedTable
from cohortflow.sources.tables import SCHEMAS, read_table
from tests.conftest import rows, same_multiset


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(partitioned, "LEAST_IDS", 50)
    monkeypatch.setattr(partitioned, "PARTS", 20)


def files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_a_load_leaves_other_parts_untouched(spark, odd, tmp_path, small_parts):
    vitals, feed = read_table(spark, odd, "vitals"), read_table(spark, odd, "vital_changes")
    dataset = Dataset(spark, str(tmp_path))
    changes.load_since_mark(dataset, "vitals", vitals, feed.limit(0))
    table = PartitionedTable(dataset, "vitals_copy", SCHEMAS["vitals"])
    before, parts = files(table.root), table._index()[1]
    assert len(parts) > 5
    ids = [r.id for r in vitals.select("id").distinct().orderBy("id").limit(3).collect()]
    late = feed.where("op <> 'D'").limit(1).select(*[c for c in feed.columns if c not in ("id", "changed_at")])
    late = late.crossJoin(spark.createDataFrame([(i,) for i in ids], "id long")).withColumn("changed_at", F.lit("2025-02-01").cast("timestamp_ntz"))
    got = changes.load_since_mark(dataset, "vitals", vitals, late)
    assert same_multiset(rows(got), rows(changes.merge_vital_changes(vitals, late, deletes=False)))
    after, now = files(table.root), table._index()[1]
    assert before.items() <= after.items()  # nothing that was there has changed
    assert 1 <= sum(parts[p] != now[p] for p in parts) <= 2 and len(after) - len(before) <= 4


def test_audited_updates_touch_few_parts(spark, odd, tmp_path, small_parts):
    patients, feed = read_table(spark, odd, "patients"), read_table(spark, odd, "patient_changes")
    register = PartitionedTable(Dataset(spark, str(tmp_path)), "register", SCHEMAS["patients"])
    register.start(changes.stored_rows(patients))
    parts = register._index()[1]
    one = feed.where("op = 'U'").join(patients, "id", "left_semi").orderBy("id").limit(1)
    changes.update_register(register, one, "2025-03-01")
    assert sum(parts[p] != f for p, f in register._index()[1].items()) == 1 < len(parts)
    assert same_multiset(rows(register.read()), rows(changes.update_patients_with_audit(patients, one, "2025-03-01")))


def test_parts_can_empty_and_appear(spark, tmp_path, small_parts):
    schema = SCHEMAS["patients"]
    made = spark.createDataFrame([(i, f"P{i}") for i in (1, 2, 70, -3)], "id long, patient_id string")
    made = made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    table = PartitionedTable(Dataset(spark, str(tmp_path)), "t", schema)
    table.start(made.limit(0))
    assert table.read().count() == 0 and table.merge(made.limit(0), lambda stored, new: stored) == []
    table.merge(made, lambda stored, new: new)
    assert sorted(r.id for r in table.read().collect()) == [-3, 1, 2, 70]
    table.merge(made.where("id = 70"), lambda stored, new: stored.where("id <> 70"))
    table.merge(made.where("id = 2"), lambda stored, new: stored.where("id <> 2"))
    assert sorted(r.id for r in table.read().collect()) == [-3, 1]


def test_loads_continue_behind_the_last_group(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "BATCHES_AT_ONCE", 60)
    feeds = {t: read_table(spark, odd, f) for t, f in loads.CHANGE_TABLES.items()}
    tables = {t: read_table(spark, odd, t) for t in feeds}
    runs = read_table(spark, odd, "load_runs").limit(0)
    dataset = Dataset(spark, str(tmp_path))
    loads.start_from_finished_loads(dataset, tables, runs, feeds)
    apply, calls = changes.ChangedTable.apply, []

    def stop_in_second_group(self, batch):
        calls.append(self.name)
        if len(calls) == 4:
            raise RuntimeError("made up for the test")
        apply(self, batch)

    with monkeypatch.context() as patched:
        patched.setattr(changes.ChangedTable, "apply", stop_in_second_group)
        with pytest.raises(RuntimeError):
            loads.restartable_load(dataset, runs, feeds)
    done = dataset.read("load_runs").agg(F.max("batch_id")).first()[0]
    first = feeds["vitals"].where(F.col("batch_id") <= done)
    vitals = changes.ChangedTable(dataset, "vitals")
    assert same_multiset(rows(vitals.read()), rows(changes.merge_vital_changes(tables["vitals"], first)))
    left = loads.restartable_load(dataset, runs, feeds)
    assert left.agg(F.min("batch_id")).first()[0] > done
    assert same_multiset(rows(vitals.read()), rows(changes.merge_vital_changes(tables["vitals"], feeds["vitals"])))


def test_a_replay_continues_behind_the_last_group(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "BATCHES_AT_ONCE", 60)
    patients, feed = read_table(spark, odd, "patients"), read_table(spark, odd, "patient_changes")
    dataset, append, calls = Dataset(spark, str(tmp_path)), Dataset.append, []

    def stop_in_second_group(self, *args, **options):
        calls.append(args[0])
        if len(calls) == 2:
            raise RuntimeError("made up for the test")
        return append(self, *args, **options)

    with monkeypatch.context() as patched:
        patched.setattr(Dataset, "append", stop_in_second_group)
        with pytest.raises(RuntimeError):
            changes.replay_change_batches(dataset, patients, feed)
    saved = {r[0] for r in dataset.read("register_batches").select("batch_id").distinct().collect()}
    assert len(saved) == 60 and max(saved) == sorted(r[0] for r in feed.select("batch_id").distinct().collect())[59]
    whole = changes.replay_change_batches(Dataset(spark, f"{tmp_path}/other"), patients, feed)
    assert same_multiset(rows(changes.replay_change_batches(dataset, patients, feed)), rows(whole))
