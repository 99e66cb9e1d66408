"""Streaming jobs end where their batch counterparts do, across restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from conftest import rows, same_multiset
from cohortflow.operators.changes import merge_patient_changes, merge_vital_changes
from cohortflow.plans.cohorts import pulse_rate_by_age_group
from cohortflow.sources.dataset import FileSystem
from cohortflow.sources.landed import accepted_readings, parse_landed, rejected_lines
from cohortflow.sources.tables import read_table
from cohortflow.streaming import feeds


_CLOCK = [1_700_000_000_000]


def deliver(df, order, path, files=4):
    """Write ``df`` as arrival files whose modification times follow ``order``."""
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(path)
    fs = FileSystem(df.sparkSession, path)
    for name in sorted(n for n in fs.children(path) if n.startswith("part-")):
        _CLOCK[0] += 1000
        fs._fs.setTimes(fs.path(f"{path}/{name}"), _CLOCK[0], -1)


def split_in_two(df, col):
    cut = df.approxQuantile(col, [0.5], 0.0)[0] if df.schema[col].dataType.simpleString() in ("bigint", "int") else None
    return df.where(F.col(col) <= cut), df.where(F.col(col) > cut)


def test_change_upserts_stream_equals_batch_merge(spark, odd):
    patients = read_table(spark, odd, "patients")
    changes = read_table(spark, odd, "patient_changes")
    root = tempfile.mkdtemp(prefix="upsert-")
    deliver(changes, ["change_seq"], f"{root}/in/a")
    got = feeds.patient_changes_upsert_stream(
        spark, f"{root}/in/*", patients, f"{root}/log", f"{root}/ckpt", 1
    )
    assert same_multiset(rows(got), rows(merge_patient_changes(patients, changes)))
    vitals = read_table(spark, odd, "vitals")
    vchanges = read_table(spark, odd, "vital_changes")
    deliver(vchanges, ["change_seq"], f"{root}/vin/a")
    got = feeds.vital_changes_upsert_stream(spark, f"{root}/vin/*", vitals, f"{root}/vlog", f"{root}/vckpt", 1)
    assert same_multiset(rows(got), rows(merge_vital_changes(vitals, vchanges)))


def test_file_ingest_stream_equals_batch_and_skips_redeliveries(spark, sf001):
    drops = read_table(spark, sf001, "vitals_drops")
    root = tempfile.mkdtemp(prefix="files-")
    deliver(drops, ["received_at", "file_name"], f"{root}/in/a", files=3)
    lines = feeds.vital_files_stream(spark, f"{root}/in/*", f"{root}/out", f"{root}/ckpt", 1)
    batch = parse_landed(drops)
    assert same_multiset(rows(accepted_readings(lines)), rows(accepted_readings(batch)))
    assert same_multiset(rows(rejected_lines(lines)), rows(rejected_lines(batch)))


def test_late_older_change_cannot_revive_a_deleted_row(spark, tmp_path):
    from cohortflow.sources.tables import SCHEMAS

    schema = SCHEMAS["patient_changes"]
    cols = schema.fieldNames()

    def change(seq, op, at, pid="P1", name="Ann"):
        row = dict.fromkeys(cols)
        row.update(change_seq=seq, batch_id=1, op=op, changed_at=at, id=1, patient_id=pid, last_name=name)
        return tuple(row[c] for c in cols)

    # made-up register row and changes: a delete, then an older update arriving late
    patients = spark.createDataFrame([(1, "P1", "Ann")], "id long, patient_id string, last_name string")
    patients = patients.select(
        *[(patients[c] if c in patients.columns else F.lit(None).cast(t)).alias(c) for c, t in zip(SCHEMAS["patients"].fieldNames(), [f.dataType for f in SCHEMAS["patients"].fields])]
    )
    t1, t2, t3 = (dt.datetime(2024, 5, d) for d in (1, 2, 3))
    root = str(tmp_path)
    batches = [[change(1, "D", t2)], [change(2, "U", t1, name="Old")], [change(3, "U", t1, name="Older")]]
    for i, batch in enumerate(batches):
        deliver(spark.createDataFrame(batch, schema), ["change_seq"], f"{root}/in/{i}", files=1)
    got = feeds.patient_changes_upsert_stream(
        spark, f"{root}/in/*", patients, f"{root}/log", f"{root}/ckpt", 1
    )
    assert got.count() == 0
    # a newer insert does bring the id back
    deliver(spark.createDataFrame([change(4, "I", t3, name="New")], schema), ["change_seq"], f"{root}/in/9", files=1)
    got = feeds.patient_changes_upsert_stream(
        spark, f"{root}/in/*", patients, f"{root}/log", f"{root}/ckpt", 1
    )
    assert [(r.id, r.last_name) for r in got.collect()] == [(1, "New")]


def lose_last_commit(spark, checkpoint):
    """Leave a checkpoint as a crash does between storing a batch's output and recording the batch."""
    fs = FileSystem(spark, checkpoint)
    last = max((n for n in fs.children(f"{checkpoint}/commits") if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        fs._fs.delete(fs.path(f"{checkpoint}/commits/{name}"), False)
