"""Loads, views and the ELT run: reruns, appends, failures and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows, same_multiset
from cohortflow.operators import changes
from cohortflow.plans import elt, ingest, loads, profiles, releases, views
from cohortflow.plans.cohorts import pulse_rate_by_age_group
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.tables import read_table


@pytest.fixture
def tables(spark, odd):
    return loads.select_tables(spark, odd, loads.CLINICAL_TABLES)


def test_replace_twice_never_doubles(spark, tables, tmp_path):
    ds = Dataset(spark, str(tmp_path / "ds"))
    first = loads.replicate_tables(ds, tables)
    second = loads.replicate_tables(ds, tables)
    assert first == second == {n: df.count() for n, df in tables.items()}
    report = rows(loads.reconcile_replica(ds, tables))
    assert all(r[3] == 0 and r[4] == 0 for r in report)


def test_append_k_times_holds_k_copies(spark, tables, tmp_path):
    ds = Dataset(spark, str(tmp_path / "ds"))
    for k in (1, 2, 3):
        report = {r[0]: r for r in rows(loads.append_load(ds, tables))}
        n = tables["vitals"].count()
        assert report["vitals"][1:] == (n * (k - 1), n, n * k)
    copy = ds.read("vitals")
    src = tables["vitals"]
    assert copy.exceptAll(src.unionAll(src).unionAll(src)).count() == 0


def test_run_elt_twice_gives_the_same_view(spark, odd, tmp_path):
    ds = Dataset(spark, str(tmp_path / "ds"))
    loaded, first = elt.run_elt(spark, odd, ds)
    _, second = elt.run_elt(spark, odd, ds)
    expected = rows(pulse_rate_by_age_group(read_table(spark, odd, "patients"), read_table(spark, odd, "vitals")))
    assert rows(first) == rows(second) == expected
    assert loaded == {"patients": read_table(spark, odd, "patients").count(), "vitals": read_table(spark, odd, "vitals").count()}


def test_failed_run_keeps_previous_replica_and_view(spark, odd, tmp_path):
    ds = Dataset(spark, str(tmp_path / "ds"))
    _, view = elt.run_elt(spark, odd, ds)
    before = rows(view)
    with pytest.raises(Exception):
        elt.run_elt(spark, str(tmp_path / "missing-source"), ds)
    assert rows(views.read_view(ds, views.PULSE_VIEW)) == before
    assert ds.read("vitals").count() == read_table(spark, odd, "vitals").count()


def test_view_is_stale_until_refreshed(spark, odd, tmp_path):
    ds = Dataset(spark, str(tmp_path / "ds"))
    patients = read_table(spark, odd, "patients")
    vitals = read_table(spark, odd, "vitals")
    views.refresh_pulse_view(ds, patients, vitals)
    stored = rows(views.read_view(ds, views.PULSE_VIEW))
    fewer = vitals.limit(100)
    assert rows(views.read_view(ds, views.PULSE_VIEW)) == stored
    refreshed = rows(views.refresh_pulse_view(ds, patients, fewer))
    assert refreshed == rows(pulse_rate_by_age_group(patients, fewer)) != stored


def test_sql_transforms_agree_with_the_dataframe_plan(spark, odd, tmp_path):
    ds = Dataset(spark, str(tmp_path / "ds"))
    loads.replicate_tables(ds, loads.select_tables(spark, odd, loads.CLINICAL_TABLES))
    got = rows(elt.sql_transforms(ds, elt.PULSE_BY_AGE_GROUP_STATEMENTS))
    assert got == rows(pulse_rate_by_age_group(ds.read("patients"), ds.read("vitals")))


def test_tables_and_view_are_published_together(spark, sf001, odd, tmp_path, monkeypatch):
    dataset = Dataset(spark, str(tmp_path))
    elt.run_elt(spark, odd, dataset)
    names = ("patients", "vitals", views.PULSE_VIEW)
    before = [dataset.segments(n) for n in names]

    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(elt, "refresh_pulse_view", fail)
    with pytest.raises(RuntimeError):
        elt.run_elt(spark, sf001, dataset)
    tables = {"patients": read_table(spark, sf001, "patients"), "vitals": read_table(spark, sf001, "vitals").withColumn("id", F.raise_error(F.lit("made up for the test")).cast("long"))}
    with pytest.raises(Exception, match="made up"):
        loads.append_load(dataset, tables)
    assert [dataset.segments(n) for n in names] == before


def test_reconcile_counts_empty_tables(spark):
    empty = spark.createDataFrame([], "id long")
    assert tuple(loads.reconcile(empty, empty, "t").first()) == ("t", 0, 0, 0, 0)


def test_late_readings_ignore_daylight_saving(spark):
    # 02:30 on that day doesn't exist in New York, and is an ordinary time without a zone
    vitals = spark.sql("SELECT 1L id, 'P1' patient_id, TIMESTAMP_NTZ'2024-03-10 02:30:00' recorded_at, TIMESTAMP_NTZ'2024-03-11 03:00:00' created_at")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.lag_seconds for r in profiles.late_readings(vitals).collect()] == [24 * 3600 + 1800]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.fixture
def feeds(spark, odd):
    return {t: read_table(spark, odd, f) for t, f in loads.CHANGE_TABLES.items()}


def test_unfinished_loads_are_applied_once(spark, odd, tables, feeds, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    runs = read_table(spark, odd, "load_runs")
    loads.start_from_finished_loads(dataset, tables, runs, feeds)
    stored = changes.ChangedTable(dataset, "vitals")
    before = stored.read().count()
    assert loads.restartable_load(dataset, runs, feeds).count() > 0
    merged = changes.merge_vital_changes(tables["vitals"], feeds["vitals"])
    assert same_multiset(rows(stored.read()), rows(merged))
    assert before > 0
    register = changes.merge_patient_changes(tables["patients"], feeds["patients"])
    assert same_multiset(rows(changes.ChangedTable(dataset, "patients").read()), rows(register))
    versions = dataset.segments("vitals_with_changes")
    assert loads.restartable_load(dataset, runs, feeds).count() == 0
    assert dataset.segments("vitals_with_changes") == versions


def test_a_stopped_catch_up_leaves_every_load_open(spark, odd, tables, feeds, tmp_path, monkeypatch):
    dataset = Dataset(spark, str(tmp_path))
    runs = read_table(spark, odd, "load_runs")
    loads.start_from_finished_loads(dataset, tables, runs, feeds)
    before = dataset.segments("vitals_with_changes")

    def fail(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(elt, "refresh_view", fail)
        with pytest.raises(RuntimeError):
            elt.incremental_elt(dataset, runs, feeds)
    assert dataset.segments("vitals_with_changes") == before and not dataset.exists("load_runs")
    first = rows(elt.incremental_elt(dataset, runs, feeds))
    assert rows(elt.incremental_elt(dataset, runs, feeds)) == first


def test_the_next_load_starts_from_the_stored_mark(spark, tables, feeds, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    feed = feeds["vitals"]
    early = feed.where("changed_at < '2024-11-01'")
    changes.load_since_mark(dataset, "vitals", tables["vitals"], early)
    newest = early.where("op <> 'D'").agg(F.max("changed_at")).first()[0]
    assert changes.load_mark(dataset, "vitals") == newest
    # changes from before the mark are not read again
    got = changes.load_since_mark(dataset, "vitals", tables["vitals"], feed.where(F.col("changed_at") >= F.lit(newest).cast("timestamp_ntz")))
    once = changes.merge_vital_changes(tables["vitals"], changes.incremental_vital_rows(feed, changes.DEFAULT_MARK), deletes=False)
    assert same_multiset(rows(got), rows(once))


def test_a_failing_statement_keeps_all_stored_results(spark, tables, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    loads.replicate_tables(dataset, tables)
    spark.range(3).createOrReplaceTempView("patients")
    elt.store_sql_results(dataset, {"n": "SELECT count(*) AS n FROM vitals"})
    with pytest.raises(Exception):
        elt.store_sql_results(dataset, {"n": "SELECT 0L AS n", "m": "SELECT no_such_column FROM n"})
    assert rows(elt.store_sql_results(dataset, {"m": "SELECT n + 1 AS m FROM n"})) == [(tables["vitals"].count() + 1,)]
    assert spark.table("patients").count() == 3  # the caller's own view


def test_landed_files_load_once(spark, odd, tables, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    dataset.write("vitals", tables["vitals"])
    drops = read_table(spark, odd, "vitals_drops")
    first = rows(ingest.load_landed_files(dataset, drops, tables["patients"]))
    loaded = sum(r[-1] for r in first)
    assert loaded > 0 and dataset.read("vitals").count() == tables["vitals"].count() + loaded
    again = rows(ingest.load_landed_files(dataset, drops, tables["patients"]))
    assert sum(r[-1] for r in again) == 0 and [r[:5] for r in sorted(again)] == [r[:5] for r in sorted(first)]
    assert dataset.read("vitals").count() == tables["vitals"].count() + loaded


def test_pseudonyms_follow_the_secret(spark, tables):
    def subjects(secret):
        return {r[0] for r in releases.deidentified_vitals(tables["patients"], tables["vitals"], secret).select("subject").distinct().collect()}

    # made-up secrets
    one = subjects("one")
    assert one == subjects("one") and not one & subjects("two")
    known = tables["vitals"].join(tables["patients"], "patient_id", "left_semi")
    assert len(one) == known.select("patient_id").distinct().count()


def test_formats_are_compared_in_one_shuffle(spark, tmp_path):
    rows_twice = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, " b ")], "id long, name string")
    report = loads.copy_formats(rows_twice, str(tmp_path))
    assert rows(report) == [(f, 4, True) for f in ("parquet", "orc", "csv", "json")]
    assert report._jdf.queryExecution().sparkPlan().toString().count("Union") == 1
    assert rows(loads.copy_formats(rows_twice.limit(0), str(tmp_path / "none"))) == [(f, 0, True) for f in ("parquet", "orc", "csv", "json")]


def test_formats_are_compared_without_moving_rows(spark, tmp_path):
    table = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    plan = loads.copy_formats(table, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    assert plan.count("FileScan") == 4  # each copy once, and the table itself not again


def test_changed_copies_are_found(spark, tmp_path, monkeypatch):
    rows_of = lambda *found: spark.createDataFrame(found, "id long, low int, high int")
    table = rows_of((1, 5, None), (1, 5, None), (2, 7, 8), (None, None, None))
    # made-up damage: a value in the wrong column, another row repeated, a row lost, and other order only
    copies = {
        "parquet": rows_of((1, None, 5), (1, 5, None), (2, 7, 8), (None, None, None)),
        "orc": rows_of((1, 5, None), (2, 7, 8), (2, 7, 8), (None, None, None)),
        "csv": rows_of((1, 5, None), (1, 5, None), (2, 7, 8)),
        "json": rows_of((None, None, None), (2, 7, 8), (1, 5, None), (1, 5, None)),
    }
    monkeypatch.setattr(loads, "read_format", lambda spark, fmt, path, schema: copies[fmt])
    assert rows(loads.copy_formats(table, str(tmp_path))) == [("parquet", 4, False), ("orc", 4, False), ("csv", 3, False), ("json", 4, True)]
