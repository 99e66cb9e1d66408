"""Batch queries compared with DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from conftest import duck, rows, same_multiset
from cohortflow.operators import changes, dedupe, identity, integrity, lookups, plausibility, surrogate
from cohortflow.plans import cohorts, dashboards, elt, ingest, loads, profiles, releases, undeclared, views
from cohortflow.sources.tables import read_table

ALL_TABLES = ("patients", "vitals", "patient_changes", "vital_changes", "load_runs", "column_specs", "vitals_drops")

CASES = [
    ("pulse_rate_by_age_group", cohorts.pulse_rate_by_age_group_job, cohorts.PULSE_RATE_BY_AGE_GROUP_SQL),
    ("vitals_by_age_group", cohorts.vitals_by_age_group_job, cohorts.VITALS_BY_AGE_GROUP_SQL),
    ("monthly", cohorts.monthly_vitals_by_age_group_job, cohorts.MONTHLY_VITALS_BY_AGE_GROUP_SQL),
    ("daily", cohorts.daily_readings_by_age_group_job, cohorts.DAILY_READINGS_BY_AGE_GROUP_SQL),
    ("gender", cohorts.vitals_by_gender_and_age_group_job, cohorts.VITALS_BY_GENDER_AND_AGE_GROUP_SQL),
    ("state", cohorts.vitals_by_state_job, cohorts.VITALS_BY_STATE_SQL),
    ("pulse_quantiles", cohorts.pulse_quantiles_by_age_group_job, cohorts.PULSE_QUANTILES_BY_AGE_GROUP_SQL),
    ("patients_by_age_group", cohorts.patients_by_age_group_job, cohorts.PATIENTS_BY_AGE_GROUP_SQL),
    ("readings_per_patient", profiles.readings_per_patient_job, profiles.READINGS_PER_PATIENT_SQL),
    ("top_patients", profiles.top_patients_by_readings_job, profiles.TOP_PATIENTS_BY_READINGS_SQL),
    ("latest_vitals", profiles.latest_vitals_per_patient_job, profiles.LATEST_VITALS_PER_PATIENT_SQL),
    ("late_readings", profiles.late_readings_job, profiles.LATE_READINGS_SQL),
    ("pulse_trend", profiles.pulse_trend_per_patient_job, profiles.PULSE_TREND_PER_PATIENT_SQL),
    ("orphans", integrity.orphan_readings_job, integrity.ORPHAN_READINGS_SQL),
    ("without_readings", integrity.patients_without_readings_job, integrity.PATIENTS_WITHOUT_READINGS_SQL),
    ("dedupe", dedupe.dedupe_vitals_job, dedupe.DEDUPE_VITALS_SQL),
    ("patient_age_groups", cohorts.patient_age_groups_job, cohorts.PATIENT_AGE_GROUPS_SQL),
    ("vitals_by_age", views.vitals_by_age_job, cohorts.VITALS_BY_AGE_SQL),
    ("vitals_view", views.vitals_by_age_group_view_job, cohorts.VITALS_BY_AGE_GROUP_SQL),
    ("export_json", views.export_view_json_job, cohorts.VITALS_BY_AGE_GROUP_SQL),
    ("refresh_view", views.refresh_pulse_view_job, cohorts.PULSE_RATE_BY_AGE_GROUP_SQL),
    ("run_elt", elt.run_elt_job, cohorts.PULSE_RATE_BY_AGE_GROUP_SQL),
    ("null_violations", integrity.null_violations_job, integrity.NULL_VIOLATIONS_SQL),
    ("duplicate_keys", integrity.duplicate_keys_job, integrity.DUPLICATE_KEYS_SQL),
    ("type_violations", integrity.type_violations_job, integrity.TYPE_VIOLATIONS_SQL),
    ("patients_by_key", lookups.patients_by_key_job, lookups.PATIENTS_BY_KEY_SQL),
    ("patients_by_name", lookups.patients_by_name_job, lookups.PATIENTS_BY_NAME_SQL),
    ("vitals_for_patient", lookups.vitals_for_patient_job, lookups.VITALS_FOR_PATIENT_SQL),
    ("vitals_in_time_range", lookups.vitals_in_time_range_job, lookups.VITALS_IN_TIME_RANGE_SQL),
    ("modified_between", lookups.patients_modified_between_job, lookups.PATIENTS_MODIFIED_BETWEEN_SQL),
    ("by_month", lookups.partition_vitals_by_month_job, lookups.PARTITION_VITALS_BY_MONTH_SQL),
    ("merge_vital_changes", changes.merge_vital_changes_job, changes.MERGE_VITAL_CHANGES_SQL),
    ("incremental_vitals", changes.incremental_vitals_load_job, changes.INCREMENTAL_VITALS_LOAD_SQL),
    ("incremental_patients", changes.incremental_patient_load_job, changes.INCREMENTAL_PATIENT_LOAD_SQL),
    ("audit_update", changes.update_patients_with_audit_job, changes.UPDATE_PATIENTS_WITH_AUDIT_SQL),
    ("replay", changes.replay_change_batches_job, changes.REPLAY_CHANGE_BATCHES_SQL),
    ("insert_patients", surrogate.insert_patients_job, surrogate.INSERT_PATIENTS_SQL),
    ("load_retry_report", loads.load_retry_report_job, loads.LOAD_RETRY_REPORT_SQL),
    ("validate_and_load", integrity.validate_and_load_job, integrity.VALIDATE_AND_LOAD_SQL),
    ("replicate_tables", loads.replicate_tables_job, loads.REPLICATE_TABLES_SQL),
    ("append_load", loads.append_load_job, loads.APPEND_LOAD_SQL),
    ("load_report", loads.load_report_job, loads.LOAD_REPORT_SQL),
    ("reconcile_replica", loads.reconcile_replica_job, loads.RECONCILE_REPLICA_SQL),
    ("copy_formats", loads.copy_formats_job, loads.COPY_FORMATS_SQL),
    ("implausible", plausibility.implausible_readings_job, plausibility.IMPLAUSIBLE_READINGS_SQL),
    ("next_load_marks", loads.next_load_marks_job, loads.NEXT_LOAD_MARKS_SQL),
    ("trend_alerts", profiles.vitals_trend_alerts_job, profiles.VITALS_TREND_ALERTS_SQL),
    ("patient_version", releases.vitals_with_patient_version_job, releases.VITALS_WITH_PATIENT_VERSION_SQL),
    ("deidentified", lambda *at: releases.deidentified_vitals_job(*at).drop("subject"), releases.DEIDENTIFIED_VITALS_SQL),
    ("store_sql_results", elt.store_sql_results_job, cohorts.PULSE_RATE_BY_AGE_GROUP_SQL),
    ("incremental_elt", elt.incremental_elt_job, elt.INCREMENTAL_ELT_SQL),
    ("merge_duplicates", identity.merge_duplicate_patients_job, identity.MERGE_DUPLICATE_PATIENTS_SQL),
    ("load_landed_files", ingest.load_landed_files_job, ingest.LOAD_LANDED_FILES_SQL),
    ("dashboard_cube", dashboards.dashboard_cube_job, dashboards.DASHBOARD_CUBE_SQL),
    ("undeclared_fields", undeclared.recover_undeclared_fields_job, undeclared.RECOVER_UNDECLARED_FIELDS_SQL),
    ("restartable_load", loads.restartable_load_job, loads.RESTARTABLE_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, name, job, sql):
    source = f"{data_dir}/{folder}"
    got = rows(job(spark, source))
    expected = duck(source, ALL_TABLES).sql(sql).fetchall()
    assert len(got) == len(expected)
    assert same_multiset(got, expected)


def test_flagship_order_is_youngest_first(spark, sf001):
    labels = [r[0] for r in rows(cohorts.pulse_rate_by_age_group_job(spark, sf001))]
    order = ["0-17", "18-34", "35-49", "50-64", "65+"]
    assert labels == [x for x in order if x in labels]


def test_flagship_on_handmade_rows(spark):
    # made-up register and readings: a key held by two ids, a repeated
    # reading, NULL pulses, a case variant key and a leap-day birth
    patients = spark.createDataFrame(
        [
            (1, "P1", "1960-02-29"),
            (2, "P2", "2010-05-05"),
            (3, "P2", "1990-01-01"),
            (4, "P4", None),
        ],
        "id long, patient_id string, date_of_birth string",
    ).selectExpr("id", "patient_id", "cast(date_of_birth as date) as date_of_birth")
    vitals = spark.createDataFrame(
        [(10, "P1", 80), (10, "P1", 80), (11, "P1", None), (12, "P2", 71), (13, "p2", 99), (14, "P4", 60)],
        "id long, patient_id string, pulse_rate int",
    )
    got = rows(cohorts.pulse_rate_by_age_group(patients, vitals, "2025-02-28"))
    assert got == [
        ("0-17", 1, 1, 71.0),
        ("35-49", 1, 1, 71.0),
        ("50-64", 3, 1, 80.0),
        ("65+", 1, 1, 60.0),
    ]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = cohorts.pulse_rate_by_age_group(
        read_table(spark, sf001, "patients"), read_table(spark, sf001, "vitals")
    )._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<patient_id:string,pulse_rate:int>" in plan
    assert "ReadSchema: struct<patient_id:string,date_of_birth:date>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_unique_patients_within_bounds(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    approx = {r[0]: r for r in rows(cohorts.approx_unique_patients_by_age_group_job(spark, source))}
    exact = {r[0]: r for r in rows(cohorts.pulse_rate_by_age_group_job(spark, source))}
    assert approx.keys() == exact.keys()
    for group, (_, readings, estimate) in approx.items():
        true = exact[group][2]
        assert readings == exact[group][1]
        assert abs(estimate - true) <= 0.05 * true
        if true < 100:
            assert estimate == true


def test_infer_table_schema_matches_catalog(spark, sf001):
    con = duck(sf001, loads.SOURCE_TABLES)
    assert same_multiset(rows(loads.infer_table_schema_job(spark, sf001)), con.sql(loads.INFER_TABLE_SCHEMA_SQL).fetchall())


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    con = duck(sf001, ALL_TABLES)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job, sql in [
            (profiles.late_readings_job, profiles.LATE_READINGS_SQL),
            (lookups.vitals_in_time_range_job, lookups.VITALS_IN_TIME_RANGE_SQL),
            (lookups.patients_modified_between_job, lookups.PATIENTS_MODIFIED_BETWEEN_SQL),
            (loads.load_retry_report_job, loads.LOAD_RETRY_REPORT_SQL),
            (cohorts.daily_readings_by_age_group_job, cohorts.DAILY_READINGS_BY_AGE_GROUP_SQL),
        ]:
            assert same_multiset(rows(job(spark, sf001)), con.sql(sql).fetchall()), job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_group_counts_sum_to_the_join(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    patients = read_table(spark, source, "patients")
    vitals = read_table(spark, source, "vitals")
    pairs = patients.join(vitals, "patient_id").count()
    for build in (cohorts.pulse_rate_by_age_group, cohorts.vitals_by_state, cohorts.vitals_by_gender_and_age_group):
        summary = build(patients, vitals)
        assert summary.agg({"total_readings": "sum"}).first()[0] == pairs
    assert cohorts.vitals_by_age(patients, vitals).count() == pairs
