"""Landed-file parsing against a plain Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from conftest import rows, same_multiset
from cohortflow.sources.landed import accepted_readings, parse_landed, rejected_lines, schema_drift_report
from cohortflow.sources.tables import read_table

INTS = ("pulse_rate", "respiratory_rate", "blood_pressure_systolic", "blood_pressure_diastolic", "pain_scale")
DECS = ("temperature", "oxygen_saturation", "height", "weight", "bmi")
ORDER = ("temperature", "pulse_rate", "respiratory_rate", "blood_pressure_systolic", "blood_pressure_diastolic",
         "oxygen_saturation", "height", "weight", "bmi", "pain_scale")
TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def to_int(text, lo, hi):
    if not re.fullmatch(r"[+-]?\d+", text):
        return None
    v = int(text)
    return v if lo <= v <= hi else None


def to_dec(text):
    try:
        v = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not v.is_finite():
        return None
    r = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r if abs(r) < 1000 else None


def to_ts(text):
    if not TS.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("T", " "))
    except ValueError:
        return None


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def python_parse(table):
    lines = table.to_pylist()
    first = {}
    for r in lines:
        first[r["file_name"]] = min(first.get(r["file_name"], r["received_at"]), r["received_at"])
    counted = [r for r in lines if r["received_at"] == first[r["file_name"]]]
    headers = {}
    for r in counted:
        if r["file_name"].endswith(".csv") and r["line_no"] == 1:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            headers[r["file_name"]] = [h.strip(" ") for h in text.lstrip("\ufeff").split(",")]
    accepted, rejected = [], {}
    for r in counted:
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text.strip() == "":
            continue
        name = r["file_name"]
        if name.endswith(".csv"):
            if r["line_no"] == 1:
                continue
            names = headers.get(name)
            fields = text.split(",")
            if names is None or len(fields) != len(names):
                rejected[r["line_id"]] = True
                continue
            raw = {}
            for key in ("id", "patient_id", "recorded_at", "device_id", *ORDER):
                raw[key] = fields[names.index(key)] if key in names else None
                if raw[key] == "":
                    raw[key] = None
        elif name.endswith(".jsonl"):
            try:
                obj = json.loads(text)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                rejected[r["line_id"]] = True
                continue
            raw = {k: json_text(obj.get(k)) for k in ("id", "patient_id", "recorded_at", "device_id", *ORDER)}
        else:
            rejected[r["line_id"]] = True
            continue
        ok = raw["id"] is not None and to_int(raw["id"], -(2**63), 2**63 - 1) is not None
        ok = ok and raw["patient_id"] is not None and len(raw["patient_id"]) <= 36
        ok = ok and raw["recorded_at"] is not None and to_ts(raw["recorded_at"]) is not None
        values = {}
        for key in ORDER:
            if raw[key] is None:
                values[key] = None
                continue
            v = to_int(raw[key], -(2**31), 2**31 - 1) if key in INTS else to_dec(raw[key])
            ok = ok and v is not None
            values[key] = v
        if not ok:
            rejected[r["line_id"]] = True
            continue
        accepted.append(
            (name, r["line_no"], int(raw["id"]), raw["patient_id"], to_ts(raw["recorded_at"]), raw["device_id"],
             *[values[k] for k in ORDER])
        )
    return accepted, set(rejected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    drops = read_table(spark, source, "vitals_drops")
    parsed = parse_landed(drops).cache()
    expected_ok, expected_bad = python_parse(pq.read_table(f"{source}/vitals_drops.parquet"))
    assert same_multiset(rows(accepted_readings(parsed)), expected_ok)
    assert {r[0] for r in rows(rejected_lines(parsed))} == expected_bad
    parsed.unpersist()


def test_drift_report_counts_files(spark, sf001):
    drops = read_table(spark, sf001, "vitals_drops")
    report = {r[0]: r for r in rows(schema_drift_report(drops))}
    files = drops.select("file_name").distinct().count()
    assert all(r[1] + r[2] == files for r in report.values())
    assert report["id"][2] == 0 and "device_id" in report and "bmi" in report


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_report_matches_sql(spark, data_dir, folder):
    from conftest import duck
    from cohortflow.sources.landed import SCHEMA_DRIFT_REPORT_SQL

    source = f"{data_dir}/{folder}"
    got = rows(schema_drift_report(read_table(spark, source, "vitals_drops")))
    assert same_multiset(got, duck(source, ["vitals_drops"]).sql(SCHEMA_DRIFT_REPORT_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_sql(spark, data_dir, folder):
    from conftest import duck
    from cohortflow.sources.landed import INGEST_VITAL_FILES_SQL, REJECTED_LINE_IDS_SQL

    source = f"{data_dir}/{folder}"
    parsed = parse_landed(read_table(spark, source, "vitals_drops")).cache()
    con = duck(source, ["vitals_drops"])
    assert same_multiset(rows(accepted_readings(parsed)), con.sql(INGEST_VITAL_FILES_SQL).fetchall())
    rejected = [r[:4] for r in rows(rejected_lines(parsed))]
    assert same_multiset(rejected, con.sql(REJECTED_LINE_IDS_SQL).fetchall())
    parsed.unpersist()


def test_evolved_table_matches_sql(spark, sf001):
    from conftest import duck
    from cohortflow.plans.ingest import evolve_vitals_schema_job
    from cohortflow.sources.landed import EVOLVE_VITALS_SCHEMA_SQL

    got = rows(evolve_vitals_schema_job(spark, sf001))
    expected = duck(sf001, ["vitals", "vitals_drops"]).sql(EVOLVE_VITALS_SCHEMA_SQL).fetchall()
    assert same_multiset(got, expected)
