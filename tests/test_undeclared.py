"""Undeclared fields of landed readings, kept and read again later."""

from __future__ import annotations

from cohortflow.plans.undeclared import EXTRA, extra_fields, fill_column, read_extra_fields
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.tables import SCHEMAS
from conftest import rows


def test_a_column_declared_later_is_filled(spark, tmp_path):
    # made-up landed lines
    head = '"patient_id": "P1", "recorded_at": "2024-07-08T11:56:38"'
    lines = [
        ("a.jsonl", 1, '{"id": 1, %s, "spo2": 97.5, "note": " Ünï \\"x\\" ", "gone": null, "empty": "", "nested": {"a": [1]}}' % head),
        ("a.jsonl", 2, '{"id": 2, %s, "spo2": "high", "it\'s": true}' % head),
        ("a.jsonl", 3, '{"id": 3, %s}' % head),
        ("b.csv", 1, "id,patient_id,recorded_at,spo2, ward "),
        ("b.csv", 2, "1,P1,2024-07-08 11:56:38,98.5,"),
        ("b.csv", 3, "4,P1,2024-07-08 11:56:38,, East "),
        ("b.csv", 4, "not an id,P1,2024-07-08 11:56:38,1,2"),
    ]
    drops = spark.createDataFrame([(i, f, n, x) for i, (f, n, x) in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    drops = drops.selectExpr("*", "TIMESTAMP_NTZ'2024-07-09 00:00:00' AS received_at")
    dataset = Dataset(spark, str(tmp_path))
    dataset.write(EXTRA, extra_fields(drops, ["id", "patient_id", "recorded_at"]))
    stored = dataset.read(EXTRA)
    found = {(r.id, r.line_no, r.field): r.value for r in read_extra_fields(stored).collect()}
    assert found == {
        (1, 1, "spo2"): "97.5", (1, 1, "note"): ' Ünï "x" ', (1, 1, "empty"): "", (1, 1, "nested"): '{"a":[1]}',
        (2, 2, "spo2"): "high", (2, 2, "it's"): "true", (1, 2, "spo2"): "98.5", (4, 3, "ward"): " East ",
    }
    readings = spark.range(1, 5)
    filled = fill_column(readings, stored, "spo2", "decimal(5,2)")
    assert [(r[0], r[1] and float(r[1])) for r in sorted(rows(filled))] == [(1, 98.5), (2, None), (3, None), (4, None)]
    assert sorted(rows(fill_column(readings, stored, "it's", "boolean")))[1] == (2, True)


def test_headers_are_split_once_per_file(spark):
    """The join that brings the header to each line must only look names up, and first those without a column."""
    plan = extra_fields(spark.createDataFrame([("a.csv", 1, "id")], "file_name string, line_no int, line string").selectExpr("*", "TIMESTAMP_NTZ'2024-07-09' AS received_at"), ["id"])
    (join,) = [line for line in plan._jdf.queryExecution().optimizedPlan().toString().splitlines() if " Join " in line or line.startswith("Join ")]
    assert "\ufeff" not in join
    assert join.index("size(filter(") < join.index("try_cast(")


def test_lines_without_a_usable_shape_bring_no_fields(spark):
    # made-up lines: null and broken texts, other files, a later delivery, missing header names and repeated lines
    good = '{"id": 1, "patient_id": "P1", "recorded_at": "2024-07-08 11:56:38", "x": 1, "x": 2}'
    lines = [("a.jsonl", i, text, 9) for i, text in enumerate([None, "", "[1]", "5", '"x"', "{", '[{"x": 1}]', '{"x": 1}', good, good])]
    lines += [("a.jsonl", 20, good, 10), ("b.csv", 1, None, 9), ("b.csv", 2, "1,P1", 9), ("other", 1, good, 9), ("c.csv", 1, "\ufeffid,patient_id,recorded_at,x,x\r", 9)]
    lines += [("c.csv", 2, "2,P1,2024-07-08 11:56:38,,b\r", 9), ("c.csv", 3, "2,P1,2024-07-08 11:56:38,a", 9), ("c.csv", 4, None, 9)]
    drops = spark.createDataFrame(lines, "file_name string, line_no int, line string, day int")
    drops = drops.selectExpr("0L AS line_id", "file_name", "make_timestamp_ntz(2024, 7, day, 0, 0, 0) AS received_at", "line_no", "line")
    found = sorted(rows(read_extra_fields(extra_fields(drops, ["id", "patient_id", "recorded_at"]))))
    assert found == [("a.jsonl", 8, 1, "x", "1"), ("a.jsonl", 9, 1, "x", "1"), ("c.csv", 2, 2, "x", "b")]
    assert rows(extra_fields(spark.createDataFrame([], SCHEMAS["vitals_drops"]), [])) == []
