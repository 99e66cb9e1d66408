"""Salted joins equal plain joins, hot keys included."""

from __future__ import annotations

import pytest

from conftest import rows, same_multiset
from cohortflow.operators.skew import hot_keys, salted_join
from cohortflow.sources.tables import read_table


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, odd, how):
    vitals = read_table(spark, odd, "vitals").select("id", "patient_id", "pulse_rate")
    patients = read_table(spark, odd, "patients").select("patient_id", "date_of_birth")
    hot = hot_keys(vitals, "patient_id", share=0.01)
    assert "P0000000001" in hot
    got = salted_join(vitals, patients, "patient_id", how, share=0.01, salts=5)
    plain = vitals.join(patients, "patient_id", how)
    assert got.columns == plain.columns
    assert same_multiset(rows(got), rows(plain))


def test_hot_key_list_is_bounded(spark):
    # made-up keys: one key holds half of the rows, the others one row each
    df = spark.createDataFrame([("hot",)] * 500 + [(f"k{i}",) for i in range(500)], "k string")
    found = hot_keys(df, "k", share=0.01)
    assert "hot" in found and len(found) <= 100
