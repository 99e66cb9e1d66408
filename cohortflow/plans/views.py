"""Materialized views: stored query results that stay fixed until refreshed.

A view is a dataset table plus the function that computes it. Refreshing
writes a new version and only then makes it current, so readers keep seeing
the previous result until the new one is complete. Stored files do not keep
row order, so reading a view re-applies the view's order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.age import group_rank
from cohortflow.plans.cohorts import pulse_rate_by_age_group, vitals_by_age, vitals_by_age_group
from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.tables import read_table

PULSE_VIEW = "mv_pulse_rate_by_age_group"
VITALS_VIEW = "mv_vitals_by_age_group"

# How each view is ordered when read back.
VIEW_ORDER: dict[str, Callable[[DataFrame], DataFrame]] = {
    PULSE_VIEW: lambda df: df.orderBy(group_rank("age_group")),
    VITALS_VIEW: lambda df: df.orderBy(group_rank("age_group")),
}


def materialize_view(dataset: Dataset, name: str, result: DataFrame) -> str:
    """Store ``result`` as the new content of view ``name``."""
    return dataset.write(name, result)


def drop_view(dataset: Dataset, name: str) -> None:
    """Remove view ``name`` from readers; no error when it does not exist."""
    dataset.drop(name)


def read_view(dataset: Dataset, name: str) -> DataFrame:
    stored = dataset.read(name)
    return VIEW_ORDER.get(name, lambda df: df)(stored)


def refresh_view(dataset: Dataset, name: str, result: DataFrame) -> DataFrame:
    """Recompute view ``name`` in full and return it as read back."""
    materialize_view(dataset, name, result)
    return read_view(dataset, name)


def refresh_pulse_view(
    dataset: Dataset, patients: DataFrame, vitals: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    return refresh_view(dataset, PULSE_VIEW, pulse_rate_by_age_group(patients, vitals, as_of))


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines with NULL fields kept; return it read back.

    Every row becomes one object with every column as a key (``null`` when
    NULL) and numbers as JSON numbers; reading back uses the frame's schema.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


# Jobs -------------------------------------------------------------------------------


def refresh_pulse_view_job(spark: SparkSession, source: str) -> DataFrame:
    """Store a fresh result of the pulse view and return it; readers keep the old one until then."""
    patients = read_table(spark, source, "patients")
    vitals = read_table(spark, source, "vitals")
    dataset = Dataset(spark, new_run_root(spark, "refresh_pulse_view"))
    return refresh_pulse_view(dataset, patients, vitals)


def vitals_by_age_group_view_job(spark: SparkSession, source: str) -> DataFrame:
    patients = read_table(spark, source, "patients")
    vitals = read_table(spark, source, "vitals")
    dataset = Dataset(spark, new_run_root(spark, "vitals_by_age_group"))
    return refresh_view(dataset, VITALS_VIEW, vitals_by_age_group(patients, vitals))


def export_view_json_job(spark: SparkSession, source: str) -> DataFrame:
    patients = read_table(spark, source, "patients")
    vitals = read_table(spark, source, "vitals")
    root = new_run_root(spark, "export_view_json")
    exported = export_json(vitals_by_age_group(patients, vitals), f"{root}/vitals_by_age_group")
    return exported.orderBy(group_rank("age_group"))


def vitals_by_age_job(spark: SparkSession, source: str) -> DataFrame:
    """Write the per-reading age table to a dataset and return it."""
    patients = read_table(spark, source, "patients")
    vitals = read_table(spark, source, "vitals")
    dataset = Dataset(spark, new_run_root(spark, "vitals_by_age"))
    dataset.write("vitals_by_age", vitals_by_age(patients, vitals))
    return dataset.read("vitals_by_age")
