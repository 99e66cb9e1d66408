"""Removal of exactly repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.tables import read_table


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of every row; NULLs compare equal, differing rows are all kept.

    The hash aggregate over all columns combines copies map-side, and rows of
    one hot patient spread over partitions by their other column values.
    """
    return df.distinct()


def dedupe_vitals_job(spark: SparkSession, source: str) -> DataFrame:
    return distinct_rows(read_table(spark, source, "vitals"))


# DuckDB statement for the distinct readings, over view ``vitals``.
DEDUPE_VITALS_SQL = "SELECT DISTINCT * FROM vitals"
