"""Relational database tables as sources and sinks, over Spark's JDBC data source.

Reads are split across tasks by ranges of a numeric key. Spark's own
``partitionColumn`` option drops rows whose key is NULL only when no
partition asks for them, so the ranges are passed as explicit predicates:
the first range is open below and also takes NULL keys, the last is open
above, and every row falls in exactly one range whatever the key values.
Timestamps are read without a zone so microseconds and wall-clock values
survive the round trip.

Writes go to a staging table first; only a complete load is renamed to the
target name, so a failed write never leaves a partly filled target visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``partitions`` covering ranges.

    The ranges are ``[lower + i*step, lower + (i+1)*step)``; the first also
    takes everything below and NULL, the last everything above.
    """
    partitions = max(1, partitions)
    if partitions == 1 or upper <= lower:
        return ["1 = 1"]
    step = max(1, -(-(upper - lower) // partitions))
    bounds = [lower + i * step for i in range(1, partitions) if lower + i * step < upper]
    clauses = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        clauses.append(f"{column} >= {lo} AND {column} < {hi}")
    clauses.append(f"{column} >= {bounds[-1]}")
    return clauses


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Least and greatest key, asked of the database in one small query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return (row["lo"] or 0, row["hi"] or 0)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    partitions: int,
    properties: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a whole table in parallel, one task per key range.

    With ``schema``, columns are cast to the declared types (the database may
    report, for example, ``integer`` ids that the dataset keeps as bigint).
    """
    props = {"preferTimestampNTZ": "true", "fetchsize": "10000", **(properties or {})}
    lower, upper = key_bounds(spark, url, table, split_column, props)
    predicates = range_predicates(split_column, lower, upper + 1, partitions)
    df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def column_types(schema: T.StructType, keys: Sequence[str] = ()) -> str:
    """``createTableColumnTypes`` declaring the key columns as bounded text.

    Only key columns are declared, so they can be indexed and compared;
    other text columns keep the database's unbounded default.
    """
    declared = [f"{f.name} VARCHAR(255)" for f in schema.fields if f.name in keys and isinstance(f.dataType, T.StringType)]
    return ", ".join(declared)


def jdbc_sink(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    keys: Sequence[str] = (),
    batch_size: int = 10000,
) -> str:
    """Create a new staging table, fill it from ``df`` and return its name.

    Each call stages into a table of its own (``<table>_staging_<run>``), so
    nothing another run wrote is touched. Publishing the staging table under
    the target name is one statement the caller runs in the database
    (``ALTER TABLE ... RENAME``) after the load has succeeded; until then
    readers keep the previous target table.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").option("batchsize", batch_size)
    types = column_types(df.schema, keys)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, staging, properties=dict(properties or {}))
    return staging
