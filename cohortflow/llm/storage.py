"""Folders for intermediate tables, and reading and writing them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting that deletes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting for the size of the batches in which Python workers get their rows. By default these may have 64 MB,
#: and both the executor and each worker hold several copies of one.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = str(4 << 20)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder name that the driver and all executors can reach.

    It lies in `spark.checkpoint.dir`; where that is unset, in the context's
    checkpoint folder, else in the warehouse.
    """
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/scratch-{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_cleaned(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, a query's shuffle files go as soon as it ends, not when the driver next collects garbage."""
    return _setting(spark, SHUFFLE_CLEANUP, "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, Python workers get rows in batches of a few megabytes, so that long texts take little memory."""
    return _setting(spark, BATCH_BYTES, SMALL_BATCH)


def stored(df: DataFrame) -> DataFrame:
    """Write a table to a new scratch folder and read it back, which cuts its lineage.

    The files outlive a lost executor, so later steps never recompute it. What was
    shuffled for them isn't needed again and is deleted at once.
    """
    path = scratch_folder(df.sparkSession)
    with shuffles_cleaned(df.sparkSession), small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")
