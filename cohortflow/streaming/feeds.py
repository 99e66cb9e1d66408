"""Streaming jobs over change feeds and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.operators.changes import ChangedTable
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.landed import parse_landed
from cohortflow.sources.tables import SCHEMAS
from cohortflow.streaming.common import EpochLog, read_arrivals, run_until_caught_up


def _upsert_stream(spark, arrivals, feed, table, rows, root, checkpoint, files_per_batch) -> DataFrame:
    stored = ChangedTable(Dataset(spark, root), table)
    if not stored.exists():
        stored.start(rows)
    stream = read_arrivals(spark, arrivals, SCHEMAS[feed], files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(lambda batch, _: stored.apply(batch)), checkpoint)
    return stored.read()


def patient_changes_upsert_stream(
    spark: SparkSession,
    arrivals: str,
    patients: DataFrame,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the register feed into the dataset at ``root`` as it arrives; return the current register.

    ``patients`` is the first copy, used while the dataset has none. Every
    micro-batch is merged into the stored table; an older change that arrives
    late, even after a delete, has no effect, nor has a batch that is replayed
    after a crash. A micro-batch rewrites the parts of the table that hold changed
    ids, so take as many files per batch as the wanted delay allows.
    """
    return _upsert_stream(spark, arrivals, "patient_changes", "patients", patients, root, checkpoint, files_per_batch)


def vital_changes_upsert_stream(
    spark: SparkSession,
    arrivals: str,
    vitals: DataFrame,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge reading corrections as they arrive, like the register feed; return the current readings."""
    return _upsert_stream(spark, arrivals, "vital_changes", "vitals", vitals, root, checkpoint, files_per_batch)


DELIVERED = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("received_at", T.TimestampNTZType())]
)


def vital_files_stream(
    spark: SparkSession,
    arrivals: str,
    out_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse landed lines as they arrive; skip files delivered before.

    Each micro-batch drops the lines of file names already delivered in an
    earlier batch (a table of delivered names, one row per file), keeps each
    remaining file's earliest delivery and parses it. Readings go to
    ``accepted_lines``, bad lines with their reason to ``rejected_lines``, both
    under the batch id. Returns the lines of both with their outcome.
    """
    logs = {outcome: EpochLog(spark, f"{out_root}/{outcome}_lines") for outcome in ("accepted", "rejected")}
    seen_log = EpochLog(spark, f"{out_root}/delivered_files")

    def apply(batch: DataFrame, epoch: int) -> None:
        if all(log.committed(epoch) is not None for log in (*logs.values(), seen_log)):
            return
        seen = seen_log.read(DELIVERED, before=epoch).select("file_name")
        fresh = batch.join(seen, "file_name", "left_anti")
        # all three outputs read the batch: keep what they need
        fresh, parsed = fresh.persist(), parse_landed(fresh).persist()
        try:
            for outcome, log in logs.items():
                log.write(epoch, parsed.where(F.col("outcome") == outcome))
            first = fresh.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
            seen_log.write(epoch, first)
        finally:
            parsed.unpersist()
            fresh.unpersist()

    stream = read_arrivals(spark, arrivals, SCHEMAS["vitals_drops"], files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(apply), checkpoint)
    schema = parse_landed(spark.createDataFrame([], SCHEMAS["vitals_drops"])).schema
    return logs["accepted"].read(schema).unionByName(logs["rejected"].read(schema))
