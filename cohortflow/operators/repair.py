"""Bringing a replica back in line with its source where they differ, and only there.

Both sides are first summed up part by part, in a way that doesn't depend on the
order of rows. Only parts whose sums differ are compared row by row and rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.dataset import Dataset
from cohortflow.sources.partitioned import PartitionedTable
from cohortflow.sources.tables import SCHEMAS

REPORT = "replica_differences"


def row_hash(columns: list[str]) -> Column:
    """A hash of all values of a row; which of them are null counts too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def checksums(rows: DataFrame, part: Column) -> DataFrame:
    """Number of rows and sum of their hashes for each part."""
    hashed = rows.select(part, row_hash(rows.columns).cast("decimal(38,0)").alias("hash"))
    return hashed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum("hash").alias("checksum"))


def differing_parts(source: DataFrame, replica: PartitionedTable) -> list[int]:
    """Parts in which source and replica don't hold the same rows."""
    part = replica.part()
    theirs = checksums(source.select(*replica.schema.names), part).toDF("part", "source_rows", "source_checksum")
    both = checksums(replica.read(), part).join(theirs, "part", "full_outer")
    same = F.col("rows").eqNullSafe(F.col("source_rows")) & F.col("checksum").eqNullSafe(F.col("source_checksum"))
    return sorted(r.part for r in both.where(~same).select("part").collect())


def differences(source: DataFrame, replica: DataFrame) -> DataFrame:
    """One row per id whose rows differ: id, difference, changed_columns. Both sides hold an id once."""
    columns = [c for c in replica.columns if c != "id"]
    sides = [df.select("id", F.struct(*columns).alias(side)) for df, side in ((source, "s"), (replica, "r"))]
    joined = sides[0].join(sides[1], "id", "full_outer")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in columns]))
    kind = F.when(F.col("r").isNull(), "missing").when(F.col("s").isNull(), "extra").when(F.size(changed) > 0, "changed")
    found = joined.select("id", kind.alias("difference"), F.when(kind == "changed", changed).alias("changed_columns"))
    return found.where("difference IS NOT NULL")


def repair_replica(dataset: Dataset, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Make the replica of each table equal to its source and return what differed.

    ``sources`` maps ``patients`` and ``vitals`` to their rows, one for each id. The
    replicas are tables in parts, see ``replica_of``. Parts without differences stay
    untouched. All repaired tables and the report become visible together, so
    readers see the old replica or the repaired one.
    """
    with dataset.together():
        reports = []
        for name, source in sources.items():
            replica = replica_of(dataset, name)
            parts = differing_parts(source, replica)
            there = source.select(*replica.schema.names).where(replica.part().isin(parts))
            reports.append(differences(there, replica.read(parts)).select(F.lit(name).alias("table_name"), "*"))
            replica.replace(parts, there)
        dataset.write(REPORT, reduce(DataFrame.unionByName, reports))
    return dataset.read(REPORT)


def replica_of(dataset: Dataset, name: str) -> PartitionedTable:
    """The stored replica of ``patients`` or ``vitals``."""
    return PartitionedTable(dataset, f"{name}_replica", SCHEMAS[name])
