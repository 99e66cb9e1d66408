"""Stored tables of which a merge rewrites only the parts that it changes.

Rows are dealt into parts by ranges of their id. New readings and recent
corrections lie close together, so a daily load touches a few parts, and all
other files stay as they are. Each merge writes its parts to a folder of its own;
a small dataset table names the folder that holds each part. Readers follow that
table, so they see the state before a merge or after it, and a merge that fails
leaves the old one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.sources.dataset import Dataset

#: How many parts a table starts with at most, and how many ids a part spans at least.
PARTS, LEAST_IDS = 1000, 5_000
INDEX_SCHEMA = "part long, folder string, width long"


def _part(width: int) -> Column:
    return F.coalesce(F.floor(F.col("id") / width), F.lit(-1)).alias("part")


class PartitionedTable:
    """A table of a dataset, kept in parts by its ``id``."""

    def __init__(self, dataset: Dataset, name: str, schema: T.StructType):
        self.dataset, self.name, self.schema = dataset, name, schema
        self.root = f"{dataset.root}/{name}.parts"

    def exists(self) -> bool:
        return self.dataset.exists(self.name)

    def _index(self) -> tuple[int, dict[int, str]]:
        """Ids to a part, and the folder of each part that has rows."""
        rows = self.dataset.read(self.name).collect()  # one row for each part
        return rows[0].width, {r.part: r.folder for r in rows if r.folder}

    def _store(self, rows: DataFrame, width: int, kept: dict[int, str]) -> None:
        folder = uuid.uuid4().hex
        dealt = rows.select(*self.schema.names, _part(width)).hint("rebalance", "part")
        dealt.write.partitionBy("part").parquet(f"{self.root}/{folder}")
        written = [int(p.removeprefix("part=")) for p in self.dataset.fs.children(f"{self.root}/{folder}") if p.startswith("part=")]
        index = [(None, None, width), *((p, f, width) for p, f in (kept | dict.fromkeys(written, folder)).items())]
        self.dataset.write(self.name, self.dataset.spark.createDataFrame(index, INDEX_SCHEMA).coalesce(1))

    def start(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        low, high = rows.agg(F.min("id"), F.max("id")).first()
        width = max(LEAST_IDS, ((high or 0) - (low or 0)) // PARTS + 1)
        self._store(rows, width, {})

    def part(self) -> Column:
        """The part in which a row with column ``id`` lies."""
        return _part(self._index()[0])

    def parts_of(self, keys: DataFrame) -> list[int]:
        """The parts in which the ids of ``keys`` lie; there are at most as many as the table has ranges."""
        return sorted(r.part for r in keys.select(self.part()).distinct().collect())

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        _, folders = self._index()
        paths = [f"{self.root}/{f}/part={p}" for p, f in folders.items() if parts is None or p in set(parts)]
        if not paths:
            return self.dataset.spark.createDataFrame([], self.schema)
        return self.dataset.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the parts that hold changed ids by ``merged(their rows, changes)``; returns these parts.

        ``merged`` must return rows only of ids that are stored in these parts or changed.
        """
        touched = self.parts_of(changes)
        self.replace(touched, merged(self.read(touched), changes))
        return touched

    def replace(self, parts: Sequence[int], rows: DataFrame) -> None:
        """Put ``rows``, which must lie in ``parts``, in the place of all rows there."""
        if parts:
            width, folders = self._index()
            self._store(rows, width, {p: f for p, f in folders.items() if p not in set(parts)})
