"""Repairing a replica part by part, and what stored tables do after very many versions."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from cohortflow.operators.changes import stored_rows
from cohortflow.operators.repair import repair_replica, replica_of
from cohortflow.sources import partitioned
from cohortflow.sources.dataset import Dataset
from cohortflow.sources.tables import read_table
from conftest import rows, same_multiset


def test_only_parts_with_differences_are_rewritten(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "LEAST_IDS", 20)
    dataset = Dataset(spark, str(tmp_path))
    dataset.write("source", stored_rows(read_table(spark, odd, "patients")))
    source = dataset.read("source")
    replica = replica_of(dataset, "patients")
    ids = [r.id for r in source.select("id").orderBy("id").collect()]
    # made-up drift in the first part: a value and a null change places, spaces come in, a row is lost, one is too much
    city = F.when(F.col("id") == ids[0], F.lit(None)).when(F.col("id") == ids[1], F.concat(F.coalesce("city", F.lit("x")), F.lit(" "))).otherwise(F.col("city"))
    drifted = source.withColumn("race", F.when(F.col("id") == ids[0], F.lit("Springfield")).otherwise(F.col("race"))).withColumn("city", city)
    drifted = drifted.where(F.col("id") != ids[2]).unionByName(source.where(F.col("id") == ids[3]).withColumn("id", F.lit(ids[0] - 1)))
    source = source.withColumns({"city": F.when(F.col("id") == ids[0], F.lit("Springfield")).otherwise(F.col("city")), "race": F.when(F.col("id") == ids[0], F.lit(None)).otherwise(F.col("race"))})
    replica.start(drifted)
    before = {p: p.stat().st_mtime_ns for p in Path(replica.root).rglob("*.parquet")}
    parts = replica._index()[1]
    found = sorted(rows(repair_replica(dataset, {"patients": source})), key=lambda r: r[1])
    assert found == [
        ("patients", ids[0] - 1, "extra", None), ("patients", ids[0], "changed", ["race", "city"]),
        ("patients", ids[1], "changed", ["city"]), ("patients", ids[2], "missing", None),
    ]
    now = replica._index()[1]
    assert sum(parts.get(p) != f for p, f in now.items()) <= 2 < len(now)
    assert before.items() <= {p: p.stat().st_mtime_ns for p in Path(replica.root).rglob("*.parquet")}.items()
    assert same_multiset(rows(replica.read()), rows(source.select(*replica.schema.names)))
    assert rows(repair_replica(dataset, {"patients": source})) == []


def test_versions_are_ordered_by_number(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    dataset.write("t", spark.range(1))
    (tmp_path / "t" / "v000001").rename(tmp_path / "t" / "v999999")
    for n in (2, 3):
        dataset.write("t", spark.range(n))
    assert dataset.read("t").count() == 3 and dataset.current_version("t").endswith("v1000001")
