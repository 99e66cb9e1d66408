"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by its nearest pivots, in order. Near vectors see the
pivots in nearly the same order. The index posts each vector in the inverted
file of every pivot in its list; a query adds up, over its own pivots' files, how
well the places agree, which ranks vectors by the footrule distance of the two
orders. The best are ranked again by their true similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import read_table, stored

#: Vectors that serve as pivots, and how many of them represent a vector.
PIVOTS, NEAREST = 256, 96
#: Share of a shard's vectors that is ranked again for each query, and the least number.
RERANKED, LEAST_RERANKED = 0.08, 200
#: Queries that are sent to all shards at a time.
QUERY_BLOCK = 8192

SHARD_SCHEMA = "n long, ids binary, vectors binary, starts binary, posted binary, places binary"


def _usable(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, ids and vectors in double precision, without those that are null, zero or not finite."""
    by_width: dict[int, list] = {}
    for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        if i is not None and v and None not in v:
            by_width.setdefault(len(v), []).append((i, v))
    for rows in by_width.values():
        ids, vectors = np.array([i for i, _ in rows], np.int64), np.array([v for _, v in rows], float)
        good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        if good.any():
            yield ids[good], vectors[good]


def cosine(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines summed row by row, so that equal vectors get equal values."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    return (vectors * query).sum(axis=1) / (lengths * np.sqrt((query * query).sum()))


def _places(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Each vector's nearest pivots, the nearest first."""
    near = vectors @ pivots.T / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.argsort(-near, axis=1, kind="stable")[:, :nearest]


@dataclass
class Index:
    """The pivots for each width of vectors, and a stored table of shards with their inverted files."""

    pivots: dict[int, np.ndarray]
    shards: DataFrame


def build_index(vectors: DataFrame, pivots: int = PIVOTS, nearest: int = NEAREST) -> Index:
    """Index all rows of (vec_id, embedding). Pivots are at most `pivots` different vectors of each width, by the order of their hashes."""
    pairs = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    sample = pairs.where(finite & F.col("vec_id").isNotNull()).groupBy(F.xxhash64("embedding").alias("hash")).agg(F.first("embedding").alias("embedding"))
    order = Window.partitionBy(F.size("embedding")).orderBy("hash")
    chosen: dict[int, list] = {}
    for row in sample.withColumn("place", F.row_number().over(order)).where(F.col("place") <= pivots).orderBy("place").collect():
        chosen.setdefault(len(row.embedding), []).append(row.embedding)
    points = {width: np.array(v, float) / np.linalg.norm(np.array(v, float), axis=1, keepdims=True) for width, v in chosen.items()}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, own in _usable(batch):
                places = _places(own, points[own.shape[1]], nearest)
                pivot = places.ravel()
                order = np.argsort(pivot, kind="stable")
                starts = np.searchsorted(pivot[order], np.arange(len(points[own.shape[1]]) + 1))
                posted, place = np.divmod(order, places.shape[1])
                row = [ids, own, starts.astype(np.int64), posted.astype(np.int32), place.astype(np.int16)]
                yield pa.RecordBatch.from_arrays([pa.array([len(ids)]), *(pa.array([x.tobytes()], pa.binary()) for x in row)], names=[x.split()[0] for x in SHARD_SCHEMA.split(", ")])

    return Index(points, stored(pairs.mapInArrow(each, SHARD_SCHEMA)))


def search(index: Index, queries: DataFrame, k: int = 5, nearest: int = NEAREST) -> DataFrame:
    """The k indexed vectors of largest cosine to each query, other than the query's own row.

    queries has vec_id and embedding; unusable vectors take no part on either
    side, and vectors are compared with those of their own width. Rows: query_id, rank from 1, vec_id, score; ties go to the smaller
    vec_id. Queries pass in blocks of `QUERY_BLOCK`, each against all shards.
    """
    spark, found = queries.sparkSession, []
    queries = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    blocks = 1 + queries.count() // QUERY_BLOCK
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        parts: dict[int, list] = {}
        for ids, vectors in (x for batch in block.to_batches() for x in _usable(batch)):
            if vectors.shape[1] in index.pivots:
                parts.setdefault(vectors.shape[1], []).append((ids, vectors, _places(vectors, index.pivots[vectors.shape[1]], nearest)))
        if parts:
            sent = spark.sparkContext.broadcast({width: [np.concatenate(x) for x in zip(*part, strict=True)] for width, part in parts.items()})
            found.append(index.shards.mapInArrow(lambda batches, sent=sent: _search(batches, sent.value, k), "query_id long, vec_id long, score double"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(batches: Iterator[pa.RecordBatch], sent: dict[int, list[np.ndarray]], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            own, starts = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["starts"], np.int64)
            vectors = np.frombuffer(shard["vectors"], float).reshape(shard["n"], -1)
            if vectors.shape[1] not in sent:
                continue
            ids, queries, places = sent[vectors.shape[1]]
            posted, place = np.frombuffer(shard["posted"], np.int32), np.frombuffer(shard["places"], np.int16)
            count = min(len(own), max(LEAST_RERANKED, int(RERANKED * len(own))) + k + 1)
            rows = []
            for query_id, query, mine in zip(ids, queries, places, strict=True):
                lists = [slice(starts[p], starts[p + 1]) for p in mine]
                # pivots in both lists lower the footrule distance by twice what is added here
                agreement = np.concatenate([len(mine) - np.maximum(place[x], i) for i, x in enumerate(lists)])
                total = np.bincount(np.concatenate([posted[x] for x in lists]), agreement, minlength=len(own))
                least = np.partition(total, len(own) - count)[len(own) - count]
                near = np.flatnonzero(total >= least)
                near = near[own[near] != query_id]
                score = cosine(query, vectors[near])
                best = np.lexsort((own[near], -score))[:k]
                rows.append((np.full(len(best), query_id), own[near][best], score[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)], names=["query_id", "vec_id", "score"])


def neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth vector."""
    vectors = read_table(spark, source_dir, "embeddings")
    return search(build_index(vectors), vectors.where("vec_id % 50 = 0"))
