"""Nearest neighbours: recall against brute force, ties, and vectors that take no part."""

import numpy as np

from cohortflow.llm.neighbours import build_index, cosine, neighbours_job, search

SCHEMA = "vec_id long, embedding array<double>"


def test_recall(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in neighbours_job(spark, folder).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = total = 0
    for query_id in ids[ids % 50 == 0]:
        score = cosine(vectors[ids == query_id][0], vectors)
        score[ids == query_id] = -2
        best = ids[np.lexsort((ids, -score))[:5]]
        hits += len(set(best) & set(found[query_id]))
        total += 5
    assert hits >= 0.9 * total


def test_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(1, 9)] + [(0, [2.0, 4.0]), (50, [0.0, 0.0]), (51, None), (52, [float("nan"), 1.0]), (53, [None, 1.0]), (54, []), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = search(build_index(vectors), vectors.where("vec_id % 50 = 0")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, i, i) for i in range(1, 6)]
    few = vectors.where("vec_id < 3")
    assert search(build_index(few), few.where("vec_id = 0")).count() == 2
    assert search(build_index(vectors.limit(0)), vectors).count() == 0


def test_vectors_of_several_widths(spark):
    rows = [(i, [1.0, float(i)] if i % 2 else [1.0, float(i), 0.5]) for i in range(40)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = search(build_index(vectors), vectors).collect()
    assert len(found) == 40 * 5 and all((r.query_id - r.vec_id) % 2 == 0 for r in found)
