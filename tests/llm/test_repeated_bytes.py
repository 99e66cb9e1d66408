"""Removal of repeated byte strings, held against a brute-force version."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from cohortflow.llm.repeated_bytes import difference_cover, repeated_bytes, repeated_bytes_job

SCHEMA = "doc_id long, text string, kept string"


def by_brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((len(d), int(gone.sum()), bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def made_up_texts():
    """Texts made up for the test: shared passages at several offsets, copies, runs of one letter, odd rows."""
    rng = np.random.default_rng(5)
    text = lambda n: "".join(rng.choice(list("abcdé "), n))
    shared = [text(n) for n in (39, 40, 41, 75, 200)]
    texts = [text(int(n)) + s + text(int(n) // 2) for s in shared for n in rng.integers(0, 90, 4)]
    copy = text(120)
    return [*texts, copy, copy, copy[:60], "x" * 45, "x" * 30, "short", "short", "", None, "ab" * 50]


@pytest.mark.parametrize("length", [40, 57])
def test_equals_brute_force(spark, length):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_bytes(docs, length).collect()}
    assert [got[i] for i in range(len(texts))] == by_brute_force(texts, length)


def test_regular_texts_are_told_apart(spark):
    parity = [i.bit_count() % 2 for i in range(4096)]
    docs = spark.createDataFrame([(i, "".join("ab"[x ^ i] for x in parity)) for i in (0, 1)], "doc_id long, text string")
    assert [r.n_removed for r in repeated_bytes(docs, 3000).collect()] == [0, 0]


def test_empty_table_and_null_id(spark):
    docs = spark.createDataFrame([(None, "a text", None)], SCHEMA)
    assert [r.doc_id for r in repeated_bytes(docs).collect()] == [None]
    assert repeated_bytes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", [20, 100, 400])
def test_cover_brings_any_two_positions_together(length):
    period, cover = difference_cover(length)
    assert len({int((a - b) % period) for a in cover for b in cover}) == period < length


def test_corpus_digests(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = by_brute_force([r.text for r in rows], 400)
    got = {r.doc_id: r for r in repeated_bytes_job(spark, folder).collect()}
    for row, (size, gone, kept) in zip(rows, want, strict=True):
        assert (got[row.doc_id].n_bytes, got[row.doc_id].n_removed) == (size, gone)
        assert got[row.doc_id].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert any(gone for _, gone, _ in want)
