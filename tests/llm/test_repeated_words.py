"""Removal of repeated word sequences, held against a brute-force version."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from cohortflow.llm import repeated_words as module
from cohortflow.llm.fm_index import FMIndex
from cohortflow.llm.repeated_words import repeated_words, repeated_words_job


def by_brute_force(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append((len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    return out


def made_up_texts():
    """Texts made up for the test: shared passages of several lengths, copies, loops, odd white space and rows."""
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(rng.choice(["a", "b", "Ab", "é,", "c d", "e"], n))
    shared = [text(n) for n in (9, 10, 11, 12, 30, 60)]
    texts = [f"{text(int(n))}  {s}\n{text(int(n) // 2)}" for s in shared for n in rng.integers(1, 40, 5)]
    copy = text(25)
    return [*texts, copy, copy, copy[:40], "x " * 30, "\tx x x\r\n", "one", "", None, " \n", "y" * 3000]


@pytest.mark.parametrize("window, spread", [(10, 1024), (10, 1), (7, 1024)])
def test_equals_brute_force(spark, monkeypatch, window, spread):
    monkeypatch.setattr(module, "SHARD_BLOCKS", spread)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_words(docs, window).collect()}
    assert [got[i] for i in range(len(texts))] == by_brute_force(texts, window)


def test_regular_texts_are_told_apart(spark):
    parity = [i.bit_count() % 2 for i in range(4096)]
    docs = spark.createDataFrame([(i, " ".join("ab"[x ^ i] for x in parity)) for i in (0, 1)], "doc_id long, text string")
    assert [r.n_removed for r in repeated_words(docs, 3000).collect()] == [0, 0]


def test_empty_table(spark):
    assert repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_counts_patterns():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 6, 500), 0)
    index = FMIndex(text, 8)
    for size in (1, 2, 5, 8):
        pattern = text[100 : 100 + size]
        low, high = np.zeros(1, np.int64), np.full(1, len(text))
        for symbol in pattern[::-1]:
            low, high = index.extend(np.array([symbol]), low, high)
        assert high[0] - low[0] == sum((text[i : i + size] == pattern).all() for i in range(len(text) - size + 1))


def test_corpus_digests(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = by_brute_force([r.text for r in rows], 35)
    got = {r.doc_id: r for r in repeated_words_job(spark, folder).collect()}
    for row, (size, gone, kept) in zip(rows, want, strict=True):
        assert (got[row.doc_id].n_words, got[row.doc_id].n_removed) == (size, gone)
        assert got[row.doc_id].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
