"""Test items inside documents, held against a brute-force version."""

import re

import numpy as np
import pytest

from cohortflow.llm import contamination as module
from cohortflow.llm.contamination import contained_items, contained_items_job


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}, len(w)


def by_brute_force(docs, items, n=5, percent=80):
    out = set()
    for j, item in items:
        size = min(n, shingles(item, n)[1])
        own = shingles(item, size)[0] if size else set()
        for i, doc in docs:
            shared = len(own & shingles(doc, size)[0]) if own else 0
            if own and 100 * shared >= percent * len(own):
                out.add((i, j, len(own), shared))
    return out


@pytest.mark.parametrize("pass_bytes", [1 << 24, 200])
def test_equals_brute_force(spark, monkeypatch, pass_bytes):
    """Items made up for the test, hidden in documents with more and more words changed."""
    monkeypatch.setattr(module, "PASS_BYTES", pass_bytes)
    rng = np.random.default_rng(2)
    text = lambda n: [f"v{x}" for x in rng.integers(0, 900, n)]
    items = [(i, " ".join(text(n))) for i, n in enumerate((1, 3, 5, 6, 9, 14, 30, 31, 60))] + [(90, ""), (91, None), (92, "b b b b b b b")]
    docs = [(900, None), (901, ""), (902, "B b b b b c")]
    for j, item in items[:9]:
        for changes in (0, 1, 2, 3):
            words = (item or "").upper().split()
            for at in rng.integers(0, len(words), changes):
                words[at] = "changed"
            docs.append((len(docs), " ".join([*text(50), *words, *text(40)])))
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r)[:4] for r in found.collect()} == by_brute_force(docs, items)


def test_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    want = by_brute_force(docs, items)
    assert want and {tuple(r)[:4] for r in contained_items_job(spark, folder).collect()} == want
