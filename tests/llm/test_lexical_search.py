"""Ranked search, held against scoring every document."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.llm import lexical_search
from cohortflow.llm.lexical_search import search_documents


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(docs, items, top):
    docs = [(i, terms_of(t)) for i, t in docs]
    count, size = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in docs:
            m, score = 75 + 25 * len(terms) * count // max(size, 1), 0
            for term in terms_of(text):
                df, tf = sum(term in t for _, t in docs), terms.count(term)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def made_up_tables():
    """Texts made up for the test, with many ties and odd rows."""
    rng = random.Random(2)
    words = [f"{rng.choice(['W', 'w', 'é', '中'])}{int(rng.paretovariate(0.7))}" for _ in range(400)]
    text = lambda n: rng.choice([" ", "-", ", "]).join(rng.choice(words) for _ in range(n))
    texts = [text(int(rng.paretovariate(0.8)) % 300) for _ in range(150)]
    docs = list(enumerate([*texts, *texts[:40], None, "", "...", "only here", "W1 " * 2000]))
    items = list(enumerate([text(n) for n in (1, 2, 5, 20, 60)] + ["w1", "w1 w1 W1 only", "nowhere", "", "?!", texts[3]]))
    return docs, items


@pytest.mark.parametrize("pass_bytes", [4 << 20, 300])
def test_equals_brute_force(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(lexical_search, "PASS_BYTES", pass_bytes)
    docs, items = made_up_tables()
    doc_rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(3)
    item_rows = spark.createDataFrame([(*i, 1.0) for i in [*items, items[2], (99, None)]], "item_id long, text string, score double")
    for top in (3, 20):
        assert sorted(map(tuple, search_documents(doc_rows, item_rows, top).collect())) == by_brute_force(docs, items, top)


def test_shards_and_steps(monkeypatch):
    """The size of shards and steps changes nothing."""
    docs, items = made_up_tables()
    counts = lexical_search.count_terms(items[3][1])
    numbers = {t: i for i, t in enumerate(counts)}
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in docs]), pa.array([t for _, t in docs], pa.string())], names=["doc_id", "text"])
    weights = np.arange(1, len(numbers) + 1) * 1000
    size, count = sum(len(terms_of(t)) for _, t in docs), sum(bool(terms_of(t)) for _, t in docs)
    best = []
    for shard_bytes, step in ((1 << 20, 32), (1_000, 1), (5_000, 2)):
        monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
        monkeypatch.setattr(lexical_search, "STEP", step)
        query = lexical_search.Query(0, 0, np.arange(len(numbers)), weights)
        for row in lexical_search._shards(iter([batch]), numbers):
            lexical_search.Shard(row.to_pylist()[0], count, size).search(query, 10)
        best.append(query.best)
    assert best[0] == best[1] == best[2] and len(best[0]) == 10


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(docs, items).collect() == []
    assert search_documents(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).collect() == []
    assert [tuple(r) for r in search_documents(items.toDF("doc_id", "text"), items).select("rank", "doc_id").collect()] == [(1, 1)]
