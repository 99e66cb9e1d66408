"""Groups of similar documents, held against a brute-force version."""

import re

import numpy as np
import pytest

from cohortflow.llm import similar_documents as module
from cohortflow.llm.components import components
from cohortflow.llm.similar_documents import similar_documents


def by_brute_force(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    least = list(range(len(texts)))
    changed = True
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return [(len(s), c) for s, c in zip(sets, least, strict=True)]


def made_up_texts():
    """Texts made up for the test: families of copies with more and more words changed, and odd rows."""
    rng = np.random.default_rng(8)
    texts = []
    for size in (1, 2, 4, 12, 25, 60, 200, 700):
        base = [f"w{x}" for x in rng.integers(0, 5000, size)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 9, 14):
            copy = list(base)
            for at in rng.integers(0, size, changes * size // 150 + (changes > 0)):
                copy[at] = f"W{rng.integers(0, 5000)}"
            texts.append(" ".join(copy[: size - changes // 5]))
    rng.shuffle(texts)
    return [*texts, "A b C", "a B\tc", "same same same same same", "same same same same", "", None, "\n"]


@pytest.mark.parametrize("words, percent, group", [(3, 90, 1_000_000), (5, 80, 1_000_000), (3, 80, 2_000)])
def test_equals_brute_force(spark, monkeypatch, words, percent, group):
    monkeypatch.setattr(module, "GROUP_SHINGLES", group)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect()}
    assert [got[i] for i in range(len(texts))] == by_brute_force(texts, words, percent)


def test_rows_without_id_link_with_nothing(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "a b c d")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in similar_documents(docs).collect()) == [(0, 0), (0, 0), (7, 7), (7, 7)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("(id * 7) % 300 a", "(id * 7 + 7) % 300 b").where("b != 0")
    assert {r.component for r in components(chain).collect()} == {0}
