"""Spelling variants, held against a brute-force version."""

import random
import re
from collections import Counter

import pytest

from cohortflow.llm import spelling
from cohortflow.llm.spelling import Acceptor, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def by_brute_force(texts, letters, count, ratio):
    runs = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in runs.items() if len(w) >= letters and n >= count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= ratio * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_texts():
    """Texts made up for the test: words of few letters, so that many are near, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcé") for _ in range(rng.choice((3, 6, 6, 7, 8)))) for _ in range(250)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "Éaaaaaa", "ÀBCdef", "àbcdef", "colour", "color", "colours", "b" * 1500, "b" * 1501]
    texts = [" ".join(w for w in words for _ in range(int(rng.paretovariate(0.4)) % 400)) for _ in range(4)]
    return [*texts, None, "", "12 34, -- 中文", "COLOUR;colour\ncolour\tcolour5colour", texts[0]]


@pytest.mark.parametrize("part", [7, 50_000])
def test_equals_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PARTITION_WORDS", part)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i % 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    for letters, count, ratio in ((6, 5, 5), (3, 2, 2)):
        found = spelling_variants(docs, letters, count, ratio).collect()
        assert len(found) == len({r.word for r in found})
        assert {tuple(r) for r in found} == by_brute_force(texts, letters, count, ratio)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_acceptor_is_minimal():
    words = sorted(a + b + c for a in ("in", "out", "up") for b in ("side", "load") for c in ("", "s", "ed"))
    acceptor = Acceptor(words)
    reached, todo = {0}, [0]
    while todo:
        todo += (new := set(acceptor.arcs[todo.pop()].values()) - reached)
        reached |= new
    # states by what they still accept: one for each set of endings
    endings = {frozenset(w[i:] for w in words if w.startswith(v[:i])) for v in words for i in range(len(v) + 1)}
    assert len(reached) == len(endings)
