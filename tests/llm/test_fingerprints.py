"""Fingerprints, held against a plain version and against what edits do to a text."""

import random
from collections import Counter

import numpy as np
import pytest

from cohortflow.llm import fingerprints
from cohortflow.llm.fingerprints import DIGITS, FUNCTIONS, LETTERS, likeness, with_fingerprints
from cohortflow.llm.hashing import mix


def plain_fingerprint(text):
    """One string after the other, without slices, shared sorts or blocks."""
    data, seen, strings = bytes(LETTERS - 1) + (text or "").encode(), Counter(), []
    for end in range(LETTERS, len(data) + 1):
        string = mix(np.frombuffer(data[end - LETTERS : end], "<u8"))
        numbered = mix(string + np.array([seen[int(string[0])]], np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        seen[int(string[0])] += 1
        strings.append((int(numbered[0]) >> 24, end, string))
    out = ""
    for start in range(0, 2**40, 2**40 // FUNCTIONS):
        first = sorted(sorted(((n - start) % 2**40, end, string) for n, end, string in strings)[:2], key=lambda x: x[1])
        out += f"{int((mix(first[0][2] * np.uint64(3) + first[-1][2]) >> np.uint64(48))[0]):0{DIGITS}x}" if first else "0" * DIGITS
    return out


def made_up_text(rng, size):
    return "".join(rng.choice("aeinorst é.中") for _ in range(size))


def test_equals_plain_version(spark):
    rng = random.Random(3)
    texts = [made_up_text(rng, n) for n in (0, 1, 2, 5, 8, 9, 40, 700, 1500)] + [None, "", "ab" * 400, "\0\0\0", "x"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts * 2)], "doc_id long, text string, fingerprint string")
    found = {}
    for r in with_fingerprints(docs.repartition(3)).collect():
        found.setdefault(r.doc_id, r.fingerprint)
    assert len(found) == 2 * len(texts)
    for i, text in enumerate(texts * 2):
        assert found[i] == plain_fingerprint(text), (i, text)


def test_ties_and_slices(monkeypatch):
    """Fingerprints don't depend on what else lies in the block, also where strings agree in the bits that are sorted by."""
    texts = [made_up_text(random.Random(i), n) for i, n in enumerate((900, 0, 70, 3000, 900))] + ["a" * 500]
    texts = [t.encode() for t in [*texts, texts[0]]]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    usual = fingerprints.fingerprints_of(data, bounds)
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 64)
    assert (fingerprints.fingerprints_of(data, bounds) == usual).all() and (usual[0] == usual[-1]).all()
    monkeypatch.setattr(fingerprints, "ORDER_BITS", np.uint64(8))
    monkeypatch.setattr(fingerprints, "_STARTS", np.arange(FUNCTIONS, dtype=np.uint64) * np.uint64(4))
    alone = fingerprints.fingerprints_of(data, bounds)
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 1 << 20)
    assert (fingerprints.fingerprints_of(data, bounds) == alone).all()


def test_likeness_follows_edits(spark):
    rng = random.Random(6)
    text, other = made_up_text(rng, 3000), made_up_text(rng, 3000)
    halves = text[1500:] + text[:1500]
    versions = [text, text[:1000] + "!" + text[1001:], text[:2000] + other[:1000], text[:1000] + other[:2000], other]
    docs = spark.createDataFrame([(text, v) for v in [*versions, halves]], "text string, other string")
    made = with_fingerprints(docs, {"text": "a", "other": "b"})
    *near, turned = [r[0] for r in made.select(likeness("a", "b")).collect()]
    assert near[0] == 1 and near[-1] == 0
    assert near == sorted(near, reverse=True) and near[1] > 0.8 and 0.1 < near[2] < 0.5
    assert 0.3 < turned < 0.75  # the same strings, but half of the pairs are in another order


@pytest.mark.parametrize("schema", ["text string", "text string, doc_id long"])
def test_empty_table(spark, schema):
    assert with_fingerprints(spark.createDataFrame([], schema)).collect() == []
    assert FUNCTIONS * DIGITS == len(plain_fingerprint("a"))
