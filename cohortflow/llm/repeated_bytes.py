"""Removal of long byte strings that occur more than once in a corpus.

Finding repeats means sorting all suffixes far enough to compare `length`
bytes. Two ideas keep that small. A difference cover holds, for any two
positions, some shift of less than a period that brings both to sampled
positions; so a string can only repeat if one of the sampled positions near its
start has a following context that repeats, and only 6 in 100 positions are
sampled. The remaining suffixes are dealt into buckets by the leading bits of
their first `length` bytes' fingerprint, and one bucket at a time is sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.blocks import KEY_SCHEMA, Answers, Block, blocks_of, bucket_count, compare_keys, distinct, key_rows, to_blocks, with_answers
from cohortflow.llm.hashing import room, running_hash, span_hash
from cohortflow.llm.storage import read_table, stored

LENGTH = 400
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def singer_set(q: int) -> tuple[int, np.ndarray]:
    """A period v = q*q + q + 1 and q + 1 residues among whose differences is each one mod v, for a prime q.

    They are the powers of x, in the field of q^3 elements, whose coefficient of x^2 is 0.
    """
    v = q * q + q + 1
    for c0 in range(1, q):
        for c1 in range(q):
            a, found = (1, 0, 0), []
            for i in range(v):
                if i and a[1] == a[2] == 0:
                    break
                if a[2] == 0:
                    found.append(i)
                a = (a[2] * c0 % q, (a[0] + a[2] * c1) % q, a[1])
            else:
                if a[1] == a[2] == 0 and len(found) == q + 1:
                    return v, np.array(found)
    raise ValueError(f"{q} is not a prime")


@cache
def difference_cover(length: int) -> tuple[int, np.ndarray]:
    """The longest period that leaves a fifth of the length as context at every sampled position."""
    fits = [q for q in (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47) if q * q + q <= 0.8 * length]
    return singer_set(fits[-1]) if fits else (1, np.zeros(1, np.int64))


def _samples(block: Block, running: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions and the fingerprints of the context that follows them."""
    period, cover = difference_cover(length)
    context = length - period + 1
    at = (np.arange(0, len(block.data), period)[:, None] + cover).ravel()
    at = at[at < len(block.data)]
    at = at[room(block.bounds)[at] >= context]
    return at, span_hash(running, at, at + context)


def _text_keys(block: Block, running: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of at least the length, and the fingerprints of their whole texts."""
    long = np.flatnonzero(block.lengths >= length)
    return long, span_hash(running, block.bounds[long], block.bounds[long + 1]) ^ block.lengths[long].astype(np.uint64)


class _Suffixes:
    """Which suffixes of a block have to be sorted, after what is known of contexts and whole texts."""

    def __init__(self, block: Block, answers: Answers, length: int):
        self.running = running_hash(block.data)
        at, keys = _samples(block, self.running, length)
        _, where = np.unique(keys, return_inverse=True)
        seen = np.zeros(len(block.data) + 1, np.int32)
        seen[at[answers.get("context")[where]] + 1] = 1
        np.cumsum(seen, out=seen)
        period, _ = difference_cover(length)
        long, texts = _text_keys(block, self.running, length)
        _, first, where = np.unique(texts, return_index=True, return_inverse=True)
        copied = answers.get("text")[where]
        self.copies = long[copied]
        stands_for_all = np.zeros(len(long), bool)
        stands_for_all[first] = answers.get("text", "owned")
        n = max(0, len(block.data) - length + 1)
        starts = np.flatnonzero(seen[period : period + n] > seen[:n]) if n else np.zeros(0, np.int64)
        starts = starts[room(block.bounds)[starts] >= length]
        skipped, self.is_copy = np.zeros(len(block.lengths), bool), np.zeros(len(block.lengths), bool)
        skipped[long[copied & ~stands_for_all]] = True
        self.is_copy[self.copies] = True
        document = np.searchsorted(block.bounds, starts, side="right") - 1
        self.starts, self.document = starts[~skipped[document]], document[~skipped[document]]
        self.keys = span_hash(self.running, self.starts, self.starts + length)


def _first_keys(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks_of(batch):
            running = running_hash(block.data)
            yield from key_rows(block.number, "context", *distinct(_samples(block, running, length)[1]), buckets, width=5)
            yield from key_rows(block.number, "text", *distinct(_text_keys(block, running, length)[1]), buckets)


def _suffix_keys(block: Block, answers: Answers, length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    todo = _Suffixes(block, answers, length)
    keys, where = np.unique(todo.keys, return_inverse=True)
    repeated = np.bincount(where, minlength=len(keys)) > 1
    repeated[where[todo.is_copy[todo.document]]] = True
    yield from key_rows(block.number, "suffix", keys, repeated, buckets, width=7)


def _covered(block: Block, answers: Answers, length: int) -> np.ndarray:
    """Marks each byte that a repeated string covers."""
    todo = _Suffixes(block, answers, length)
    _, where = np.unique(todo.keys, return_inverse=True)
    starts = todo.starts[answers.get("suffix")[where]]
    change = np.zeros(len(block.data) + 1, np.int32)
    change[starts] += 1
    change[starts + length] -= 1
    covered = np.cumsum(change[:-1]) > 0
    for i in todo.copies:
        covered[block.bounds[i] : block.bounds[i + 1]] = True
    return covered


def repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    docs has doc_id and text; other columns are ignored. Each row gives one row:
    doc_id, n_bytes, n_removed, n_spans (runs removed), kept (the remaining bytes).
    Texts are taken as UTF-8, null as empty; a text shorter than length loses
    nothing. Repeated rows are copies of one another, so long ones lose all their
    text. A null doc_id stays null. Fingerprints of 7 bytes and the bucket's
    number stand for strings, so that a wrong match is expected about once in
    10^10 suffixes that reach the last step.
    """
    return _apply(docs, length, _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _documents(block: Block, answers: Answers, length: int) -> Iterator[tuple]:
    covered = _covered(block, answers, length)
    for i, doc_id in enumerate(block.ids):
        a, b = block.bounds[i], block.bounds[i + 1]
        gone = covered[a:b]
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        yield doc_id, int(b - a), int(gone.sum()), spans, block.data[a:b][~gone].tobytes() if spans else block.data[a:b].tobytes()


def _batch(rows: list[tuple], names: list[str], last: pa.DataType) -> pa.RecordBatch:
    types = [pa.int64()] * (len(names) - 1) + [last]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _kept(block: Block, answers: Answers, length: int) -> Iterator[pa.RecordBatch]:
    yield _batch(list(_documents(block, answers, length)), ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"], pa.binary())


def _digests(block: Block, answers: Answers, length: int) -> Iterator[pa.RecordBatch]:
    rows = [(*x, hashlib.sha256(kept).hexdigest()) for *x, kept in _documents(block, answers, length)]
    yield _batch(rows, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"], pa.string())


def _apply(docs: DataFrame, length: int, result, schema: str) -> DataFrame:
    blocks = to_blocks(docs)
    buckets = bucket_count(blocks, 0.06)
    first = stored(compare_keys(blocks.mapInArrow(lambda batches: _first_keys(batches, length, buckets), KEY_SCHEMA)))
    suffixes = with_answers(blocks, first, lambda b, a: _suffix_keys(b, a, length, 4 * buckets), KEY_SCHEMA)
    return with_answers(blocks, first.unionByName(compare_keys(suffixes)), lambda b, a: result(b, a, length), schema)


def repeated_bytes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document of the corpus loses to repeated strings of 400 bytes, with a digest of what stays."""
    return _apply(read_table(spark, source_dir, "documents"), LENGTH, _digests, RESULT_SCHEMA)
